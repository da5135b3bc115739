from datetime import timedelta

from doorstep.quality import queries
from tests.comparing import collect_sorted_rows
from tests.feeds import NOON, make_impression

NAN = float("nan")


def test_range_check_is_inclusive_allows_nulls_and_treats_nan_as_largest(spark, feeds):
    impressions = [
        make_impression(
            "on the bounds",
            revenue=1.0,
            net_value=1.0,
            creative_duration=1,
            max_duration=1,
            event_end_time=NOON,
        ),
        make_impression("no bound", net_value=50.0, creative_duration=999),
        make_impression("both nan", revenue=NAN, net_value=NAN),
        make_impression("net nan", revenue=0.5, net_value=NAN),
        *[make_impression("backwards", event_end_time=NOON - timedelta(seconds=1))] * 2,
    ]
    assert collect_sorted_rows(
        queries.check_accepted_ranges(spark, feeds(impressions=impressions)).drop(
            "transaction_id"
        )
    ) == [
        ("backwards", "event_end_time", "below"),
        ("both nan", "revenue", "above"),
        ("net nan", "net_value", "above"),
    ]


def test_uniqueness_check_includes_partially_null_keys_and_skips_fully_null_keys(
    spark, feeds
):
    location = feeds(
        impressions=[make_impression("u", transaction_id=None)] * 2,
        device_audiences=[(None, "Cafés")] * 3,
    )
    assert collect_sorted_rows(queries.check_unique_keys(spark, location)) == [
        ("device_audiences", None, "Cafés", None, 3)
    ]
