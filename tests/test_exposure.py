from datetime import timedelta

import pytest

from doorstep import Warehouse, run
from doorstep.plans.exposure_loads import backfill, update_conversions
from doorstep.reports.queries import impression_household_match
from tests.comparing import collect_sorted_rows
from tests.feeds import (
    NOON,
    make_impression,
    conversion,
    make_id_graph_row,
    make_person,
)

HOUSEHOLD_FEEDS = {
    "id_graph_raw": [
        *(make_id_graph_row(f"h{n}", "shared", luid=str(n)) for n in (1, 2, 3)),
        make_id_graph_row("h3", "home"),
        make_id_graph_row("h4", "other home"),
        make_id_graph_row("h0", "phone", "aaid", "0"),
    ],
    "consumer_attributes": [
        make_person(str(n), stat_abbr=state)
        for n, state in enumerate(["TX", "CA", "NY", "NY"])
    ],
}


def day(offset: int):
    return NOON + timedelta(days=offset)


@pytest.fixture
def load(warehouse_over):
    """Provide a function that loads the given impressions into campaign_exposure and returns the warehouse."""

    def load_impressions(*impressions, full_refresh=False, **feeds) -> Warehouse:
        warehouse = warehouse_over(impressions=impressions, **HOUSEHOLD_FEEDS, **feeds)
        run(
            warehouse,
            select=["campaign_exposure"],
            full_refresh=full_refresh,
            with_checks=False,
        )
        return warehouse

    return load_impressions


def entries(warehouse: Warehouse) -> list[str]:
    return [
        unique_id
        for (unique_id,) in collect_sorted_rows(
            warehouse.read("campaign_exposure").select("unique_identifier")
        )
    ]


def test_household_match_prefers_ip_then_matching_state_then_lowest_id(spark, feeds):
    impressions = [
        make_impression("by state", "shared", visitor_state_province="ny"),
        make_impression("by id", "shared"),
        make_impression("ip first", "shared", "phone", visitor_state_province="tx"),
        make_impression("device", "unknown", "phone"),
        make_impression("wrong kind", "phone", "home"),
        make_impression("no transaction", "home", transaction_id=None),
        *(
            make_impression(f"entry {ip}", ip, transaction_id="several")
            for ip in ("other home", "home", "shared", "shared")
        ),
    ]
    location = feeds(impressions=impressions, **HOUSEHOLD_FEEDS)
    matches = collect_sorted_rows(impression_household_match(spark, location))
    assert matches == [
        ("by id", "h1", "ip", 3, False, False),
        ("by state", "h2", "ip", 3, True, True),
        ("device", "h0", "device", 1, False, False),
        ("ip first", "h1", "ip", 3, False, False),
        ("several", "h1", "ip", 4, False, False),
        ("wrong kind", None, "none", 0, False, False),
    ]
    exposure_df = Warehouse.at(spark, location).read("campaign_exposure")
    assert len(exposure_df.columns) == 77
    assert collect_sorted_rows(
        exposure_df.select("transaction_id", "household_id")
    ) == [row[:2] for row in matches[:-1]]


def test_conversion_match_falls_back_to_ip_only_when_device_is_unknown(spark, feeds):
    conversions = [
        conversion("other home", "phone", supplier_id="b"),
        conversion("shared", "unknown", supplier_id="a"),
        conversion("home", supplier_id=None),
        conversion("home", campaign=None),
    ]
    assert collect_sorted_rows(
        Warehouse.at(
            spark, feeds(conversions=conversions, **HOUSEHOLD_FEEDS)
        ).converted()
    ) == [
        ("h0", "c", "b", "device"),
        ("h1", "c", "a", "ip"),
        ("h2", "c", "a", "ip"),
        ("h3", None, "s", "ip"),
        ("h3", "c", None, "ip"),
    ]


def test_incremental_load_upserts_only_newer_dates_even_on_full_refresh(load):
    load(
        make_impression("kept", "home"),
        make_impression("replaced", "home", transaction_id="t1"),
        make_impression("first", "home", transaction_id="t2"),
    )
    impressions = [
        make_impression("late", "home"),
        make_impression("replacing", "home", at=day(1), transaction_id="t1"),
        make_impression(
            "other household", "other home", at=day(1), transaction_id="t2"
        ),
    ]
    for full_refresh in (True, False):
        assert entries(load(*impressions, full_refresh=full_refresh)) == [
            "first",
            "kept",
            "other household",
            "replacing",
        ]


def test_empty_table_loads_no_rows_until_backfilled(load):
    load(make_impression("unmatched"))
    warehouse = load(make_impression("waiting", "home"))
    assert entries(warehouse) == []
    table = warehouse.table("campaign_exposure")
    impressions_df = warehouse.feed("impressions")
    backfill(
        table, impressions_df, warehouse.directory(), warehouse.converted(), NOON.date()
    )
    assert entries(warehouse) == ["waiting"]


def test_backfill_overwrites_only_partitions_from_start_date(load, warehouse_over):
    table = load(
        make_impression("settled", "home"),
        make_impression("withdrawn", "home", at=day(2)),
    ).table("campaign_exposure")
    earlier_partition_files = table.read(partitions=[NOON.date()]).inputFiles()
    impressions = [
        make_impression("too early", "home"),
        make_impression("late", "home", at=day(1)),
        make_impression("again", "home", at=day(1), transaction_id="settled"),
    ]
    warehouse = warehouse_over(impressions=impressions, **HOUSEHOLD_FEEDS)
    for _ in range(2):
        backfill(
            table,
            warehouse.feed("impressions"),
            warehouse.directory(),
            warehouse.converted(),
            day(1).date(),
        )
        assert entries(warehouse) == ["late", "settled"]
    assert table.read(partitions=[NOON.date()]).inputFiles() == earlier_partition_files


def test_late_conversion_update_rewrites_only_affected_partitions_and_is_idempotent(
    load, warehouse_over
):
    table = load(
        make_impression("converts", "home"),
        make_impression("doesn't", "other home", at=day(1)),
    ).table("campaign_exposure")
    unaffected_partition_files = table.read(partitions=[day(1).date()]).inputFiles()
    converted_df = warehouse_over(
        conversions=[conversion("home", at=day(-5))], **HOUSEHOLD_FEEDS
    ).converted()
    assert collect_sorted_rows(update_conversions(table, converted_df)) == [
        ("converts", "h3", "c", NOON.date(), False, None, True, "s")
    ]
    assert collect_sorted_rows(
        table.read().select("transaction_id", "has_conversion")
    ) == [("converts", True), ("doesn't", False)]
    assert (
        table.read(partitions=[day(1).date()]).inputFiles()
        == unaffected_partition_files
    )
    assert (
        update_conversions(table, converted_df).isEmpty()
        and table.version().number == 2
    )
