"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import itertools
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from doorstep.audiences.sql import CATEGORY_MEMBERS
from doorstep.models.sql import CAMPAIGN_EXPOSURE, PURCHASE_PROFILE, SEGMENT_FACT
from doorstep.reports.sql import SEGMENT_OVERLAPS
from doorstep.sketches import queries, reach
from doorstep.sketches.distributions import QUANTILES
from doorstep.sketches.similarity import find_similar_segments
from tests.comparing import collect_sorted_rows, fetch_sql_rows
from tests.feeds import generate_edge_case_feeds, write_feeds


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def location(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    return write_feeds(
        tmp_path_factory.mktemp("feeds"),
        **(generate_edge_case_feeds(seed=6) if request.param == "messy" else {}),
    )


def test_approx_reach_is_within_tolerance_for_each_period(spark, location):
    households_by_period = defaultdict(list)
    exposures_sql = f"SELECT campaign_id, event_date, household_id FROM ({CAMPAIGN_EXPOSURE}) WHERE campaign_id IS NOT NULL"
    for campaign, day, household in fetch_sql_rows(location, exposures_sql):
        for period in (
            ("week", day - timedelta(day.weekday())),
            ("month", day.replace(day=1)),
            ("all", None),
        ):
            households_by_period[campaign, *period].append(household)
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(queries.approx_campaign_reach(spark, location))
    }
    assert estimates == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for key, ids in households_by_period.items()
    }


def test_approx_overlap_matches_exact_counts_for_each_category_pair(spark, location):
    audiences = dict(
        fetch_sql_rows(
            location,
            f"SELECT category, list(household_id) FROM ({CATEGORY_MEMBERS}) GROUP BY 1",
        )
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_audience_overlap(spark, location))
    }
    assert estimates == {
        (a, b): (
            len({*audiences[a]} | {*audiences[b]}),
            len({*audiences[a]} & {*audiences[b]}),
        )
        for a, b in itertools.combinations(sorted(audiences), 2)
    }


def test_sketches_of_large_audiences_stay_small_and_accurate(spark):
    members_df = spark.range(600_000).selectExpr(
        "string(id % 2) AS category",
        "string(id DIV 2 + id % 2 * 200000) AS household_id",
    )
    sketches_df = reach.build_category_sketches(members_df)
    assert all(len(row.households) < 300_000 for row in sketches_df.collect())
    (overlap,) = reach.estimate_category_overlaps(sketches_df).collect()
    assert (overlap.union_estimate, overlap.shared_estimate) == pytest.approx(
        (500_000, 100_000), abs=15_000
    )
    exposure_df = members_df.selectExpr(
        "'c' AS campaign_id",
        "DATE'2026-03-02' + int(category) AS event_date",
        "household_id",
    )
    for period in reach.estimate_reach_by_period(
        reach.build_daily_reach_sketches(exposure_df)
    ).collect():
        assert period.households_estimate == pytest.approx(500_000, rel=0.03)


def test_similar_segments_have_exact_scores_and_high_recall(spark, location):
    expected = {
        tuple(row[:4]): row[5]
        for row in fetch_sql_rows(
            location, f"FROM ({SEGMENT_OVERLAPS}) WHERE jaccard >= 0.5"
        )
        if row[:2] < row[2:4]
    }
    actual = {
        row[:4]: row[4]
        for row in collect_sorted_rows(queries.approx_similar_segments(spark, location))
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.98 * len(expected)
    assert all(pair in actual for pair, jaccard in expected.items() if jaccard == 1)


def test_similarity_threshold_is_inclusive_and_exact_for_large_segments(spark):
    members_df = spark.range(12_000).selectExpr(
        "string(id) AS household_id",
        "'viewing' AS segment_source",
        "explode(array('all', IF(id < 6000, 'half', NULL), IF(id > 6000, 'less', NULL))) AS segment_id",
    )
    assert collect_sorted_rows(find_similar_segments(members_df, 0.5)) == [
        ("viewing", "all", "viewing", "half", 0.5)
    ]


def test_heavy_hitters_match_identities_meeting_frequency_threshold(spark, location):
    expected = []
    for column in ("device_id", "ip_address"):
        counts = Counter(
            value
            for (value,) in fetch_sql_rows(
                location, f"SELECT {column} FROM impressions"
            )
            if value is not None
        )
        expected += [
            (column, value, n, counts.total())
            for value, n in sorted(counts.items())
            if n * 500 >= counts.total()
        ]
    assert (
        collect_sorted_rows(queries.approx_heavy_identities(spark, location))
        == expected
    )


def test_spend_quantiles_are_observed_values_within_rank_error(spark, location):
    spends_by_segment = fetch_sql_rows(
        location,
        f"""SELECT segment_source, segment_id, list(total_discretionary_spend::BIGINT)
            FROM ({SEGMENT_FACT}) JOIN ({PURCHASE_PROFILE}) USING (household_id)
            WHERE segment_id IS NOT NULL AND regexp_full_match(total_discretionary_spend, '[0-9]{{1,9}}')
            GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    for (*segment, spends), row in zip(
        spends_by_segment,
        collect_sorted_rows(queries.approx_spend_quantiles(spark, location)),
        strict=True,
    ):
        assert row[:3] == (*segment, len(spends))
        for quantile, estimate in zip(QUANTILES.values(), row[3:], strict=True):
            assert estimate in spends
            assert sum(spend < estimate for spend in spends) <= (quantile + 0.01) * len(
                spends
            )
            assert sum(spend <= estimate for spend in spends) >= (
                quantile - 0.01
            ) * len(spends)
