import itertools
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from doorstep.functions.identities import GATEWAY_IP, ZERO_ID
from doorstep.models.sql import CAMPAIGN_EXPOSURE
from doorstep.reports import queries as reports
from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.feeds import (
    NOON,
    make_impression,
    conversion,
    make_id_graph_row,
    generate_edge_case_feeds,
)

MICROSECOND = timedelta(microseconds=1)
WEEK = timedelta(days=7)
ID_GRAPH_ROWS = [
    make_id_graph_row("h", "home"),
    make_id_graph_row("h", GATEWAY_IP),
    make_id_graph_row("g", "away"),
    make_id_graph_row("g", ZERO_ID, "aaid"),
]


def test_last_touch_uses_inclusive_lookback_window_and_ignores_placeholder_ids(
    spark, feeds
):
    conversions = [
        conversion("home", at=NOON - MICROSECOND, supplier_id="before"),
        conversion("home", ZERO_ID, at=NOON, supplier_id="at once"),
        conversion("home", at=NOON + 2 * WEEK, supplier_id="just in time"),
        conversion("home", at=NOON + 2 * WEEK + MICROSECOND, supplier_id="too late"),
        conversion(GATEWAY_IP, supplier_id="gateway"),
    ]
    location = feeds(
        id_graph_raw=ID_GRAPH_ROWS,
        impressions=[make_impression("t9", "home"), make_impression("t10", "home")],
        conversions=conversions * 2,
    )
    attributed_df = reports.last_touch_attribution(spark, location).select(
        "conversion_campaign_id", "transaction_id", "lag_seconds"
    )
    assert collect_sorted_rows(attributed_df) == [
        ("at once", "t10", 0),
        ("before", None, None),
        ("gateway", None, None),
        ("just in time", "t10", 14 * 86_400),
        ("too late", None, None),
    ]


def test_time_decay_credit_halves_after_one_half_life(spark, feeds):
    impressions = [
        make_impression("t1", "home", placement_id="fresh"),
        make_impression("t2", "home", at=NOON - WEEK, placement_id="old"),
    ]
    location = feeds(
        id_graph_raw=ID_GRAPH_ROWS,
        impressions=impressions,
        conversions=[conversion("home")],
    )
    credits = collect_sorted_rows(reports.multi_touch_attribution(spark, location))
    assert_same_rows(
        credits, [("c", "fresh", 1, 0.5, 2 / 3), ("c", "old", 1, 0.5, 1 / 3)]
    )


def test_frequency_cap_window_excludes_lower_bound(spark, feeds):
    start_times = [
        NOON - timedelta(hours=24),
        NOON - timedelta(hours=24) + MICROSECOND,
        NOON,
        NOON,
    ]
    impressions = [
        make_impression(f"t{n}", "home", at=start_time, revenue=10.0**n)
        for n, start_time in enumerate(start_times)
    ]
    breaches_df = reports.frequency_cap_breaches(
        spark, feeds(id_graph_raw=ID_GRAPH_ROWS, impressions=impressions), cap=2
    )
    assert collect_sorted_rows(breaches_df) == [("c", "h", 4, 1, 3, 1000.0)]


def compute_removal_effects_brute_force(location: str) -> list[tuple]:
    """Compute each site's removal effect by re-solving the Markov chain without it, using fixed-point iteration."""
    journeys = fetch_sql_rows(
        location,
        f"""SELECT list(site_id ORDER BY event_start_time, transaction_id), bool_or(has_conversion)
            FROM ({CAMPAIGN_EXPOSURE}) WHERE campaign_id IS NOT NULL AND site_id IS NOT NULL
            GROUP BY household_id, campaign_id""",
    )
    transition_counts = defaultdict(Counter)
    for sites, converted in journeys:
        for source, target in itertools.pairwise([None, *sites, converted]):
            transition_counts[source][target] += 1

    def compute_conversion_probability(*removed_sites) -> float:
        probabilities = defaultdict(float, {True: 1.0})
        for _ in range(500):
            for state in transition_counts.keys() - removed_sites:
                probabilities[state] = (
                    sum(
                        count * probabilities[target]
                        for target, count in transition_counts[state].items()
                    )
                    / transition_counts[state].total()
                )
        return probabilities[None]

    baseline_probability = compute_conversion_probability()
    removal_effects = {
        site: 1 - compute_conversion_probability(site) / baseline_probability
        for site in transition_counts
        if site is not None
    }
    scale_factor = sum(converted for _, converted in journeys) / sum(
        removal_effects.values()
    )
    return [
        (
            site,
            sum(site in sites for sites, _ in journeys),
            effect,
            effect * scale_factor,
        )
        for site, effect in removal_effects.items()
    ]


def test_removal_effects_match_brute_force_on_sample_data(spark, data_dir):
    location = str(data_dir / "sf0.01")
    assert_same_rows(
        collect_sorted_rows(reports.path_removal_attribution(spark, location)),
        compute_removal_effects_brute_force(location),
    )


def test_removal_effects_match_brute_force_on_edge_case_feeds(large_spark, feeds):
    location = feeds(**generate_edge_case_feeds(seed=3))
    assert_same_rows(
        collect_sorted_rows(reports.path_removal_attribution(large_spark, location)),
        compute_removal_effects_brute_force(location),
    )


@pytest.mark.parametrize(
    "conversions, expected",
    [
        ([conversion("home")], [("dead end", 1, 0.0, 0.0), ("useful", 1, 1.0, 1.0)]),
        ([], [("dead end", 1, None, None), ("useful", 1, None, None)]),
    ],
)
def test_removal_effect_is_zero_without_conversion_path_and_null_without_conversions(
    spark, feeds, conversions, expected
):
    impressions = [
        make_impression("t1", "home", site_id="useful"),
        make_impression("t2", "away", site_id="dead end"),
    ]
    location = feeds(
        id_graph_raw=ID_GRAPH_ROWS, impressions=impressions, conversions=conversions
    )
    assert (
        collect_sorted_rows(reports.path_removal_attribution(spark, location))
        == expected
    )
