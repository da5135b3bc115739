"""Test reports on small synthetic inputs against manually calculated results."""

from datetime import date, datetime, timedelta
from hashlib import sha256

import pytest

from doorstep.audiences import queries as audiences
from doorstep.functions.identities import GATEWAY_IP, ZERO_ID
from doorstep.models.queries import known_identity_memberships
from doorstep.quality.queries import late_arrival_audit
from doorstep.reports import queries as reports
from doorstep.streaming import queries as streams
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.feeds import (
    NOON,
    make_impression,
    conversion,
    make_id_graph_row,
    make_membership,
    make_person,
)

DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
TODAY = NOON.date()
# Households A to D, each using its lowercase letter as both IP address and person ID (luid).
ID_GRAPH_ROWS = [
    make_id_graph_row(name, name.lower(), luid=name.lower()) for name in "ABCD"
]
TAXONOMY_ROWS = [
    (1, "Auto"),
    (2, "Auto > Luxury"),
    (3, "Auto > Luxury > Coupé"),
    (4, "Sea > Luxury"),
    (5, "Sea > luxury"),
]


@pytest.fixture
def result(spark, feeds):
    """Return a function that runs a job and collects its sorted rows, defaulting to the ID graph and taxonomy above."""
    return lambda job, **feed_rows: collect_sorted_rows(
        job(
            spark,
            feeds(
                **{"id_graph_raw": ID_GRAPH_ROWS, "taxonomy_raw": TAXONOMY_ROWS}
                | feed_rows
            ),
        )
    )


def test_known_identity_memberships(result):
    id_graph = [
        make_id_graph_row("A", "a"),
        make_id_graph_row("B", "a"),
        make_id_graph_row(None, "homeless"),
        make_id_graph_row("A", None),
        make_id_graph_row("A", "m", "email"),
    ]
    included = [
        make_membership("a", None),
        make_membership("a", 1),
        make_membership("a", 1),
        make_membership("a", 99, status="false"),
    ]
    excluded = [
        make_membership("a", 1, "ctv"),
        make_membership("homeless", 1),
        make_membership(None, 1),
        make_membership("m", 1, "email"),
    ]
    assert (
        result(
            known_identity_memberships,
            id_graph_raw=id_graph,
            taxonomy_memberships=included + excluded,
        )
        == included
    )


def test_late_arrival_audit(result):
    midnight = datetime(2026, 3, 11)
    impressions = [
        make_impression("u1", loaded_at=midnight - TICK, revenue=1.0),
        *[make_impression("u2", loaded_at=midnight, revenue=2.0)] * 2,
    ]
    impressions += [
        make_impression("u3", loaded_at=midnight + DAY),
        make_impression("u4", at=midnight, revenue=8.0),
    ]
    assert result(late_arrival_audit, impressions=impressions) == [
        (TODAY, 3, 2, 2.0, date(2026, 3, 12)),
        (date(2026, 3, 11), 1, 0, 0.0, date(2026, 3, 11)),
    ]


def test_audience_by_subcategory(result):
    memberships = [make_membership("a", segment_id) for segment_id in (1, 2, 2, 3, 4)]
    memberships += [
        make_membership("b", 5),
        make_membership("c", 2, status="TRUE"),
        make_membership("d", 3, status="true "),
    ]
    expected = [("A", "Auto", 2), ("A", "Sea", 1), ("D", "Auto", 1)]
    assert (
        result(audiences.audience_by_subcategory, taxonomy_memberships=memberships)
        == expected
    )


def test_audience_profile_index(result):
    rows = result(
        audiences.audience_profile_index,
        consumer_attributes=[
            make_person("a", stat_abbr="CA"),
            make_person("c", stat_abbr="NY"),
        ],
        taxonomy_memberships=[
            make_membership("a", 1),
            make_membership("a", 2),
            make_membership("b", 3),
        ],
    )
    assert len(rows) == 9 and rows[-3:] == [
        ("Auto", "presence_of_children", "0", 2, 1.0, 1.0, 100.0),
        ("Auto", "state", None, 1, 0.5, 0.5, 100.0),
        ("Auto", "state", "CA", 1, 0.5, 0.25, 200.0),
    ]


def test_audience_preview_sample(result):
    households = [f"h{n}" for n in range(101)]
    rows = result(
        audiences.audience_preview_sample,
        id_graph_raw=[
            make_id_graph_row("A", "a", luid="a"),
            *[make_id_graph_row(household, "shared") for household in households],
        ],
        consumer_attributes=[
            make_person("a", pdm_gender_female="Y", fin_fla_income="B")
        ],
        taxonomy_memberships=[
            make_membership("shared", 1),
            make_membership("a", 4),
            make_membership("a", 5),
        ],
    )
    expected_sample = sorted(
        households, key=lambda household: sha256(f"Auto:{household}".encode()).digest()
    )[:100]
    assert {row[1]: row[2] for row in rows[:-1]} == dict(
        zip(expected_sample, range(1, 101))
    )
    assert rows[-1] == ("Sea", "A", 1, "F", None, None, None, None, 30_000)


def test_household_attribute_values(result):
    consumers = [
        make_person("a", mom_teen_hh="A", mom_0_3yrs_hh="A", own_hybrid_y="Y"),
        make_person("b", mom_teen_hh="Y"),
    ]
    assert result(
        reports.household_attribute_values, consumer_attributes=consumers
    ) == [
        ("A", "child_age_group", "0-3", 1),
        ("A", "child_age_group", "Teen", 2),
        ("A", "fuel_code", "Hybrid", 1),
    ]


def test_household_identifier_counts(result):
    id_graph = [
        make_id_graph_row("A", "x", id_type, "1")
        for id_type in ("aaid", "idfa", "ctv", "IP", "email")
    ]
    id_graph += [
        make_id_graph_row("A", GATEWAY_IP, luid=""),
        make_id_graph_row("B", GATEWAY_IP),
        make_id_graph_row("B", "", "phone"),
    ]
    id_graph += [make_id_graph_row("C", None), make_id_graph_row(None, "y")]
    assert result(reports.household_identifier_counts, id_graph_raw=id_graph * 2) == [
        ("A", 2, 1, 1, 1, 1, 0),
        ("B", 0, 0, 1, 0, 0, 0),
        ("C", 0, 0, 0, 0, 0, 0),
    ]


def test_spend_levels_containing_delimiters_are_not_split(result):
    consumers = [
        make_person(
            "a",
            fin_fla_income="A",
            consumerspend_clothing="a,Travel:b",
            consumerspend_travel="Top",
        ),
        make_person(
            "b",
            fin_fla_income="A",
            consumerspend_clothing="",
            consumerspend_travel="Low",
        ),
        make_person("c", consumerspend_travel="Low"),
    ]
    assert result(reports.household_spend_levels, consumer_attributes=consumers) == [
        ("A", "Clothing", "a,Travel:b"),
        ("A", "Travel", "Top"),
        ("B", "Travel", "Low"),
        ("C", "Travel", "Low"),
    ]
    assert result(reports.purchase_bucket_levels, consumer_attributes=consumers) == [
        (None, "Travel", "Low", 1, 1.0),
        (1, "Clothing", "a,Travel:b", 1, 1.0),
        (1, "Travel", "Low", 1, 0.5),
        (1, "Travel", "Top", 1, 0.5),
    ]


def test_column_value_catalog(result):
    assert result(
        reports.column_value_catalog,
        consumer_attributes=[
            make_person("a", stat_abbr="", mom_teen_hh="A", mom_tween_hh="A"),
            make_person("b", mom_teen_hh="A"),
        ],
        impressions=[
            *[make_impression("t1", "a", agency="")] * 2,
            make_impression("t2", "b", agency=""),
            make_impression("t3", "unknown", advertiser="Acme"),
        ],
        taxonomy_raw=TAXONOMY_ROWS[3:],
    ) == [
        ("campaign_exposure", "agency", "", 2),
        ("household_spine", "child_age_group", "Teen", 2),
        ("household_spine", "child_age_group", "Tween", 1),
        ("household_spine", "state", "", 1),
        ("segment_lookup", "segment_l1", "Sea", 2),
        ("segment_lookup", "segment_l2", "Luxury", 1),
        ("segment_lookup", "segment_l2", "luxury", 1),
    ]


def test_viewing_panel_weights(result):
    """Weighting by income gives A 2 and C 1. Weighting by ownership (null for all four) then scales the total to 4."""
    rows = result(
        reports.viewing_panel_weights,
        consumer_attributes=[
            make_person(luid, fin_fla_income=code) for luid, code in zip("abd", "AAG")
        ],
        viewing_segments=[("a", "1"), ("a", "2"), ("c", None)],
    )
    assert_same_rows(
        rows, [("A", None, 1, None, 8 / 3), ("C", None, None, None, 4 / 3)]
    )


def test_segment_name_conflicts(result):
    segments = [
        ("1", "Late News"),
        ("1", "late news"),
        (None, "X"),
        (None, "Y"),
        ("2", None),
        ("3", None),
        ("4", "R&B"),
    ]
    assert result(
        reports.segment_name_conflicts,
        viewing_segments=[("a", *segment) for segment in segments],
        device_audiences=[("d", "R&B"), ("d", "RandB")],
    ) == [
        ("device", "R&B", "randb", 1, 2),
        ("device", "RandB", "randb", 1, 2),
        ("viewing", None, "x", 2, 1),
        ("viewing", None, "y", 2, 1),
        ("viewing", "2", None, 1, 2),
        ("viewing", "3", None, 1, 2),
    ]


def test_segment_sizes(result):
    viewing_segments = [
        ("a", "1", "Z"),
        ("a", "1", "Y"),
        ("a", "1", None),
        ("b", "2", None),
    ]
    viewing_segments += [("unknown", "3", "E"), ("a", None, "N")]
    assert result(
        reports.segment_sizes,
        viewing_segments=viewing_segments,
        taxonomy_raw=TAXONOMY_ROWS[:1],
    ) == [
        ("taxonomy", "1", "Auto", 0, 0.0, 1),
        ("viewing", "1", "y", 1, 0.25, 1),
        ("viewing", "2", None, 1, 0.25, 1),
        ("viewing", "3", "e", 0, 0.0, 3),
    ]


def test_taxonomy_leaf_reduction(result):
    memberships = [
        ("a", 1),
        ("a", 2),
        ("a", 2),
        ("gap", 1),
        ("gap", 3),
        (None, 1),
        ("a", 4),
    ]
    rows = result(
        reports.taxonomy_leaf_reduction,
        taxonomy_memberships=[make_membership(*pair) for pair in memberships],
    )
    assert rows == [("Auto", 4, 3, 0.25), ("Sea", 1, 1, 0.0)]


def test_segment_source_coverage(result):
    assert result(
        reports.segment_source_coverage,
        consumer_attributes=[
            make_person("a", stat_abbr="CA", persona_code="A01"),
            make_person("b", stat_abbr=""),
        ],
        persona_codes=[("A01", "Hosts")],
        viewing_segments=[("a", "1"), ("a", "2"), ("c", None)],
        taxonomy_memberships=[make_membership("b", 1)],
        device_audiences=[("b", "Cafés")] * 2,
    ) == [
        (None, False, False, False, False, 2, 0),
        ("", False, True, True, False, 1, 2),
        ("CA", True, False, False, True, 1, 3),
    ]


def test_segment_membership_changes(result):
    landing_dates = {
        "a": (2, 14),
        "b": (2, 15),
        "c": (3, 16),
        "d": (2, 1),
        "new d": (3, 30),
    }
    memberships = [
        make_membership(identity, 1, landed=date(2026, *month_day))
        for identity, month_day in landing_dates.items()
    ]
    id_graph = [*ID_GRAPH_ROWS, make_id_graph_row("D", "new d")]
    rows = result(
        reports.segment_membership_changes,
        id_graph_raw=id_graph,
        taxonomy_memberships=memberships,
    )
    assert rows == [("1", 1, 1, 2, 0.25)]


def test_identity_match_rates(result):
    assert result(
        reports.identity_match_rates,
        id_graph_raw=[
            make_id_graph_row("A", "a"),
            make_id_graph_row("B", "a"),
            make_id_graph_row("C", "", "ctv"),
        ],
        impressions=[
            *[make_impression("t1", "a", "a")] * 2,
            make_impression("t2", "", ""),
            make_impression("t3"),
        ],
        device_audiences=[("a", None), ("", "Cafés")],
        taxonomy_memberships=[
            make_membership("a", 1, status="false"),
            make_membership("a", 1, "ctv"),
        ],
        conversions=[conversion()],
    ) == [
        ("conversions", "ip", 1, 0, 0, 0, 0, None),
        ("conversions", "maid", 1, 0, 0, 0, 0, None),
        ("device_audiences", "device_id", 2, 2, 2, 2, 3, 1.0),
        ("impressions", "device_id", 4, 1, 2, 1, 1, 0.5),
        ("impressions", "ip_address", 4, 2, 2, 1, 2, 0.5),
        ("taxonomy_memberships", "identity", 2, 1, 1, 1, 2, 1.0),
        ("viewing_segments", "ip_address", 0, 0, 0, 0, 0, None),
    ]


def test_shared_identities(result):
    shared_id_rows = [make_id_graph_row(household, "venue") for household in "ABCD"] + [
        make_id_graph_row(household, None) for household in "AB"
    ]
    assert result(
        reports.shared_identities,
        id_graph_raw=ID_GRAPH_ROWS
        + shared_id_rows
        + [make_id_graph_row(household, "venue", "ctv") for household in "CD"],
        consumer_attributes=[
            make_person(luid, stat_abbr=state)
            for luid, state in zip("abc", ["CA", "CA", ""])
        ],
        impressions=[
            *[make_impression("t1", "venue")] * 2,
            make_impression("t2", "venue", transaction_id=None),
        ],
    ) == [("ctv", "venue", 2, 0, 0), ("ip", "venue", 4, 1, 2)]


def test_second_graph_match_gain(result):
    second_id_graph = [
        (1, "tv", "ctv", 7),
        (2, "homeless", "ip", None),
        (3, "loud", "IP", 7),
    ]
    impressions = [
        *[make_impression("t1", "a")] * 2,
        make_impression("t2", "a", "tv"),
        make_impression("t3", device="tv"),
        make_impression("t4", "tv", "a"),
        make_impression("t5", "homeless"),
    ]
    impressions.append(make_impression("t6", "loud", platform_group="CTV"))
    rows = result(
        reports.second_graph_match_gain,
        second_id_graph=second_id_graph,
        impressions=impressions,
    )
    assert rows == [(TODAY, None, 5, 1, 1, 1, 2), (TODAY, "CTV", 1, 0, 0, 0, 1)]


def test_campaign_frequency_response(result):
    impressions = [make_impression(f"t{n}", ip) for n, ip in enumerate("aaabc")] + [
        make_impression("t3", "b"),
        make_impression("t9", "d", campaign_id=None),
    ]
    rows = result(
        reports.campaign_frequency_response,
        impressions=impressions,
        conversions=[conversion("b"), conversion("d")],
    )
    assert rows == [("c", 1, 2, 3, 1, 0.5), ("c", 3, 1, 1, 0, 0.0)]


def test_campaign_reach_curve(result):
    impressions = [
        make_impression(f"t{n}", ip, at=NOON + day * DAY)
        for n, (ip, day) in enumerate(zip("aabbca", [0, 0, 6, 7, 7, 20]))
    ]
    assert result(
        reports.campaign_reach_curve,
        impressions=[*impressions, make_impression("t9", "d", campaign_id=None)],
    ) == [
        ("c", TODAY, 2, 1, 1, 1, 1),
        ("c", TODAY + 6 * DAY, 1, 1, 1, 2, 2),
        ("c", TODAY + 7 * DAY, 2, 2, 1, 2, 3),
        ("c", TODAY + 20 * DAY, 1, 1, 0, 1, 3),
    ]


def test_delivery_rollup(result):
    impressions = [
        make_impression("t1", "a", advertiser="Acme", visitor_dma="501", revenue=1.5),
        make_impression("t2", "a", advertiser="Acme"),
    ]
    assert result(
        reports.delivery_rollup,
        impressions=[
            *impressions,
            make_impression("t3", "b", campaign_id=None, revenue=2.0),
        ],
    ) == [
        ("advertiser", None, None, None, 1, 1, 2.0),
        ("advertiser", "Acme", None, None, 2, 1, 1.5),
        ("campaign", None, None, None, 1, 1, 2.0),
        ("campaign", "Acme", "c", None, 2, 1, 1.5),
        ("market", None, None, None, 1, 1, 2.0),
        ("market", "Acme", "c", None, 1, 1, 0.0),
        ("market", "Acme", "c", "501", 1, 1, 1.5),
        ("total", None, None, None, 3, 2, 3.5),
    ]


def test_placement_flight_audit(result):
    flights = {"day": (TODAY, TODAY), "reversed": (TODAY + DAY, TODAY - DAY)}
    flights |= {"open": (None, None), "idle": (TODAY, None)}
    placements = [
        {
            "server_placement_id": placement_id,
            "campaign_id": "k",
            "placement_start_date": start,
            "placement_end_date": end,
        }
        for placement_id, (start, end) in flights.items()
    ]
    impressions = [
        make_impression(
            f"u{day}", at=NOON + day * DAY, placement_id="day", revenue=2.0**day
        )
        for day in (-1, 0, 1, 1)
    ]
    impressions += [
        make_impression(str(placement_id), placement_id=placement_id)
        for placement_id in ("reversed", "open", "stray", None)
    ]
    assert result(
        reports.placement_flight_audit,
        placement_mapping=placements,
        impressions=impressions,
    ) == [
        ("day", "k", "delivered", 3, 1, 1, 2.5),
        ("idle", "k", "undelivered", 0, 0, 0, 0.0),
        ("open", "k", "delivered", 1, 0, 0, 0.0),
        ("reversed", "k", "delivered", 1, 1, 0, 0.0),
        ("stray", None, "unbooked", 1, 0, 0, 0.0),
    ]


def test_campaign_platform_reach(result):
    impressions = [
        make_impression("t10", "a", platform_group="CTV"),
        make_impression("t9", "a"),
        make_impression("t1", "b"),
        make_impression("t2", "b", campaign_id="other"),
    ]
    impressions += [
        make_impression("t3", "c"),
        make_impression("t4", "c", at=NOON - TICK, platform_group="CTV"),
    ]
    expected = [("c", None, 3, 1, 1), ("c", "CTV", 2, 0, 2), ("other", None, 1, 1, 1)]
    assert result(reports.campaign_platform_reach, impressions=impressions) == expected


def test_conversion_lift(result):
    """A's control group (B and C) has a 50% conversion rate. D is the only household in its stratum."""
    assert result(
        reports.conversion_lift,
        consumer_attributes=[make_person("d", fin_fla_income="G")],
        impressions=[
            make_impression("t1", "a"),
            make_impression("t2", "a"),
            make_impression("t3", "d"),
            make_impression("t4", "a", campaign_id="quiet"),
        ],
        conversions=[conversion("a", at=NOON - DAY), conversion("b"), conversion("d")],
    ) == [("c", 2, 2, 2, 1, 0.5, 4.0), ("quiet", 1, 0, 3, 0, 0.0, None)]


def test_conversion_lag_distribution(result):
    lags = [-TICK, 0 * DAY, DAY - TICK, DAY, 14 * DAY, 14 * DAY + TICK]
    conversions = [conversion("a", at=NOON + lag) for lag in lags]
    rows = result(
        reports.conversion_lag_distribution,
        impressions=[make_impression("t1", "a")],
        conversions=conversions,
    )
    assert rows == [("c", 0, 2, 0.5), ("c", 1, 1, 0.75), ("c", 14, 1, 1.0)]


def test_stream_campaign_exposure(result):
    device_impression = make_impression("u1", device="tv", transaction_id="t")
    ip_impression = make_impression("u2", "b", at=NOON - DAY, transaction_id="t")
    impressions = [
        device_impression,
        *[ip_impression | {"loaded_at": NOON + 9 * DAY}] * 2,
    ]
    impressions += [
        make_impression("u3", "a", transaction_id=None),
        make_impression("u4", "unknown"),
    ]
    assert result(
        streams.stream_campaign_exposure,
        id_graph_raw=[*ID_GRAPH_ROWS, make_id_graph_row("A", "tv", "ctv")],
        impressions=impressions,
        conversions=[conversion("b")],
    ) == [("t", "B", "u2", TODAY - DAY, "c", True, "s")]


def test_stream_taxonomy_segments(result):
    memberships = [make_membership("a", 1), make_membership("a", 1, landed=TODAY)]
    memberships += [
        make_membership("a", 1, status="false", landed=TODAY + DAY),
        make_membership("b", 99),
    ]
    memberships += [
        make_membership("b", 2, "ctv"),
        make_membership("c", 2, status=None),
        make_membership("d", 2, landed=TODAY),
    ]
    rows = result(streams.stream_taxonomy_segments, taxonomy_memberships=memberships)
    assert rows == [("A", "1", "taxonomy"), ("D", "2", "taxonomy")]


def test_stream_hourly_delivery(result):
    impressions = [
        make_impression("u1", loaded_at=NOON + DAY, revenue=1.0),
        *[make_impression("u2", loaded_at=NOON + DAY + TICK, revenue=2.0)] * 2,
    ]
    impressions += [
        make_impression("u3"),
        make_impression("u4", at=NOON - TICK, campaign_id=None),
    ]
    rows = result(streams.stream_hourly_delivery, impressions=impressions)
    assert rows == [(NOON.replace(hour=11), None, 1, 0, 0.0), (NOON, "c", 3, 1, 3.0)]


def test_stream_conversion_match(result):
    impressions = [
        *[make_impression("u1", device="d", loaded_at=NOON + 30 * DAY)] * 2,
        make_impression("u2", device=ZERO_ID),
        make_impression("u3", device=""),
    ]
    conversions = [
        conversion(maid="d", at=NOON + lag)
        for lag in (-TICK, 0 * DAY, 0 * DAY, 7 * DAY, 7 * DAY + TICK)
    ]
    conversions += [
        conversion(maid=ZERO_ID),
        conversion(maid=""),
        conversion(maid="d", at=NOON + DAY, campaign="other"),
    ]
    assert result(
        streams.stream_conversion_match,
        impressions=impressions,
        conversions=conversions,
    ) == [
        ("u1", NOON, "d", "c", NOON, 0),
        ("u1", NOON + 7 * DAY, "d", "c", NOON, 604_800),
    ]
