"""Last-touch and multi-touch conversion attribution.

A conversion's touches are its households' exposures to the same campaign within the lookback window.
To avoid a many-to-many join, conversions and exposures are assigned to shared timelines, and each
conversion is attributed using a running aggregate.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from doorstep.concurrency import map_concurrently
from doorstep.functions.identities import is_valid_identity
from doorstep.functions.measures import sum_columns
from doorstep.functions.times import DAY, SECOND
from doorstep.models.bridge import (
    MATCH_KEY,
    prefilter_by_identities,
    to_match_keys,
    fan_out_to_households,
)
from doorstep.models.exposure import REACH_KEY, with_conversion_identity
from doorstep.operators.frames import union_all
from doorstep.operators.running import aggregate_preceding, compute_trailing_sums
from doorstep.operators.skew import skew_join
from doorstep.storage.scratch import materialize

CONVERSION_KEY = (
    "maid",
    "ip",
    "campaign_id",
    "conversion_campaign_id",
    "conversion_time",
)
CONVERTER_KEY = ("campaign_id", *MATCH_KEY)
TIMELINE_KEY = ("campaign_id", "timeline")


@dataclass(frozen=True)
class Timelines:
    """Distinct conversions and exposures, partitioned so each conversion-touch pair shares exactly one timeline.

    `ads` has one row per exposure and timeline. `routes` maps each converting identity to its timelines.
    """

    conversions: DataFrame
    ads: DataFrame
    routes: DataFrame

    def place(self, conversions: DataFrame) -> DataFrame:
        """Fan out each conversion to every timeline of its identity."""
        return skew_join(conversions, self.routes, CONVERTER_KEY, spread_by=["at"])


def build_timelines(
    exposure: DataFrame, conversions: DataFrame, bridge: DataFrame
) -> Timelines:
    """Build the attribution timelines. Placeholder identities are excluded from matching.

    For each link between a converting identity and an exposed household, the side with fewer rows is
    replicated to the other side's timeline. This avoids row explosion both for an identity with many
    households and conversions, and for a household with many identities and exposures.
    """
    valid_conversions = conversions.filter(
        "campaign_id IS NOT NULL AND conversion_time IS NOT NULL"
    ).select(
        *CONVERSION_KEY,
        *[
            when(is_valid_identity(name), col(name)).alias(f"usable_{name}")
            for name in ("maid", "ip")
        ],
    )
    bridge = prefilter_by_identities(
        bridge, valid_conversions, "usable_maid", "usable_ip"
    )
    resolved = with_conversion_identity(
        valid_conversions, bridge, "usable_maid", "usable_ip"
    )
    distinct_conversions = resolved.selectExpr(
        *CONVERSION_KEY, *MATCH_KEY, "unix_micros(conversion_time) AS at"
    ).distinct()
    ads = exposure.filter("campaign_id IS NOT NULL").selectExpr(
        *REACH_KEY,
        "transaction_id",
        "placement_id",
        "unix_micros(event_start_time) AS at",
    )
    distinct_conversions, ads = map_concurrently(
        exposure.sparkSession, materialize, [distinct_conversions, ads]
    )

    converters = distinct_conversions.groupBy(*CONVERTER_KEY).agg(
        count("*").alias("conversions")
    )
    links = materialize(
        fan_out_to_households(converters, to_match_keys(bridge), MATCH_KEY)
        .join(
            ads.groupBy(*REACH_KEY).agg(count("*").alias("exposures")), list(REACH_KEY)
        )
        .selectExpr(
            *CONVERTER_KEY,
            "household_id",
            "IF(conversions <= exposures, 'household ' || household_id, match_type || ' ' || identity) AS timeline",
        )
    )
    timeline_ads = skew_join(
        ads,
        links.select(*REACH_KEY, "timeline").distinct(),
        REACH_KEY,
        spread_by=["transaction_id"],
    )
    return Timelines(
        distinct_conversions,
        timeline_ads,
        links.select(*CONVERTER_KEY, "timeline").distinct(),
    )


def attribute_last_touch(timelines: Timelines, lookback_days: int) -> DataFrame:
    """Return each distinct conversion with its last touch, if any. Ties go to the lowest transaction ID."""
    # Negate the timestamp so that min() selects the latest touch.
    touches = timelines.ads.selectExpr(
        *TIMELINE_KEY,
        "at",
        "struct(-at AS recency, transaction_id, household_id, placement_id) AS touch",
    )
    events = union_all(
        [touches, timelines.place(timelines.conversions).drop(*MATCH_KEY)]
    )
    with_last_touch = aggregate_preceding(
        events, TIMELINE_KEY, ["at", col("touch").isNull()], F.min, latest="touch"
    )
    in_lookback = with_last_touch.filter(
        f"touch IS NULL AND at + latest.recency <= {lookback_days * DAY}L"
    )
    candidates = union_all(
        [
            timelines.conversions.select(*CONVERSION_KEY),
            in_lookback.select(*CONVERSION_KEY, "latest"),
        ]
    )
    attributed = candidates.groupBy(*CONVERSION_KEY).agg(
        F.min("latest").alias("latest")
    )
    return attributed.selectExpr(
        *CONVERSION_KEY,
        "latest.transaction_id",
        "latest.household_id",
        "latest.placement_id",
        f"(unix_micros(conversion_time) + latest.recency) DIV {SECOND} AS lag_seconds",
    )


def compute_lag_distribution(attributed: DataFrame) -> DataFrame:
    """Count attributed conversions by campaign and whole days since last touch, with the cumulative share."""
    counts = (
        attributed.filter("lag_seconds IS NOT NULL")
        .groupBy(
            "campaign_id",
            expr(f"int(lag_seconds DIV {DAY // SECOND})").alias("lag_days"),
        )
        .agg(count("*").alias("conversions"))
    )
    campaign_window = Window.partitionBy("campaign_id")
    running_total = F.sum("conversions").over(campaign_window.orderBy("lag_days"))
    return counts.withColumn(
        "cumulative_share", running_total / F.sum("conversions").over(campaign_window)
    )


def attribute_multi_touch(
    timelines: Timelines, lookback_days: int, half_life_days: int
) -> DataFrame:
    """Compute linear and time-decay attribution credit for each placement.

    A trailing sum at each conversion gives the totals used to normalize its credit. A second trailing
    sum over negated timestamps looks forward from each exposure and accumulates its credit.
    """
    lookback = lookback_days * DAY
    half_life = half_life_days * DAY
    # Conversions with the same identity and timestamp have the same touches.
    conversion_counts = timelines.conversions.groupBy(*CONVERTER_KEY, "at").agg(
        count("*").alias("conversions")
    )
    ads = timelines.ads.selectExpr(*TIMELINE_KEY, "at", "1L AS touches", "1D AS weight")
    touch_totals = compute_trailing_sums(
        timelines.place(conversion_counts),
        ads,
        TIMELINE_KEY,
        lookback,
        {"touches": None, "weight": half_life},
    )
    shares = materialize(
        touch_totals.groupBy(*conversion_counts.columns)
        .agg(F.sum("touches").alias("all_touches"), F.sum("weight").alias("all_weight"))
        .filter("all_touches > 0")
        .selectExpr(
            *CONVERTER_KEY,
            "-at AS at",
            "conversions AS touches",
            "conversions / all_touches AS linear_credit",
            "conversions / all_weight AS decay_credit",
        )
    )
    measure_half_lives = {
        "touches": None,
        "linear_credit": None,
        "decay_credit": half_life,
    }
    exposure_credits = compute_trailing_sums(
        timelines.ads.selectExpr(*TIMELINE_KEY, "-at AS at", "placement_id"),
        timelines.place(shares).drop(*MATCH_KEY),
        TIMELINE_KEY,
        lookback,
        measure_half_lives,
    )
    return (
        exposure_credits.filter("touches > 0")
        .groupBy("campaign_id", "placement_id")
        .agg(*sum_columns(*measure_half_lives))
    )
