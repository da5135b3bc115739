"""Campaign delivery, reach and response reports.

Most reports first aggregate exposures to one row per campaign and household. Map-side partial
aggregation keeps large campaigns and high-volume households from causing task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    expr,
    isnull,
    lag,
    lead,
    least,
    struct,
    try_divide,
    unix_micros,
    when,
)

from doorstep.functions.measures import total, sum_columns
from doorstep.functions.times import HOUR
from doorstep.models.exposure import REACH_KEY
from doorstep.models.segments import SEGMENT_KEY, drop_missing_segment_ids
from doorstep.operators.frames import (
    create_local_df,
    row_count,
    top_n_per_group,
    union_all,
)
from doorstep.operators.overlap import compute_set_overlaps
from doorstep.operators.running import aggregate_preceding
from doorstep.reports.households import unpivot_attributes, with_base_counts
from doorstep.storage.scratch import materialize


def filter_booked_exposures(exposure: DataFrame) -> DataFrame:
    """Return exposures with a known booking (a non-null campaign ID)."""
    return exposure.filter("campaign_id IS NOT NULL")


def aggregate_reached_households(exposure: DataFrame, *measures: str) -> DataFrame:
    """Aggregate by campaign and household: `exposures` count, `converted` flag and the sum of each measure."""
    return exposure.groupBy(*REACH_KEY).agg(
        count("*").alias("exposures"),
        bool_or("has_conversion").alias("converted"),
        *sum_columns(*measures),
    )


def _response_aggregates() -> list[Column]:
    return [
        count("*").alias("households"),
        count_if("converted").alias("converted_households"),
    ]


def compute_performance(exposure: DataFrame) -> DataFrame:
    """Compute delivery, reach, frequency, revenue and conversions per campaign."""
    return (
        aggregate_reached_households(exposure, "revenue", "net_value")
        .groupBy("campaign_id")
        .agg(*sum_columns("exposures", "revenue", "net_value"), *_response_aggregates())
        .selectExpr(
            "campaign_id",
            "exposures",
            "households",
            "exposures / households AS avg_frequency",
            "revenue",
            "net_value",
            "converted_households",
            "converted_households / households AS conversion_rate",
            "try_divide(revenue, converted_households) AS revenue_per_conversion",
        )
    )


def compute_frequency_response(exposure: DataFrame) -> DataFrame:
    """Compute household counts and conversion rates by campaign and exposure frequency."""
    return (
        aggregate_reached_households(filter_booked_exposures(exposure))
        .groupBy("campaign_id", col("exposures").alias("frequency"))
        .agg(*_response_aggregates())
        .selectExpr(
            "campaign_id",
            "frequency",
            "households",
            "sum(households) OVER (PARTITION BY campaign_id ORDER BY frequency DESC) AS households_at_least",
            "converted_households",
            "converted_households / households AS conversion_rate",
        )
    )


def compute_reach_curve(exposure: DataFrame) -> DataFrame:
    """Compute daily, new, trailing seven-day and cumulative reach per campaign.

    A household contributes +1 on each exposure date and -1 seven days later or on its next exposure
    date, whichever comes first. Summing these deltas gives exact distinct counts without a pass per
    day. Windows run over daily rows, so the date range bounds their partition size.
    """
    household_window = Window.partitionBy(*REACH_KEY).orderBy("event_date")
    cumulative_window = Window.partitionBy("campaign_id").orderBy("event_date")
    daily_exposures = (
        filter_booked_exposures(exposure)
        .groupBy(*REACH_KEY, "event_date")
        .agg(count("*").alias("exposures"))
        .withColumn("is_new", lag("event_date").over(household_window).isNull())
        .withColumn(
            "leaves_on",
            least(lead("event_date").over(household_window), date_add("event_date", 7)),
        )
    )
    deltas = daily_exposures.selectExpr(
        "campaign_id",
        """stack(2, event_date, exposures, is_new, 1,
                    leaves_on, 0L, false, -1) AS (event_date, exposures, is_new, change)""",
    )
    return (
        deltas.groupBy("campaign_id", "event_date")
        .agg(
            F.sum("exposures").alias("exposures"),
            expr("count_if(change > 0) AS households"),
            count_if("is_new").alias("new_households"),
            F.sum("change").alias("net_change"),
        )
        .withColumn("households_7d", F.sum("net_change").over(cumulative_window))
        .withColumn(
            "cumulative_households", F.sum("new_households").over(cumulative_window)
        )
        .filter("households > 0")
        .drop("net_change")
    )


def compute_delivery_rollup(exposure: DataFrame) -> DataFrame:
    """Roll up exposures, deduplicated reach and revenue by advertiser, campaign and market, with a grand total."""
    dimensions = ["advertiser", "campaign_id", "visitor_dma"]
    subtotals = (
        exposure.groupBy(*dimensions, "household_id")
        .agg(count("*").alias("exposures"), *sum_columns("revenue"))
        .rollup(*dimensions)
        .agg(
            expr(
                "elt(bit_count(grouping_id()) + 1, 'market', 'campaign', 'advertiser', 'total') AS grain"
            ),
            count_distinct("household_id").alias("households"),
            *sum_columns("exposures", "revenue"),
        )
    )
    # A rollup of empty input has no grand total row, but the report must always include one.
    padded = union_all(
        [
            subtotals,
            create_local_df(exposure.sparkSession, [("total",)], "grain string"),
        ]
    )
    return padded.groupBy("grain", *dimensions).agg(
        *sum_columns("exposures", "households", "revenue")
    )


def audit_flight_dates(log: DataFrame, bookings: DataFrame) -> DataFrame:
    """Report log entries and revenue outside the flight dates for every booked or logged placement."""
    daily_delivery = (
        log.filter("placement_id IS NOT NULL")
        .select("unique_identifier", "placement_id", "event_date", "revenue")
        .distinct()
        .groupBy("placement_id", "event_date")
        .agg(count("*").alias("logged"), *sum_columns("revenue"))
    )
    status = when(isnull("server_placement_id"), "unbooked").when(
        isnull("logged"), "undelivered"
    )
    is_early = expr("(event_date < placement_start_date) IS TRUE")
    is_late = ~is_early & expr("event_date > placement_end_date")
    return (
        daily_delivery.join(
            bookings.withColumn("placement_id", col("server_placement_id")),
            "placement_id",
            "full",
        )
        .groupBy(
            "placement_id", "campaign_id", status.otherwise("delivered").alias("status")
        )
        .agg(
            total("logged").alias("entries"),
            total("logged", where=is_early).alias("before_flight"),
            total("logged", where=is_late).alias("after_flight"),
            total("revenue", where=is_early | is_late).alias("revenue_outside"),
        )
    )


def compute_platform_reach(exposure: DataFrame) -> DataFrame:
    """Compute total, exclusive and first-touch household reach per campaign and platform."""
    # This window runs after aggregation, so each partition has only one row per platform.
    household_window = Window.partitionBy(*REACH_KEY)
    return (
        filter_booked_exposures(exposure)
        .groupBy(*REACH_KEY, "platform_group")
        .agg(F.min(struct("event_start_time", "transaction_id")).alias("first_seen"))
        .withColumn("is_only", count("*").over(household_window) == 1)
        .withColumn(
            "is_first", col("first_seen") == F.min("first_seen").over(household_window)
        )
        .groupBy("campaign_id", "platform_group")
        .agg(
            count("*").alias("households"),
            count_if("is_only").alias("exclusive_households"),
            count_if("is_first").alias("first_reached_households"),
        )
    )


def overlap(exposure: DataFrame) -> DataFrame:
    """Compute pairwise household overlap between campaigns."""
    reached = materialize(
        filter_booked_exposures(exposure).select(*REACH_KEY).distinct()
    )
    return compute_set_overlaps(reached, ["campaign_id"], "household_id").selectExpr(
        "a.campaign_id AS campaign_a",
        "b.campaign_id AS campaign_b",
        "a.size AS households_a",
        "b.size AS households_b",
        "shared AS shared_households",
        "jaccard",
    )


def compute_demographics(
    exposure: DataFrame, spine: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute each campaign's exposures, reach, conversions and penetration by household attribute."""
    reached = aggregate_reached_households(filter_booked_exposures(exposure)).join(
        spine, "household_id"
    )
    counts = (
        unpivot_attributes(
            reached, ["campaign_id", "exposures", "converted"], attributes
        )
        .groupBy("campaign_id", "attribute", "attribute_value")
        .agg(*sum_columns("exposures"), *_response_aggregates())
    )
    counts_with_base = with_base_counts(counts, spine, attributes)
    return counts_with_base.selectExpr(
        *counts.columns, "households / base_households AS penetration"
    )


def rank_segments_by_conversion(
    exposure: DataFrame, members: DataFrame, limit: int, min_households: int
) -> DataFrame:
    """Return each campaign's top segments by exposed-household conversion rate, indexed to the campaign rate (100)."""
    reached = materialize(
        aggregate_reached_households(filter_booked_exposures(exposure)).drop(
            "exposures"
        )
    )
    rate = expr("count_if(converted) / count(*)")
    campaign_rates = reached.groupBy("campaign_id").agg(rate.alias("campaign_rate"))
    eligible_segments = (
        reached.join(drop_missing_segment_ids(members), "household_id")
        .groupBy("campaign_id", *SEGMENT_KEY)
        .agg(*_response_aggregates(), rate.alias("rate"))
        .filter(f"households >= {min_households} AND converted_households > 0")
    )
    order_by = [desc("rate"), desc("households"), *SEGMENT_KEY]
    top_segments = top_n_per_group(
        eligible_segments, ["campaign_id"], order_by, limit, "segment_rank"
    )
    return top_segments.join(campaign_rates, "campaign_id").selectExpr(
        "campaign_id",
        "segment_rank",
        *SEGMENT_KEY,
        "households AS exposed_households",
        "converted_households",
        "100 * rate / campaign_rate AS conversion_index",
    )


def find_cap_breaches(exposure: DataFrame, cap: int, hours: int) -> DataFrame:
    """Find households over a campaign frequency `cap` in any rolling window of `hours`, with the excess revenue.

    Each exposure contributes +1 at its start time and -1 when it leaves the window. The frequency is
    then a running sum, which takes linear time where a sliding window frame would be quadratic.
    """
    ads = filter_booked_exposures(exposure).withColumn(
        "start", unix_micros("event_start_time")
    )
    deltas = ads.selectExpr(
        *REACH_KEY,
        "transaction_id",
        "revenue",
        f"stack(2, start, 1, start + {hours * HOUR}L, -1) AS (at, change)",
    )
    is_excess = col("load") > cap
    return (
        aggregate_preceding(
            deltas,
            REACH_KEY,
            ["at", "change", "transaction_id"],
            F.sum,
            earlier="change",
        )
        .filter("change > 0")
        .withColumn("load", expr("ifnull(earlier, 0) + 1"))
        .groupBy(*REACH_KEY)
        .agg(
            count("*").alias("exposures"),
            count_if(is_excess).alias("excess_exposures"),
            F.max("load").alias("peak_load"),
            total("revenue", where=is_excess).alias("excess_revenue"),
        )
        .filter("excess_exposures > 0")
    )


def lift(
    exposure: DataFrame, converted: DataFrame, spine: DataFrame, stratum: str
) -> DataFrame:
    """Compute each campaign's conversion lift over unexposed households in the same stratum.

    The control group is never materialized: its size is the stratum total minus the exposed households.
    """
    flag_dfs = [
        exposure.selectExpr(*REACH_KEY, "true AS exposed", "false AS converted"),
        converted.selectExpr(*REACH_KEY, "false AS exposed", "true AS converted"),
    ]
    # Wrap the value in a struct to make the join null-safe, so null is its own stratum.
    households = spine.select("household_id", struct(stratum).alias("stratum"))
    stratum_stats = (
        filter_booked_exposures(union_all(flag_dfs))
        .groupBy(*REACH_KEY)
        .agg(
            bool_or("exposed").alias("exposed"), bool_or("converted").alias("converted")
        )
        .join(households, "household_id")
        .groupBy("campaign_id", "stratum")
        .agg(
            count_if("exposed").alias("exposed_households"),
            expr("count_if(exposed AND converted) AS exposed_converted"),
            expr("count_if(NOT exposed) AS control_converted"),
        )
        .join(households.groupBy("stratum").agg(count("*").alias("size")), "stratum")
        .withColumn(
            "control_rate",
            expr("try_divide(control_converted, size - exposed_households)"),
        )
        .withColumn(
            "expected_converted", col("exposed_households") * col("control_rate")
        )
    )
    return (
        stratum_stats.groupBy("campaign_id")
        .agg(
            *sum_columns(
                "exposed_households",
                "exposed_converted",
                "control_converted",
                "expected_converted",
            )
        )
        .filter("exposed_households > 0")
        .select(
            "campaign_id",
            "exposed_households",
            "exposed_converted",
            (row_count(spine) - col("exposed_households")).alias("control_households"),
            "control_converted",
            "expected_converted",
            try_divide("exposed_converted", "expected_converted").alias("lift"),
        )
    )
