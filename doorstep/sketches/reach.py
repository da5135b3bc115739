"""Distinct household estimates from stored sketches: reach by period and pairwise audience overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

# 2^14 registers or entries keep the standard error below 1%, using at most 16 KB for HLL and 256 KB for theta.
LOG2_SKETCH_SIZE = 14


def build_daily_reach_sketches(exposure: DataFrame) -> DataFrame:
    """Compute the exact exposure count and a HyperLogLog sketch of households per campaign and day."""
    sketch = hll_sketch_agg(xxhash64("household_id"), LOG2_SKETCH_SIZE)
    by_campaign_day = exposure.filter("campaign_id IS NOT NULL").groupBy(
        "campaign_id", "event_date"
    )
    return by_campaign_day.agg(
        count("*").alias("exposures"), sketch.alias("households")
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and overall reach by merging the daily sketches."""
    periods = daily_sketches.selectExpr(
        "*",
        """stack(3, 'week', trunc(event_date, 'week'), 'month', trunc(event_date, 'month'), 'all', NULL)
           AS (grain, period_start)""",
    )
    return periods.groupBy("campaign_id", "grain", "period_start").agg(
        F.sum("exposures").alias("exposures"),
        hll_sketch_estimate(hll_union_agg("households")).alias("households_estimate"),
    )


def build_category_sketches(members: DataFrame) -> DataFrame:
    """Build a theta sketch of each category's households. Unlike HyperLogLog, it supports intersections."""
    return members.groupBy("category").agg(
        theta_sketch_agg(xxhash64("household_id"), LOG2_SKETCH_SIZE).alias("households")
    )


def estimate_category_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the union and intersection size of each category pair.

    Categories are the top level of a manually maintained taxonomy, so there are only a few dozen at any
    data volume. Pairs are generated by exploding the list of names and joining each later name's sketch.
    """
    category_names = sketches.select(collect_list("category")).scalar()
    left_sketches = (
        sketches.withColumn("names", category_names)
        .selectExpr(
            "category AS category_a", "households AS a", "explode(names) AS category_b"
        )
        .filter("category_a < category_b")
    )
    right_sketches = sketches.selectExpr("category AS category_b", "households AS b")
    union_size = theta_sketch_estimate(theta_union("a", "b", LOG2_SKETCH_SIZE))
    overlap_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return left_sketches.join(right_sketches, "category_b").select(
        "category_a",
        "category_b",
        union_size.alias("union_estimate"),
        least(overlap_size, union_size).alias("shared_estimate"),
    )
