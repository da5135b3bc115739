"""Markov chain attribution of conversions to sites, based on household journeys.

A journey is the sequence of sites where a household saw a campaign, ending in conversion or non-conversion.
Full journeys are never materialized because the model only needs site-to-site transition counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide

from doorstep.functions.measures import total, sum_columns
from doorstep.models.exposure import REACH_KEY
from doorstep.operators.markov import compute_success_probabilities
from doorstep.operators.running import aggregate_preceding
from doorstep.storage.scratch import materialize


def compute_removal_effects(exposure: DataFrame) -> DataFrame:
    """Compute each site's journey count, removal effect and attributed conversions.

    The removal effect is the relative drop in conversion probability when the site is removed.
    """
    journey_transitions = materialize(_count_transitions(exposure))
    transitions = journey_transitions.groupBy("source", "target").agg(
        F.sum("steps").alias("steps"),
        total("steps", where=col("has_conversion")).alias("converting"),
    )
    site_totals = materialize(_compute_site_totals(transitions))
    journey_count, conversion_count = site_totals.select(
        total("starts"), total("conversions")
    ).first()

    outgoing = transitions.join(
        site_totals.selectExpr("state AS source", "visits"), "source"
    )
    transition_probs = outgoing.selectExpr("source", "target", "steps / visits AS p")
    states = site_totals.selectExpr(
        "state",
        f"starts / {max(journey_count, 1)}L AS first",
        "conversions / visits AS success",
    )
    # For a chain fitted to complete journeys, the baseline conversion probability equals the observed rate.
    effects = compute_success_probabilities(transition_probs, states).selectExpr(
        "state AS site_id",
        f"try_divide(probability * {journey_count}L, {conversion_count}L) AS removal_effect",
    )

    journeys_per_site = journey_transitions.groupBy(col("target").alias("site_id")).agg(
        count_distinct(*REACH_KEY).alias("journeys")
    )
    share = try_divide(
        "removal_effect", effects.select(F.sum("removal_effect")).scalar()
    )
    return journeys_per_site.join(effects, "site_id").withColumn(
        "credited_conversions", share * conversion_count
    )


def _count_transitions(exposure: DataFrame) -> DataFrame:
    """Count transitions from `source` site to `target` site per journey. A null source marks the journey's start."""
    visits = exposure.filter(
        "campaign_id IS NOT NULL AND site_id IS NOT NULL"
    ).selectExpr(
        *REACH_KEY,
        "has_conversion",
        "struct(event_start_time, transaction_id, site_id) AS visit",
    )
    return (
        aggregate_preceding(
            visits,
            REACH_KEY,
            ["visit.event_start_time", "visit.transaction_id"],
            F.max,
            previous="visit",
        )
        .selectExpr(
            *REACH_KEY,
            "has_conversion",
            "previous.site_id AS source",
            "visit.site_id AS target",
        )
        .groupBy(*REACH_KEY, "has_conversion", "source", "target")
        .agg(count("*").alias("steps"))
    )


def _compute_site_totals(transitions: DataFrame) -> DataFrame:
    """Count the visits, journey starts and converting journey ends at each site.

    The number of converting journeys that end at a site is their incoming minus outgoing transitions.
    """
    flows = transitions.selectExpr(
        """stack(2, target, steps, IF(source IS NULL, steps, 0L), converting,
                    source, 0L, 0L, -converting) AS (state, visits, starts, conversions)"""
    )
    return (
        flows.filter("state IS NOT NULL")
        .groupBy("state")
        .agg(*sum_columns("visits", "starts", "conversions"))
    )
