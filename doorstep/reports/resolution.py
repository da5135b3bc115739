"""Diagnostics for how each ad transaction was resolved to a household."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, when

from doorstep.functions.identities import IP
from doorstep.functions.measures import set_fingerprint
from doorstep.models.bridge import MATCH_KEY, to_match_keys
from doorstep.models.exposure import match_best_households
from doorstep.operators.skew import skew_join
from doorstep.storage.scratch import materialize, materialize_large

# Match tiers in priority order. Only identities in a transaction's best tier are considered.
BY_IP, BY_DEVICE, UNMATCHED = range(3)


def explain_resolution(
    impressions: DataFrame, directory: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Return each transaction's household, its candidate household count, and whether the state decided the match.

    Unmatched transactions are included. Candidates are counted rather than listed: the count starts from
    that of the identity with the most households (`widest`), and only the few transactions with multiple
    identities need further processing.
    """
    links = materialize_large(to_match_keys(bridge).distinct())
    candidates = materialize(_get_match_candidates(impressions, directory, links))
    match_summary = candidates.groupBy("transaction_id").agg(
        expr(
            "min(struct(tier, NOT state_matched AS elsewhere, household_id, match_type)) AS best"
        ),
        expr("min(struct(tier, least_household)).least_household AS least_household"),
        expr("max(struct(-tier AS merit, households, identity)) AS widest"),
        expr("min(struct(tier, households, identity)) AS narrowest"),
    )
    additional_counts = _count_additional_households(
        materialize(_get_other_identities(candidates, match_summary)), links
    )
    return match_summary.join(additional_counts, "transaction_id", "left").selectExpr(
        "transaction_id",
        "best.household_id",
        f"IF(best.tier = {UNMATCHED}, 'none', best.match_type) AS match_type",
        "ifnull(widest.households, 0) + ifnull(further, 0) AS candidate_households",
        "NOT best.elsewhere AS state_matched",
        "best.household_id IS DISTINCT FROM least_household AS decided_by_state",
    )


def _get_match_candidates(
    impressions: DataFrame, directory: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the match tier, best household and household count for each log entry's IP and device."""
    household_counts = links.groupBy(*MATCH_KEY).agg(count("*").alias("households"))
    entries = impressions.select(
        "transaction_id", "ip_address", "device_id", "visitor_state_province"
    )
    tier = (
        when(isnull("household_id"), UNMATCHED)
        .when(col("match_type") == IP, BY_IP)
        .otherwise(BY_DEVICE)
    )
    return (
        match_best_households(
            entries, directory.join(household_counts, list(MATCH_KEY)), "left"
        )
        .withColumn("tier", tier)
        .drop("ip_address", "device_id", "visitor_state_province")
    )


def _get_other_identities(candidates: DataFrame, match_summary: DataFrame) -> DataFrame:
    """Return each transaction's best-tier identities, excluding the one with the most households (`widest`)."""
    multi_identity = match_summary.filter(
        f"best.tier < {UNMATCHED} AND widest.identity <> narrowest.identity"
    )
    widest_identities = multi_identity.selectExpr(
        "transaction_id", "best.tier", "widest.identity AS widest"
    )
    return (
        skew_join(
            candidates,
            widest_identities,
            ["transaction_id", "tier"],
            spread_by=["identity"],
        )
        .filter("identity <> widest")
        .select("transaction_id", *MATCH_KEY, "widest")
        .distinct()
    )


def _count_additional_households(
    other_identities: DataFrame, links: DataFrame
) -> DataFrame:
    """Count households linked to a transaction's other identities but not to its `widest` identity.

    The identity with the highest fan-out, such as a gateway IP, is never expanded into its households.
    Counts are computed once per distinct set of identities rather than per transaction.
    """
    fingerprints = other_identities.groupBy("transaction_id").agg(
        set_fingerprint(*MATCH_KEY, "widest").alias("combination")
    )
    identities = skew_join(
        other_identities, fingerprints, ["transaction_id"], spread_by=["identity"]
    ).drop("transaction_id")
    counts = (
        skew_join(links, identities.distinct(), MATCH_KEY, spread_by=["household_id"])
        .join(
            links.withColumnRenamed("identity", "widest"),
            ["match_type", "widest", "household_id"],
            "left_anti",
        )
        .groupBy("combination")
        .agg(count_distinct("household_id").alias("further"))
    )
    return fingerprints.join(counts, "combination").drop("combination")
