"""Build and join against the identity bridge, which maps IP addresses and device ids to households."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod

from doorstep.functions.identities import ID_TYPES, match_type
from doorstep.operators.narrowing import bloom_prefilter
from doorstep.operators.skew import (
    find_hot_keys,
    salt_bucket_count,
    skew_join,
    skew_join_aggregate,
)

IDENTITY_KEY = ("identity", "id_type")
MATCH_KEY = ("match_type", "identity")

# Estimated join fan-out: the number of labels, such as segments or campaigns, per identity-household link.
LABELS_PER_IDENTITY = 50


def build_bridge(graph: DataFrame, spine: DataFrame | None = None) -> DataFrame:
    """Return the distinct links between addressable identities and households. Identities are not normalized.

    A stored `spine` may be older than the graph. Households missing from it are excluded until it is rebuilt.

    A single shuffle deduplicates the links and co-locates them by identity; hot identities are salted by household.
    """
    links = graph.filter(
        col("hh_id").isNotNull() & col("id_type").isin(*ID_TYPES)
    ).select(*IDENTITY_KEY, "hh_id")
    hot_keys = find_hot_keys(links, IDENTITY_KEY)
    salt = pmod(
        F.hash("hh_id"),
        salt_bucket_count(hot_keys, IDENTITY_KEY) if hot_keys else lit(1),
    )
    if spine is not None:
        spine_households = spine.selectExpr("household_id AS hh_id")
        links = skew_join(
            links, spine_households, ["hh_id"], "left_semi", spread_by=["identity"]
        )
    partitioned = links.withColumn("piece", salt).repartition(*IDENTITY_KEY, "piece")
    return partitioned.distinct().selectExpr(
        *IDENTITY_KEY, "hh_id AS household_id", "hh_id AS hh_group_id"
    )


def to_match_keys(bridge: DataFrame) -> DataFrame:
    """Project the bridge onto the join keys used by logs, which distinguish IPs from device ids but not device types."""
    links = bridge.filter("identity IS NOT NULL")
    return links.select(
        match_type("id_type").alias("match_type"), "identity", "household_id"
    )


def prefilter_by_identities(
    lookup: DataFrame, batch: DataFrame, *columns: str
) -> DataFrame:
    """Bloom-filter a table keyed by `identity` to the values in the batch's `columns`. False positives may remain."""
    return bloom_prefilter(
        lookup, batch.select(explode(array(*columns)).alias("identity")), ["identity"]
    )


def fan_out_to_households(
    labels: DataFrame, bridge: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join each identity's label rows to all of its households.

    `labels` must already be deduplicated, so that a high-volume identity fans out once rather than once per
    feed row. Identities with very many households are salted.
    """
    links = bridge.select(*on, "household_id")
    return skew_join_aggregate(
        links, labels, on, spread_by="household_id", fan_out=LABELS_PER_IDENTITY
    )
