"""Reports on identity graph match rates and ambiguous identities."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    try_divide,
)

from doorstep.functions.decode import code_lookup
from doorstep.functions.identities import ID_TYPES, IP, is_valid_identity, match_type
from doorstep.functions.measures import total, sum_columns
from doorstep.models.bridge import IDENTITY_KEY, MATCH_KEY
from doorstep.models.exposure import STACKED_MATCH_KEYS
from doorstep.operators.components import connected_components
from doorstep.operators.frames import create_local_df, union_all, union_tagged
from doorstep.operators.narrowing import bloom_prefilter
from doorstep.operators.skew import skew_join
from doorstep.storage.scratch import materialize, materialize_large

# One bit per ID type, so a bitmask can encode the types an identity is known under or allowed to match.
TYPE_BITS = {id_type: 1 << index for index, id_type in enumerate(ID_TYPES)}
ID_TYPE_BIT_SQL = code_lookup(TYPE_BITS, "id_type").sql
ALL_TYPES_MASK = sum(TYPE_BITS.values())
IP_TYPE_MASK = TYPE_BITS[IP]
DEVICE_TYPES_MASK = ALL_TYPES_MASK - IP_TYPE_MASK

# Maps each feed's identity column to the bitmask of ID types that jobs match it against.
MATCHED_COLUMNS = {
    ("impressions", "ip_address"): IP_TYPE_MASK,
    ("impressions", "device_id"): DEVICE_TYPES_MASK,
    ("conversions", "ip"): IP_TYPE_MASK,
    ("conversions", "maid"): DEVICE_TYPES_MASK,
    ("viewing_segments", "ip_address"): IP_TYPE_MASK,
    ("device_audiences", "device_id"): ALL_TYPES_MASK,
    ("taxonomy_memberships", "identity"): ID_TYPE_BIT_SQL,
}


def compute_match_rates(
    read_feed: Callable[[str], DataFrame], bridge: DataFrame
) -> DataFrame:
    """Report the rows, identities and households that the bridge resolves for each feed's identity column."""
    report_key = ["table_name", "column_name"]
    feed_identities = union_all(
        read_feed(feed).selectExpr(
            f"'{feed}' AS table_name",
            f"'{name}' AS column_name",
            f"{name} AS identity",
            f"{type_mask} AS accepted",
        )
        for (feed, name), type_mask in MATCHED_COLUMNS.items()
    )
    links = bridge.selectExpr(
        "identity", "household_id", f"{ID_TYPE_BIT_SQL} AS type_bit"
    )
    known_types = links.groupBy("identity").agg(bit_or("type_bit").alias("known"))
    identity_counts = materialize(
        feed_identities.groupBy(*report_key, "identity", "accepted")
        .agg(count("*").alias("rows"))
        .join(known_types, "identity", "left")
        .withColumn("matched", expr("ifnull(accepted & known, 0) > 0"))
    )
    match_counts = (
        identity_counts.groupBy(*report_key, "identity")
        .agg(
            F.sum("rows").alias("row_count"),
            total("rows", where=col("matched")).alias("matched_rows"),
        )
        .withColumn("is_matched", col("matched_rows") > 0)
        .groupBy(*report_key)
        .agg(
            *sum_columns("row_count", "matched_rows"),
            count("identity").alias("identities"),
            count_if("is_matched").alias("matched_identities"),
        )
    )
    household_counts = (
        skew_join(
            links,
            identity_counts.filter("matched"),
            ["identity"],
            spread_by=["household_id"],
        )
        .filter("(accepted & type_bit) > 0")
        .groupBy(*report_key)
        .agg(count_distinct("household_id").alias("households"))
    )
    feed_columns = create_local_df(
        bridge.sparkSession, MATCHED_COLUMNS, "table_name string, column_name string"
    )
    report = (
        feed_columns.join(match_counts, report_key, "left")
        .join(household_counts, report_key, "left")
        .fillna(0)
    )
    return report.withColumn(
        "match_rate", try_divide("matched_identities", "identities")
    )


def shared_identities(bridge: DataFrame, spine: DataFrame, log: DataFrame) -> DataFrame:
    """Return identities linked to multiple households, with their distinct state and log entry counts."""
    links = bridge.filter("identity IS NOT NULL")
    states = spine.selectExpr("household_id", "nullif(state, '') AS state")
    shared = materialize_large(
        skew_join(links, states, ["household_id"], "left", spread_by=["identity"])
        .groupBy("id_type", "identity")
        .agg(count("*").alias("households"), count_distinct("state").alias("states"))
        .filter("households > 1")
        .withColumn("match_type", match_type("id_type"))
    )
    # Few identities are shared, so apply a Bloom filter to the log before deduplicating its entries.
    log_keys = bloom_prefilter(
        log.selectExpr("unique_identifier", STACKED_MATCH_KEYS), shared, MATCH_KEY
    )
    entry_counts = log_keys.groupBy(*MATCH_KEY).agg(
        count_distinct("unique_identifier").alias("log_entries")
    )
    return shared.join(entry_counts, list(MATCH_KEY), "left").selectExpr(
        "id_type",
        "identity",
        "households",
        "states",
        "ifnull(log_entries, 0) AS log_entries",
    )


def get_second_graph_links(second_graph: DataFrame) -> DataFrame:
    """Return the second supplier's links from addressable identities to its households, without deduplicating."""
    is_valid_link = (
        col("second_hh_id").isNotNull()
        & col("identity").isNotNull()
        & col("id_type").isin(*ID_TYPES)
    )
    return second_graph.filter(is_valid_link).select(*IDENTITY_KEY, "second_hh_id")


def compute_match_gain(
    log: DataFrame, bridge: DataFrame, second_graph: DataFrame
) -> DataFrame:
    """Count log entries resolved by only one graph, both or neither, per day and platform."""
    # Bitmask with one bit per graph, so 3 means both.
    graphs = union_tagged(
        {
            1: bridge.select(*IDENTITY_KEY),
            2: get_second_graph_links(second_graph).select(*IDENTITY_KEY),
        },
        "graph",
    )
    graph_masks = graphs.groupBy(
        match_type("id_type").alias("match_type"), "identity"
    ).agg(bit_or("graph").alias("graphs"))
    report_key = ["event_date", "platform_group"]
    log_keys = log.selectExpr("unique_identifier", *report_key, STACKED_MATCH_KEYS)
    entries = (
        skew_join(
            log_keys, graph_masks, MATCH_KEY, "left", spread_by=["unique_identifier"]
        )
        .groupBy("unique_identifier", *report_key)
        .agg(bit_or("graphs").alias("graphs"))
    )
    return entries.groupBy(*report_key).agg(
        count("*").alias("entries"),
        expr("count_if(graphs = 1) AS first_only"),
        expr("count_if(graphs = 2) AS second_only"),
        expr("count_if(graphs = 3) AS in_both"),
        expr("count_if(graphs IS NULL) AS in_neither"),
    )


def cluster_households(bridge: DataFrame, spine: DataFrame) -> DataFrame:
    """Cluster households connected by shared identities, returning the cluster ID (minimum household ID) and size."""
    links = bridge.filter(is_valid_identity("identity"))
    # Linking each household to the identity's minimum household ID gives the same components as linking all pairs.
    hubs = links.groupBy(*IDENTITY_KEY).agg(
        F.min("household_id").alias("hub"), count("*").alias("households")
    )
    edges = skew_join(
        links, hubs.filter("households > 1"), IDENTITY_KEY, spread_by=["household_id"]
    )
    members = connected_components(edges.select("household_id", "hub")).toDF(
        "household_id", "cluster_id"
    )
    sizes = members.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
    roots = sizes.withColumn("household_id", col("cluster_id"))
    clustered = skew_join(
        members, sizes, ["cluster_id"], spread_by=["household_id"]
    ).unionByName(roots)
    return spine.join(clustered, "household_id", "left").selectExpr(
        "household_id",
        "ifnull(cluster_id, household_id) AS cluster_id",
        "ifnull(cluster_size, 1) AS cluster_size",
    )
