"""Campaign exposure: each ad transaction resolved to one household and flagged with its conversion.

A carrier gateway accounts for a large share of the log and maps to many households, so joining the log
to the bridge and ranking afterwards would be quadratic. The best household for an identity depends only
on the viewer's state, so it is precomputed per identity and state, and each log entry then joins to
a single row per identity.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lag,
    struct,
)
from pyspark.sql.types import StringType

from doorstep.functions.identities import DEVICE, IP
from doorstep.models.bridge import (
    MATCH_KEY,
    prefilter_by_identities,
    to_match_keys,
    fan_out_to_households,
)
from doorstep.operators.frames import first_per_group, select_by_name, union_all
from doorstep.operators.packing import (
    PACKED_COLUMN,
    pack_string_columns,
    unpack_string_columns,
)
from doorstep.operators.sizing import get_shuffle_partitions
from doorstep.operators.skew import find_hot_keys, is_hot_key, lookup_join, skew_join
from doorstep.sources.schemas import IMPRESSIONS

LOG_COLUMNS = tuple(name for name in IMPRESSIONS.names if name != "loaded_at")
CONVERSION_COLUMNS = ("conversion_campaign_id", "has_conversion")
COLUMNS = ("household_id", *CONVERSION_COLUMNS, *LOG_COLUMNS)

# The log columns required to resolve households and flag conversions.
RESOLUTION_COLUMNS = (
    "transaction_id",
    "unique_identifier",
    "event_date",
    "ip_address",
    "device_id",
    "visitor_state_province",
    "campaign_id",
)

# The columns that identify an exposure and its outcome.
SUMMARY_COLUMNS = (
    "transaction_id",
    "household_id",
    "unique_identifier",
    "event_date",
    "campaign_id",
    "has_conversion",
    "conversion_campaign_id",
)

REACH_KEY = ("campaign_id", "household_id")
ENTRY_KEY = ("event_date", "unique_identifier")

# The log's string columns that pass through unchanged when an entry is matched to its outcome.
PAYLOAD_STRING_COLUMNS = tuple(
    name
    for name in LOG_COLUMNS
    if name not in ENTRY_KEY and IMPRESSIONS[name].dataType == StringType()
)

# Unpivots a log entry into its two match keys, so that one join looks up both.
STACKED_MATCH_KEYS = (
    f"stack(2, '{IP}', ip_address, '{DEVICE}', device_id) AS (match_type, identity)"
)


def build_household_directory(bridge: DataFrame, spine: DataFrame) -> DataFrame:
    """Build a lookup table with one row per match key and its minimum household id, overall and per state.

    Each identity's households are collected in one aggregation. Hot identities are pre-aggregated to one per state.
    """
    links = to_match_keys(bridge)
    states = spine.select("household_id", "state")
    links_with_state = skew_join(
        links, states, ["household_id"], "left", spread_by=["identity"]
    )
    if hot_keys := find_hot_keys(links, MATCH_KEY):
        is_hot = is_hot_key(hot_keys, MATCH_KEY)
        per_state = (
            links_with_state.filter(is_hot)
            .groupBy(*MATCH_KEY, "state")
            .agg(F.min("household_id").alias("household_id"))
        )
        links_with_state = links_with_state.filter(~is_hot).unionByName(per_state)
    grouped = links_with_state.groupBy(*MATCH_KEY).agg(
        expr("sort_array(collect_list(struct(state, household_id))) AS homes")
    )
    is_first_in_state = "home.state IS NOT NULL AND home.state IS DISTINCT FROM get(homes, place - 1).state"
    return grouped.selectExpr(
        *MATCH_KEY,
        "array_min(homes.household_id) AS least_household",
        f"map_from_entries(filter(homes, (home, place) -> {is_first_in_state})) AS least_in_state",
    )


def prefilter_directory(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Prefilter the directory to the identities that appear in a few days of the log."""
    return prefilter_by_identities(directory, log, "ip_address", "device_id")


def match_best_households(
    log: DataFrame, directory: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return up to two rows per log entry: the best household for its IP and the best for its device."""
    unpivoted = log.filter("transaction_id IS NOT NULL").selectExpr(
        "*", STACKED_MATCH_KEYS
    )
    in_state_household = expr(
        "try_element_at(least_in_state, upper(visitor_state_province))"
    )
    return (
        skew_join(unpivoted, directory, MATCH_KEY, how, spread_by=["transaction_id"])
        .withColumns(
            {
                "household_id": coalesce(in_state_household, "least_household"),
                "state_matched": in_state_household.isNotNull(),
            }
        )
        .drop("least_in_state")
    )


def resolve_impressions(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one log entry per matched transaction, with its `household_id`.

    Prefer an IP match over a device match, then a household in the viewer's state, then the lowest
    household id, then the lowest `unique_identifier`.
    """
    priority_order = [
        col("match_type") != IP,
        desc("state_matched"),
        "household_id",
        "unique_identifier",
    ]
    best_matches = first_per_group(
        match_best_households(log, directory), ["transaction_id"], priority_order
    )
    return best_matches.drop(*MATCH_KEY, "least_household", "state_matched")


def with_conversion_identity(
    conversions: DataFrame,
    bridge: DataFrame,
    maid_col: str = "maid",
    ip_col: str = "ip",
) -> DataFrame:
    """Add each conversion's match key: its device id if present in the bridge, otherwise its IP."""
    devices = (
        bridge.filter(col("id_type") != IP)
        .selectExpr(f"identity AS {maid_col}", "true AS is_known")
        .distinct()
    )
    return skew_join(
        conversions, devices, [maid_col], "left", spread_by=[ip_col, "campaign_id"]
    ).selectExpr(
        *conversions.columns,
        f"IF(is_known, '{DEVICE}', '{IP}') AS match_type",
        f"IF(is_known, {maid_col}, {ip_col}) AS identity",
    )


def resolve_conversions(conversions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return one row per converting household and campaign, preferring a device match, then the lowest supplier id."""
    reported = conversions.select("maid", "ip", "campaign_id", "conversion_campaign_id")
    bridge = prefilter_by_identities(bridge, reported, "maid", "ip")
    keyed = with_conversion_identity(reported, bridge)
    priority_order = [
        col("match_type") != DEVICE,
        asc_nulls_first("conversion_campaign_id"),
    ]
    per_identity = first_per_group(
        keyed.drop("maid", "ip"), [*MATCH_KEY, "campaign_id"], priority_order
    )
    household_conversions = fan_out_to_households(
        per_identity, to_match_keys(bridge), MATCH_KEY
    )
    return first_per_group(household_conversions, REACH_KEY, priority_order).select(
        "household_id", "campaign_id", "conversion_campaign_id", "match_type"
    )


def flag_conversions(
    exposures: DataFrame, conversions: DataFrame, *, are_stored: bool = False
) -> DataFrame:
    """Flag exposures whose household converted for the same campaign, regardless of conversion time."""
    outcomes = conversions.selectExpr(
        *REACH_KEY, "conversion_campaign_id", "true AS has_conversion"
    )
    flagged = (
        skew_join(exposures, outcomes, REACH_KEY, "left")
        if are_stored
        else lookup_join(exposures, outcomes, REACH_KEY)
    )
    return flagged.withColumn("has_conversion", col("has_conversion").isNotNull())


def complete_exposures(
    resolved: DataFrame,
    log: DataFrame,
    conversions: DataFrame,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Build full exposure rows from resolved entries. Reading the wide log columns is deferred to this step.

    The wide rows are packed and shuffled once, by date and salt bucket, which matches their storage layout. Each
    resolved entry sorts directly before its log rows, which are exact duplicates, and `lag` copies its outcome to the first.

    If the log doesn't support column pruning, pass a stored copy of its `entries` for row counts and hot key detection.
    """
    entries = log if entries is None else entries
    flagged = flag_conversions(resolved.select(*ENTRY_KEY, *REACH_KEY), conversions)
    outcomes = flagged.select(
        *ENTRY_KEY, struct("household_id", *CONVERSION_COLUMNS).alias("outcome")
    )
    combined = union_all(
        [
            pack_string_columns(
                _deduplicate_hot_entries(select_by_name(log, LOG_COLUMNS), entries),
                PAYLOAD_STRING_COLUMNS,
            ),
            outcomes,
        ]
    )
    partitioned = combined.withColumn("lane", _salt_bucket(entries)).repartition(
        "event_date", "lane"
    )
    entry_window = Window.partitionBy(
        "event_date", "lane", "unique_identifier"
    ).orderBy(isnull("outcome"))
    matched = partitioned.withColumn(
        "outcome", lag("outcome").over(entry_window)
    ).filter("outcome IS NOT NULL")
    return unpack_string_columns(
        matched.selectExpr("outcome.*", *LOG_COLUMNS, PACKED_COLUMN),
        PAYLOAD_STRING_COLUMNS,
    )


def _salt_bucket(log: DataFrame) -> Column:
    """Split each day into salt buckets in proportion to its row count, totaling about four per shuffle partition."""
    daily_counts = dict(log.groupBy("event_date").count().collect())
    rows_per_bucket = sum(daily_counts.values()) / (
        4 * get_shuffle_partitions(log.sparkSession)
    )
    bucket_counts_sql = ", ".join(
        f"DATE '{day}', {math.ceil(row_count / rows_per_bucket)}"
        for day, row_count in daily_counts.items()
        if day
    )
    return expr(
        f"pmod(xxhash64(unique_identifier), CAST(map({bucket_counts_sql}) AS map<date, int>)[event_date])"
    )


def _deduplicate_hot_entries(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Deduplicate only the log entries that have enough duplicates to overload a task."""
    hot_keys = find_hot_keys(entries, ["unique_identifier"])
    if not hot_keys:
        return log
    is_hot = is_hot_key(hot_keys, ["unique_identifier"])
    return log.filter(~is_hot).union(
        first_per_group(log.filter(is_hot), ["unique_identifier"], ["event_date"])
    )


def build_exposure(
    log: DataFrame, directory: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Build exposure rows from an impression log. Transactions with no matching household are dropped."""
    return complete_exposures(
        resolve_impressions(log.select(*RESOLUTION_COLUMNS), directory),
        log,
        conversions,
    )
