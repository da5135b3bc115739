"""The behavioural taxonomy: its segment hierarchy and memberships resolved to households."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    struct,
)

from doorstep.functions.identities import ID_TYPES
from doorstep.functions.text import path_levels, path_prefixes
from doorstep.models.bridge import IDENTITY_KEY, fan_out_to_households
from doorstep.operators.frames import distinct_pairs, union_tagged
from doorstep.operators.sizing import broadcast_if_small

SOURCE = "taxonomy"
LEVELS = ("l1", "l2", "l3", "l4", "l5")

# Suppliers pad the status value, so match on its prefix. The match is case-sensitive.
IS_ACTIVE = "startswith(active_status, 'true')"


def split_segment_levels(raw_taxonomy: DataFrame) -> DataFrame:
    """Parse each non-null segment name into its category, depth and first five levels."""
    named_segments = raw_taxonomy.filter("segment_name IS NOT NULL").withColumn(
        "levels", path_levels("segment_name")
    )
    return named_segments.selectExpr(
        "string(segment) AS segment",
        "segment_name",
        "segment_description",
        "levels[0] AS category",
        "size(levels) AS depth",
        *[f"get(levels, {index}) AS {level}" for index, level in enumerate(LEVELS)],
    )


def get_segment_ancestors(segments: DataFrame) -> DataFrame:
    """Pair each segment with all of its ancestors, even when intermediate levels are missing.

    An equi-join on path prefixes avoids comparing names pairwise and ensures that
    characters such as '_' and '%' are not treated as wildcards.
    """
    descendants = segments.withColumn(
        "path", explode(path_prefixes(col("segment_name")))
    )
    ancestors = segments.selectExpr(
        "segment_name AS path", "struct(segment, category, depth) AS above"
    )
    return descendants.join(ancestors, "path").selectExpr(
        "above.segment AS parent_segment",
        "segment AS child_segment",
        "category",
        "depth = above.depth + 1 AND category = above.category AS is_direct",
    )


def build_metadata(raw_taxonomy: DataFrame) -> DataFrame:
    """Union segments and their direct parent links into one table, distinguished by `record_type`."""
    segments = split_segment_levels(raw_taxonomy)
    parent_links = get_segment_ancestors(segments).filter("is_direct").drop("is_direct")
    return union_tagged(
        {"segment": segments, "parent_child": parent_links}, "record_type"
    )


def filter_segments(metadata: DataFrame) -> DataFrame:
    return metadata.filter("record_type = 'segment'")


def filter_parent_links(metadata: DataFrame) -> DataFrame:
    return metadata.filter("record_type = 'parent_child'")


def describe_segments(segments: DataFrame) -> DataFrame:
    """Project segments to the lookup schema used for search and display."""
    return segments.selectExpr(
        "segment AS segment_id",
        f"concat_ws(', ', {', '.join(LEVELS)}) AS segment_name",
        *[f"{level} AS segment_{level}" for level in LEVELS],
        "segment_description",
        f"'{SOURCE}' AS segment_source",
    )


def filter_active_memberships(
    feed: DataFrame, segments: DataFrame, id_types: Sequence[str] = ID_TYPES
) -> DataFrame:
    """Join the feed's active rows to the given segments, which are broadcast when small to avoid a shuffle."""
    selected_segments = broadcast_if_small(
        segments.withColumn("segment", col("segment").cast("long"))
    )
    return feed.filter(expr(IS_ACTIVE) & col("id_type").isin(*id_types)).join(
        selected_segments, "segment"
    )


def resolve_household_labels(
    memberships: DataFrame, bridge: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Resolve memberships to households, returning one row per household, label and contributing identity.

    Each identity's labels are collected into one set, bounded by the taxonomy size regardless of the
    identity's row count. The set is aggregated map-side and ends up partitioned by the join key, so the
    largest feed is shuffled only once.
    """
    label_expr, explode_fn = (
        (col(labels[0]), explode) if len(labels) == 1 else (struct(*labels), inline)
    )
    label_sets = memberships.groupBy(*IDENTITY_KEY).agg(
        collect_set(label_expr).alias("labels")
    )
    matched = fan_out_to_households(label_sets, bridge, IDENTITY_KEY)
    return matched.select("household_id", explode_fn("labels").alias(*labels))


def resolve_memberships(
    feed: DataFrame,
    segments: DataFrame,
    bridge: DataFrame,
    id_types: Sequence[str] = ID_TYPES,
) -> DataFrame:
    """Return distinct (household, segment) pairs from the active memberships of the given ID types."""
    active = filter_active_memberships(feed, segments.select("segment"), id_types)
    household_segments = resolve_household_labels(
        active, bridge.filter(col("id_type").isin(*id_types)), ["segment"]
    )
    pairs = distinct_pairs(household_segments, "household_id", "segment")
    return pairs.selectExpr(
        "household_id", "string(segment) AS segment_id", f"'{SOURCE}' AS segment_source"
    )


def _with_parent_lists(memberships: DataFrame, parent_links: DataFrame) -> DataFrame:
    # These lists stay small: they come from the manually maintained taxonomy, with about one entry per level.
    parents = parent_links.groupBy(
        col("child_segment").cast("long").alias("segment")
    ).agg(collect_list(col("parent_segment").cast("long")).alias("parents"))
    return memberships.join(broadcast_if_small(parents), "segment", "left")


def add_parent_segments(
    memberships: DataFrame, group_keys: Sequence[str], parent_links: DataFrame
) -> DataFrame:
    """Return each membership plus one row flagged `is_parent` for each of its parents in `parent_links`."""
    exploded = _with_parent_lists(memberships, parent_links).selectExpr(
        *group_keys,
        "posexplode(concat(array(segment), ifnull(parents, array()))) AS (place, segment)",
    )
    return exploded.selectExpr(*group_keys, "segment", "place > 0 AS is_parent")


def drop_parent_segments(
    memberships: DataFrame, group_keys: Sequence[str], parent_links: DataFrame
) -> DataFrame:
    """Return each group's distinct segments, excluding any with a child (per `parent_links`) in the same group.

    A single aggregation with map-side combine removes both duplicates and parents, so the memberships are
    scanned once and no self-join is needed.
    """
    return (
        add_parent_segments(memberships, group_keys, parent_links)
        .groupBy(*group_keys, "segment")
        .agg(bool_or("is_parent").alias("is_implied"))
        .filter("NOT is_implied")
        .drop("is_implied")
    )


def resolve_leaf_memberships(
    feed: DataFrame, metadata: DataFrame, bridge: DataFrame, category: str | None = None
) -> DataFrame:
    """Return memberships with segment details per ID type and household, excluding each identity's implied parents.

    Parent links never cross categories, so one pass over all categories matches processing each separately. As in
    `resolve_household_labels`, each identity's segments are collected into one set and the feed is shuffled once.
    """
    if category is not None:
        metadata = metadata.filter(col("category") == category)
    segments = filter_segments(metadata)
    active = _with_parent_lists(
        filter_active_memberships(feed, segments.select("segment")),
        filter_parent_links(metadata),
    )
    leaves = array_except(collect_set("segment"), flatten(collect_set("parents")))
    matched = fan_out_to_households(
        active.groupBy(*IDENTITY_KEY).agg(leaves.alias("leaves")), bridge, IDENTITY_KEY
    )
    household_segments = matched.select(
        "id_type", "household_id", explode("leaves").alias("segment")
    ).distinct()
    segment_lookup = describe_segments(segments)
    return (
        household_segments.withColumn("segment_id", col("segment").cast("string"))
        .join(broadcast_if_small(segment_lookup), "segment_id")
        .select("id_type", "household_id", *segment_lookup.columns)
    )


def filter_known_identities(feed: DataFrame, bridge: DataFrame) -> DataFrame:
    """Filter the feed to identities that belong to a household, preserving duplicates.

    Both sides go directly from scan to join, which lets adaptive query execution split skewed identities.
    """
    addressable = feed.filter(col("id_type").isin(*ID_TYPES))
    return addressable.join(bridge, list(IDENTITY_KEY), "left_semi").select(
        *feed.columns
    )
