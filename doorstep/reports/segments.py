"""Reports on segments: sizes, overlaps, taxonomy reach, coverage and churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    desc,
    expr,
    rank,
    struct,
    try_divide,
)

from doorstep.functions.measures import total
from doorstep.models.bridge import IDENTITY_KEY
from doorstep.models.segments import SEGMENT_KEY, SOURCES, drop_missing_segment_ids
from doorstep.models.taxonomy import (
    get_segment_ancestors,
    add_parent_segments,
    drop_parent_segments,
)
from doorstep.operators.frames import row_count, top_n_per_group
from doorstep.operators.overlap import compute_set_overlaps
from doorstep.operators.sizing import broadcast_if_small


def find_name_conflicts(lookup: DataFrame) -> DataFrame:
    """Return lookup rows whose ID has multiple names, or whose name has multiple IDs, within a source."""
    df = lookup.select(*SEGMENT_KEY, "segment_name")
    for column, count_column in (
        ("segment_id", "names_of_id"),
        ("segment_name", "ids_of_name"),
    ):
        # A struct join key makes the join null-safe for missing IDs and names.
        keyed_df = df.withColumn("key", struct("segment_source", column))
        counts = lookup.groupBy(struct("segment_source", column).alias("key")).agg(
            count("*").alias(count_column)
        )
        df = keyed_df.join(counts, "key").drop("key")
    return df.filter("names_of_id > 1 OR ids_of_name > 1")


def sizes(members: DataFrame, lookup: DataFrame, spine: DataFrame) -> DataFrame:
    """Compute each segment's household count, share of all households and size rank within its source."""
    segment_names = (
        drop_missing_segment_ids(lookup)
        .groupBy(*SEGMENT_KEY)
        .agg(F.min("segment_name").alias("segment_name"))
    )
    counts = members.groupBy(*SEGMENT_KEY).agg(count("*").alias("households"))
    return (
        segment_names.join(counts, list(SEGMENT_KEY), "left")
        .fillna({"households": 0})
        .withColumn("penetration", try_divide("households", row_count(spine)))
        .withColumn(
            "size_rank",
            rank().over(
                Window.partitionBy("segment_source").orderBy(desc("households"))
            ),
        )
    )


def compute_top_affinities(
    members: DataFrame, spine: DataFrame, limit: int
) -> DataFrame:
    """Return each segment's top `limit` overlapping segments by Jaccard similarity."""
    pairs = compute_set_overlaps(
        drop_missing_segment_ids(members), SEGMENT_KEY, "household_id"
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (own, other)", "shared", "jaccard"
    ).selectExpr(
        "own.set_number",
        "own.segment_source",
        "own.segment_id",
        "other.segment_source AS other_source",
        "other.segment_id AS other_id",
        "shared AS shared_households",
        "jaccard",
        "double(own.size) * other.size AS size_product",
    )
    similarity_order = [desc("jaccard"), "other_source", "other_id"]
    top_pairs = top_n_per_group(
        directed_pairs, ["set_number"], similarity_order, limit, "affinity_rank"
    )
    lift = (
        col("shared_households").cast("double") * row_count(spine) / col("size_product")
    )
    return top_pairs.select(
        *SEGMENT_KEY,
        "affinity_rank",
        "other_source",
        "other_id",
        "shared_households",
        "jaccard",
        lift.alias("lift"),
    )


def compute_rollup_reach(memberships: DataFrame, segments: DataFrame) -> DataFrame:
    """Count each taxonomy segment's direct households and its total households including descendant segments."""
    ancestors = get_segment_ancestors(segments)
    reach = (
        add_parent_segments(memberships, ["household_id"], ancestors)
        .groupBy("household_id", "segment")
        .agg(bool_and("is_parent").alias("only_below"))
        .groupBy(col("segment").cast("string").alias("segment_id"))
        .agg(
            expr("count_if(NOT only_below) AS direct_households"),
            count("*").alias("total_households"),
        )
    )
    descendant_counts = ancestors.groupBy(
        col("parent_segment").alias("segment_id")
    ).agg(count("*").alias("descendants"))
    nodes = segments.selectExpr("segment AS segment_id", "segment_name AS segment_path")
    return (
        nodes.join(descendant_counts, "segment_id", "left")
        .join(reach, "segment_id", "left")
        .fillna(0)
    )


def get_deepest_segments(memberships: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each household's taxonomy segments, excluding all ancestors of its other segments."""
    deepest = drop_parent_segments(
        memberships, ["household_id"], get_segment_ancestors(segments)
    )
    depths = segments.selectExpr(
        "bigint(segment) AS segment", "segment AS segment_id", "depth"
    )
    return deepest.join(broadcast_if_small(depths), "segment").select(
        "household_id", "segment_id", "depth"
    )


def compute_leaf_reduction(memberships: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute each category's distinct identity membership count and the share made redundant by a direct child."""
    group_keys = [*IDENTITY_KEY, "category"]
    return (
        add_parent_segments(
            memberships, group_keys, get_segment_ancestors(segments).filter("is_direct")
        )
        .groupBy(*group_keys, "segment")
        .agg(
            bool_and("is_parent").alias("only_implied"),
            bool_or("is_parent").alias("is_implied"),
        )
        .filter("NOT only_implied")
        .groupBy("category")
        .agg(
            count("*").alias("memberships"), expr("count_if(NOT is_implied) AS leaves")
        )
        .withColumn("reduction", 1 - col("leaves") / col("memberships"))
    )


def compute_source_coverage(members: DataFrame, spine: DataFrame) -> DataFrame:
    """Count households by state and the combination of audience sources they appear in."""
    flag_columns = [f"in_{source}" for source in SOURCES]
    flag_exprs = [
        bool_or(col("segment_source") == source).alias(f"in_{source}")
        for source in SOURCES
    ]
    coverage = (
        drop_missing_segment_ids(members)
        .groupBy("household_id")
        .agg(*flag_exprs, count("*").alias("memberships"))
    )
    return (
        spine.join(coverage, "household_id", "left")
        .fillna(False, flag_columns)
        .groupBy("state", *flag_columns)
        .agg(count("*").alias("households"), total("memberships").alias("memberships"))
    )


def compute_churn(memberships: DataFrame) -> DataFrame:
    """Count households that joined, left or stayed in each segment, using the `is_earlier` and `is_later` flags."""
    household_segments = memberships.groupBy("household_id", "segment").agg(
        bool_or("is_earlier").alias("is_earlier"), bool_or("is_later").alias("is_later")
    )
    return household_segments.groupBy(
        col("segment").cast("string").alias("segment_id")
    ).agg(
        expr("count_if(NOT is_earlier) AS joined"),
        expr("count_if(NOT is_later) AS departed"),
        expr("count_if(is_earlier AND is_later) AS stayed"),
        expr("count_if(NOT is_later) / count(*) AS stale_share"),
    )
