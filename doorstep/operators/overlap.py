"""Exact pairwise set overlaps without a self-join on the member column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from doorstep.operators import kernels
from doorstep.operators.sizing import broadcast_if_small
from doorstep.storage.scratch import materialize


def compute_set_overlaps(
    df: DataFrame, set_key: Sequence[str], member_col: str
) -> DataFrame:
    """Return one row per pair of overlapping sets, given distinct, non-null (set, member) rows.

    `a` and `b` are structs of a set's key columns, `size` and `set_number`, ordered so that `a` < `b`;
    `shared` and `jaccard` measure the overlap. `df` is scanned twice, so it should be materialized.

    A household belongs to hundreds of segments, so a self-join would produce hundreds of rows per input
    row. Instead, rows are shuffled once by member, each task intersects bitmaps of its own members, and
    only one partial count per task and pair of sets is shuffled again. Large sets don't cause skew
    because their members are distributed across all tasks.
    """
    sizes_df = df.groupBy(*set_key).agg(count("*").alias("size"))
    # The generated IDs are nondeterministic, so materialize them to keep them stable.
    sets_df = broadcast_if_small(
        materialize(sizes_df.withColumn("set_number", monotonically_increasing_id()))
    )
    indexed_df = df.join(sets_df, list(set_key)).selectExpr(
        f"{member_col} AS member", "set_number"
    )
    counts_df = (
        indexed_df.repartition("member")
        .sortWithinPartitions("member")
        .mapInArrow(kernels.count_shared_members, "low long, high long, shared long")
        .groupBy("low", "high")
        .agg(F.sum("shared").alias("shared"))
    )
    for side in ("low", "high"):
        set_info_df = sets_df.select(
            struct(*set_key, "size", "set_number").alias(f"{side}_set")
        )
        counts_df = counts_df.join(
            set_info_df, col(side) == col(f"{side}_set.set_number")
        )
    return counts_df.selectExpr(
        "least(low_set, high_set) AS a",
        "greatest(low_set, high_set) AS b",
        "shared",
        "shared / (low_set.size + high_set.size - shared) AS jaccard",
    )
