"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from doorstep.functions.sql_text import quoted
from doorstep.operators.sizing import is_small, get_shuffle_partitions
from doorstep.storage.scratch import materialize

HOT_KEY_SETTING = "spark.doorstep.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
SAMPLED_ROWS_PER_HOT_KEY = 50
SALT_BUCKETS_PER_PARTITION = 16


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], fan_out: int = 1
) -> dict[int, int]:
    """Map the hash of each key with too many rows for one task to its number of salt buckets.

    Counts are estimated from a sample of the key columns, so `df` should be cheap to scan. The mapping only
    affects partitioning: a missed key or a hash collision never changes query results. `fan_out` is the
    expected number of output rows per input row.

    The target bucket size is at least a fixed fraction of an average shuffle partition. The partition count
    therefore bounds the size of the mapping, which still includes every key above that target.
    """
    if is_small(df):
        return {}
    rows_per_task = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    rows_per_bucket = max(1, rows_per_task // fan_out)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / rows_per_bucket)
    sample_threshold = rows_per_bucket * fraction
    total_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    counts_df = (
        df.select(*key_cols)
        .sample(fraction, seed=1)
        .rollup(xxhash64(*key_cols))
        .count()
    )
    top_keys_df = (
        counts_df.filter(col("count") > sample_threshold)
        .orderBy(desc("count"))
        .limit(total_buckets + 1)
    )
    key_counts = dict(top_keys_df.collect())
    bucket_size = max(sample_threshold, key_counts.pop(None, 0) / total_buckets)
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in key_counts.items()
        if count > bucket_size
    }


def is_hot_key(hot_keys: dict[int, int], key_cols: Sequence[str]) -> Column:
    hashes_sql = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    return expr(f"xxhash64({', '.join(map(quoted, key_cols))}) IN ({hashes_sql})")


def salt_bucket_count(hot_keys: dict[int, int], key_cols: Sequence[str]) -> Column:
    """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
    entries_sql = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in hot_keys.items()
    )
    return when(
        is_hot_key(hot_keys, key_cols),
        expr(f"map({entries_sql})")[xxhash64(*map(quoted, key_cols))],
    ).otherwise(1)


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    fan_out: int = 1,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `left_df` across tasks.

    `right_df` should have few rows per key, because a hot key's rows are replicated to each salt bucket.
    The salt is a hash of the `spread_by` columns and the input partition ID, so it can separate even exact
    duplicates. Unlike a random salt, it is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows of the other side")
    hot_keys = find_hot_keys(left_df, on, fan_out)
    if not hot_keys:
        return left_df.join(right_df, list(on), how)
    salted_df, replicated_df = with_salt(
        left_df,
        right_df,
        salt_bucket_count(hot_keys, on),
        F.hash(spark_partition_id(), *spread_by),
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def with_salt(
    left_df: DataFrame,
    right_df: DataFrame,
    num_buckets: Column,
    salt_hash: Column,
    salt_col: str = "_salt",
) -> tuple[DataFrame, DataFrame]:
    """Assign each left row to one of its key's salt buckets, and replicate each right row to all of them."""
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return left_df.withColumn(
        salt_col, pmod(salt_hash, num_buckets)
    ), right_df.withColumn(salt_col, all_salts)


def skew_join_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    fan_out: int = 1,
) -> DataFrame:
    """Inner join `df` to a large aggregate grouped by the join key, salting only the hot keys of `df`.

    The other keys join unsalted, which reuses the aggregate's existing partitioning at the cost of
    a second scan for the hot keys. A hot key's rows must differ in `spread_by`.
    """
    hot_keys = find_hot_keys(df, on, fan_out)
    if not hot_keys:
        return df.join(agg_df, list(on))
    is_hot = is_hot_key(hot_keys, on)
    salted_df, replicated_df = with_salt(
        df.filter(is_hot),
        agg_df.filter(is_hot),
        salt_bucket_count(hot_keys, on),
        F.hash(spread_by),
    )
    unsalted_df = df.filter(~is_hot).join(agg_df.filter(~is_hot), list(on))
    return unsalted_df.unionByName(
        salted_df.join(replicated_df, [*on, "_salt"]).drop("_salt")
    )


def lookup_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join an expensive-to-compute DataFrame to a lookup table that is usually, but not always, small.

    The lookup is materialized and its size checked first. If it can be broadcast, `df` doesn't need
    to be materialized, sampled or shuffled.
    """
    if is_small(df):
        return df.join(lookup_df, list(on), "left")
    lookup_df = materialize(lookup_df)
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), list(on), "left")
    return skew_join(materialize(df), lookup_df, on, "left")
