"""Prefiltering a large table by the join keys of a much smaller one to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from doorstep.operators.sizing import is_small
from doorstep.storage.scratch import materialize

# Maximum Bloom filter size in 64-bit words (16 MB), regardless of the number of keys.
FILTER_WORDS = 1 << 21


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose key occurs in `keys_df`, plus a few false positives, without shuffling `rows`.

    Uses a blocked Bloom filter in which each key sets three bits of one word. The false positive rate is
    about 1 in 60 at ten million keys and rises with more keys, so an exact join must follow. Key
    columns must have the same types on both sides.
    """
    if is_small(rows):
        return rows
    hash_sql = f"xxhash64({', '.join(key)})"
    word_index_sql = f"pmod({hash_sql} >> 18, {FILTER_WORDS})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_df = materialize(
        keys_df.groupBy(expr(word_index_sql).alias("_word")).agg(
            expr(f"bit_or({bitmask_sql}) AS _bits")
        )
    )
    return rows.join(
        broadcast(bloom_df),
        expr(f"_word = {word_index_sql} AND (({bitmask_sql}) & ~_bits) = 0"),
        "left_semi",
    )
