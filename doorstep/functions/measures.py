"""Aggregate expressions that follow the conventions shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, concat_ws, lit, when, xxhash64


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column over the rows matching an optional condition, ignoring nulls. Return 0 if there are no values."""
    return coalesce(
        F.sum(column if where is None else when(where, col(column))), lit(0)
    )


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [total(column).alias(column) for column in columns]


def set_fingerprint(*columns: str) -> Column:
    """Compute an order-independent 128-bit hash of a group of distinct rows without collecting them."""
    hashes = [bit_xor(xxhash64(lit(seed), *columns)).cast("string") for seed in (1, 2)]
    return concat_ws(":", *hashes)
