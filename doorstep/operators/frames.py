"""Helpers for reshaping and combining DataFrames."""

import functools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.functions.sql_text import literal, quoted


def select_by_name(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by exact name, with low overhead even for hundreds of columns."""
    return df.selectExpr(*map(quoted, columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_tagged(dfs_by_tag: Mapping[object, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, prepending a tag column that identifies each row's source."""
    return union_all(
        df.select(lit(tag).alias(tag_column), "*") for tag, df in dfs_by_tag.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use in another DataFrame."""
    return df.select(count("*")).scalar()


def unpivot_as_strings(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot `columns` into name/value rows, casting values to strings and preserving nulls."""
    stack_args = ", ".join(
        f"{literal(column)}, string({quoted(column)})" for column in columns
    )
    return df.selectExpr(
        *id_columns,
        f"stack({len(columns)}, {stack_args}) AS ({name_column}, {value_column})",
    )


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit in each map task before the shuffle, so even a heavily skewed group shuffles
    at most `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {limit}")


def first_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_group(df, group_keys, order_by, 1, "_place").drop("_place")


def collect_value_sets(df: DataFrame, group_key: str, value_column: str) -> DataFrame:
    """Collect each key's distinct values, including null, into an array. Requires low cardinality per key."""
    value_set_expr = f"concat(collect_set({value_column}), IF(bool_or({value_column} IS NULL), array(NULL), array()))"
    return df.groupBy(group_key).agg(expr(value_set_expr).alias(value_column))


def distinct_pairs(df: DataFrame, group_key: str, value_column: str) -> DataFrame:
    """Deduplicate (key, value) pairs by shuffling one set per key. For low-cardinality values, such as segments."""
    return collect_value_sets(df, group_key, value_column).withColumn(
        value_column, explode(value_column)
    )
