"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, length

from doorstep.storage.scratch import materialize

BROADCAST_IDS = 4_000_000
BROADCAST_ROWS = 250_000
# Spark batches hold thousands of rows by default, which uses a lot of memory when each row is a whole document.
SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def select_ids_and_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_columns`, avoiding name collisions with intermediate columns.

    Null text is replaced with an empty string.
    """
    return docs.select(
        expr("bigint(doc_id) AS doc_id"),
        expr("ifnull(string(text), '') AS text"),
        *extra_columns,
    )


def with_row_positions(docs: DataFrame) -> DataFrame:
    """Return the `select_ids_and_texts` columns plus `place`, each row's zero-based position in write order.

    Spark reads the largest files first, so sort order can only be recovered from file names and row indices.
    Filtered rows may leave gaps. Input that isn't read directly from Parquet is materialized first.
    """
    try:
        df = _with_file_metadata(docs)
    except AnalysisException:
        df = _with_file_metadata(materialize(select_ids_and_texts(docs)))
    rows_per_file = df.groupBy("file").agg((F.max("row") + 1).alias("rows"))
    # Part file numbers have five or more digits, so longer names must sort later.
    offset = F.sum("rows").over(Window.orderBy(length("file"), "file")) - col("rows")
    file_offsets = materialize_join_side(
        rows_per_file.select("file", offset.alias("start"))
    )
    return df.join(file_offsets, "file").selectExpr(
        "doc_id", "text", "start + row AS place"
    )


def materialize_join_side(
    df: DataFrame, max_broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it has at most `max_broadcast_rows` rows."""
    materialized = materialize(df)
    return (
        broadcast(materialized)
        if materialized.count() <= max_broadcast_rows
        else materialized
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _with_file_metadata(docs: DataFrame) -> DataFrame:
    metadata = docs.metadataColumn("_metadata")
    return select_ids_and_texts(
        docs, metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )
