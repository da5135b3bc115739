"""Register published tables in the Spark catalog so they can be queried with SQL."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.sql_text import literal, quoted
from doorstep.storage.table import LOAD_COLUMN, Table, TableVersion, external_name


def qualified_name(database: str, name: str) -> str:
    return f"{quoted(database)}.{quoted(name)}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(location)}"
    )


def create_view(
    spark: SparkSession,
    name: str,
    query: str,
    metadata: Mapping,
    columns: Mapping[str, Mapping],
) -> None:
    """Create or replace a view with a description and tags. `columns` maps column names to their metadata."""
    comments = ", ".join(
        f"{quoted(c)} COMMENT {literal(meta.get('comment', ''))}"
        for c, meta in columns.items()
    )
    tags = {"tags": metadata.get("tags", ())} | (
        {"short_name": [metadata["short_name"]]} if metadata.get("short_name") else {}
    )
    tags |= {
        f"tags.{column}": meta["tags"]
        for column, meta in columns.items()
        if meta.get("tags")
    }
    properties = ", ".join(
        f"{literal(key)} = {literal(','.join(values))}" for key, values in tags.items()
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({comments}) COMMENT {literal(metadata.get('description', ''))} "
        f"TBLPROPERTIES ({properties}) AS {query}"
    )


def register_table(
    table: Table, database: str, name: str, column_renames: Mapping[str, str]
) -> None:
    """Register the table's latest version in the catalog, applying `column_renames`.

    Data directories are added as partitions of an external table, and `name` is a view over the
    current partitions. Replacing the view switches SQL readers to the new version atomically.
    """
    version = table.version()
    backing_table = qualified_name(database, f"{name}__files")
    partition_cols = _get_partition_columns(table)
    _create_external_table(table, version, backing_table, partition_cols)
    partition_filter = _add_partitions(
        table.spark, version, backing_table, partition_cols
    )
    query = f"SELECT {', '.join(map(quoted, version.schema.names))} FROM {backing_table} WHERE {partition_filter}"
    columns = {
        column_renames.get(column.name, column.name): column.metadata
        for column in version.schema
    }
    create_view(
        table.spark, qualified_name(database, name), query, version.notes, columns
    )


@contextmanager
def in_buckets(table: Table) -> Iterator[DataFrame]:
    """Read a bucketed table through a temporary catalog entry, so joins on the bucket key don't shuffle it."""
    version = table.version()
    partition_cols = _get_partition_columns(table)
    with external_name(table.spark) as name:
        _create_external_table(table, version, name, partition_cols)
        _add_partitions(table.spark, version, name, partition_cols)
        yield table.spark.table(name).drop(LOAD_COLUMN)


def _get_partition_columns(table: Table) -> list[str]:
    return [LOAD_COLUMN, *filter(None, [table.layout.partition_by])]


def _create_external_table(
    table: Table, version: TableVersion, name: str, partition_cols: Sequence[str]
) -> None:
    spark = table.spark
    dtypes = {
        column.name: column.dataType.simpleString() for column in version.schema
    } | {LOAD_COLUMN: "string"}
    if spark.catalog.tableExists(name) and dict(spark.table(name).dtypes) != dtypes:
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and doesn't belong to this warehouse")
        # Dropping an external table removes only its catalog entry, not its data files.
        spark.sql(f"DROP TABLE {name}")
    columns_ddl = ", ".join(
        f"{quoted(column)} {dtype}" for column, dtype in dtypes.items()
    )
    num_buckets = table.layout.buckets
    bucket_key = ", ".join(map(quoted, table.layout.cluster_by))
    bucket_clause = (
        f"CLUSTERED BY ({bucket_key}) INTO {num_buckets} BUCKETS" if num_buckets else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {bucket_clause} "
        f"PARTITIONED BY ({', '.join(map(quoted, partition_cols))}) LOCATION {literal(table.data_location)}"
    )


def _add_partitions(
    spark: SparkSession, version: TableVersion, name: str, partition_cols: Sequence[str]
) -> str:
    """Add the version's partitions to the external table and return a SQL predicate matching only those."""
    if not version.folders:
        return "false"
    specs, partition_ids = [], []
    for folder in version.folders:
        values = [unquote(part.partition("=")[2]) for part in folder.split("/")]
        pairs = (
            f"{quoted(column)} = {literal(value)}"
            for column, value in zip(partition_cols, values, strict=True)
        )
        specs.append(f"PARTITION ({', '.join(pairs)})")
        partition_ids.append(literal("/".join(values)))
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs)}")
    partition_exprs = ", ".join(
        f"string({quoted(column)})" for column in partition_cols
    )
    return f"concat_ws('/', {partition_exprs}) IN ({', '.join(partition_ids)})"
