"""Versioned Parquet tables with staged writes and atomic publishing.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Instead, each write is
staged in a new directory, and a numbered manifest then lists the directories that make up the table::

    <location>/data/load=<id>/[<partition column>=<value>/]part-*.parquet
    <location>/versions/00000007.json

Readers use the latest manifest, so changes are atomic, a job can read the table it is overwriting,
and an interrupted job leaves the table unchanged. A table supports one writer at a time.
Files are never deleted: `Table.stale_folders` lists the directories a retention job may expire.
"""

import dataclasses
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import Any, Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructField, StructType

from doorstep.operators.frames import create_local_df, select_by_name
from doorstep.storage import files

LOAD_COLUMN = "load"

# Most of the data is decimal or hex IDs, which the default codec compresses poorly.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class TableLayout:
    """Partitioning, clustering and bucketing of a table, regardless of size. Files are sorted by `cluster_by`.

    `gather` is the write distribution mode. 'hash' co-locates equal keys and splits skewed keys across
    files. 'range' also keeps the files' key ranges from overlapping, but evaluates the input twice for sampling.
    None skips the shuffle, for input that is already well distributed. If `buckets` is set, the table is
    bucketed by `cluster_by`.
    """

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    gather: Literal["hash", "range"] | None = "hash"
    buckets: int | None = None

    def arrange(self, df: DataFrame) -> DataFrame:
        """Distribute and sort the rows for writing."""
        keys = [*filter(None, [self.partition_by]), *self.cluster_by]
        if not keys:
            return df
        if self.gather == "hash":
            df = df.hint("rebalance", *keys)
        elif self.gather == "range":
            # Use the source partition ID as the last range key so a hot key can span several ranges.
            salted_df = df.withColumn("_origin", spark_partition_id())
            df = salted_df.repartitionByRange(*keys, "_origin").drop("_origin")
        return df.sortWithinPartitions(*keys)


@dataclass(frozen=True)
class TableVersion:
    """A table's data directories and schema. Version number 0 means staged but not yet published."""

    schema: StructType
    folders: tuple[str, ...]
    number: int = 0
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def days(self) -> list[date]:
        """The sorted partition dates of a date-partitioned table."""
        return sorted(
            {date.fromisoformat(partition_of(folder)) for folder in self.folders}
        )


def partition_of(folder: str) -> str:
    """Extract the partition value, as a string, from a partition directory path."""
    return unquote(folder.rpartition("=")[2])


@dataclass(frozen=True)
class Table:
    """A versioned table. `notes` and `column_notes` are metadata stored with each published version."""

    spark: SparkSession
    location: str
    layout: TableLayout = field(default_factory=TableLayout)
    notes: Mapping[str, Any] = field(default_factory=dict)
    column_notes: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    @property
    def data_location(self) -> str:
        return f"{self.location}/data"

    def noting(self, **metadata: Any) -> "Table":
        """Return a copy with `metadata` merged into its `notes`."""
        return dataclasses.replace(self, notes={**self.notes, **metadata})

    def gathering(self, shuffle: bool) -> "Table":
        """Return a copy with the pre-write hash shuffle enabled or disabled."""
        return dataclasses.replace(
            self,
            layout=dataclasses.replace(self.layout, gather="hash" if shuffle else None),
        )

    def exists(self) -> bool:
        return self._latest_number() > 0

    def version(self, number: int | None = None) -> TableVersion:
        """Load a published version, defaulting to the latest."""
        number = self._latest_number() if number is None else number
        if number < 1:
            raise FileNotFoundError(f"no table is published at {self.location}")
        manifest = files.read_json(self.spark, self._record_path(number))
        return TableVersion(
            StructType.fromJson(manifest["schema"]),
            tuple(manifest["folders"]),
            number,
            manifest["notes"],
        )

    def added_since(self, number: int) -> TableVersion:
        """Return the latest version with only the directories added after version `number`. Pass 0 for all."""
        version = self.version()
        previous_folders = set(self.version(number).folders) if number else set()
        return dataclasses.replace(
            version,
            folders=tuple(f for f in version.folders if f not in previous_folders),
        )

    def last_published_with(self, **metadata: Any) -> bool:
        """Return whether the latest version has this metadata, so a rerun can detect already published work."""
        return self.exists() and metadata.items() <= self.version().notes.items()

    def read(
        self,
        version: TableVersion | None = None,
        partitions: Collection[Any] | None = None,
    ) -> DataFrame:
        """Read a version, optionally pruned to `partitions`. The result is a snapshot unaffected by later writes."""
        version = version or self.version()
        folders = version.folders
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            folders = [
                folder for folder in folders if partition_of(folder) in partition_values
            ]
        if not folders:
            return create_local_df(self.spark, [], version.schema)
        reader = self.spark.read.schema(version.schema)
        if any("/" in folder for folder in folders):
            reader = reader.option("basePath", self.data_location)
        df = reader.parquet(
            *[f"{self.data_location}/{files.escape_glob(folder)}" for folder in folders]
        )
        return select_by_name(df, version.schema.names)

    def write(self, df: DataFrame) -> TableVersion:
        """Stage rows in a new directory. They are not visible to readers until published."""
        if self.layout.partition_by and LOAD_COLUMN in map(str.lower, df.columns):
            raise ValueError(
                f"the folder names of a partitioned table would hide its column '{LOAD_COLUMN}'"
            )
        load_dir = f"{LOAD_COLUMN}=v{uuid.uuid4().hex}"
        layout = self.layout
        output_path = f"{self.data_location}/{load_dir}"
        writer = (
            layout.arrange(df)
            .write.format("parquet")
            .partitionBy(*filter(None, [layout.partition_by]))
        )
        writer = writer.option("compression", COMPRESSION)
        if layout.buckets:
            with external_name(self.spark) as name:
                bucketed_writer = writer.bucketBy(
                    layout.buckets, *layout.cluster_by
                ).sortBy(*layout.cluster_by)
                bucketed_writer.saveAsTable(name, path=output_path)
        else:
            writer.save(output_path)
        return TableVersion(
            df.schema,
            self._partitions_of(load_dir) if layout.partition_by else (load_dir,),
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        staged = self.write(df)
        self._publish(self._latest_number() + 1, staged.schema, staged.folders)

    def append(self, df: DataFrame) -> None:
        self.replace_partitions(df, ())

    def replace_partitions(self, df: DataFrame, partitions: Collection[Any]) -> None:
        """Atomically drop the given partitions and append `df`, projected to the table's columns."""
        if not self.exists():
            self.replace(df)
            return
        base = self.version()
        self.amend(
            base, [self.write(select_by_name(df, base.schema.names))], partitions
        )

    def amend(
        self,
        base: TableVersion,
        added: Sequence[TableVersion],
        dropped: Collection[Any] = (),
    ) -> None:
        """Publish the next version after `base`, adding staged directories and removing the `dropped` partitions."""
        expected_schema = base.schema.simpleString()
        if mismatched_schemas := {staged.schema.simpleString() for staged in added} - {
            expected_schema
        }:
            raise TypeError(
                f"{self.location} holds {expected_schema}, not {mismatched_schemas.pop()}"
            )
        dropped_values = {str(value) for value in dropped}
        retained_folders = [
            folder
            for folder in base.folders
            if partition_of(folder) not in dropped_values
        ]
        self._publish(
            base.number + 1,
            base.schema,
            retained_folders + [f for staged in added for f in staged.folders],
        )

    def stale_folders(self, keep_versions: int = 2) -> list[str]:
        """List directories that no retained version references: superseded, or orphaned by interrupted jobs."""
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        latest = self._latest_number()
        retained_versions = [
            self.version(number)
            for number in range(max(1, latest - keep_versions + 1), latest + 1)
        ]
        referenced = {
            folder for version in retained_versions for folder in version.folders
        }
        referenced_loads = {folder.partition("/")[0] for folder in referenced}
        stale = set(files.list_names(self.spark, self.data_location)) - referenced_loads
        stale |= {
            folder
            for load in referenced_loads - referenced
            for folder in self._partitions_of(load)
        } - referenced
        return [f"{self.data_location}/{folder}" for folder in sorted(stale)]

    def _partitions_of(self, load_dir: str) -> tuple[str, ...]:
        return tuple(
            f"{load_dir}/{name}"
            for name in files.list_names(self.spark, f"{self.data_location}/{load_dir}")
        )

    def _publish(self, number: int, schema: StructType, folders: Sequence[str]) -> None:
        columns = [
            StructField(
                column.name,
                column.dataType,
                True,
                dict(self.column_notes.get(column.name, column.metadata)),
            )
            for column in schema
        ]
        manifest = {
            "notes": dict(self.notes),
            "folders": list(folders),
            "schema": StructType(columns).jsonValue(),
        }
        files.create_json(self.spark, self._record_path(number), manifest)

    def _latest_number(self) -> int:
        filename = files.find_last_filename(
            self.spark, f"{self.location}/versions/*.json"
        )
        return int(filename.removesuffix(".json")) if filename else 0

    def _record_path(self, number: int) -> str:
        return f"{self.location}/versions/{number:08d}.json"


@contextmanager
def external_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark supports bucketing only for catalog tables.

    The table is dropped on exit, leaving its data files intact.
    """
    name = f"doorstep_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def list_tables(spark: SparkSession, parent: str) -> list[Table]:
    """List the published tables directly under `parent`, for read-only use."""
    return [
        table
        for name in files.list_names(spark, parent)
        if (table := Table(spark, f"{parent}/{name}")).exists()
    ]
