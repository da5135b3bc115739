"""Read supplier feeds and validate them against their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DateType, StructField, StructType

from doorstep.environment import CATALOG_PREFIX, Delivery, Environment
from doorstep.functions.sql_text import literal
from doorstep.functions.times import as_utc
from doorstep.operators.frames import select_by_name
from doorstep.sources.footers import pick_file_per_schema
from doorstep.sources.schemas import ARRIVAL_COLUMNS, SCHEMAS
from doorstep.storage import files
from doorstep.storage.table import TableLayout, Table

# Landed feeds are partitioned by the column that downstream jobs filter on.
LANDED_PARTITIONS = {"impressions": "event_date", "taxonomy_memberships": "id_type"}


class SourceSchemaError(ValueError):
    """Raised when a feed is missing, lacks a declared column, or has a column of the wrong type."""


def get_landed_table(spark: SparkSession, location: str, name: str) -> Table:
    return Table(
        spark,
        f"{location}/{name}",
        TableLayout(partition_by=LANDED_PARTITIONS.get(name)),
    )


def get_supplier_schema(
    name: str, delivery: Delivery, columns: Sequence[str] | None = None
) -> StructType:
    """Return a feed's declared schema with the supplier's column names, optionally limited to `columns`."""
    schema = SCHEMAS[name]
    return StructType(
        [
            StructField(delivery.column(c), schema[c].dataType)
            for c in columns or schema.names
        ]
    )


@dataclass(frozen=True)
class Sources:
    """Reader for the feeds at a location: delivered files, landed tables, or catalog tables ('catalog:<database>')."""

    spark: SparkSession
    location: str
    deliveries: Mapping[str, Delivery] = field(default_factory=dict)
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, delivery in self.deliveries.items():
            if unknown := {name} - SCHEMAS.keys() or delivery.columns.keys() - set(
                SCHEMAS[name].names
            ):
                raise ValueError(
                    f"the delivery of {name} names what isn't declared: {', '.join(sorted(unknown))}"
                )

    @classmethod
    def delivered(cls, spark: SparkSession, environment: Environment) -> "Sources":
        return cls(spark, environment.source_location, environment.deliveries)

    @classmethod
    def for_jobs(cls, spark: SparkSession, environment: Environment) -> "Sources":
        """Return the landed feeds if a landing location is configured, otherwise the delivered feeds."""
        landing_location = environment.landing_location
        return (
            cls(spark, landing_location)
            if landing_location
            else cls.delivered(spark, environment)
        )

    def delivery(self, name: str) -> Delivery:
        """Return a feed's delivery config, with defaults applied for its location and name."""
        config = self.deliveries.get(name, Delivery())
        return replace(
            config, location=config.location or self.location, name=config.name or name
        )

    def path(self, name: str) -> str:
        """Return the path of a feed's delivered file or directory."""
        delivery = self.delivery(name)
        if delivery.location.startswith(CATALOG_PREFIX):
            raise ValueError(f"the feeds of {delivery.location} are tables, not files")
        return f"{delivery.location}/{delivery.name}.parquet"

    def comes_as_files(self, name: str) -> bool:
        """Return whether a feed is read directly from the supplier's files."""
        location = self.delivery(name).location
        is_table = (
            location.startswith(CATALOG_PREFIX)
            or get_landed_table(self.spark, location, name).exists()
        )
        return name not in self.overrides and not is_table

    def read(self, name: str) -> DataFrame:
        """Read a feed's declared columns. Timestamps without a time zone are interpreted as UTC."""
        if name in self.overrides:
            return self.overrides[name]
        location = self.delivery(name).location
        if location.startswith(CATALOG_PREFIX):
            return self._from_catalog(name)
        landed_table = get_landed_table(self.spark, location, name)
        return landed_table.read() if landed_table.exists() else self.read_files(name)

    def read_files(
        self, name: str, file_paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a feed's declared columns from its delivered files, optionally limited to `file_paths`."""
        schema = get_supplier_schema(name, self.delivery(name))
        df = self.spark.read.schema(schema).parquet(self.path(name))
        df = (
            df
            if file_paths is None
            else df.filter(
                f"_metadata.file_path IN ({', '.join(map(literal, file_paths))})"
            )
        )
        if df.columns == SCHEMAS[name].names:
            return df
        return select_by_name(df, schema.names).toDF(*SCHEMAS[name].names)

    def verify(self, name: str) -> None:
        """Raise if the feed or any of its files doesn't match the declared schema.

        Without this check, a missing column would silently be read as nulls.
        """
        if not self.comes_as_files(name):
            _validate_schema(
                f"{name} at {self.delivery(name).location}",
                self.read(name),
                SCHEMAS[name],
            )
            return
        path = self.path(name)
        expected = get_supplier_schema(name, self.delivery(name))
        input_files = (
            files.exists(self.spark, path)
            and self.spark.read.schema(expected).parquet(path).inputFiles()
        )
        if not input_files:
            raise SourceSchemaError(f"{name} at {path}: nothing was delivered")
        # Set basePath to pick up columns that are encoded in partition directory names.
        options = {"basePath": path} if files.is_directory(self.spark, path) else {}
        for file in pick_file_per_schema(self.spark, input_files):
            _validate_schema(
                f"{name} at {file}",
                self.spark.read.options(**options).parquet(files.escape_glob(file)),
                expected,
            )

    def using(self, **feeds: DataFrame) -> "Sources":
        """Return a copy with the named feeds overridden by the given DataFrames."""
        return replace(self, overrides={**self.overrides, **feeds})

    def arrived(
        self,
        *,
        since: date | None = None,
        before: date | None = None,
        feeds: Iterable[str] = tuple(ARRIVAL_COLUMNS),
    ) -> "Sources":
        """Return a copy with `feeds` filtered to rows that arrived in [since, before), to reproduce a past run."""
        snapshots = {}
        for name in feeds:
            column = ARRIVAL_COLUMNS[name]
            df = self.read(name)
            is_date = SCHEMAS[name][column].dataType == DateType()
            if since:
                df = df.filter(col(column) >= lit(since if is_date else as_utc(since)))
            if before:
                df = df.filter(col(column) < lit(before if is_date else as_utc(before)))
            snapshots[name] = df
        return self.using(**snapshots)

    def _from_catalog(self, name: str) -> DataFrame:
        delivery = self.delivery(name)
        df = self.spark.table(
            f"{delivery.location.removeprefix(CATALOG_PREFIX)}.{delivery.name}"
        )
        expected = get_supplier_schema(name, delivery)
        _validate_schema(f"{name} at {delivery.location}", df, expected)
        renamed_df = select_by_name(df, expected.names).toDF(*SCHEMAS[name].names)
        ntz_columns = [
            column for column, dtype in renamed_df.dtypes if dtype == "timestamp_ntz"
        ]
        return renamed_df.withColumns(
            {
                column: expr(f"timestamp(string({column}) || 'Z')")
                for column in ntz_columns
            }
        )


def _validate_schema(source_label: str, df: DataFrame, expected: StructType) -> None:
    actual_types = {
        column.lower(): dtype.removesuffix("_ntz") for column, dtype in df.dtypes
    }
    errors = []
    for column in expected:
        actual_type = actual_types.get(column.name.lower())
        expected_type = column.dataType.simpleString()
        if actual_type != expected_type:
            errors.append(
                f"{column.name} is {actual_type}, not {expected_type}"
                if actual_type
                else f"{column.name} is missing"
            )
    if errors:
        raise SourceSchemaError(f"{source_label}: {'; '.join(errors)}")
