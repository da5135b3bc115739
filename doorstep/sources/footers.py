"""Read the footers of many Parquet files in parallel Spark tasks."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from doorstep.operators.frames import create_local_df

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pick_file_per_schema(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Return the first file path for each distinct schema, plus every file that PyArrow can't access or read."""
    if len(uris) > 1:
        file_schemas = create_local_df(spark, zip(uris), "uri string").mapInArrow(
            _append_schema_column, "uri string, schema string"
        )
        uris = [
            uri
            for (uri,) in file_schemas.groupBy("schema")
            .agg(F.min("uri"))
            .drop("schema")
            .collect()
        ]
    return sorted(map(unquote, uris))


def _append_schema_column(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "schema",
            pa.array(map(_read_footer_schema, batch["uri"].to_pylist()), pa.string()),
        )


def _read_footer_schema(uri: str) -> str:
    try:
        fs, path = FileSystem.from_uri(uri)
        return ", ".join(
            f"{column.name!r} {column.type}"
            for column in pq.read_schema(path, filesystem=fs)
        )
    except (OSError, pa.ArrowException):
        return uri
