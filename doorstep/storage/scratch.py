"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators.sizing import is_small
from doorstep.storage.files import TemporaryDirectory

_scoped_scratch_dir: ContextVar[TemporaryDirectory | None] = ContextVar(
    "short_lived_scratch", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="doorstep-"))
    return sc.getCheckpointDir()


@functools.cache
def _get_application_dir(spark: SparkSession, shared: str) -> TemporaryDirectory:
    return TemporaryDirectory(spark, shared)


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, cleaned up when the application or the enclosing `short_lived_scratch` exits."""
    scratch_dir = _scoped_scratch_dir.get() or _get_application_dir(
        spark, get_shared_dir(spark)
    )
    return f"{scratch_dir.location}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams don't accumulate it."""
    scratch_dir = TemporaryDirectory(spark, get_shared_dir(spark))
    token = _scoped_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    location = new_scratch_location(spark, "rows")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_large(rows: DataFrame) -> DataFrame:
    """Materialize a derived DataFrame if it is large enough to be sampled for hot keys before use."""
    return rows if is_small(rows) else materialize(rows)
