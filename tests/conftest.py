import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from doorstep import Environment, Warehouse, build_session
from doorstep.operators.frames import create_local_df
from doorstep.operators.sizing import SMALL_INPUT_SETTING
from doorstep.operators.skew import HOT_KEY_SETTING
from tests.feeds import write_feeds

# The tests run many short jobs, which don't benefit from the optimizing (C2) JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Return a session that treats all inputs as large and skewed, so small datasets exercise the large-scale plans."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "0")
    session.conf.set(HOT_KEY_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture
def feeds(tmp_path_factory):
    """Return a factory that writes feeds to a new directory and returns its path. Unspecified feeds are empty."""
    return lambda **rows: write_feeds(tmp_path_factory.mktemp("feeds"), **rows)


@pytest.fixture
def warehouse_over(spark, feeds, tmp_path):
    """Return a factory that opens a warehouse over the given feed rows. Calls within a test share one warehouse."""

    def open_warehouse(settings: dict | None = None, **rows) -> Warehouse:
        return Warehouse(
            spark,
            Environment(feeds(**rows), str(tmp_path / "warehouse"), **(settings or {})),
        )

    return open_warehouse
