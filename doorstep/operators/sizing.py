"""Size checks for choosing between a simple plan and one optimized for large inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

SMALL_INPUT_SETTING = "spark.doorstep.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 10 * 1024 * 1024


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the stored size of the largest source table of `df`. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether every source table of `df` is below the size threshold (by default, far below one input split)."""
    threshold = df.sparkSession.conf.get(
        SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)
    )
    return estimate_input_bytes(df) < int(threshold)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the source tables are small. The size of `df` should be proportional to theirs.

    Spark overestimates sizes after a join or an explode, and would shuffle the large side
    before detecting that a broadcast join was possible.
    """
    return broadcast(df) if is_small(df) else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
