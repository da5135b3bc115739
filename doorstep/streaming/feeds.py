"""Read supplier feeds as streaming file sources."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, unix_seconds

from doorstep.environment import Delivery
from doorstep.operators.frames import select_by_name
from doorstep.sources.reader import Sources, get_supplier_schema
from doorstep.sources.schemas import ARRIVAL_COLUMNS, SCHEMAS
from doorstep.storage.scratch import new_scratch_location

# By default Spark ignores files modified over a week before the newest. This moves the cutoff before the Unix epoch.
MAX_FILE_AGE = "365000d"


def read_stream(
    spark: SparkSession,
    path: str,
    feed: str,
    columns: Sequence[str],
    files_per_batch: int,
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Stream the given columns of the feed's declared schema from Parquet files found recursively under `path`."""
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        "maxFileAge": MAX_FILE_AGE,
    }
    reader = spark.readStream.schema(
        get_supplier_schema(feed, delivery, columns)
    ).options(**options)
    return reader.parquet(path).toDF(*columns)


def replay_feed(
    sources: Sources, feed: str, columns: Sequence[str], batches: int
) -> DataFrame:
    """Replay a feed's full history as a stream, split into equal periods by arrival time.

    Use this to backfill a streaming table from an archive whose files don't match the original deliveries.
    """
    spark, df = sources.spark, sources.read(feed)
    arrival_ts = unix_seconds(col(ARRIVAL_COLUMNS[feed]).cast("timestamp"))
    min_ts, max_ts = df.select(F.min(arrival_ts), F.max(arrival_ts)).first()
    period = (
        lit(0)
        if min_ts is None
        else floor((arrival_ts - min_ts) * batches / (max_ts - min_ts + 1))
    )
    path = new_scratch_location(spark, feed)
    select_by_name(
        df.withColumn("period", period), [*columns, "period"]
    ).write.partitionBy("period").parquet(path)
    num_files = len(spark.read.schema(SCHEMAS[feed]).parquet(path).inputFiles())
    return read_stream(
        spark, path, feed, columns, max(1, math.ceil(num_files / batches))
    )
