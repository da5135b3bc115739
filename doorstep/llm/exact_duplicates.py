"""Exact deduplication as a stateful streaming query, using only DataFrame functions.

State is stored in RocksDB and never expires. For each digest it holds the row count, the ID and locator of
the retained row (`keeper`), and the locator of the first-seen row (`witness`). A locator is a file path
and a row index, so the state holds no text. Each row that matches a known digest is compared byte for byte
with the first-seen row, so hash collisions never cause false duplicates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    expr,
    ifnull,
    lit,
    sha2,
    struct,
)

from doorstep.functions.sql_text import quoted
from doorstep.llm.frames import materialize_join_side, settings
from doorstep.operators.frames import create_local_df
from doorstep.operators.skew import skew_join
from doorstep.storage.scratch import (
    materialize,
    new_scratch_location,
    short_lived_scratch,
)
from doorstep.storage.table import Table

STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}
DOCUMENT_SCHEMA = "doc_id long, text string"
LOCATOR = "struct<file: string, row: long>"
LOG_SCHEMAS = {
    "rows": f"digest string, doc_id long, locator {LOCATOR}",
    "states": f"digest string, group_size long, keeper struct<doc_id: long, locator: {LOCATOR}>, witness {LOCATOR}",
    "collisions": f"digest string, locator {LOCATOR}, text string",
}


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class ExactDeduplicator:
    """Incrementally deduplicates the Parquet files of `doc_id` and `text` at `source`.

    State, checkpoint and logs are stored under `location`, from which an interrupted run resumes. Source files
    must not be moved. Each micro-batch reads about `batch_bytes`, or all new files by default. `digest` may be any
    function from a text to a string: a weak hash hurts performance, but not correctness.

    Among identical texts, the row with the largest ID is retained. Null text is treated as empty, and null IDs
    sort lowest. Ties on ID go to the last row in file order, so fully identical rows are deduplicated too.
    Texts are compared in full regardless of length. Other columns are ignored; empty input gives empty output.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        location: str,
        batch_bytes: int | None = None,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self.spark = spark
        self.source = source.rstrip("/")
        self.location = location
        self.batch_bytes = batch_bytes
        self.digest = digest

    def catch_up(self) -> DataFrame:
        """Process new files and return the deduplication decisions for all rows seen so far."""
        writer = (
            self._changes().writeStream.outputMode("update").foreachBatch(self._record)
        )
        # A loaded state store uses executor disk and memory, which is only worthwhile if another batch follows.
        unload_settings = {f"{STATE_STORE}.unloadOnCommit": str(not self.batch_bytes)}
        with settings(self.spark, STATE_SETTINGS | unload_settings):
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=f"{self.location}/checkpoint"
            )
        query.awaitTermination()
        return self.decisions()

    def decisions(self) -> DataFrame:
        """Return each row's `doc_id`, `keep_id` (the retained ID), `group_size`, `kept`, `digest` and `locator`."""
        rows = self._log("rows")
        collisions = self._log("collisions")
        # `keeper` and `group_size` never decrease, so their maxima are a digest's latest state.
        states = self._log("states").groupBy("digest")
        latest = materialize(
            states.agg(
                F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size")
            )
        )
        resolved = skew_join(rows, latest, ["digest"], spread_by=["locator"])
        if not collisions.isEmpty():
            colliding_digests = collisions.select("digest").distinct()
            regrouped = _group_by_text(
                rows.join(colliding_digests, "digest", "left_semi"), collisions
            )
            resolved = resolved.join(
                colliding_digests, "digest", "left_anti"
            ).unionByName(regrouped)
        return resolved.selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "locator = keeper.locator AS kept",
            "digest",
            "locator",
        )

    def _changes(self) -> DataFrame:
        """Build a stream of each micro-batch's input rows (without text) and per-digest state updates."""
        # The file source only accepts a single file as a glob, and by default skips files with an old mtime.
        parent, slash, name = self.source.rpartition("/")
        rate_limit = (
            {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        )
        reader = self.spark.readStream.options(maxFileAge="365000d", **rate_limit)
        rows = _with_locators(
            reader.schema(DOCUMENT_SCHEMA).parquet(f"{parent}{slash}{{{name}}}")
        )
        rows = rows.select(
            self.digest(col("text")).alias("digest"), "doc_id", "locator"
        )
        states = (
            rows.withColumn("arrival", current_timestamp())
            .groupBy("digest")
            .agg(
                count("*").alias("group_size"),
                F.max(struct("doc_id", "locator")).alias("keeper"),
                F.min(struct("arrival", "locator"))["locator"].alias("witness"),
            )
        )
        return states.unionByName(rows, allowMissingColumns=True)

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Check a micro-batch for hash collisions and log it idempotently: retries skip logs already written."""
        with short_lived_scratch(self.spark):
            changes = materialize(batch_df)
            rows = changes.filter("group_size IS NULL").select(
                "digest", "doc_id", "locator"
            )
            states = changes.filter("group_size IS NOT NULL").select(
                "digest", "group_size", "keeper", "witness"
            )
            entries = {
                "collisions": self._collisions(rows, states),
                "states": states,
                "rows": rows,
            }
            for name, df in entries.items():
                log = Table(self.spark, f"{self.location}/{name}")
                if not log.last_published_with(batch=batch_id):
                    log.noting(batch=batch_id).append(df)

    def _collisions(self, rows: DataFrame, states: DataFrame) -> DataFrame:
        """Return rows whose bytes differ from their digest's first-seen row, reading only files with a digest match."""
        first_seen = states.filter("group_size > 1").select("digest", "witness")
        matches = skew_join(rows, first_seen, ["digest"], spread_by=["locator"]).filter(
            "locator <> witness"
        )
        locators = materialize_join_side(
            matches.selectExpr("digest", "locator", "false AS is_witness").union(
                first_seen.selectExpr("*", "true")
            )
        )
        files = [
            file for (file,) in locators.select("locator.file").distinct().collect()
        ]
        docs = rows.sparkSession.read.schema(DOCUMENT_SCHEMA).parquet(self.source)
        texts = materialize(
            _with_locators(docs.filter(col("_metadata.file_path").isin(files))).join(
                locators, "locator"
            )
        )
        expected = texts.filter("is_witness").selectExpr("digest", "text AS expected")
        compared = skew_join(
            texts.filter("NOT is_witness"), expected, ["digest"], spread_by=["locator"]
        )
        return compared.filter("binary(text) <> binary(expected)").select(
            "digest", "locator", "text"
        )

    def _log(self, name: str) -> DataFrame:
        """Read a log table across all batches. Each batch writes `rows` last, so every logged row has a state."""
        log = Table(self.spark, f"{self.location}/{name}")
        return (
            log.read()
            if log.exists()
            else create_local_df(self.spark, [], LOG_SCHEMAS[name])
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate with `ExactDeduplicator`, keeping all columns. Rows are staged to Parquet first to get locators."""
    spark = docs.sparkSession
    location = new_scratch_location(spark, "deduplication")
    other_columns = struct(*[quoted(name) for name in docs.columns if name != "text"])
    staged = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        other_columns.alias("others"),
    )
    staged.write.parquet(f"{location}/documents")
    decisions = ExactDeduplicator(spark, f"{location}/documents", location).catch_up()
    stored = (
        spark.read.schema(staged.schema)
        .parquet(f"{location}/documents")
        .withColumn("locator", _locator())
    )
    deduped = stored.join(
        materialize_join_side(decisions.filter("NOT kept").select("locator")),
        "locator",
        "left_anti",
    )
    return deduped.select(
        *[
            name if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        ]
    )


def _locator() -> Column:
    return expr("struct(_metadata.file_path AS file, _metadata.row_index AS row)")


def _with_locators(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", ifnull("text", lit("")).alias("text"), _locator().alias("locator")
    )


def _group_by_text(rows: DataFrame, collisions: DataFrame) -> DataFrame:
    """Resolve hash collisions by regrouping on text. Rows equal to the first-seen row are grouped under null text."""
    variants = rows.join(collisions, ["digest", "locator"], "left")
    variants = materialize(
        variants.select(*rows.columns, array("text").alias("variant"))
    )
    groups = variants.groupBy("digest", "variant").agg(
        F.max(struct("doc_id", "locator")).alias("keeper"),
        count("*").alias("group_size"),
    )
    return skew_join(
        variants, groups, ["digest", "variant"], spread_by=["locator"]
    ).drop("variant")
