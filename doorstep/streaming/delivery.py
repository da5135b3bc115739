"""Streaming jobs that read only the ad log: hourly aggregation and sessionization."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, expr, unix_micros

from doorstep.functions.identities import is_valid_device_id
from doorstep.functions.measures import sum_columns
from doorstep.functions.times import DAY, HOUR, MINUTE, floor_to, utc_date, utc_hour
from doorstep.operators.narrowing import bloom_prefilter
from doorstep.plans.warehouse import Warehouse
from doorstep.storage.merge import replace_rows
from doorstep.storage.scratch import materialize
from doorstep.storage.table import TableLayout
from doorstep.streaming.job import StreamJob, append_unseen_rows

SESSION_KEY = ("device_id", "session_start")


class HourlyDelivery(StreamJob):
    """Aggregate entries, late entries and revenue by hour and campaign, deduplicating redelivered entries."""

    feeds = {
        "impressions": (
            "unique_identifier",
            "event_start_time",
            "loaded_at",
            "campaign_id",
            "revenue",
        )
    }
    layout = TableLayout(partition_by="day")

    def __init__(
        self, warehouse: Warehouse, location: str, late_after_hours: int = 24
    ) -> None:
        super().__init__(warehouse, location)
        self.late_after = late_after_hours * HOUR
        self.entries = self.ledger("entries", "day")

    def prepare(self, impressions: DataFrame) -> DataFrame:
        delay = unix_micros("loaded_at") - unix_micros("event_start_time")
        return impressions.select(
            "unique_identifier",
            utc_hour("event_start_time").alias("hour_start"),
            "campaign_id",
            (delay > self.late_after).alias("is_late"),
            "revenue",
            utc_date("event_start_time").alias("day"),
        )

    def apply(self, batch: DataFrame) -> None:
        append_unseen_rows(self.entries, batch, ["unique_identifier"])
        delta = self.entries.added_since(self.absorbed("entries"))
        partials = self.entries.read(delta).selectExpr(
            "day",
            "hour_start",
            "campaign_id",
            "1L AS entries",
            "bigint(is_late) AS late_entries",
            "revenue",
        )
        if self.result.exists():
            partials = partials.unionByName(self.result.read(partitions=delta.days))
        totals = partials.groupBy("day", "hour_start", "campaign_id").agg(
            *sum_columns("entries", "late_entries", "revenue")
        )
        self.result.noting(entries=delta.number).replace_partitions(totals, delta.days)

    def read(self) -> DataFrame:
        return self.result.read().drop("day")


class DeviceSessions(StreamJob):
    """Sessionize impressions by device. Late entries extend or merge existing sessions.

    Only devices in the batch are recomputed, and only date partitions with outdated sessions are rewritten.
    Each session stores its set of campaigns, which is bounded by the booked campaigns regardless of entry count.
    """

    feeds = {
        "impressions": (
            "unique_identifier",
            "device_id",
            "event_start_time",
            "campaign_id",
        )
    }
    layout = TableLayout(partition_by="end_day")

    def __init__(
        self, warehouse: Warehouse, location: str, gap_minutes: int = 30
    ) -> None:
        super().__init__(warehouse, location)
        self.gap = gap_minutes * MINUTE
        self.entries = self.ledger("entries", "day")

    def prepare(self, impressions: DataFrame) -> DataFrame:
        return impressions.filter(is_valid_device_id("device_id")).withColumn(
            "day", utc_date("event_start_time")
        )

    def apply(self, batch: DataFrame) -> None:
        append_unseen_rows(self.entries, batch, ["unique_identifier"])
        delta = self.entries.added_since(self.absorbed("entries"))
        intervals = self._stretches(self.entries.read(delta))
        result = self.result.noting(entries=delta.number)
        if not (result.exists() and delta.days):
            result.append(self._unite(intervals))
            return
        intervals = materialize(intervals)
        existing_df = materialize(self._stored_near(intervals, delta.days[0]))
        sessions = materialize(
            self._unite(intervals.unionByName(existing_df.drop("end_day")))
        )
        comparison_cols = [*SESSION_KEY, "entries"]
        outdated_df = materialize(
            existing_df.join(sessions, comparison_cols, "left_anti")
        )
        changed_df = sessions.join(existing_df, comparison_cols, "left_anti").select(
            *sessions.columns
        )
        replace_rows(
            result, result.version(), outdated_df, result.write(changed_df), SESSION_KEY
        )

    def read(self) -> DataFrame:
        return self.result.read().selectExpr(
            "device_id",
            "session_start",
            "session_end",
            "entries",
            "bigint(size(campaign_ids)) AS campaigns",
        )

    def _stored_near(self, intervals: DataFrame, first_day: date) -> DataFrame:
        """Return existing sessions within the session gap of the time range of their device's new intervals."""
        cutoff_day = first_day - timedelta(days=self.gap // DAY + 1)
        existing_df = self.result.read(
            partitions=[day for day in self.result.version().days if day >= cutoff_day]
        )
        time_ranges = intervals.groupBy("device_id").agg(
            (unix_micros(F.min("session_start")) - self.gap).alias("earliest"),
            (unix_micros(F.max("session_end")) + self.gap).alias("latest"),
        )
        candidates = bloom_prefilter(existing_df, intervals, ["device_id"]).join(
            time_ranges, "device_id"
        )
        overlapping = candidates.filter(
            "unix_micros(session_end) >= earliest AND unix_micros(session_start) <= latest"
        )
        return overlapping.drop("earliest", "latest")

    def _stretches(self, entries: DataFrame) -> DataFrame:
        """Pre-aggregate entries into one interval per device and gap-sized time bin.

        Entries in the same bin always share a session, so even bot traffic reduces to one row per bin.
        """
        return (
            entries.groupBy(
                "device_id",
                floor_to(unix_micros("event_start_time"), self.gap).alias("slot"),
            )
            .agg(
                F.min("event_start_time").alias("session_start"),
                F.max("event_start_time").alias("session_end"),
                count("*").alias("entries"),
                collect_set("campaign_id").alias("campaign_ids"),
            )
            .drop("slot")
        )

    def _unite(self, intervals: DataFrame) -> DataFrame:
        device_window = Window.partitionBy("device_id").orderBy("session_start")
        prev_max_end = F.max("session_end").over(
            device_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "opens",
                unix_micros("session_start") - unix_micros(prev_max_end) > self.gap,
            )
            .withColumn("session", count_if("opens").over(device_window))
            .selectExpr("*", "posexplode_outer(campaign_ids) AS (place, campaign_id)")
            .groupBy("device_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                expr("sum(IF(place > 0, 0, entries)) AS entries"),
                collect_set("campaign_id").alias("campaign_ids"),
            )
            .drop("session")
            .withColumn("end_day", utc_date("session_end"))
        )
