"""Join the conversion stream directly to the ad log stream."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, unix_micros

from doorstep.concurrency import map_concurrently
from doorstep.functions.identities import is_valid_device_id
from doorstep.functions.times import DAY, SECOND, floor_to, utc_date
from doorstep.operators.frames import union_tagged
from doorstep.operators.skew import (
    find_hot_keys,
    salt_bucket_count,
    skew_join,
    with_salt,
)
from doorstep.plans.warehouse import Warehouse
from doorstep.streaming.job import StreamJob, append_unseen_rows

DEVICE_CAMPAIGN_KEY = ("maid", "campaign_id")


class ConversionMatch(StreamJob):
    """Match ad impressions to subsequent conversions for the same device and campaign.

    Either side may arrive first, with unbounded delay. Both are stored in date-partitioned state tables,
    and new rows are joined only to the other side's partitions within the attribution window.
    """

    feeds = {
        "impressions": (
            "device_id",
            "campaign_id",
            "event_start_time",
            "unique_identifier",
        ),
        "conversions": ("maid", "campaign_id", "conversion_time"),
    }

    def __init__(
        self, warehouse: Warehouse, location: str, window_days: int = 7
    ) -> None:
        super().__init__(warehouse, location)
        self.window_days = window_days
        self.ads = self.ledger("ads", "day")
        self.conversions = self.ledger("conversions", "day")

    def prepare(self, impressions: DataFrame, conversions: DataFrame) -> DataFrame:
        streams = {
            True: impressions.withColumnsRenamed(
                {"device_id": "maid", "event_start_time": "at"}
            ),
            False: conversions.withColumnRenamed("conversion_time", "at"),
        }
        is_matchable = (
            is_valid_device_id("maid")
            & col("campaign_id").isNotNull()
            & col("at").isNotNull()
        )
        return (
            union_tagged(streams, "is_ad")
            .filter(is_matchable)
            .withColumn("day", utc_date("at"))
        )

    def apply(self, batch: DataFrame) -> None:
        conversion_key = [*DEVICE_CAMPAIGN_KEY, "at"]
        state_updates = [
            (self.ads, batch.filter("is_ad").drop("is_ad"), ["unique_identifier"]),
            (
                self.conversions,
                batch.filter("NOT is_ad").select(*conversion_key, "day"),
                conversion_key,
            ),
        ]
        map_concurrently(
            self.spark, lambda args: append_unseen_rows(*args), state_updates
        )

        ads_version = self.absorbed("ads")
        new_ads = self.ads.added_since(ads_version)
        new_conversions = self.conversions.added_since(self.absorbed("conversions"))
        candidate_conversions = self.conversions.read(
            partitions=self._within_window(new_ads.days, 1)
        )
        matches = self._match(self.ads.read(new_ads), candidate_conversions)
        if ads_version:
            processed_ads = self.ads.read(
                self.ads.version(ads_version),
                self._within_window(new_conversions.days, -1),
            )
            matches = matches.union(
                self._match(processed_ads, self.conversions.read(new_conversions))
            )
        self.result.noting(
            ads=new_ads.number, conversions=new_conversions.number
        ).append(matches)

    def _within_window(self, days: Iterable[date], direction: int) -> set[date]:
        return {
            day + timedelta(days=direction * offset)
            for day in days
            for offset in range(self.window_days + 1)
        }

    def _match(self, ads: DataFrame, conversions: DataFrame) -> DataFrame:
        """Range-join ads to conversions within the attribution window.

        Matching ads fall in the conversion's window-sized time bin or the previous one, so the bin is a join key.
        """
        window_micros = self.window_days * DAY
        time_bin = floor_to(unix_micros("at"), window_micros)
        ads = ads.withColumn("period", time_bin).withColumnRenamed(
            "at", "event_start_time"
        )
        conversions = conversions.withColumn(
            "period", explode(array(time_bin, time_bin - window_micros))
        )
        join_keys = [*DEVICE_CAMPAIGN_KEY, "period"]
        # Either side may be skewed by device. Salt the conversions first, then salt the ads within each salt bucket.
        if hot_keys := find_hot_keys(conversions, join_keys):
            conversions, ads = with_salt(
                conversions,
                ads,
                salt_bucket_count(hot_keys, join_keys),
                F.hash("at"),
                "lane",
            )
            join_keys.append("lane")
        joined_df = skew_join(
            ads, conversions, join_keys, spread_by=["unique_identifier"]
        )
        lag_expr = "unix_micros(at) - unix_micros(event_start_time)"
        return joined_df.filter(
            f"{lag_expr} BETWEEN 0 AND {window_micros}L"
        ).selectExpr(
            "unique_identifier",
            "at AS conversion_time",
            *DEVICE_CAMPAIGN_KEY,
            "event_start_time",
            f"({lag_expr}) DIV {SECOND} AS lag_seconds",
        )
