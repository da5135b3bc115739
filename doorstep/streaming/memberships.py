"""Streaming jobs that read the taxonomy membership feed."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod, xxhash64

from doorstep.models import taxonomy
from doorstep.models.bridge import prefilter_by_identities
from doorstep.operators.sizing import get_shuffle_partitions
from doorstep.plans.tables import MEMBERSHIP_KEY
from doorstep.plans.warehouse import Warehouse
from doorstep.storage.merge import insert_missing_bucketed, get_partition_values
from doorstep.storage.scratch import materialize
from doorstep.storage.table import TableLayout
from doorstep.streaming.job import StreamJob

MEMBERSHIP = ("identity", "id_type", "segment")


class TaxonomySegments(StreamJob):
    """Maintain distinct household-segment pairs, using the bridge and taxonomy as of job start.

    The bucket count is fixed to the number of shuffle partitions at the time of the first batch.
    """

    feeds = {"taxonomy_memberships": (*MEMBERSHIP, "active_status")}

    def __init__(self, warehouse: Warehouse, location: str) -> None:
        super().__init__(warehouse, location)
        self.segments = warehouse.taxonomy()
        self.bridge = warehouse.bridge()
        buckets = (
            self.result.version().notes["buckets"]
            if self.result.exists()
            else get_shuffle_partitions(self.spark)
        )
        layout = TableLayout(cluster_by=MEMBERSHIP_KEY, gather=None, buckets=buckets)
        self.result = replace(self.result, layout=layout).noting(buckets=buckets)

    def prepare(self, memberships: DataFrame) -> DataFrame:
        return memberships.filter(taxonomy.IS_ACTIVE)

    def apply(self, batch: DataFrame) -> None:
        pairs = taxonomy.resolve_memberships(
            batch,
            self.segments,
            prefilter_by_identities(self.bridge, batch, "identity"),
        )
        insert_missing_bucketed(self.result, pairs)


class MembershipStatus(StreamJob):
    """Track each membership's current status, so deactivations take effect without a full refresh.

    The table is hash-partitioned by identity, and each batch is merged into the affected partitions.
    The number of `buckets` is fixed when the table is first written.
    """

    feeds = {"taxonomy_memberships": (*MEMBERSHIP, "active_status", "load_date")}
    layout = TableLayout(partition_by="bucket", gather=None)

    def __init__(self, warehouse: Warehouse, location: str, buckets: int = 64) -> None:
        super().__init__(warehouse, location)
        self.buckets = (
            self.result.version().notes["buckets"] if self.result.exists() else buckets
        )

    def prepare(self, memberships: DataFrame) -> DataFrame:
        return memberships.dropna(subset=list(MEMBERSHIP)).selectExpr(
            *MEMBERSHIP,
            f"ifnull({taxonomy.IS_ACTIVE}, false) AS is_active",
            "load_date AS first_load_date",
            "load_date AS last_load_date",
        )

    def apply(self, batch: DataFrame) -> None:
        # The merge is idempotent, so replaying a batch doesn't change the result.
        df = materialize(
            _resolve_latest_status(batch).withColumn(
                "bucket", pmod(F.hash("identity"), self.buckets)
            )
        )
        affected_partitions = get_partition_values(self.result, df)
        if self.result.exists():
            df = df.unionByName(self.result.read(partitions=affected_partitions))
        # The aggregation and the write share one shuffle. Salting spreads each bucket across several tasks.
        salt = pmod(
            xxhash64(*MEMBERSHIP),
            math.ceil(get_shuffle_partitions(self.spark) / self.buckets),
        )
        merged_df = _resolve_latest_status(
            df.withColumn("lane", salt).repartition("bucket", "lane"), "bucket", "lane"
        )
        self.result.noting(buckets=self.buckets).replace_partitions(
            merged_df.drop("lane"), affected_partitions
        )

    def read(self) -> DataFrame:
        return self.result.read().drop("bucket")


def _resolve_latest_status(statuses: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the latest status of each membership: active if any row on its latest load date is active.

    Row order and duplicates don't affect the result.
    """
    return statuses.groupBy(*partition_cols, *MEMBERSHIP).agg(
        expr("max(IF(is_active, last_load_date, NULL)) <=> max(last_load_date)").alias(
            "is_active"
        ),
        F.min("first_load_date").alias("first_load_date"),
        F.max("last_load_date").alias("last_load_date"),
    )
