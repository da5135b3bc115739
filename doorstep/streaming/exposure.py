"""Incrementally update the exposure table from the ad log stream."""

from pyspark.sql import DataFrame

from doorstep.concurrency import map_concurrently
from doorstep.models import exposure
from doorstep.operators.narrowing import bloom_prefilter
from doorstep.plans.warehouse import Warehouse
from doorstep.storage.merge import upsert
from doorstep.storage.scratch import materialize
from doorstep.storage.table import TableLayout
from doorstep.streaming.job import StreamJob


class CampaignExposure(StreamJob):
    """Maintain one exposure per transaction without dropping late rows.

    Existing rows are re-ranked against batch entries for the same transaction, so a higher-ranked entry replaces
    a row even if its household or date differs. Households and conversions are snapshotted at job start.
    """

    feeds = {"impressions": exposure.LOG_COLUMNS}
    layout = TableLayout(partition_by="event_date", gather=None)

    def __init__(self, warehouse: Warehouse, location: str) -> None:
        super().__init__(warehouse, location)
        static_dfs = [warehouse.directory(), warehouse.converted()]
        self.directory, self.converted = map_concurrently(
            self.spark, materialize, static_dfs
        )

    def prepare(self, impressions: DataFrame) -> DataFrame:
        return impressions.filter("transaction_id IS NOT NULL")

    def apply(self, batch: DataFrame) -> None:
        # Micro-batches don't support column pruning, so materialize the few columns that are read repeatedly.
        entries = materialize(batch.select(*exposure.RESOLUTION_COLUMNS))
        if not self.result.exists():
            self.result.replace(
                exposure.complete_exposures(
                    self._resolve(entries), batch, self.converted, entries
                )
            )
            return
        existing_df = bloom_prefilter(
            self.result.read().select(*exposure.RESOLUTION_COLUMNS),
            entries,
            ["transaction_id"],
        )
        matched_df = materialize(
            existing_df.join(
                entries.select("transaction_id").distinct(),
                "transaction_id",
                "left_semi",
            )
        )
        changed_df = self._resolve(entries.unionByName(matched_df)).join(
            matched_df, "unique_identifier", "left_anti"
        )
        exposures = exposure.complete_exposures(
            changed_df, batch, self.converted, entries
        )
        upsert(self.result, exposures, ["transaction_id"], matched_df)

    def _resolve(self, entries: DataFrame) -> DataFrame:
        return exposure.resolve_impressions(
            entries, exposure.prefilter_directory(entries, self.directory)
        )
