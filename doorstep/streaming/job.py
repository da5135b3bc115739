"""Base class and helpers for idempotent micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from doorstep.operators.frames import create_local_df
from doorstep.plans.warehouse import Warehouse
from doorstep.storage.merge import get_partition_values
from doorstep.storage.scratch import short_lived_scratch
from doorstep.storage.table import TableLayout, Table


class StreamJob(ABC):
    """A streaming job that maintains a `result` table and a checkpoint under `location`.

    `feeds` maps each input stream, in order, to the columns the job requires.

    Spark may replay a micro-batch after a restart, so `apply` must be idempotent. Stateful jobs append
    unseen rows to a state table (see `ledger`), which is itself idempotent, and record the last
    processed state table version with each version of the result.
    """

    feeds: ClassVar[Mapping[str, Sequence[str]]]
    layout: ClassVar[TableLayout] = TableLayout()

    def __init__(self, warehouse: Warehouse, location: str) -> None:
        self.spark = warehouse.spark
        self.location = location
        self.result = Table(self.spark, f"{location}/result", self.layout)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply row-level filters and projections that Spark can push down to the file scan."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Merge a micro-batch of prepared rows into the result table."""

    def read(self) -> DataFrame:
        return self.result.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 hour'. By default, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.prepare(*streams).writeStream.foreachBatch(self._on_batch)
        return (
            writer.option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        if not self.result.exists():
            self.apply(create_local_df(self.spark, [], self.prepare(*streams).schema))
        return self.read()

    def ledger(self, name: str, partition_col: str | None) -> Table:
        return Table(
            self.spark,
            f"{self.location}/{name}",
            TableLayout(partition_by=partition_col),
        )

    def absorbed(self, state_table_name: str) -> int:
        """Return the last state table version applied to the result, or 0 if there is no result yet."""
        return (
            self.result.version().notes[state_table_name] if self.result.exists() else 0
        )

    def _on_batch(self, batch: DataFrame, _batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            self.apply(batch)


def append_unseen_rows(table: Table, df: DataFrame, key: Sequence[str]) -> None:
    """Deduplicate rows by key and append those not already in the state table.

    Duplicates share a date partition, so only the partitions present in `df` are read.
    """
    new_df = df.dropDuplicates(list(key))
    if table.exists():
        new_df = new_df.join(
            table.read(partitions=get_partition_values(table, df)),
            list(key),
            "left_anti",
        )
    table.append(new_df)
