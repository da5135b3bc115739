"""Batched shuffle for small records: each task packs its records for one destination into one compressed row.

In a large corpus, destinations outnumber a task's records, so each batch (`parcel`) would hold a single record.
To avoid this, batches are keyed by destination range and repacked into narrower ranges at each later stage.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from doorstep.llm.arrays import mix64
from doorstep.llm.batches import iter_run_bounds

SCHEMA = "key long, size long, parcel binary"
ARROW_SCHEMA = pa.schema({"key": pa.int64(), "size": pa.int64(), "parcel": pa.binary()})
FAN_OUT = 1024


@dataclass(frozen=True)
class ShufflePlan:
    """Routes records to `destinations` partitions in the fewest shuffles that pack at most `fan_out` batches at once.

    The `key` column holds each record's 0-based destination. `settle` is an optional combiner applied to
    co-located records before each stage. Records it leaves with a null key are distributed by a hash of `doc_id`,
    so that duplicates of a frequent record do not skew one partition.
    """

    destinations: int
    fan_out: int = FAN_OUT
    settle: Callable[[pa.Table], pa.Table] | None = None

    def __post_init__(self) -> None:
        if self.destinations < 1 or self.fan_out < 2:
            raise ValueError("a route needs a destination and a fan-out of at least 2")

    def send(self, records: pa.Table) -> pa.Table:
        """Pack records into batches for the first shuffle stage. Runs inside a task."""
        return self._address(records, range(self.destinations), self._widths()[0])

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Apply the intermediate shuffle stages and group all batches by destination."""
        for width, next_width in pairwise(self._widths()):
            packed_df = self._relay(packed_df, width, next_width)
        return packed_df.groupBy("key")

    def _widths(self) -> list[int]:
        """Return the number of destinations per batch at each stage, decreasing to 1."""
        n_stages = next(n for n in count(1) if self.fan_out**n >= self.destinations)
        stage_fan_out = math.ceil(self.destinations ** (1 / n_stages))
        return [stage_fan_out**stage for stage in reversed(range(n_stages))]

    def _relay(self, packed_df: DataFrame, width: int, next_width: int) -> DataFrame:
        def repack(rows: pa.Table) -> pa.Table:
            range_start = rows["key"][0].as_py() * width
            return self._address(
                unpack(rows), range(range_start, range_start + width), next_width
            )

        # Salt each range with as many values as it has destinations, so no group exceeds one destination's input size.
        salted_df = packed_df.withColumn("share", pmod(xxhash64("parcel"), width))
        return salted_df.groupBy("key", "share").applyInArrow(repack, SCHEMA)

    def _address(self, records: pa.Table, key_range: range, width: int) -> pa.Table:
        records = self.settle(records) if self.settle else records
        keys = records["key"]
        if keys.null_count:
            fallback_keys = key_range.start + mix64(records["doc_id"].to_numpy()) % len(
                key_range
            )
            keys = pc.coalesce(keys, fallback_keys.astype(np.int64))
        return pack(
            records if width > 1 else records.drop_columns("key"),
            keys.to_numpy() // width,
        )


def pack(records: pa.Table, keys: np.ndarray) -> pa.Table:
    """Serialize records into one row per key, holding the record count and the compressed records in input order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    records, keys = records.take(order), keys[order]
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    rows = []
    for start, end in iter_run_bounds(keys):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_table(records[start:end])
        rows.append(
            {
                "key": int(keys[start]),
                "size": end - start,
                "parcel": sink.getvalue().to_pybytes(),
            }
        )
    return pa.Table.from_pylist(rows, ARROW_SCHEMA)


def unpack(rows: pa.Table) -> pa.Table:
    """Deserialize one or more packed batches into a single table of records."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in rows["parcel"]
    ]
    return pa.concat_tables(tables).combine_chunks()
