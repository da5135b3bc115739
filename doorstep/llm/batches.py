"""Helpers for slicing Arrow batches to bound per-task memory usage."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from doorstep.llm.arrays import Texts, lengths_to_offsets, run_start_mask

SLICE_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def iter_run_bounds(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the `(start, end)` bounds of each run of consecutive equal rows."""
    return pairwise(
        [*np.flatnonzero(run_start_mask(*columns)).tolist(), len(columns[0])]
    )


def iter_slice_bounds(
    column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges of about `limit` text bytes or list elements. Oversized values are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return iter_run_bounds(
        lengths_to_offsets(length_fn(column).fill_null(0).to_numpy() + 1)[:-1] // limit
    )


def slice_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches using `iter_slice_bounds` on `column`, releasing unused Arrow memory between slices."""
    for batch in batches:
        for start, end in iter_slice_bounds(batch[column], limit):
            yield batch[start:end]
            pa.default_memory_pool().release_unused()


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that all rows with the same key are in one batch."""
    buffered = []
    for batch in batches:
        if (
            last_group_start := batch.num_rows
            and pc.index(batch[key], batch[key][-1]).as_py()
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def make_text_udf(
    func: Callable[[Texts], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to a text column one slice at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(Texts.of(texts[start:end]))
                for start, end in iter_slice_bounds(texts)
            ]
        )

    return arrow_udf(apply_in_slices, return_type)
