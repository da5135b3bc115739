"""Two NumPy kernels that run inside Spark tasks. Both process rows in chunks to bound memory use."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize these functions with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 4_000_000
MEMBER_CHUNK_ROWS = 50_000
MAX_BITMAP_WORDS = 4_000_000
WORDS_PER_STEP = 65_536


def _chunk_batches(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def count_shared_members(
    batches: Iterable[pa.RecordBatch], chunk_rows: int = MEMBER_CHUNK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Yield partial intersection counts for pairs of sets, given (member, set_number) rows sorted by member.

    Rows are converted to bitmaps in small chunks. Only the bitmaps are buffered, up to a fixed size, so that
    a small chunk size doesn't increase the number of partial counts.
    """
    buffer = []
    set_ids = np.empty(0, np.int64)
    num_words = 0
    for chunk in _chunk_by_member(batches, chunk_rows):
        members = (
            chunk["member"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        for chunk_set_ids, bitmaps in _build_bitmaps(
            members.astype(np.int64), chunk["set_number"].to_numpy()
        ):
            if (
                buffer
                and (num_words + len(bitmaps)) * len(np.union1d(set_ids, chunk_set_ids))
                > MAX_BITMAP_WORDS
            ):
                yield from _count_intersections(
                    set_ids, _drain_bitmaps(buffer, set_ids, num_words)
                )
                set_ids, num_words = chunk_set_ids, 0
            buffer.append((chunk_set_ids, bitmaps))
            set_ids = np.union1d(set_ids, chunk_set_ids)
            num_words = num_words + len(bitmaps)
    yield from _count_intersections(set_ids, _drain_bitmaps(buffer, set_ids, num_words))


def _chunk_by_member(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    remainder = None
    for chunk in _chunk_batches(batches, chunk_rows):
        table = chunk if remainder is None else pa.concat_tables([remainder, chunk])
        # Carry over the last member's rows, since they may continue in the next chunk.
        split_index = pc.index(table["member"], table["member"][-1]).as_py()
        if split_index:
            yield table.slice(0, split_index)
        remainder = table.slice(split_index)
    if remainder is not None:
        yield remainder


def _build_bitmaps(
    members: np.ndarray, set_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct set IDs and a bitmap matrix with one column per set and one bit per member."""
    members = members - members[0]
    unique_set_ids, columns = np.unique(set_ids, return_inverse=True)
    num_words = members[-1] // 64 + 1
    if num_words > 1 and num_words * len(unique_set_ids) > MAX_BITMAP_WORDS:
        split_index = np.searchsorted(members, num_words // 2 * 64)
        yield from _build_bitmaps(members[:split_index], set_ids[:split_index])
        yield from _build_bitmaps(members[split_index:], set_ids[split_index:])
        return
    bitmaps = np.zeros((num_words, len(unique_set_ids)), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (members // 64, columns),
        np.uint64(1) << (members % 64).astype(np.uint64),
    )
    yield unique_set_ids, bitmaps


def _drain_bitmaps(
    held: list[tuple[np.ndarray, np.ndarray]], set_ids: np.ndarray, words: int
) -> np.ndarray:
    """Merge the buffered bitmaps into one matrix with a column per set ID, emptying `held` in place."""
    stacked = np.zeros((words, len(set_ids)), np.uint64)
    while held:
        chunk_set_ids, bitmaps = held.pop()
        stacked[
            words - len(bitmaps) : words, np.searchsorted(set_ids, chunk_set_ids)
        ] = bitmaps
        words -= len(bitmaps)
    return stacked


def _count_intersections(
    set_ids: np.ndarray, bitmaps: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute the intersection size of each pair of sets with bitwise AND and popcount, 64 members at a time."""
    for column, set_id in enumerate(set_ids[:-1]):
        nonzero_words = np.flatnonzero(bitmaps[:, column])
        counts = np.zeros(len(set_ids) - column - 1, np.int64)
        step = max(1, WORDS_PER_STEP // len(counts))
        for start in range(0, len(nonzero_words), step):
            word_indices = nonzero_words[start : start + step]
            intersections = (
                bitmaps[word_indices, column + 1 :]
                & bitmaps[word_indices, column, None]
            )
            counts += np.bitwise_count(intersections).sum(axis=0, dtype=np.int64)
        offsets = np.flatnonzero(counts)
        if len(offsets):
            yield pa.record_batch(
                {
                    "low": np.full(len(offsets), set_id),
                    "high": set_ids[column + 1 + offsets],
                    "shared": counts[offsets],
                }
            )


def contract_edges(
    batches: Iterable[pa.RecordBatch], chunk_rows: int = CHUNK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of (high, low) edges, linking nodes to the minimum of their local component."""
    for chunk in _chunk_batches(batches, chunk_rows):
        nodes = (
            pa.chunked_array(chunk["high"].chunks + chunk["low"].chunks).unique().sort()
        )
        high, low = (
            pc.index_in(chunk[endpoint], nodes).to_numpy()
            for endpoint in ("high", "low")
        )
        root = np.arange(len(nodes))
        while (root[high] != root[low]).any():
            np.minimum.at(
                root,
                np.maximum(root[high], root[low]),
                np.minimum(root[high], root[low]),
            )
            while (root[root] != root).any():
                root = root[root]
        non_root_indices = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {
                "high": nodes.take(non_root_indices),
                "low": nodes.take(root[non_root_indices]),
            }
        )
