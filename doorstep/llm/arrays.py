"""NumPy helpers for the text and list columns of an Arrow batch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def random_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudo-random odd 64-bit multipliers that are reproducible across machines."""
    return mix64(np.arange(count) + (seed << 32)) | np.uint64(1)


def uint64_windows(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return sliding 8-byte windows over the zero-padded data as big-endian integers, preserving sort order."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=(1,))


def leading_bytes(windows: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Extract the first `num_bytes` bytes (must be at least 1) of each value from `uint64_windows`."""
    return windows >> (8 * (8 - np.minimum(num_bytes, 8))).astype(np.uint64)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    block_counts = (lengths + 7) // 8
    offsets = 8 * concat_ranges(0, block_counts)
    blocks = leading_bytes(
        uint64_windows(data)[np.repeat(starts, block_counts) + offsets],
        np.repeat(lengths, block_counts) - offsets,
    )
    sums = np.add.reduceat(
        mix64(blocks ^ mix64(offsets)), lengths_to_offsets(block_counts)[:-1]
    )
    return mix64(sums + lengths.astype(np.uint64))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_parts(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column. Null lists are treated as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


@dataclass(frozen=True)
class Texts:
    """Texts stored in a contiguous UTF-8 buffer: text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column. Nulls are treated as empty."""
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def words(
        self, separators: bytes = WHITE_SPACE
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split on separator bytes and return word starts, word lengths and per-text offsets into those arrays."""
        in_word = np.frombuffer(
            self.data.tobytes().translate((~byte_lookup_table(separators)).tobytes()),
            bool,
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return starts, ends - starts, np.searchsorted(starts, self.offsets)
