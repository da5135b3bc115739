"""Shingling, MinHash sketching, and pairwise comparison of bounded document blocks within a task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from doorstep.llm import arrays
from doorstep.llm.arrays import (
    Texts,
    list_array,
    list_parts,
    random_odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
)
from doorstep.llm.batches import Batches, iter_run_bounds, slice_batches, rebatch_by_key

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, signature binary, buckets array<long>"
)
SET_SCHEMA = "node long, shingles array<long>"
EDGE_SCHEMA = "one long, other long"
ANY_BAND = -1
SIGNATURE_MISS_RATE = 1e-9
HASH_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose `shingle_words`-word shingle sets reach a Jaccard similarity of `percent` percent.

    A pair with similarity s shares no LSH bucket with probability (1 - s ** band_rows) ** bands. With the
    defaults, that is 3e-6 at 0.8, 7e-9 at 0.85 and 4e-13 at 0.9.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and the other settings positive"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def least_agreement(self) -> int:
        """Return a high-probability lower bound on the matching signature positions of a pair at the threshold."""
        n, p = self.hashes, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k for k, probability in enumerate(cdf) if probability > SIGNATURE_MISS_RATE
        )

    def shingle_sets(self, column: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than `shingle_words` produces one shingle, or an empty set if it has no words.
        """
        texts = Texts.of(column).lowered()
        starts, lengths, offsets = texts.words()
        word_counts = np.diff(offsets)
        padding = self.shingle_words - 1
        padded_offsets = lengths_to_offsets(word_counts + padding)
        word_hashes = np.zeros(padded_offsets[-1] + padding, np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = (
            arrays.span_hashes(texts.data, starts, lengths)
        )
        shingles = np.zeros(padded_offsets[-1], np.uint64)
        for position, multiplier in enumerate(
            random_odd_multipliers(self.shingle_words)
        ):
            shingles += word_hashes[position:][: len(shingles)] * multiplier
        sizes = np.maximum(word_counts - padding, word_counts > 0)
        sorted_shingles = (
            np.sort(shingles[offset : offset + size])
            for offset, size in zip(padded_offsets, sizes)
        )
        return [values[arrays.run_start_mask(values)] for values in sorted_shingles]

    def sketch(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each text's shingle count, set digest, signature (one byte per min-hash) and LSH bucket per band."""
        # Multiplying by an odd number and keeping the upper bits gives a universal hash family (multiply-shift).
        multipliers = random_odd_multipliers(self.hashes, seed=1)[:, None]
        for batch in slice_batches(batches):
            shingle_sets = self.shingle_sets(batch["text"])
            min_hashes = np.full(
                (len(shingle_sets), self.hashes), np.iinfo(np.uint64).max
            )
            for minima, shingles in zip(min_hashes, shingle_sets):
                for start in range(0, len(shingles), HASH_BATCH_SIZE):
                    np.minimum(
                        minima,
                        (multipliers * shingles[start : start + HASH_BATCH_SIZE]).min(
                            axis=1
                        ),
                        out=minima,
                    )
            min_hashes = arrays.mix64(min_hashes)
            buckets = min_hashes.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        sha256(shingles).digest()[:16] for shingles in shingle_sets
                    ],
                    "signature": [row.tobytes() for row in min_hashes.astype(np.uint8)],
                    "buckets": list_array(
                        buckets, np.arange(len(shingle_sets) + 1) * self.bands
                    ),
                }
            )

    def full_sets(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = self.shingle_sets(batch["text"])
            shingles = list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets([len(s) for s in shingle_sets]),
            )
            yield pa.record_batch({"node": batch["doc_id"], "shingles": shingles})

    def screen(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Keep the rows whose signature is similar to one on the other side of their block (keyed by `meeting`)."""
        for batch in rebatch_by_key(batches, "meeting"):
            sketches = _BlockSketches(batch, self)
            is_candidate = np.zeros(batch.num_rows, bool)
            for start, end in iter_run_bounds(batch["meeting"].to_numpy()):
                for row, candidates in sketches.likely_partners(start, end):
                    is_candidate[row] = is_candidate[candidates] = True
            yield batch.filter(is_candidate)

    def confirm(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Verify candidates by exact Jaccard similarity and emit a spanning forest of each block's matches."""
        for batch in rebatch_by_key(batches, "meeting"):
            sketches, (shingles, offsets) = _BlockSketches(batch, self), list_parts(
                batch["shingles"]
            )
            sizes, edges = np.diff(offsets), []
            for start, end in iter_run_bounds(batch["meeting"].to_numpy()):
                counter = _IntersectionCounter(shingles, offsets[start : end + 1])
                components = sketches.components[start:end]
                for row, candidates in sketches.likely_partners(start, end):
                    overlaps = counter.count(row - start, candidates - start)
                    matches = candidates[
                        100 * overlaps
                        >= self.percent * (sizes[row] + sizes[candidates] - overlaps)
                    ]
                    for other_component in set(sketches.components[matches].tolist()):
                        edges.append((sketches.components[row], other_component))
                        components[components == other_component] = sketches.components[
                            row
                        ]
            endpoints = np.array(edges, np.int64).reshape(-1, 2)
            yield pa.record_batch({"one": endpoints[:, 0], "other": endpoints[:, 1]})


class _BlockSketches:
    """Document sketches for a batch of comparison blocks.

    Within a block, every build-side row (`is_host`) is compared with every probe-side row (`is_guest`).
    """

    def __init__(self, batch: pa.RecordBatch, minhash: MinHash) -> None:
        self.signatures = Texts.of(batch["signature"]).data.reshape(-1, minhash.hashes)
        self.buckets = list_parts(batch["buckets"])[0].reshape(-1, minhash.bands)
        self.components, self.bands, self.is_host, self.is_guest = (
            batch[name].to_numpy(zero_copy_only=False, writable=True)
            for name in ("component", "band", "is_host", "is_guest")
        )
        self.least_agreement = minhash.least_agreement()

    def likely_partners(self, start: int, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each build row with the probe rows from other components that have a similar signature.

        A pair is only yielded for the first band it shares, unless the block uses `ANY_BAND`.
        """
        probe_rows = start + np.flatnonzero(self.is_guest[start:end])
        for row in start + np.flatnonzero(self.is_host[start:end]):
            probes = probe_rows[probe_rows > row] if self.is_guest[row] else probe_rows
            probes = probes[self.components[probes] != self.components[row]]
            probes = probes[
                (self.signatures[probes] == self.signatures[row]).sum(axis=1)
                >= self.least_agreement
            ]
            if len(probes) and self.bands[row] != ANY_BAND:
                probes = probes[
                    (self.buckets[probes] == self.buckets[row]).argmax(axis=1)
                    == self.bands[row]
                ]
            if len(probes):
                yield row, probes


class _IntersectionCounter:
    """Computes exact intersection sizes between the shingle sets of one block."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        unique_shingles, codes = np.unique(
            shingles[offsets[0] : offsets[-1]], return_inverse=True
        )
        self.sets = [codes[start:end] for start, end in pairwise(offsets - offsets[0])]
        self.marks = np.zeros(len(unique_shingles), bool)

    def count(self, build_row: int, probe_rows: np.ndarray) -> np.ndarray:
        self.marks[self.sets[build_row]] = True
        overlaps = np.array(
            [
                np.count_nonzero(self.marks[self.sets[probe_row]])
                for probe_row in probe_rows.tolist()
            ]
        )
        self.marks[self.sets[build_row]] = False
        return overlaps
