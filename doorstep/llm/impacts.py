"""A shard of an impact-ordered index over integer vectors, with exact score-at-a-time search.

Each dimension has a posting list of the shard's rows, split into one *segment* per quantized level in descending
order of value. For a query, a segment's *impact* is its maximum contribution to a row's score. Segments are
processed in descending impact order (Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts", 2006).

No remaining dimension can contribute more than the next segment's impact, which gives each row an upper bound.
The k-th best exact score so far is a lower bound on the top-k scores. The search terminates early once these
bounds prune all but a few candidates, which are then rescored exactly.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from doorstep.llm.arrays import lengths_to_offsets, concat_ranges
from doorstep.llm.batches import iter_run_bounds

LEVELS = 64
IMPACT_BITS = 30
EXCLUDED_SCORE = -(1 << 62)
# Fractions of all postings to process before each early termination check.
CHECKS = np.array([0.5, 0.6, 0.7, 0.85, 1])
# Rescoring this fraction of the rows is cheaper than continuing to the next check.
RESCORED_SHARE = 0.1


def to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Build a matrix with one vector per row, truncated or zero-padded to `dimensions` columns."""
    lengths = np.minimum(np.diff(offsets), dimensions)
    matrix = np.zeros((len(lengths), dimensions), np.int64)
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


@dataclass(frozen=True)
class ImpactShard:
    """An index shard holding row `ids`, their `vectors` and per-dimension `postings`.

    `sizes` holds each segment's posting count; `highest` and `lowest` give its value range.
    """

    ids: np.ndarray
    vectors: np.ndarray
    postings: np.ndarray
    sizes: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "ImpactShard":
        values = vectors.T
        max_values = values.max(axis=1, keepdims=True)
        min_values = values.min(axis=1, keepdims=True)
        step = (max_values - min_values) // LEVELS + 1
        levels = ((max_values - values) // step).astype(np.uint8)
        highest = max_values - step * np.arange(LEVELS)
        sizes = np.array([np.bincount(row, minlength=LEVELS) for row in levels])
        return cls(
            ids,
            vectors,
            np.argsort(levels, axis=1, kind="stable"),
            sizes,
            highest,
            highest - step + 1,
        )

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and inner products of the top k non-excluded rows, breaking ties by ascending ID."""
        candidates = self.possible_members(query, k, excluded)
        scores = self.vectors[candidates] @ query
        top_k = np.lexsort((self.ids[candidates], -scores))[:k]
        return self.ids[candidates[top_k]], scores[top_k]

    def possible_members(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> np.ndarray:
        """Return the row indices of the top-k candidates that remain after pruning by score bounds."""
        num_rows, dimensions = self.vectors.shape
        impacts, scale = self._impacts(query)
        if num_rows - np.count_nonzero(excluded) <= k:
            return np.flatnonzero(~excluded)
        order = np.argsort(-impacts)
        stops = (
            np.searchsorted(
                np.cumsum(self.sizes.ravel()[order]), CHECKS * self.postings.size
            )
            + 1
        )
        # Each accumulator packs the sum of a row's impacts into its high bits and their count into its low bits.
        count_bits = dimensions.bit_length()
        accumulators = np.where(excluded, EXCLUDED_SCORE, 0)
        threshold = np.iinfo(np.int64).min
        for start, stop in pairwise([0, *stops]):
            self._accumulate(
                accumulators, np.sort(order[start:stop]), impacts << count_bits | 1
            )
            remaining_dims = dimensions - (accumulators & (1 << count_bits) - 1)
            upper_bounds = (accumulators >> count_bits) + remaining_dims * impacts[
                order[min(stop, len(order) - 1)]
            ]
            top_rows = np.argpartition(-upper_bounds, min(4 * k, num_rows - 1))[: 4 * k]
            threshold = max(
                threshold,
                np.sort(self.vectors[top_rows[~excluded[top_rows]]] @ query)[-k],
            )
            candidates = np.flatnonzero(upper_bounds >= threshold // scale)
            if len(candidates) <= max(k, RESCORED_SHARE * num_rows):
                break
        return candidates

    def _impacts(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the scaled segment impacts, rounded up, and the scale that keeps their sums within `IMPACT_BITS`."""
        max_abs_score = np.abs(query.astype(float)) @ np.maximum(
            self.highest[:, 0], -self.lowest[:, -1]
        )
        if max_abs_score >= 2.0**62:
            raise OverflowError("the inner products don't fit into 64 bits")
        scale = (int(max_abs_score) >> IMPACT_BITS) + 1
        exact_impacts = np.maximum(
            query[:, None] * self.highest, query[:, None] * self.lowest
        ).ravel()
        return -(-exact_impacts // scale), scale

    def _accumulate(
        self, accumulators: np.ndarray, segments: np.ndarray, increments: np.ndarray
    ) -> None:
        """Add each segment's increment to its rows' accumulators. Adjacent segments are read as a single slice."""
        sizes = self.sizes.ravel()
        offsets = lengths_to_offsets(self.sizes)
        postings = self.postings.ravel()
        for start, end in iter_run_bounds(segments - np.arange(len(segments))):
            first = segments[start]
            stop = segments[end - 1] + 1
            row_indices = postings[offsets[first] : offsets[stop]]
            np.add.at(
                accumulators,
                row_indices,
                increments[first:stop].repeat(sizes[first:stop]),
            )
