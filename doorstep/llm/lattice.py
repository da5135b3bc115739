"""Subword tokenization using a suffix array and a segmentation lattice.

The words in a batch are concatenated and indexed with a suffix array. A binary search finds the occurrences of
each vocabulary piece, and each occurrence becomes a lattice edge from its start to its end. The edges are sorted
by position and relaxed from left to right, vectorized across all words. The relaxation rule depends on the model:

- unigram: select the edge with the highest total score (Viterbi);
- BPE: select the edge if no merge would cross its boundary with the preceding selected edge. Exactly one path
  satisfies this at every boundary, and it matches the result of iterative BPE merging.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from doorstep.llm.arrays import Texts, list_array, lengths_to_offsets, concat_ranges
from doorstep.llm.batches import iter_slice_bounds, iter_run_bounds
from doorstep.llm.suffixes import occurrence_ranges, sort_suffixes

INDEXED_BYTES = 1 << 18
# This byte never occurs in valid UTF-8, so no piece can match across it.
SEPARATOR = 0xFF
MEMO_BITS = 21


@dataclass(frozen=True)
class Merges:
    """The merge history of each BPE piece, stored as consecutive states from `first_state`, one per merge.

    Each state records its `leftmost` and `rightmost` symbols and the score of its `next_merge`. `pairs` holds the
    sorted keys of all symbol pairs that merge into a piece, and `pair_scores` holds the scores of those pieces.
    """

    is_reachable: np.ndarray
    first_state: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    next_merge: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray

    @classmethod
    def trace(
        cls, piece_to_id: Mapping[str, int], scores: np.ndarray, unknown_id: int
    ) -> "Merges":
        """Record the BPE merges of each piece's characters, highest score first and leftmost on ties."""
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in piece_to_id.items()
        }
        is_reachable = np.zeros(len(scores), bool)
        first_state = np.zeros(len(scores), np.int64)
        states = [(unknown_id, unknown_id, -np.inf)]
        pairs = {len(scores) ** 2: -np.inf}
        for piece, piece_id in piece_to_id.items():
            first_state[piece_id], symbols = len(states), list(piece)
            while True:
                merge_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(merge_scores, default=-np.inf)
                states.append(
                    (piece_to_id[symbols[0]], piece_to_id[symbols[-1]], best_score)
                )
                if best_score == -np.inf:
                    break
                i = merge_scores.index(best_score)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            is_reachable[piece_id] = len(symbols) == 1
            for i in range(1, len(piece)):
                if piece[:i] in piece_to_id and piece[i:] in piece_to_id:
                    pairs[
                        piece_to_id[piece[:i]] * len(scores) + piece_to_id[piece[i:]]
                    ] = piece_scores[piece]
        return cls(
            is_reachable,
            first_state,
            *map(np.array, zip(*states)),
            *map(np.array, zip(*sorted(pairs.items())))
        )

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether BPE preserves the boundary of each adjacent pair, by replaying both merge histories."""
        is_compatible = np.ones(len(left_ids), bool)
        active = np.arange(len(left_ids))
        left = self.first_state[left_ids]
        right = self.first_state[right_ids]
        while len(active):
            keys = self.rightmost[left] * len(self.first_state) + self.leftmost[right]
            pair_indices = np.searchsorted(self.pairs, keys)
            boundary_scores = np.where(
                self.pairs[pair_indices] == keys,
                self.pair_scores[pair_indices],
                -np.inf,
            )
            left_scores = self.next_merge[left]
            right_scores = self.next_merge[right]
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_compatible[active[crosses_boundary]] = False
            pending = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_scores, right_scores) > -np.inf)
            )
            left_is_next = left_scores >= right_scores
            active = active[pending]
            left = (left + left_is_next)[pending]
            right = (right + ~left_is_next)[pending]
        return is_compatible


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's searchable `pieces` and their `ids`, the `scores` of all ids, and `merges` for a BPE model.

    An out-of-vocabulary character maps to its `byte_ids` if the model has byte fallback, or to `unknown` otherwise.
    """

    pieces: Texts
    ids: np.ndarray
    scores: np.ndarray
    unknown: int
    byte_ids: np.ndarray | None
    merges: Merges | None


class Segmenter:
    """Segments words within one task, caching the boundary checks for pairs of BPE pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._memo = np.full(1 << MEMO_BITS, -1)

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        batches = (
            Texts.of(words[start:end])
            for start, end in iter_slice_bounds(words, INDEXED_BYTES)
        )
        return pa.concat_arrays([self._segment(batch) for batch in batches])

    def _segment(self, words: Texts) -> pa.ListArray:
        data = np.insert(words.data, words.offsets[1:], SEPARATOR)
        starts, ends, piece_ids = self._edges(data)
        # Positions that no edge spans are cut points on every path, so the spans between them are relaxed in parallel.
        positions = np.arange(len(data) + 1)
        entering, leaving = (
            np.bincount(bounds, minlength=len(positions))
            for bounds in (starts + 1, ends)
        )
        is_cut_point = np.cumsum(entering - leaving) == 0
        depths = positions - np.maximum.accumulate(positions * is_cut_point)
        steps = depths.astype(np.min_scalar_type(depths.max()))[ends - 1]
        order = np.argsort(steps, kind="stable")
        starts, ends, piece_ids = starts[order], ends[order], piece_ids[order]

        relax = (
            self._relax_by_merges if self.vocabulary.merges else self._relax_by_scores
        )
        best_edges = relax(
            np.where(is_cut_point[starts], 0, starts),
            ends,
            piece_ids,
            list(iter_run_bounds(steps[order])),
        )
        token_ids = np.full(len(data), -1, np.int32)
        cursors = np.flatnonzero(is_cut_point[1:] & (data != SEPARATOR)) + 1
        while len(cursors):
            edges = best_edges[cursors]
            cursors = starts[edges]
            token_ids[cursors] = piece_ids[edges]
            cursors = cursors[~is_cut_point[cursors]]
        self._spell_unknown(data, token_ids)
        positions = np.flatnonzero(token_ids >= 0)
        return list_array(
            token_ids[positions],
            np.searchsorted(positions, words.offsets + np.arange(len(words) + 1)),
        )

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece occurrence and every out-of-vocabulary character."""
        vocabulary = self.vocabulary
        piece_lengths = np.diff(self.vocabulary.pieces.offsets)
        char_starts, widths = _char_spans(data)
        suffixes = char_starts[sort_suffixes(data, char_starts, piece_lengths.max())[0]]
        low, high = occurrence_ranges(data, suffixes, vocabulary.pieces)
        starts = suffixes[concat_ranges(low, high - low)]

        is_single_char = (
            np.diff(
                lengths_to_offsets(_is_char_start(vocabulary.pieces.data))[
                    vocabulary.pieces.offsets
                ]
            )
            == 1
        )
        is_piece = np.zeros(len(data), bool)
        is_piece[starts[np.repeat(is_single_char, high - low)]] = True
        is_unknown = ~is_piece[char_starts]
        return (
            np.concatenate([starts, char_starts[is_unknown]]),
            np.concatenate(
                [
                    starts + np.repeat(piece_lengths, high - low),
                    (char_starts + widths)[is_unknown],
                ]
            ),
            np.repeat(
                np.append(vocabulary.ids, vocabulary.unknown),
                np.append(high - low, is_unknown.sum()),
            ),
        )

    def _relax_by_scores(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        piece_ids: np.ndarray,
        step_bounds: list[tuple[int, int]],
    ) -> np.ndarray:
        """Return the last edge of the best path to each position, longest on ties. Start 0 marks a cut point."""
        best_scores = np.full(ends.max() + 1, -np.inf)
        best_edges = np.zeros(ends.max() + 1, np.int64)
        best_scores[0] = 0
        for low, high in step_bounds:
            path_scores = (
                best_scores[starts[low:high]]
                + self.vocabulary.scores[piece_ids[low:high]]
            )
            np.maximum.at(best_scores, ends[low:high], path_scores)
            selected = low + np.flatnonzero(path_scores == best_scores[ends[low:high]])
            selected = selected[np.argsort(-starts[selected])]
            best_edges[ends[selected]] = selected
        return best_edges

    def _relax_by_merges(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        piece_ids: np.ndarray,
        step_bounds: list[tuple[int, int]],
    ) -> np.ndarray:
        """Return the last edge of the BPE path to each position. Start 0 holds the unknown id, which never merges."""
        last_ids = np.full(ends.max() + 1, self.vocabulary.unknown)
        best_edges = np.zeros(ends.max() + 1, np.int64)
        for low, high in step_bounds:
            selected = low + np.flatnonzero(
                self._stay_apart(last_ids[starts[low:high]], piece_ids[low:high])
            )
            last_ids[ends[selected]], best_edges[ends[selected]] = (
                piece_ids[selected],
                selected,
            )
        return best_edges

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Memoize `Merges.stay_apart` in a fixed-size cache. An entry is a pair key with the result in its low bit."""
        keys = left_ids << 32 | right_ids << 1
        slots = keys * 0x2545F4914F6CDD1D >> 64 - MEMO_BITS
        entries = self._memo[slots]
        misses = np.flatnonzero(entries & ~1 != keys)
        if len(misses):
            encoded_keys = pa.array(keys[misses]).dictionary_encode()
            pairs = encoded_keys.dictionary.to_numpy()
            is_compatible = self.vocabulary.merges.stay_apart(
                pairs >> 32, (pairs & 0xFFFFFFFF) >> 1
            )
            self._memo[slots[misses]] = entries[misses] = (pairs | is_compatible)[
                encoded_keys.indices.to_numpy()
            ]
        return entries & 1

    def _spell_unknown(self, data: np.ndarray, token_ids: np.ndarray) -> None:
        """Apply byte fallback to unknown characters if available; otherwise collapse each run to one unknown id."""
        if (token_ids == self.vocabulary.unknown).any():
            char_starts, widths = _char_spans(data)
            is_unknown = token_ids[char_starts] == self.vocabulary.unknown
            positions = concat_ranges(char_starts[is_unknown], widths[is_unknown])
            if self.vocabulary.byte_ids is None:
                token_ids[positions[1:][np.diff(positions) == 1]] = -1
            else:
                token_ids[positions] = self.vocabulary.byte_ids[data[positions]]


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _char_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and width of every character, excluding separators."""
    starts = np.flatnonzero(_is_char_start(data))
    is_text = data[starts] != SEPARATOR
    return starts[is_text], np.diff(starts, append=len(data))[is_text]
