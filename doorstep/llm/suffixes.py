"""Suffix array operations on the bytes within a single task."""

import numpy as np

from doorstep.llm.arrays import Texts, uint64_windows, leading_bytes

POWERS_OF_256 = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes.

    Returns the sort order, as indexes into `starts`, and the longest common prefix (LCP) length of each suffix
    with its predecessor, capped at `depth`. Each pass compares eight more bytes of the suffixes that are still tied.
    """
    windows = uint64_windows(data, depth)
    order = np.arange(len(starts))
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    active = np.arange(len(starts))
    for offset in range(0, depth, 8):
        width = min(8, depth - offset)
        keys = leading_bytes(windows[starts[order[active]] + offset], width)
        is_tied = lcp[active] == depth
        targets, sources = _sort_within_ties(keys, is_tied)
        order[active[targets]], keys[targets] = order[active[sources]], keys[sources]
        resolved = np.flatnonzero(is_tied[1:] & (keys[1:] != keys[:-1])) + 1
        trailing_bytes = np.searchsorted(
            POWERS_OF_256, keys[resolved] ^ keys[resolved - 1], "right"
        )
        lcp[active[resolved]] = offset + width - trailing_bytes
        is_tied[resolved] = False
        active = active[is_tied | np.roll(is_tied, -1)]
    return order, lcp


def _sort_within_ties(
    keys: np.ndarray, is_tied: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target and source indexes that sort each tied group by key, skipping groups already in order."""
    group_ids = np.cumsum(~is_tied)
    is_unsorted = np.zeros(len(keys) + 1, bool)
    is_unsorted[group_ids[1:][is_tied[1:] & (keys[1:] < keys[:-1])]] = True
    targets = np.flatnonzero(is_unsorted[group_ids])
    by_key = targets[np.argsort(keys[targets])]
    by_group = np.sort(group_ids[by_key] << 32 | np.arange(len(targets))) & 0xFFFFFFFF
    return targets, by_key[by_group]


def occurrence_ranges(
    data: np.ndarray, suffixes: np.ndarray, patterns: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a suffix array for the range of suffixes that start with each pattern."""
    lengths = np.diff(patterns.offsets)
    windows = uint64_windows(data, lengths.max())
    pattern_windows = uint64_windows(patterns.data)
    low = np.zeros(len(patterns), np.int64)
    high = np.full(len(patterns), len(suffixes))

    def bisect(active: np.ndarray, offset: int, compare: np.ufunc) -> np.ndarray:
        width = lengths[active] - offset
        search_keys = leading_bytes(
            pattern_windows[patterns.offsets[active] + offset], width
        )
        left, right = low[active], high[active]
        while (is_searching := left < right).any():
            middle = np.minimum((left + right) // 2, len(suffixes) - 1)
            is_before = compare(
                leading_bytes(windows[suffixes[middle] + offset], width), search_keys
            )
            left = np.where(is_searching & is_before, middle + 1, left)
            right = np.where(is_searching & ~is_before, middle, right)
        return left

    for offset in range(0, lengths.max(), 8):
        active = np.flatnonzero((lengths > offset) & (low < high))
        low[active], high[active] = bisect(active, offset, np.less), bisect(
            active, offset, np.less_equal
        )
    return low, high


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each sorted suffix's longest match length with a suffix at a smaller position, or 0 if below `min_length`.

    The longest match is with the previous or the next smaller position in suffix order (Crochemore and Ilie,
    "Computing Longest Previous Factor in Linear Time and Applications", 2008).
    """
    previous_lengths = _match_with_previous_smaller(positions, lcp, min_length)
    next_lengths = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(previous_lengths, next_lengths[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find each suffix's previous smaller position by pointer jumping, and return the minimum LCP along the path."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            pointers[skipped],
        )
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
