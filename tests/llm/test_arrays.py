"""Test the executor-side helpers against pure Python reference implementations."""

from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.arrays import Texts, span_hashes
from doorstep.llm.batches import slice_batches, rebatch_by_key
from doorstep.llm.suffixes import (
    longest_previous_factors,
    occurrence_ranges,
    sort_suffixes,
)

hypothesis_settings = settings(deadline=None, database=None)
repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"ababababa", b"\xff"]), min_size=1, max_size=25
).map(b"".join)


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab\0é \n", max_size=30), min_size=2))
def test_words_respect_text_boundaries_and_hash_without_collisions(values):
    texts = Texts.of(pa.array(values, pa.string())[1:])
    starts, lengths, offsets = texts.words()
    words = [
        texts.data[start : start + length].tobytes()
        for start, length in zip(starts, lengths)
    ]
    assert [words[a:b] for a, b in pairwise(offsets)] == [
        (value or "").encode().split() for value in values[1:]
    ]
    hashes = span_hashes(texts.data, starts, lengths).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@hypothesis_settings
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 9))
def test_rebatch_by_key_preserves_rows_without_splitting_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == sorted(keys) and sum(
        len(set(part)) for part in rebatched
    ) == len(set(keys))


def test_slice_batches_limits_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aaaa", None, "bbbb", "c" * 50, "d"]})
    parts = [part["text"].to_pylist() for part in slice_batches([batch], limit=10)]
    assert parts == [["aaaa", None, "bbbb"], ["c" * 50], ["d"]]


@hypothesis_settings
@given(repetitive_bytes, st.integers(1, 30))
def test_sort_suffixes_returns_suffix_and_lcp_arrays(text, depth):
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text)), depth
    )
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    assert lcp.tolist() == [0] + [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


@hypothesis_settings
@given(repetitive_bytes)
def test_longest_previous_factors_match_brute_force(text):
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text)), len(text) + 1
    )
    expected = [
        max((len(commonprefix([text[i:], text[j:]])) for j in range(i)), default=0)
        for i in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp).tolist() == expected


@hypothesis_settings
@given(
    repetitive_bytes,
    st.lists(
        repetitive_bytes.map(lambda pattern: pattern[:20]), min_size=1, max_size=5
    ),
)
def test_binary_search_finds_every_occurrence(text, patterns):
    data = np.frombuffer(text, np.uint8)
    suffix_array, _ = sort_suffixes(data, np.arange(len(text)), 20)
    for pattern, low, high in zip(
        patterns, *occurrence_ranges(data, suffix_array, Texts.of(pa.array(patterns)))
    ):
        assert sorted(suffix_array[low:high]) == [
            start for start in range(len(text)) if text.startswith(pattern, start)
        ]
