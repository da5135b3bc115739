"""Cache tokenization results per distinct word, since most words in a corpus are duplicates."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.llm.arrays import Texts, list_array

MAX_CACHE_BYTES = 64 << 20


class WordCache:
    """Caches the token ids that `encode` returns for each word. Cleared when it exceeds `MAX_CACHE_BYTES`."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode
        self._clear()

    def tokenize(self, texts: Texts, is_boundary: np.ndarray) -> pa.ListArray:
        """Return each text's token ids. `is_boundary` marks the bytes before which a split leaves the ids unchanged."""
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._clear()
        is_boundary = np.append(is_boundary, True)
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()
        cache_indices = self._places_of(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices)
        return list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, texts.offsets)],
        )

    def _places_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any cache misses."""
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(distinct_words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        return cache_indices

    def _clear(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )
