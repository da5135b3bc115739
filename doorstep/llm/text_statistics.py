"""Language-agnostic text statistics for quality filtering."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from doorstep.llm import arrays
from doorstep.llm.arrays import Texts, byte_lookup_table
from doorstep.llm.batches import make_text_udf

BYTE_KINDS = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": arrays.WHITE_SPACE,
    "stop_share": b".,;:",
    "shout_share": b"!?",
    "symbol_share": b"#$%&*+<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
STATISTICS = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "short_word_share",
    "letter_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_pair_share",
    "distinct_line_share",
    "finished_line_share",
    *BYTE_KINDS,
)
SHORT_WORD_BYTES = 3
IS_LETTER = byte_lookup_table(
    string.ascii_letters.encode() + BYTE_KINDS["non_ascii_share"]
)
ENDS_SENTENCE = byte_lookup_table(b".!?\"'")


def text_statistics(text: Column | str) -> Column:
    """Compute a struct of `STATISTICS` over the full text. All fields are 0 for null or empty text."""
    return make_text_udf(
        measure, f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>"
    )(text)


def measure(texts: Texts) -> pa.StructArray:
    starts, lengths, word_offsets = texts.words()
    line_starts, line_lengths, line_offsets = texts.words(separators=b"\r\n")
    words = _TextSpans(word_offsets)
    lines = _TextSpans(line_offsets)
    hashes = arrays.span_hashes(texts.lowered().data, starts, lengths)
    previous_hashes = np.where(
        arrays.run_start_mask(words.rows), np.uint64(0), np.roll(hashes, 1)
    )
    distinct_word_share, top_word_share = words.variety(hashes)
    stats = {
        "words": words.counts,
        "bytes_per_word": words.mean(lengths),
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "short_word_share": words.mean(lengths <= SHORT_WORD_BYTES),
        "letter_word_share": words.mean(IS_LETTER[texts.data[starts]]),
        "distinct_word_share": distinct_word_share,
        "top_word_share": top_word_share,
        "stutter_share": words.mean(hashes == previous_hashes),
        "distinct_pair_share": words.variety(hashes ^ arrays.mix64(previous_hashes))[0],
        "distinct_line_share": lines.variety(
            arrays.span_hashes(texts.data, line_starts, line_lengths)
        )[0],
        "finished_line_share": lines.mean(
            ENDS_SENTENCE[texts.data[line_starts + line_lengths - 1]]
        ),
    }
    histograms = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(texts.data, texts.offsets[1:-1])
        ]
    )
    for name, byte_values in BYTE_KINDS.items():
        stats[name] = histograms[:, list(byte_values)].sum(axis=1) / np.maximum(
            np.diff(texts.offsets), 1
        )
    return pa.StructArray.from_arrays(
        [stats[name].astype(float) for name in STATISTICS], STATISTICS
    )


class _TextSpans:
    """Per-text aggregations over the word or line spans of a batch."""

    def __init__(self, offsets: np.ndarray) -> None:
        self.counts = np.diff(offsets)
        self.rows = np.repeat(np.arange(len(self.counts)), self.counts)

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def variety(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's fraction of distinct spans and the relative frequency of its most common span."""
        row_bits = np.uint64(len(self.counts).bit_length())
        is_run_start = arrays.run_start_mask(
            np.sort(self.rows.astype(np.uint64) << (64 - row_bits) | hashes >> row_bits)
        )
        run_starts = np.flatnonzero(is_run_start)
        max_counts = np.zeros_like(self.counts)
        np.maximum.at(
            max_counts, self.rows[run_starts], np.diff(run_starts, append=len(hashes))
        )
        return self.mean(is_run_start), max_counts / np.maximum(self.counts, 1)
