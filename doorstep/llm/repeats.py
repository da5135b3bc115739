"""Exact substring deduplication across documents, using longest-previous-factor (LPF) arrays.

A corpus has too many suffixes to sort in one task, so they are partitioned into buckets that co-locate matches.
A *window* is the first `min_bytes` of a suffix, and its *anchor* (minimizer) is the minimum hash over its
substrings of about half that length. Identical windows have the same anchor. Adjacent windows usually do too,
so each such run is shuffled as a single *fragment* of text.

1. Shuffle only the anchors to find those shared by multiple documents. No other anchor can be part of a repeat.
2. Shuffle fragments with a shared anchor to that anchor's bucket, where a suffix array and its LPF array
   find the windows that also occur in an earlier document. Hashes are used only for partitioning; matches
   are determined by comparing bytes.
3. Shuffle the spans of those windows back to their documents and remove them.

Duplicate fragments are resolved by a combiner during the shuffle. To limit skew, the windows of a hot anchor
are partitioned individually.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, octet_length, xxhash64

from doorstep.llm import arrays, parcels
from doorstep.llm.arrays import Texts, lengths_to_offsets, concat_ranges, run_start_mask
from doorstep.llm.batches import (
    Batches,
    iter_slice_bounds,
    iter_run_bounds,
    slice_batches,
)
from doorstep.llm.frames import select_ids_and_texts
from doorstep.llm.parcels import FAN_OUT, ShufflePlan
from doorstep.llm.suffixes import longest_previous_factors, sort_suffixes
from doorstep.storage.scratch import materialize

GROUP_BYTES = 4 << 20
GROUPS_PER_ANCHOR_BUCKET = 4
BYTES_PER_FRAGMENT = 80
# Any anchor outside the million most frequent accounts for less than a millionth of the fragments.
MAX_HOT_ANCHORS = 1_000_000
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    group_bytes: int = GROUP_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that also occurs in a document with a smaller id.

    Each output row has `doc_id`, `n_bytes`, the maximal removed `spans` as half-open UTF-8 byte ranges, and
    the `kept` bytes, which may be split mid-character. Substrings are matched against the original input and
    never cross document boundaries. `group_bytes` sets how much text a task holds in memory, and `fan_out`
    how many shuffle parcels it splits that into; neither affects the result.

    Null text is treated as empty. Texts shorter than `min_bytes` and repeats within a single text are preserved.
    Rows with the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Texts are never truncated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_ids_and_texts(docs)
    total_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 1
    num_groups = math.ceil(total_bytes / group_bytes)
    to_groups = ShufflePlan(num_groups, fan_out)
    to_anchors = ShufflePlan(
        math.ceil(num_groups / GROUPS_PER_ANCHOR_BUCKET),
        fan_out,
        _deduplicate_anchor_occurrences,
    )
    stages = _ShuffleStages(min_bytes, group_bytes, to_groups)

    occurrences = to_anchors.deliver(
        texts.mapInArrow(
            lambda rows: stages.sight_anchors(rows, to_anchors), parcels.SCHEMA
        )
    )
    classified_anchors = materialize(
        occurrences.applyInArrow(lambda rows: stages.find_shared(rows), parcels.SCHEMA)
    )
    shared_anchors = classified_anchors.filter("parcel IS NOT NULL")
    num_buckets = math.ceil(
        (shared_anchors.select(F.sum("size")).first()[0] or 1) / stages.bucket_fragments
    )
    to_buckets = ShufflePlan(num_buckets, fan_out, _mark_duplicate_fragments)
    hot_anchors = (
        classified_anchors.filter("parcel IS NULL")
        .orderBy(desc("size"))
        .limit(MAX_HOT_ANCHORS)
    )
    hot_tags = docs.sparkSession.sparkContext.broadcast(
        hot_anchors.select("key").toArrow()["key"].to_numpy()
    )

    grouped = texts.withColumn(
        "key", stages.group_of(coalesce("doc_id", xxhash64("text")))
    ).groupBy("key")
    fragments = grouped.cogroup(to_groups.deliver(shared_anchors)).applyInArrow(
        lambda group, anchors: stages.deal_fragments(
            group, anchors, hot_tags.value, to_buckets
        ),
        parcels.SCHEMA,
    )
    spans = to_buckets.deliver(fragments).applyInArrow(
        lambda rows: stages.find_repeats(rows), parcels.SCHEMA
    )
    return grouped.cogroup(to_groups.deliver(spans)).applyInArrow(
        _remove_spans, RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _ShuffleStages:
    """The executor-side processing steps that run between shuffles."""

    min_bytes: int
    group_bytes: int
    to_groups: ShufflePlan

    @property
    def bucket_fragments(self) -> int:
        return math.ceil(self.group_bytes / BYTES_PER_FRAGMENT)

    def group_of(self, doc_ids: Column | np.ndarray) -> Column | np.ndarray:
        """Hash document ids to groups with one Lehmer generator step, which is identical in Spark and NumPy."""
        prime = 2**31 - 1
        return (doc_ids % prime + prime) * 48271 % prime % self.to_groups.destinations

    def sight_anchors(
        self, batches: Batches, plan: ShufflePlan
    ) -> Iterator[pa.RecordBatch]:
        """Emit each anchor occurrence with its document id, keyed by the anchor's bucket."""
        for batch in slice_batches(
            (batch.drop_null() for batch in batches), limit=self.group_bytes
        ):
            rows, _, _, anchors = _split_into_fragments(batch["text"], self.min_bytes)
            occurrences = {
                "key": _hash_to_bucket(anchors, plan),
                "doc_id": batch["doc_id"].to_numpy()[rows],
                "tag": anchors.astype(np.uint32),
                "count": np.ones(len(rows), np.int64),
            }
            yield from plan.send(pa.table(occurrences)).to_batches()

    def find_shared(self, rows: pa.Table) -> pa.Table:
        """Return parcels of shared anchors for each document group, plus one null-parcel row per hot anchor."""
        records = parcels.unpack(rows)
        tags, tag_indices = np.unique(records["tag"].to_numpy(), return_inverse=True)
        counts = records["count"].to_numpy()
        totals = np.bincount(tag_indices, counts).astype(np.int64)
        shared = records.select(["doc_id", "tag"]).filter(
            (counts == 0) | (totals[tag_indices] > 1)
        )
        is_hot = totals > self.bucket_fragments // 8
        hot_anchors = pa.table(
            [tags[is_hot], totals[is_hot], pa.nulls(is_hot.sum())],
            schema=parcels.ARROW_SCHEMA,
        )
        return pa.concat_tables(
            [
                self.to_groups.send(self._homeward(shared).drop_columns("doc_id")),
                hot_anchors,
            ]
        )

    def deal_fragments(
        self, group: pa.Table, shared: pa.Table, hot_tags: np.ndarray, plan: ShufflePlan
    ) -> pa.Table:
        """Partition a group's fragments into buckets, keeping only those with a shared anchor."""
        if not shared.num_rows:
            return parcels.ARROW_SCHEMA.empty_table()
        group = group.drop_null()
        texts = Texts.of(group["text"])
        doc_ids = group["doc_id"].to_numpy()
        rows, starts, lengths, anchors = _split_into_fragments(
            group["text"], self.min_bytes
        )
        tags = anchors.astype(np.uint32)
        is_shared = pc.is_in(tags, parcels.unpack(shared)["tag"]).to_numpy(
            zero_copy_only=False
        )
        is_hot = np.isin(tags, hot_tags)

        num_splits = is_shared * np.where(is_hot, lengths - self.min_bytes + 1, 1)
        starts = concat_ranges(starts, num_splits)
        rows, lengths, hashes, is_hot = (
            np.repeat(values, num_splits) for values in (rows, lengths, anchors, is_hot)
        )
        lengths[is_hot] = self.min_bytes
        buffer_offsets = texts.offsets[rows] + starts
        hashes[is_hot] = arrays.span_hashes(
            texts.data, buffer_offsets[is_hot], lengths[is_hot]
        )
        fragments = {
            "key": _hash_to_bucket(hashes, plan),
            "doc_id": doc_ids[rows],
            "checksum": _checksums(texts)[rows],
            "start": starts.astype(np.int32),
            "length": lengths.astype(np.int32),
            "text": _substrings(texts.data, buffer_offsets, lengths),
        }
        return plan.send(pa.table(fragments))

    def find_repeats(self, rows: pa.Table) -> pa.Table:
        """Find the duplicate spans in a bucket's fragments: runs of windows with a full-length previous factor."""
        records = parcels.unpack(rows)
        texts = Texts.of(records["text"])
        doc_ids = records["doc_id"].to_numpy()
        num_windows = np.maximum(np.diff(texts.offsets) - self.min_bytes + 1, 0)
        starts = concat_ranges(texts.offsets[:-1], num_windows)
        fragment_ids = np.repeat(np.arange(len(texts)), num_windows)
        order, lcp = sort_suffixes(texts.data, starts, self.min_bytes)
        lpf = np.empty_like(lcp)
        lpf[order] = longest_previous_factors(
            doc_ids[fragment_ids[order]], lcp, self.min_bytes
        )

        run_starts = np.flatnonzero(run_start_mask(fragment_ids, lpf))
        run_lengths = np.diff(run_starts, append=len(starts))[lpf[run_starts] > 0]
        run_starts = run_starts[lpf[run_starts] > 0]
        metadata = records.drop_columns("text")
        matches = metadata.take(fragment_ids[run_starts])
        span_starts = (
            matches["start"].to_numpy()
            + starts[run_starts]
            - texts.offsets[fragment_ids[run_starts]]
        )
        columns = [
            matches["doc_id"],
            matches["checksum"],
            span_starts,
            run_lengths + self.min_bytes - 1,
        ]
        spans = pa.concat_tables(
            [
                pa.table(columns, schema=metadata.schema),
                metadata.filter(num_windows == 0),
            ]
        )
        return self.to_groups.send(self._homeward(spans))

    def _homeward(self, records: pa.Table) -> pa.Table:
        """Add a shuffle key that routes each record to its document's group."""
        return records.append_column(
            "key", pa.array(self.group_of(records["doc_id"].to_numpy()))
        )


def _deduplicate_anchor_occurrences(sightings: pa.Table) -> pa.Table:
    """Keep one occurrence per anchor and document.

    An anchor's first row holds its total count. The others get a count of 0, which marks them as shared.
    """
    is_unresolved = sightings["key"].is_valid()
    buckets, doc_ids, tags, counts = (
        column.to_numpy() for column in sightings.filter(is_unresolved).columns
    )
    anchors = buckets << 32 | tags
    order = np.argsort(anchors, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(anchors[order]))
    is_duplicate = ~run_start_mask(anchors[order], doc_ids[order])
    totals = np.zeros_like(counts)
    totals[order[run_starts]] = np.add.reduceat(
        counts[order] - is_duplicate, run_starts
    )
    combined = pa.table(
        [pa.array(buckets, mask=totals == 0), doc_ids, tags, totals],
        schema=sightings.schema,
    )
    return pa.concat_tables(
        [
            combined.take(np.sort(order[~is_duplicate])),
            sightings.filter(pc.invert(is_unresolved)),
        ]
    )


def _mark_duplicate_fragments(fragments: pa.Table) -> pa.Table:
    """Mark fragments identical to one from an earlier document as duplicates by nulling their key and text."""
    encoded = (
        fragments["text"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    text_ids = encoded.indices.to_numpy()
    doc_ids = fragments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_ids, doc_ids)
    columns = dict(zip(fragments.column_names, fragments.columns))
    masked = {
        name: pc.if_else(doc_ids > min_doc_ids[text_ids], None, columns[name])
        for name in ("key", "text")
    }
    return pa.table(columns | masked)


def _hash_to_bucket(hashes: np.ndarray, plan: ShufflePlan) -> np.ndarray:
    """Map each hash's upper 32 bits to a bucket. The lower 32 bits (the tag) distinguish anchors within a bucket."""
    return (hashes >> np.uint64(32)).astype(np.int64) % plan.destinations


def _split_into_fragments(
    column: pa.Array | pa.ChunkedArray, min_bytes: int
) -> list[np.ndarray]:
    """Return the row index, start, length and anchor of each run of windows with the same anchor."""
    parts = []
    for first_row, end_row in iter_slice_bounds(column, 1 << 16):
        texts = Texts.of(column[first_row:end_row])
        anchors = _window_anchors(texts.data, min_bytes)
        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        rows = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
        lengths = (
            np.minimum(bounds[1:] + min_bytes - 1, texts.offsets[rows + 1])
            - bounds[:-1]
        )
        is_valid = lengths >= min_bytes
        rows = rows[is_valid]
        starts = bounds[:-1][is_valid]
        parts.append(
            (
                first_row + rows,
                starts - texts.offsets[rows],
                lengths[is_valid],
                arrays.mix64(anchors[starts]),
            )
        )
    return [np.concatenate(values) for values in zip(*parts)]


def _window_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the anchor of the window at each position: the minimum hash of the substrings it fully contains."""
    block_width = min(8, min_bytes)
    num_blocks = max(1, min_bytes // 16)
    num_candidates = min_bytes - block_width * num_blocks + 1
    block_hashes = arrays.mix64(
        arrays.leading_bytes(arrays.uint64_windows(data, min_bytes), block_width)
    )
    min_hashes = np.zeros(len(data) + num_candidates - 1, np.uint64)
    for block, multiplier in enumerate(arrays.random_odd_multipliers(num_blocks)):
        min_hashes += block_hashes[8 * block :][: len(min_hashes)] * multiplier
    num_covered = 1
    while step := min(num_covered, num_candidates - num_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step
    return min_hashes


def _substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    buf = data.tobytes()
    return pa.array(
        (
            buf[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ),
        pa.binary(),
    )


def _checksums(texts: Texts) -> np.ndarray:
    """Return the CRC-32 of each text, used to distinguish different texts with the same document id."""
    return np.array(
        [zlib.crc32(text) for text in np.split(texts.data, texts.offsets[1:-1])],
        np.uint32,
    )


def _remove_spans(group: pa.Table, found: pa.Table) -> pa.Table:
    """Merge the duplicate spans found in a group's documents and remove them from the text."""
    texts = Texts.of(group["text"])
    removed = (
        _covered_bytes(group, texts, parcels.unpack(found))
        if found.num_rows
        else np.zeros(len(texts.data), bool)
    )
    starts, lengths, span_offsets = Texts(removed.view(np.uint8), texts.offsets).words(
        separators=b"\0"
    )
    starts -= np.repeat(texts.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    deduplicated = Texts(
        texts.data[~removed], texts.offsets - lengths_to_offsets(lengths)[span_offsets]
    )
    return pa.table(
        {
            "doc_id": group["doc_id"],
            "n_bytes": np.diff(texts.offsets),
            "spans": arrays.list_array(spans, span_offsets),
            "kept": deduplicated.to_arrow().cast(pa.binary()),
        }
    )


def _covered_bytes(group: pa.Table, texts: Texts, spans: pa.Table) -> np.ndarray:
    spans = spans.sort_by([("doc_id", "ascending"), ("checksum", "ascending")])
    doc_ids, checksums, starts, lengths = (
        column.to_numpy() for column in spans.columns
    )
    rows_by_doc = {
        (doc_ids[start], checksums[start]): slice(start, end)
        for start, end in iter_run_bounds(doc_ids, checksums)
    }
    span_ends = np.zeros(len(texts.data), np.int32)
    for offset, doc_id, checksum in zip(
        texts.offsets, group["doc_id"].to_pylist(), _checksums(texts)
    ):
        if rows := rows_by_doc.get((doc_id, checksum)):
            np.maximum.at(
                span_ends,
                offset + starts[rows],
                (offset + starts[rows] + lengths[rows]).astype(np.int32),
            )
    return np.maximum.accumulate(span_ends) > np.arange(len(span_ends), dtype=np.int32)
