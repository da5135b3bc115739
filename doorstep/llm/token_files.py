"""Store token ids as Parquet list columns that a training job can read selectively.

A token dataset is a directory. `tokens/` holds one row per document in ascending id order, with one file per
shard, and `shards/` records each shard's offset in the global token sequence. Document ids and lengths are
separate columns, so they can be read without the tokens. Row groups and pages are small and indexed, so a
filter on `doc_id` reads only the matching pages.
"""

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from doorstep.llm.arrays import (
    Texts,
    byte_lookup_table,
    list_array,
    list_parts,
    lengths_to_offsets,
)
from doorstep.llm.batches import Batches, iter_slice_bounds, slice_batches
from doorstep.llm.frames import SMALL_BATCHES, select_ids_and_texts, settings
from doorstep.llm.words import WordCache
from doorstep.operators.sizing import broadcast_if_small

TOKENS_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, start long"
ENCODED_BYTES = 4 << 20
LIBRARY_CALL_BYTES = 1 << 14

VISIBLE = 1
BLANK = 2
ALPHANUMERIC = 4
STOP = 8
LINE_FEED = 16
BYTE_FLAGS = bytes(
    (
        VISIBLE * byte_lookup_table(bytes(range(ord("!"), ord("~") + 1)))
        + BLANK * byte_lookup_table(b" \n")
        + ALPHANUMERIC
        * byte_lookup_table((string.ascii_letters + string.digits).encode())
        + STOP * byte_lookup_table(b".,;:!?")
        + LINE_FEED * byte_lookup_table(b"\n")
    ).tolist()
)


@dataclass(frozen=True)
class FileLayout:
    """Parquet writer settings: token id encoding, row group size and page size.

    Dictionary encoding suits skewed token frequencies; delta encoding needs no dictionary and suits ids close in value.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_documents: int = 128

    def options(self) -> dict[str, str | int | bool]:
        return {
            "compression": "zstd",
            # The Parquet v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.encoding],
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
        }


@dataclass(frozen=True)
class TextEncoder:
    """Encodes documents using a `tokenizers` definition and an end-of-document token id.

    A plain byte-level BPE never merges across words, so `token_bytes` is set and each distinct word is encoded once.
    Other tokenizers encode full texts. A special token's string in the input is encoded as that token, unless
    `specials_as_text` is set.
    """

    definition: str
    end_id: int
    specials_as_text: bool
    token_bytes: np.ndarray | None

    @classmethod
    def load(
        cls, path: str, end_id: int, specials_as_text: bool = False
    ) -> "TextEncoder":
        """Load a tokenizer file from the machine that submits the job."""
        definition = Path(path).read_text(encoding="utf-8")
        return cls(
            definition, end_id, specials_as_text, _token_bytes(json.loads(definition))
        )

    def encode(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield batches with each document's token ids and its token `offset` within this task's output."""
        tokens_written = 0
        for batch in slice_batches(batches, limit=ENCODED_BYTES):
            texts = Texts.of(batch["text"])
            is_boundary = (
                np.zeros(len(texts.data), bool)
                if self.token_bytes is None
                else _word_starts(texts.data)
            )
            ids, offsets = list_parts(self._cache.tokenize(texts, is_boundary))
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = [
                batch["doc_id"],
                tokens_written + offsets[:-1],
                np.diff(offsets),
                list_array(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "offset", "n_tokens", "ids"])
            tokens_written += len(ids)

    @cached_property
    def _cache(self) -> WordCache:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return WordCache(lambda words: self._encode_distinct(tokenizer, words))

    def _encode_distinct(self, tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
        strings = words.cast(pa.large_string())
        if self.token_bytes is None:
            encodings = (
                tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in strings
            )
            return pa.array(
                (encoding.ids for encoding in encodings), pa.list_(pa.int32())
            )
        ids = []
        for start, end in iter_slice_bounds(strings, LIBRARY_CALL_BYTES):
            chunk = strings[start:end].to_pylist()
            ids += tokenizer.encode_batch_fast(
                [chunk], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        return list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids]), Texts.of(words).offsets
            ),
        )


def write_tokens(
    docs: DataFrame,
    encoder: TextEncoder,
    path: str,
    layout: FileLayout = FileLayout(),
    shards: int | None = None,
) -> None:
    """Tokenize texts without truncation, append `end_id` to each, and write them to a new directory in `doc_id` order.

    If `shards` is unset, Spark picks the shard count. The shard table is written last, so a partial write can't be read.
    Null or empty text produces only `end_id`. Null ids sort first, ties on id are broken by a hash of the text,
    and duplicate rows are kept. Other columns are ignored; empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_ids_and_texts(docs)
        .repartitionByRange(*([shards] if shards else []), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # A worker keeps its copy of a broadcast across tasks, so it reuses its first encoder and that encoder's word cache.
    encoder_cache = spark.sparkContext.broadcast({})
    tokens = sorted_docs.mapInArrow(
        lambda batches: encoder_cache.value.setdefault("encoder", encoder).encode(
            batches
        ),
        TOKENS_SCHEMA,
    )
    tokens = tokens.withColumn("shard", spark_partition_id())
    with settings(spark, SMALL_BATCHES):
        tokens.write.options(**layout.options()).parquet(f"{path}/tokens")

    shard_stats = (
        _read_token_files(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
        )
    )
    start_offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shard_stats.withColumn("start", start_offset).write.parquet(f"{path}/shards")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shard table: one row per file with its `doc_id` range, document and token counts, and start offset."""
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and `ids`. Unused columns are pruned."""
    shard_starts = broadcast_if_small(read_shards(spark, path).select("shard", "start"))
    joined = _read_token_files(spark, path).join(shard_starts, "shard")
    return joined.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")


def _read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{TOKENS_SCHEMA}, shard int").parquet(f"{path}/tokens")


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer regex splits regardless of wider context.

    These are a space or line feed after a visible character, `STOP` punctuation after a letter or digit, a visible
    character after a single line feed, and a space before a visible character.
    """
    flags = np.frombuffer(
        b"\0\0" + data.tobytes().translate(BYTE_FLAGS) + b"\0", np.uint8
    )

    def has_flag(flag: int, shift: int = 0) -> np.ndarray:
        return flags[2 + shift :][: len(data)] & flag > 0

    return (
        has_flag(BLANK) & has_flag(VISIBLE, -1)
        | has_flag(STOP) & has_flag(ALPHANUMERIC, -1)
        | has_flag(VISIBLE) & has_flag(LINE_FEED, -1) & has_flag(VISIBLE, -2)
        | (data == ord(" ")) & has_flag(VISIBLE, 1)
    )


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, or None unless the tokenizer is a byte-level BPE compatible with `_word_starts`."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        not definition["normalizer"]
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            BYTE_FLAGS[byte] & (BLANK | STOP)
            for token in added_tokens
            for byte in token["content"].encode()
        )
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
