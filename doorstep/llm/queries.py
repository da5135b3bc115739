"""Queries that run each corpus operator on a directory of `documents`, `labels` and `embeddings` tables."""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get

from doorstep.llm import mixing, pieces, search
from doorstep.llm.arrays import list_parts
from doorstep.llm.exact_duplicates import ExactDeduplicator
from doorstep.llm.frames import SMALL_BATCHES, settings
from doorstep.llm.labels import is_held_out, sample_training_data
from doorstep.llm.licenses import LicenseScan
from doorstep.llm.minhash import MinHash
from doorstep.llm.near_duplicates import find_near_duplicate_groups
from doorstep.llm.quality import fit_quality, quality_score
from doorstep.llm.repeats import remove_repeats
from doorstep.llm.token_files import TextEncoder, read_tokens, write_tokens
from doorstep.llm.toxicity import fit_toxicity
from doorstep.storage.scratch import materialize, new_scratch_location

# Maximum number of labelled documents used to train a classifier. All documents are still scored.
TRAINING_DOCUMENTS = 25_000
TOXIC_FROM = 0.5
GOOD_FROM = 0.3
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
# Source weights at the start and end of training. They average 5, 2 and 1; low-weight sources are upweighted over time.
CURRICULUM = mixing.round_robin_schedules([(7.0, 3.0), (2.0, 2.0), (0.5, 1.5)])


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Return the five nearest neighbours by quantised inner product for each embedding whose id is divisible by 50."""
    vectors_df = search.quantise_embeddings(
        read_table(spark, location, "embeddings"), scale=256
    )
    return search.top_k(
        search.build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def toxicity_scores(
    spark: SparkSession, location: str, max_documents: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """Score each document's toxicity with a model trained on up to `max_documents` labels outside the held-out fold."""
    docs_df = read_table(spark, location, "documents")
    labels_df = read_table(spark, location, "labels")
    model = fit_toxicity(
        sample_training_data(docs_df, labels_df, "toxic", max_documents)
    )
    return _predictions(docs_df, model.score("text"), TOXIC_FROM)


def quality_scores(
    spark: SparkSession, location: str, max_documents: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """Score each document's quality with a model trained on up to `max_documents` labels outside the held-out fold."""
    docs_df = read_table(spark, location, "documents")
    labels_df = read_table(spark, location, "labels")
    model = fit_quality(
        sample_training_data(docs_df, labels_df, "quality", max_documents)
    )
    return _predictions(docs_df, quality_score(model, "text"), GOOD_FROM)


def piece_encoding(
    spark: SparkSession, location: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, token count, and whether the ids decode to the original text."""
    model = pieces.load_model(tokenizer_file(PIECE_MODEL, tokenizers))
    encoded_df = pieces.encode(read_table(spark, location, "documents"), model)
    return encoded_df.selectExpr("*", "bigint(size(ids)) AS n_tokens")


def token_file_digests(
    spark: SparkSession, location: str, tokenizers: str | None = None
) -> DataFrame:
    """Write byte-level BPE token files, read them back, and return each document's offset, length and checksum."""
    encoder = TextEncoder.load(tokenizer_file(BYTE_TOKENIZER, tokenizers), END_ID)
    output_path = new_scratch_location(spark, "tokens")
    write_tokens(read_table(spark, location, "documents"), encoder, output_path)
    checksum = arrow_udf(_crc32_of_ids, "long")("ids")
    digests_df = read_tokens(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )
    with settings(spark, SMALL_BATCHES):
        return materialize(digests_df)


def license_scan(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's license phrases and the labels of the license notices matched by its text blocks."""
    return LicenseScan(read_table(spark, location, "documents")).summary()


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, location, "documents"), MinHash(percent=85)
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Return per-document statistics after removing 50-byte substrings that occur in earlier documents."""
    return remove_repeats(
        read_table(spark, location, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first position."""
    docs_df = read_table(spark, location, "documents")
    word_counts_df = materialize(
        docs_df.select("doc_id", "source", mixing.word_count("text").alias("words"))
    )
    plan_df = mixing.plan_curriculum(
        word_counts_df, CURRICULUM, col("words"), budget_share=1.0, max_epochs=3
    )
    return plan_df.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "document.source",
        "positions",
    ).orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Group documents with identical text and mark the highest id in each group as kept."""
    deduplicator = ExactDeduplicator(
        spark,
        f"{location}/documents.parquet",
        new_scratch_location(spark, "deduplication"),
    )
    return deduplicator.catch_up().selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def _predictions(docs_df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    token_ids, offsets = list_parts(lists)
    return pa.array(
        [
            zlib.crc32(ids.astype("<u4"))
            for ids in np.split(token_ids, offsets[1:])[:-1]
        ],
        pa.int64(),
    )
