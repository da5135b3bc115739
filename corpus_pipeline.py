"""Convert raw documents to token ids: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes a session, the previous stage's output and the input table directory. Its result is persisted
before the next stage starts, so losing an executor recomputes at most part of one stage, and an interrupted run
can resume. A stage's scratch space is released as soon as its result is persisted.

Texts are processed without truncation, and null text is treated as empty. Columns other than `doc_id`, `text` and
`source` may have any name and content: they pass through unchanged until the last stage. Empty input produces
empty output.
"""

import argparse
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from doorstep import build_session
from doorstep.llm import mixing, pieces, queries
from doorstep.llm.exact_duplicates import drop_exact_duplicates
from doorstep.llm.frames import SMALL_BATCHES, with_row_positions, settings
from doorstep.llm.labels import sample_training_data
from doorstep.llm.minhash import MinHash
from doorstep.llm.near_duplicates import drop_near_duplicates
from doorstep.llm.quality import fit_quality, quality_score
from doorstep.storage.scratch import new_scratch_location, short_lived_scratch
from doorstep.storage.table import Table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Identical texts score the same; without labels, all rows are kept."""
    training_df = sample_training_data(
        docs,
        queries.read_table(spark, sf_dir, "labels"),
        "quality",
        queries.TRAINING_DOCUMENTS,
    )
    return docs.filter(
        quality_score(fit_quality(training_df), "text") >= queries.GOOD_FROM
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id. Null ids sort lowest."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Rows with no words or no id are always kept.
    """
    return drop_near_duplicates(docs, MinHash(percent=80, shingle_words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times according to the curriculum, and return the rows in training order.

    A null source is treated as a separate source, and rows with no words are never sampled.
    """
    return mixing.to_training_order(
        mixing.plan_curriculum(docs, queries.CURRICULUM, mixing.word_count("text"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training position (`place`) and token ids of every row, including repeats, verified by decoding."""
    model = pieces.load_model(queries.tokenizer_file(queries.PIECE_MODEL))
    return pieces.encode(with_row_positions(docs), model, carried=["place"])


STAGES = [
    ("quality_filter", keep_good_documents),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the token ids, with the training order in `place`.

    Each stage publishes a table under `output`, which defaults to a scratch location. A rerun skips stages that
    already completed with the same input file names. Use a new `output` after changing labels or settings.
    """
    output = output or new_scratch_location(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{output}/{name}")
        input_hash = _hash_input_file_names(docs)
        if not table.last_published_with(inputs=input_hash):
            with short_lived_scratch(spark), settings(spark, SMALL_BATCHES):
                table.noting(inputs=input_hash).replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


def _hash_input_file_names(stored: DataFrame) -> str:
    return sha256("\n".join(sorted(stored.inputFiles())).encode()).hexdigest()


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids in training order."
    )
    parser.add_argument(
        "source", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="where each stage's table goes; name it again to resume a stopped run",
    )
    args = parser.parse_args()
    encoded_df = run(build_session(), args.source, args.output)
    print(f"{encoded_df.count()} rows in {args.output}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
