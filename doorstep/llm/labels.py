"""Shared helpers for document classifiers: holdout split, bounded training sample and logistic function."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from doorstep.llm.frames import select_ids_and_texts

FOLDS = 5


def is_held_out() -> Column:
    """Return whether `doc_id` is in the holdout fold (one of five, never used for training). False for null IDs."""
    return expr(f"ifnull(crc32(string(doc_id)) % {FOLDS} = 0, false)")


def sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` labelled texts outside the holdout fold, as `turn`, `text` and `label` (0 or 1).

    Documents with the lowest `turn` (a hash of the ID) are selected. Null labels are ignored, conflicting labels
    resolve to 1, and an ID with several texts uses the one that sorts first. Only the sampled IDs are broadcast.
    """
    texts = select_ids_and_texts(docs)
    labelled = labels.select(
        col("doc_id").cast("long"),
        (col(label_col).cast("int") > 0).cast("int").alias("label"),
    )
    labelled = (
        labelled.dropna()
        .filter(~is_held_out())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    candidates = labelled.join(texts, "doc_id", "left_semi").withColumn(
        "turn", xxhash64("doc_id")
    )
    sampled = texts.join(
        broadcast(candidates.orderBy("turn").limit(max_documents)), "doc_id"
    )
    return sampled.groupBy("turn", "label").agg(F.min("text").alias("text"))


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_margin(labels: np.ndarray) -> float:
    """Return the positive-class log odds, smoothed to be finite for single-class input and 0 for empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
