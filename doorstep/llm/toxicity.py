"""Toxicity scoring with a factorization machine over hashed terms (Rendle, "Factorization Machines", 2010).

Each term has a linear weight and a short vector of latent factors, and each pair of terms in a text contributes
the dot product of their vectors. An insult combined with a group's name can thus score higher than the two separately.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, desc, explode

from doorstep.llm import arrays
from doorstep.llm.arrays import Texts
from doorstep.llm.batches import make_text_udf
from doorstep.llm.labels import logistic, prior_margin
from doorstep.storage.scratch import materialize

SEPARATORS = arrays.WHITE_SPACE + string.punctuation.encode()
# Terms are whole words plus their prefixes of these lengths, which act as stems shared by inflected forms.
STEM_BYTES = (4, 7)
HASH_BITS = 22
MIN_TERM_DOCUMENTS = 2
TERMS_TYPE = "struct<buckets: array<int>, counts: array<int>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Training uses at most `max_entries` (document, term) pairs and the `max_terms` most predictive terms."""

    max_entries: int = 16_000_000
    max_terms: int = 2048
    factors: int = 4
    steps: int = 150
    rate: float = 0.1
    weight_penalty: float = 0.3
    factor_penalty: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class _DocumentTermMatrix:
    """A sparse document-term matrix in coordinate (COO) format."""

    documents: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entry_values, self.documents)


@dataclass(frozen=True)
class FactorizationMachine:
    """The hash `buckets` of the model's terms, and their `weights` and `factors` (one row per factor)."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full, untruncated text is toxic. Null or empty text is scored by the bias alone."""
        return make_text_udf(self._score, "double")(text)

    def margins(self, matrix: _DocumentTermMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's log odds and per-factor sums. Pairwise interactions total (sum^2 - sum of squares) / 2."""
        weighted_factors = self.factors[:, matrix.terms] * matrix.values
        factor_sums = np.array(
            [matrix.row_sums(factor) for factor in weighted_factors]
        ).reshape(len(weighted_factors), matrix.documents)
        entry_contributions = (
            self.weights[matrix.terms] * matrix.values
            - (weighted_factors**2).sum(axis=0) / 2
        )
        return (
            self.bias
            + matrix.row_sums(entry_contributions)
            + (factor_sums**2).sum(axis=0) / 2,
            factor_sums,
        )

    def _score(self, texts: Texts) -> pa.Array:
        rows, buckets = _hash_terms(texts)
        in_vocabulary = np.isin(buckets, self.buckets, kind="table")
        matrix = _build_term_matrix(
            len(texts),
            *_count_terms(rows[in_vocabulary], buckets[in_vocabulary]),
            self.buckets,
        )
        return pa.array(logistic(self.margins(matrix)[0]))


def fit_toxicity(
    sample: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit on the output of `labels.sample_training_data`. Spark extracts and selects terms; the driver optimizes the model.

    Whole documents are included in `turn` order until `max_entries` is reached. With only one class, every text
    scores towards that class; with no rows, every text scores 0.5. Ties between terms are broken by hash.
    """
    terms = make_text_udf(_term_lists, TERMS_TYPE)("text")
    features = materialize(
        sample.select("turn", "label", terms.alias("terms")).select(
            "turn", "label", "terms.*"
        )
    )
    documents = (
        features.select("turn", "label", F.size("buckets").alias("size"))
        .toArrow()
        .sort_by("turn")
    )
    sample_order, labels, sizes = (column.to_numpy() for column in documents.columns)
    num_included = np.searchsorted(
        np.cumsum(sizes, dtype=np.int64), config.max_entries, "right"
    )
    if num_included < len(sample_order):
        features = features.filter(col("turn") < int(sample_order[num_included]))
        labels = labels[:num_included]

    top_terms = (
        _select_top_terms(features, labels, config.max_terms)
        .toArrow()
        .sort_by("bucket")
    )
    vocabulary, chi_squared = (column.to_numpy() for column in top_terms.columns)
    known_terms = F.filter(
        arrays_zip("buckets", "counts"),
        lambda term: term["buckets"].isin(vocabulary.tolist()),
    )
    term_counts = (
        features.withColumn("known", known_terms)
        .select("turn", "known.buckets", "known.counts")
        .toArrow()
    )
    (buckets, offsets), (counts, _) = map(
        arrays.list_parts, term_counts.sort_by("turn").columns[1:]
    )
    matrix = _build_term_matrix(
        len(labels),
        np.repeat(np.arange(len(labels)), np.diff(offsets)),
        buckets,
        counts,
        vocabulary,
    )
    return _optimize(matrix, labels, vocabulary, chi_squared, config)


def _hash_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every word and stem."""
    texts = texts.lowered()
    starts, lengths, offsets = texts.words(SEPARATORS)
    word_rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    prefixes = arrays.uint64_windows(texts.data)[starts]
    rows = [word_rows]
    hashes = [arrays.span_hashes(texts.data, starts, lengths)]
    for size in STEM_BYTES:
        word_indices = np.flatnonzero(lengths >= size)
        rows.append(word_rows[word_indices])
        hashes.append(arrays.mix64(arrays.leading_bytes(prefixes[word_indices], size)))
    return np.concatenate(rows), (
        np.concatenate(hashes) >> np.uint64(64 - HASH_BITS)
    ).astype(np.int32)


def _count_terms(
    rows: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(rows << HASH_BITS | buckets, return_counts=True)
    return (
        pairs >> HASH_BITS,
        (pairs & (1 << HASH_BITS) - 1).astype(np.int32),
        counts.astype(np.int32),
    )


def _term_lists(texts: Texts) -> pa.Array:
    rows, buckets, counts = _count_terms(*_hash_terms(texts))
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    lists = [arrays.list_array(values, offsets) for values in (buckets, counts)]
    return pa.StructArray.from_arrays(lists, ["buckets", "counts"])


def _build_term_matrix(
    num_documents: int,
    rows: np.ndarray,
    buckets: np.ndarray,
    counts: np.ndarray,
    vocabulary: np.ndarray,
) -> _DocumentTermMatrix:
    """Build a matrix of saturated term frequencies: 1 for a single occurrence, approaching 2 for many."""
    return _DocumentTermMatrix(
        num_documents,
        rows.astype(np.intp),
        np.searchsorted(vocabulary, buckets),
        2 * counts / (counts + 1),
    )


def _select_top_terms(features: DataFrame, labels: np.ndarray, limit: int) -> DataFrame:
    """Select the buckets most associated with the label, returning their chi-squared statistic as `evidence`."""
    doc_count = col("documents")
    toxic_count = col("toxic")
    toxic_rate = float(logistic(prior_margin(labels)))
    pairs = features.select("label", explode("buckets").alias("bucket"))
    bucket_counts = pairs.groupBy("bucket").agg(
        count("*").alias("documents"), F.sum("label").alias("toxic")
    )
    variance = (
        doc_count * toxic_rate * (1 - toxic_rate) * (1 - doc_count / (len(labels) + 1))
    )
    chi_squared = (toxic_count - doc_count * toxic_rate) ** 2 / variance
    candidates = bucket_counts.filter(doc_count >= MIN_TERM_DOCUMENTS).select(
        "bucket", chi_squared.alias("evidence")
    )
    return candidates.orderBy(desc("evidence"), "bucket").limit(limit)


def _optimize(
    matrix: _DocumentTermMatrix,
    labels: np.ndarray,
    buckets: np.ndarray,
    chi_squared: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimize the logistic loss with Adam. Terms with a lower chi-squared score get a stronger L2 weight penalty."""
    num_terms = len(buckets)
    initial_factors = np.random.default_rng(config.seed).normal(
        0, 0.01, config.factors * num_terms
    )
    parameters = np.concatenate(
        [[prior_margin(labels)], np.zeros(num_terms), initial_factors]
    )
    noise_threshold = 2 * np.log(1 << HASH_BITS)
    penalties = np.concatenate(
        [
            [0],
            config.weight_penalty * (noise_threshold / (1 + chi_squared)) ** 4,
            np.full(len(initial_factors), config.factor_penalty),
        ]
    )

    def build_model() -> FactorizationMachine:
        weights, factors = np.split(parameters[1:], [num_terms])
        return FactorizationMachine(
            buckets, parameters[0], weights, factors.reshape(config.factors, num_terms)
        )

    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, config.steps + 1):
        gradient = _gradient(build_model(), matrix, labels) + penalties * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = config.rate * min(1, 2 * (1 - step / (config.steps + 1)))
        parameters -= (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-3)
        )
    return build_model()


def _gradient(
    model: FactorizationMachine, matrix: _DocumentTermMatrix, labels: np.ndarray
) -> np.ndarray:
    def sum_by_term(entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(matrix.terms, entry_values, len(model.buckets))

    margins, factor_sums = model.margins(matrix)
    errors = logistic(margins) - labels
    entry_gradients = errors[matrix.rows] * matrix.values
    self_interaction = sum_by_term(entry_gradients * matrix.values)
    factor_gradients = [
        sum_by_term(entry_gradients * total[matrix.rows]) - factor * self_interaction
        for total, factor in zip(factor_sums, model.factors)
    ]
    return np.concatenate(
        [[errors.sum()], sum_by_term(entry_gradients), *factor_gradients]
    )
