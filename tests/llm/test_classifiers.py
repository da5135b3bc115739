import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from doorstep.llm import queries
from doorstep.llm.arrays import Texts
from doorstep.llm.labels import sample_training_data
from doorstep.llm.quality import fit_quality, quality_score
from doorstep.llm.rules import fit_rules
from doorstep.llm.text_statistics import measure
from doorstep.llm.toxicity import TrainingConfig, fit_toxicity
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, generate_text

SAMPLE_SCHEMA = "turn long, text string, label int"
SCORERS = {
    "toxicity": lambda train_df: fit_toxicity(train_df).score("text"),
    "quality": lambda train_df: quality_score(fit_quality(train_df), "text"),
}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_training_sample_is_capped_and_excludes_held_out_and_null_labels(docs, frame):
    corpus = docs([(n, str(n)) for n in range(40)] + [(1, "1 again"), (None, "no id")])
    labels = frame(
        "doc_id long, bad int",
        *[(n, 0) for n in range(1, 60)],
        (0, None),
        (1, 1),
        (None, 1),
    )
    full_sample = collect_sorted_rows(
        sample_training_data(corpus, labels, "bad", 1000).select("text", "label")
    )
    assert full_sample == sorted(
        (str(n), int(n == 1)) for n in range(1, 40) if not is_held_out(n)
    )
    assert sample_training_data(corpus, labels, "bad", 7).count() == 7


@pytest.mark.parametrize(
    "query, label, threshold, least_f1",
    [
        (queries.toxicity_scores, "toxic", 0.5, 0.85),
        (queries.quality_scores, "quality", 0.3, 0.99),
    ],
)
def test_held_out_f1_meets_minimum(spark, data_dir, query, label, threshold, least_f1):
    location = str(data_dir / "sf0.1")
    scored = query(spark, location).toPandas()
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    assert (scored.held_out == scored.doc_id.map(is_held_out)).all()
    assert (scored.predicted == (scored.score >= threshold)).all()
    holdout = scored[scored.held_out].merge(
        queries.read_table(spark, location, "labels").toPandas()
    )
    assert (
        2
        * (holdout.predicted * holdout[label]).sum()
        / (holdout.predicted + holdout[label]).sum()
        >= least_f1
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_ignore_held_out_labels_language_source_and_row_order(
    spark, data_dir, tmp_path, query
):
    location = str(data_dir / "sf0.001")
    flipped = {
        name: expr(f"IF(crc32(string(doc_id)) % 5 = 0, 1 - {name}, {name})")
        for name in ("toxic", "quality")
    }
    queries.read_table(spark, location, "labels").withColumns(flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = queries.read_table(spark, location, "documents").select("doc_id", "text")
    texts.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, location)
    )


@pytest.mark.parametrize("name", SCORERS)
def test_scores_edge_cases_with_empty_one_class_and_two_class_training_data(
    docs, frame, name
):
    corpus = docs(
        [
            *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)]),
            (None, "one"),
            (3, "one"),
        ]
    )
    examples = [
        (n, generate_text(n, 30) + "grr### " * 9 * (n % 2), n % 2) for n in range(20)
    ]

    def fit_and_score(*rows) -> dict:
        return dict(
            collect_sorted_rows(
                corpus.select("doc_id", SCORERS[name](frame(SAMPLE_SCHEMA, *rows)))
            )
        )

    assert set(fit_and_score().values()) == {0.5}
    assert max(fit_and_score((0, "", 0), (1, "", 0)).values()) < 0.5
    scores = fit_and_score(*examples)
    assert (
        scores[0] == scores[1]
        and scores[None] == scores[3]
        and all(0 <= score <= 1 for score in scores.values())
    )
    assert docs([]).select(SCORERS[name](frame(SAMPLE_SCHEMA))).isEmpty()


def test_latent_factors_learn_interactions_that_linear_weights_cannot(frame):
    """Each synthetic insult is toxic for only one group, so no single word predicts the label."""
    rng, rows = random.Random(1), []
    for index in range(600):
        insult, group = rng.randrange(2), rng.randrange(2)
        rows.append(
            (
                index,
                f"{['fop', 'gub'][insult]} {generate_text(index, 8)} {['wex', 'yim'][group]}",
                int(insult == group),
            )
        )

    def compute_accuracy(config: TrainingConfig) -> float:
        score = fit_toxicity(frame(SAMPLE_SCHEMA, *rows[:400]), config).score("text")
        return (
            frame(SAMPLE_SCHEMA, *rows[400:])
            .filter(F.round(score) == col("label"))
            .count()
            / 200
        )

    assert compute_accuracy(TrainingConfig()) > 0.95
    assert compute_accuracy(TrainingConfig(factors=0)) < 0.65


def test_detects_insult_at_end_of_long_text_and_fit_respects_max_entries(frame):
    train_df = frame(
        SAMPLE_SCHEMA, *[(n, "hello" + " fop" * (n % 2), n % 2) for n in range(200)]
    )
    texts = frame("text string", ("hello " * 300_000,), ("hello " * 300_000 + "FOP!",))
    clean_score, toxic_score = (
        row[0] for row in texts.select(fit_toxicity(train_df).score("text")).collect()
    )
    assert clean_score < 0.5 < toxic_score
    assert len(fit_toxicity(train_df, TrainingConfig(max_entries=3)).buckets) == 0


def test_lasso_selects_sparse_rules_that_evaluate_in_spark(spark):
    rng = np.random.default_rng(1)
    features = {name: rng.random(3000) for name in ("a", "b", "noise", "more_noise")}
    labels = ((features["a"] > 0.6) & (features["b"] <= 0.5)).astype(int)
    model = fit_rules(
        {name: values[:2000] for name, values in features.items()}, labels[:2000]
    )
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert len(model.weights) < 30 and {
        condition.feature for condition in top_rule
    } == {"a", "b"}
    assert " and " in str(model).splitlines()[1]
    scores = (
        spark.createDataFrame(pa.table(features))
        .select(model.probability(struct(*features)))
        .toArrow()[0]
    )
    assert (scores.to_numpy().round() == labels)[2000:].mean() > 0.99


def test_text_statistics_match_hand_computed_values():
    empty_stats, stats = measure(
        Texts.of(pa.array([None, "Go go go.\nStop 4#\nStop 4#"]))
    ).to_pylist()
    assert set(empty_stats.values()) == {0}
    word_stats = {
        "words": 7,
        "words_per_line": 7 / 3,
        "distinct_word_share": 4 / 7,
        "top_word_share": 2 / 7,
    }
    repetition_stats = {
        "stutter_share": 1 / 7,
        "distinct_pair_share": 6 / 7,
        "distinct_line_share": 2 / 3,
    }
    char_stats = {
        "finished_line_share": 1 / 3,
        "letter_word_share": 5 / 7,
        "upper_share": 3 / 25,
        "symbol_share": 2 / 25,
    }
    assert (word_stats | repetition_stats | char_stats).items() <= stats.items()


def test_text_statistics_are_computed_once_for_all_rules(docs, frame):
    model = fit_quality(
        frame(
            SAMPLE_SCHEMA,
            *[
                (n, generate_text(n, 30) + "#" * (n % 5), int(n % 5 in (1, 3)))
                for n in range(60)
            ],
        )
    )
    plan = get_physical_plan(
        docs([(1, "a")]).filter(quality_score(model, "text") > 0.3)
    )
    assert len(model.weights) > 1 and plan.count("over_slices") == 1
