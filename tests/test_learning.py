"""Evaluate models on holdout households excluded from training."""

import math

import numpy as np
import pandas as pd
import pytest

from doorstep.learning import queries
from doorstep.learning.training import classify, regress
from doorstep.reports.sql import HOUSEHOLD_ATTRIBUTE_VALUES
from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.feeds import (
    make_impression,
    conversion,
    make_id_graph_row,
    generate_edge_case_feeds,
    make_person,
)


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.1")


def holdout_auc(scored_pdf: pd.DataFrame, label_col: str) -> float:
    assert scored_pdf.score.between(0, 1).all()
    assert (
        scored_pdf.is_holdout == scored_pdf.household_id.str.endswith(("0", "1"))
    ).all()
    holdout_pdf = scored_pdf[scored_pdf.is_holdout]
    num_positives = holdout_pdf[label_col].sum()
    return (
        holdout_pdf.score.rank()[holdout_pdf[label_col]].mean()
        - (num_positives + 1) / 2
    ) / (len(holdout_pdf) - num_positives)


def assert_top_decile_is_flagged(scored_pdf: pd.DataFrame) -> None:
    candidates_pdf = scored_pdf[~scored_pdf.in_audience].sort_values(
        ["score", "household_id"], ascending=[False, True]
    )
    assert set(scored_pdf.household_id[scored_pdf.is_lookalike]) == set(
        candidates_pdf.household_id[: math.ceil(len(candidates_pdf) / 10)]
    )


def test_propensity_holdout_auc_meets_threshold_and_matches_metadata(spark, sample):
    scored_df = queries.conversion_propensity(spark, sample)
    auc = holdout_auc(scored_df.toPandas(), "converted")
    assert auc >= 0.68
    assert scored_df.schema["score"].metadata["holdout_auc"] == pytest.approx(
        auc, abs=0.002
    )


def test_lookalikes_are_top_decile_outside_seed_audience(spark, sample):
    scored_pdf = queries.lookalike_audience(spark, sample).toPandas()
    assert holdout_auc(scored_pdf, "in_audience") >= 0.63
    assert_top_decile_is_flagged(scored_pdf)


def test_top_decile_is_exact_with_distributed_ranking(large_spark, feeds):
    assert_top_decile_is_flagged(
        queries.lookalike_audience(
            large_spark, feeds(**generate_edge_case_feeds(seed=7))
        ).toPandas()
    )


def test_score_ties_are_broken_by_lowest_household_id(spark, feeds):
    scored_df = queries.lookalike_audience(
        spark,
        feeds(id_graph_raw=[make_id_graph_row(f"h{n}", "a") for n in range(2, 13)]),
    )
    assert collect_sorted_rows(
        scored_df.filter("is_lookalike").select("household_id")
    ) == [("h10",), ("h11",)]


def test_income_imputation_outperforms_median_baseline(spark, sample):
    imputed_pdf = queries.income_imputation(spark, sample).toPandas()
    assert imputed_pdf.predicted_bucket.between(1, 7).all()
    assert (
        imputed_pdf.filled_bucket
        == imputed_pdf.income_bucket.fillna(imputed_pdf.predicted_bucket)
    ).all()
    holdout_pdf = imputed_pdf[imputed_pdf.is_holdout]
    training_median = imputed_pdf.income_bucket[~imputed_pdf.is_holdout].median()
    mae = (holdout_pdf.predicted_bucket - holdout_pdf.income_bucket).abs().mean()
    assert mae <= 0.65 * (training_median - holdout_pdf.income_bucket).abs().mean()


def test_holdout_income_does_not_leak_into_training_or_features(spark, feeds):
    def predict_income_buckets(holdout_code: str) -> list:
        consumers = [
            make_person(str(n), fin_fla_income=code, cfinet_asset_score=code)
            for n, code in enumerate("ABCDEFG", 2)
        ]
        location = feeds(
            id_graph_raw=[
                make_id_graph_row(f"h{n}", "a", luid=str(n)) for n in range(1, 10)
            ],
            consumer_attributes=[
                *consumers,
                make_person("1", fin_fla_income=holdout_code),
            ],
        )
        return collect_sorted_rows(
            queries.income_imputation(spark, location).select(
                "household_id", "predicted_bucket"
            )
        )

    assert predict_income_buckets("A") == predict_income_buckets("G")


def test_holdout_labels_do_not_affect_scores(frame):
    def compute_scores(flip_holdout_labels: bool) -> list:
        rows = [
            (
                f"h{n}",
                (n % 3 == 0) != (flip_holdout_labels and n % 10 < 2),
                str(n % 3),
                n % 7 or None,
            )
            for n in range(60)
        ]
        examples_df = frame(
            "household_id string, label boolean, flags string, age int", *rows
        )
        return collect_sorted_rows(
            classify(examples_df, ["age"]).rows.select("household_id", "score")
        )

    baseline_scores = compute_scores(False)
    assert len({score for _, score in baseline_scores}) > 1
    assert_same_rows(compute_scores(True), baseline_scores)


def test_predictions_are_constant_with_single_class_or_missing_training_labels(
    spark, frame, feeds
):
    location = feeds(
        id_graph_raw=[
            make_id_graph_row("h1", "holdout"),
            make_id_graph_row("h2", "training"),
        ],
        impressions=[
            make_impression("t1", "holdout"),
            make_impression("t2", "training"),
        ],
        conversions=[conversion("holdout")],
    )
    assert collect_sorted_rows(queries.conversion_propensity(spark, location)) == [
        ("h1", True, True, 0.0),
        ("h2", False, False, 0.0),
    ]
    examples_df = frame(
        "household_id string, label int, flags string", ("h1", 7, ""), ("h2", None, "")
    )
    assert collect_sorted_rows(regress(examples_df, [], 1, 7).rows.select("score")) == [
        (4,),
        (4,),
    ]


def compute_centroid_distances(
    location: str, clusters_pdf: pd.DataFrame
) -> tuple[pd.Series, float]:
    labels_pdf = pd.DataFrame(
        fetch_sql_rows(
            location,
            f"SELECT household_id, attribute || label FROM ({HOUSEHOLD_ATTRIBUTE_VALUES})",
        )
    )
    vectors = (
        labels_pdf.value_counts()
        .unstack(fill_value=0)
        .reindex(clusters_pdf.index, fill_value=0)
    )
    assert (clusters_pdf.labels == vectors.sum(axis=1)).all()
    squared_distances = (
        (vectors - vectors.groupby(clusters_pdf.cluster_id).transform("mean")) ** 2
    ).sum(axis=1)
    return squared_distances, ((vectors - vectors.mean()) ** 2).to_numpy().sum()


def test_household_clusters_have_lower_inertia_than_single_cluster(spark, sample):
    clusters_pdf = (
        queries.household_clusters(spark, sample).toPandas().set_index("household_id")
    )
    squared_distances, baseline_inertia = compute_centroid_distances(
        sample, clusters_pdf
    )
    assert set(clusters_pdf.cluster_id) == set(range(8))
    assert (
        np.allclose(clusters_pdf.distance, squared_distances)
        and squared_distances.sum() <= 0.9 * baseline_inertia
    )


@pytest.mark.parametrize("households", [0, 3])
def test_clustering_handles_fewer_distinct_households_than_clusters(
    spark, feeds, households
):
    clusters_df = queries.household_clusters(
        spark,
        feeds(
            id_graph_raw=[make_id_graph_row(f"h{n}", "a") for n in range(households)]
        ),
    )
    assert collect_sorted_rows(clusters_df) == [
        (f"h{n}", 0, 0, 0.0) for n in range(households)
    ]
