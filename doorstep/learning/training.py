"""Train regularized linear models on households and evaluate them on a holdout set.

Input examples have `household_id`, `label`, `flags` and measure columns, and should be materialized. To avoid
data leakage, all parameters, including the means used for imputation, are fitted on the training set only.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from doorstep.concurrency import map_concurrently
from doorstep.learning.features import FLAGS, build_multi_hot_encoder
from doorstep.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Deterministic 20% holdout split of the households.
IS_HOLDOUT = "right(household_id, 1) IN ('0', '1')"

# 25% of the training set, used to tune the regularization strength.
IS_VALIDATION = "pmod(xxhash64(household_id), 4) = 0"

# Candidate regularization strengths, as pseudo-counts of uninformative households. Their effect shrinks as data grows.
PRIORS = (10, 100, 1000, 10_000)


@dataclass(frozen=True)
class Predictions:
    """Scored examples (`household_id`, `label`, `is_holdout`, `score`) and their holdout metric."""

    rows: DataFrame
    metric: str
    quality: float | None

    def report(self, model_name: str) -> DataFrame:
        """Log the holdout metric and return the rows with the metric in the `score` column's metadata."""
        logger.info("%s: holdout %s is %s", model_name, self.metric, self.quality)
        return self.rows.withMetadata("score", {f"holdout_{self.metric}": self.quality})


@dataclass(frozen=True)
class _TrainingData:
    rows: DataFrame
    training: DataFrame
    size: int
    mean_label: float | None
    label_varies: bool


def _prepare_training_data(
    examples: DataFrame, measures: Sequence[str]
) -> _TrainingData:
    df = examples.withColumns(
        {"is_holdout": expr(IS_HOLDOUT), "target": col("label").cast("double")}
    )
    is_training = "NOT is_holdout AND target IS NOT NULL"
    train_count, mean_label, label_varies, *means = (
        df.filter(is_training)
        .selectExpr(
            "count(*)",
            "avg(target)",
            "min(target) < max(target)",
            *[f"avg({name})" for name in measures],
        )
        .first()
    )
    imputed = [
        f"ifnull(double({name}), {mean or 0.0}D) AS {name}"
        for name, mean in zip(measures, means, strict=True)
    ]
    df = df.selectExpr(
        "household_id",
        "label",
        "is_holdout",
        "target",
        "split(flags, ',') AS positions",
        *imputed,
    )
    df = build_multi_hot_encoder("positions", len(FLAGS), "indicators").transform(df)
    df = VectorAssembler(
        inputCols=["indicators", *measures], outputCol="features"
    ).transform(df)
    train_df = df.filter(is_training).selectExpr(
        "features", "target", f"{IS_VALIDATION} AS is_validation"
    )
    return _TrainingData(df, train_df, train_count, mean_label, bool(label_varies))


def _tune_and_fit(estimator: Estimator, data: _TrainingData, loss: Column) -> Model:
    """Select the regularization strength with the lowest validation loss, then refit on the full training set.

    The weakest regularization is preferred on ties, or when there is too little data to split.
    """
    train_df = materialize(data.training)
    fit_df = train_df.filter("NOT is_validation")
    validation_df = train_df.filter("is_validation")
    fit_count, can_fit = fit_df.selectExpr(
        "count(*)", "min(target) < max(target)"
    ).first()

    def compute_validation_loss(prior: int) -> float:
        model = estimator.fit(fit_df, {estimator.regParam: prior / fit_count})
        return model.transform(validation_df).select(F.sum(loss)).first()[0] or 0.0

    losses = (
        map_concurrently(train_df.sparkSession, compute_validation_loss, PRIORS)
        if can_fit
        else [0.0]
    )
    _, best_prior = min(zip(losses, PRIORS))
    return estimator.fit(train_df, {estimator.regParam: best_prior / data.size})


def _materialize_scores(df: DataFrame, score) -> DataFrame:
    return materialize(
        df.select("household_id", "label", "is_holdout", score.alias("score"))
    )


def classify(examples: DataFrame, measures: Sequence[str]) -> Predictions:
    """Predict the positive-class probability with logistic regression.

    Scores are constant unless the training set contains both classes.
    """
    data = _prepare_training_data(examples, measures)
    if not data.label_varies:
        return Predictions(
            _materialize_scores(data.rows, lit(data.mean_label or 0.0)), "auc", None
        )
    estimator = LogisticRegression(labelCol="target", maxIter=50, tol=1e-3)
    probabilities = vector_to_array("probability")
    model = _tune_and_fit(estimator, data, loss=(probabilities[1] - col("target")) ** 2)
    scored = _materialize_scores(model.transform(data.rows), probabilities[1])
    holdout_df = scored.filter("is_holdout").selectExpr(
        "double(label) AS label", "score"
    )
    has_both_classes = holdout_df.selectExpr("min(label) < max(label)").first()[0]
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(holdout_df)
        if has_both_classes
        else None
    )
    return Predictions(scored, "auc", auc)


def regress(
    examples: DataFrame, measures: Sequence[str], low: int, high: int
) -> Predictions:
    """Predict an integer in `[low, high]` with ridge regression, or the midpoint if the training set is empty."""
    data = _prepare_training_data(examples, measures)
    if data.label_varies:
        estimator = LinearRegression(labelCol="target", solver="normal")
        predicted = _tune_and_fit(
            estimator, data, loss=expr("power(prediction - target, 2)")
        ).transform(data.rows)
    else:
        predicted = data.rows.withColumn(
            "prediction", lit((low + high) / 2 if data.size == 0 else data.mean_label)
        )
    scored = _materialize_scores(
        predicted, expr(f"int(least(greatest(rint(prediction), {low}), {high}))")
    )
    mae = scored.filter("is_holdout").selectExpr("avg(abs(score - label))").first()[0]
    return Predictions(scored, "mean_absolute_error", mae)
