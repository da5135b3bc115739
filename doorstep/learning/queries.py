"""Household modelling queries that run against a warehouse or its raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, desc, lit, log, log1p

from doorstep.audiences.queries import LUXURY_CARS
from doorstep.audiences.selection import Topic, select_by_topics
from doorstep.environment import Location
from doorstep.learning.features import FEATURES, MEASURES
from doorstep.learning.lifestyles import cluster_households
from doorstep.learning.training import classify, regress
from doorstep.models.spine import ATTRIBUTES, LIST_ATTRIBUTES, with_attributes
from doorstep.operators.frames import row_count
from doorstep.operators.running import aggregate_preceding
from doorstep.plans.warehouse import Warehouse
from doorstep.reports.campaigns import aggregate_reached_households
from doorstep.sources import codebook
from doorstep.storage.scratch import materialize, materialize_large


def conversion_propensity(spark: SparkSession, location: Location) -> DataFrame:
    """Predict each exposed household's conversion probability from its attributes and ad exposure."""
    warehouse = Warehouse.at(spark, location)
    exposed = (
        aggregate_reached_households(warehouse.exposure("has_conversion"))
        .groupBy("household_id")
        .agg(
            bool_or("converted").alias("label"),
            log(F.sum("exposures")).alias("log_exposures"),
            log1p(count("campaign_id")).alias("log_campaigns"),
        )
    )
    households = materialize_large(exposed.join(warehouse.spine(), "household_id"))
    examples = materialize(
        with_attributes(households, warehouse.feed("consumer_attributes"), FEATURES)
    )
    scored = classify(examples, [*MEASURES, "log_exposures", "log_campaigns"]).report(
        "conversion propensity"
    )
    return scored.withColumnRenamed("label", "converted")


def lookalike_audience(
    spark: SparkSession,
    location: Location,
    topic: Topic = LUXURY_CARS,
    num_quantiles: int = 10,
) -> DataFrame:
    """Score households by similarity to a topic's audience and flag the top quantile of non-members as lookalikes."""
    warehouse = Warehouse.at(spark, location)
    members = select_by_topics(warehouse, [topic]).withColumn("label", lit(True))
    households = materialize_large(
        warehouse.spine().join(members, "household_id", "left").fillna({"label": False})
    )
    examples = materialize(
        with_attributes(households, warehouse.feed("consumer_attributes"), FEATURES)
    )
    scored = (
        classify(examples, list(MEASURES))
        .report("lookalike audience")
        .withColumnRenamed("label", "in_audience")
    )

    non_member_count = row_count(scored.filter("NOT in_audience"))
    order_by = [desc("score"), "household_id"]
    ranked = aggregate_preceding(
        scored.withColumn("one", lit(1)), ["in_audience"], order_by, F.sum, ahead="one"
    )
    is_lookalike = ~col("in_audience") & (
        coalesce("ahead", lit(0)) * num_quantiles < non_member_count
    )
    return ranked.select(*scored.columns, is_lookalike.alias("is_lookalike"))


def household_clusters(
    spark: SparkSession, location: Location, num_clusters: int = 8
) -> DataFrame:
    """Cluster households into lifestyle segments by their interests, children, vehicles and finances."""
    return cluster_households(
        Warehouse.at(spark, location).spine(*LIST_ATTRIBUTES),
        LIST_ATTRIBUTES,
        num_clusters,
    )


def income_imputation(spark: SparkSession, location: Location) -> DataFrame:
    """Return each household's income bucket, imputed from its other attributes where the income code is missing."""
    warehouse = Warehouse.at(spark, location)
    features = {
        name: decoder
        for name, decoder in FEATURES.items()
        if codebook.INCOME_COLUMN not in decoder.columns
    }
    columns = {"label": ATTRIBUTES["income_bucket"], **features}
    examples = materialize(
        with_attributes(
            warehouse.spine(), warehouse.feed("consumer_attributes"), columns
        )
    )
    buckets = [bucket for _, bucket in codebook.INCOMES.values()]
    predictions = regress(
        examples,
        [name for name in MEASURES if name in features],
        min(buckets),
        max(buckets),
    )
    return predictions.report("income imputation").selectExpr(
        "household_id",
        "label AS income_bucket",
        "is_holdout",
        "score AS predicted_bucket",
        "ifnull(label, score) AS filled_bucket",
    )
