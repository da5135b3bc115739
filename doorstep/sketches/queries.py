"""Approximate queries over a location that holds a warehouse or its raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.environment import Location
from doorstep.models.profiles import PURCHASE_ATTRIBUTES
from doorstep.models.spine import with_attributes
from doorstep.plans.warehouse import Warehouse
from doorstep.sketches import distributions, reach, similarity
from doorstep.storage.scratch import new_scratch_location
from doorstep.storage.table import Table


def _write_and_reload(sketches: DataFrame, target: str | None) -> DataFrame:
    spark = sketches.sparkSession
    table = Table(spark, target or new_scratch_location(spark, "summaries"))
    table.replace(sketches)
    return table.read()


def approx_campaign_reach(
    spark: SparkSession, location: Location, target: str | None = None
) -> DataFrame:
    """Store a sketch per campaign and day, and estimate weekly, monthly and overall reach from them."""
    daily_sketches = reach.build_daily_reach_sketches(
        Warehouse.at(spark, location).exposure("event_date")
    )
    return reach.estimate_reach_by_period(_write_and_reload(daily_sketches, target))


def approx_audience_overlap(
    spark: SparkSession, location: Location, target: str | None = None
) -> DataFrame:
    """Store a sketch per category, and estimate the union and intersection size of each category pair."""
    sketches = reach.build_category_sketches(
        Warehouse.at(spark, location).taxonomy_members("category")
    )
    return reach.estimate_category_overlaps(_write_and_reload(sketches, target))


def approx_similar_segments(
    spark: SparkSession, location: Location, threshold: float = 0.5
) -> DataFrame:
    """Find segment pairs with similar household membership, within and across suppliers."""
    return similarity.find_similar_segments(
        Warehouse.at(spark, location).reusable("segment_fact"), threshold
    )


def approx_heavy_identities(
    spark: SparkSession, location: Location, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter IP addresses and device ids in the impression log, such as gateways, placeholders and bots."""
    impressions = Warehouse.at(spark, location).feed("impressions")
    return distributions.find_heavy_hitters(
        impressions, ["ip_address", "device_id"], min_share
    )


def approx_spend_quantiles(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate quantiles of household discretionary spend for each segment."""
    warehouse = Warehouse.at(spark, location)
    spend_attributes = {"spend": PURCHASE_ATTRIBUTES["total_discretionary_spend"]}
    household_spend = with_attributes(
        warehouse.spine(), warehouse.feed("consumer_attributes"), spend_attributes
    )
    return distributions.compute_spend_quantiles(
        warehouse.segment_members(), household_spend
    )
