"""Audience jobs that run against a location containing a warehouse or its raw feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from doorstep.audiences import export, insights, selection
from doorstep.audiences.selection import AudienceRule, Topic, has_label
from doorstep.environment import Location
from doorstep.models.spine import DEMOGRAPHICS
from doorstep.plans.documentation import PREVIEW, get_tagged_columns
from doorstep.plans.warehouse import Warehouse
from doorstep.storage.scratch import new_scratch_location

LUXURY_CARS = ("Automotive", "Luxury")
LUXURY_TRAVEL = ("Travel", "Luxury")

SAVED_AUDIENCES = (
    AudienceRule(
        "affluent_auto",
        "income >= 100000 AND home_ownership = 'Homeowner'",
        in_categories=["Automotive"],
    ),
    AudienceRule(
        "active_families",
        "presence_of_children = 1 AND "
        f"({has_label('general_interests', 'Fitness')} OR {has_label('sports_interests', 'Golf')})",
    ),
    AudienceRule("unreached_travel", "exposures = 0", in_categories=["Travel"]),
    AudienceRule("retarget", "exposures >= 3 AND converted_exposures = 0"),
)


def audience_by_category(
    spark: SparkSession, location: Location, category: str = "Automotive"
) -> DataFrame:
    """Return households with any segment in a top-level category."""
    return selection.select_by_topics(Warehouse.at(spark, location), [[category]])


def audience_by_subcategory(
    spark: SparkSession, location: Location, topic: str = "Luxury"
) -> DataFrame:
    """Return households in a second-level topic, with their count of matching segments per category."""
    members_df = Warehouse.at(spark, location).taxonomy_members(
        "category", "segment", where=col("l2") == topic
    )
    grouped = members_df.groupBy("household_id", col("category").alias("segment_l1"))
    return grouped.agg(count_distinct("segment").alias("segments"))


def audience_intersection(
    spark: SparkSession,
    location: Location,
    first: Topic = LUXURY_CARS,
    second: Topic = LUXURY_TRAVEL,
) -> DataFrame:
    """Return households that belong to both topics."""
    return selection.select_by_topics(Warehouse.at(spark, location), [first, second])


def audience_exclusion(
    spark: SparkSession,
    location: Location,
    included: Topic = LUXURY_CARS,
    excluded: Topic = LUXURY_TRAVEL,
) -> DataFrame:
    """Return households in the `included` topic but not in the `excluded` topic."""
    return selection.select_by_topics(
        Warehouse.at(spark, location), [included], none_of=[excluded]
    )


def audience_by_search(
    spark: SparkSession, location: Location, term: str = "luxury"
) -> DataFrame:
    """Return households in any segment whose name contains the search term, across all sources."""
    warehouse = Warehouse.at(spark, location)
    segments_df = selection.search_segments(warehouse.read("segment_lookup"), term)
    return selection.select_by_segments(warehouse, segments_df)


def audience_rule_batch(
    spark: SparkSession,
    location: Location,
    rules: Sequence[AudienceRule] = SAVED_AUDIENCES,
) -> DataFrame:
    """Return households matching saved audience rules on attributes, categories and ad exposure."""
    return selection.select_by_rules(Warehouse.at(spark, location), rules)


def audience_identity_export(
    spark: SparkSession,
    location: Location,
    category: str = "Automotive",
    target: str | None = None,
) -> DataFrame:
    """Export a category's IP addresses and device ids as CSV, and return the exported rows."""
    warehouse = Warehouse.at(spark, location)
    identities_df = export.get_targetable_identities(
        selection.select_by_topics(warehouse, [[category]]), warehouse.bridge()
    )
    return export.export_identities(
        identities_df, target or new_scratch_location(spark, "export")
    )


def audience_profile_index(spark: SparkSession, location: Location) -> DataFrame:
    """Return the demographic profile of each category's audience, indexed against all households."""
    warehouse = Warehouse.at(spark, location)
    members_df = warehouse.taxonomy_members("category").distinct()
    return insights.compute_profile_index(
        members_df, "category", warehouse.spine(*DEMOGRAPHICS), DEMOGRAPHICS
    )


def audience_preview_sample(
    spark: SparkSession, location: Location, size: int = 100
) -> DataFrame:
    """Return a deterministic sample of each category's audience, with the attributes tagged for previews."""
    warehouse = Warehouse.at(spark, location)
    preview_cols = get_tagged_columns("household_spine", PREVIEW)
    members_df = warehouse.taxonomy_members("category").distinct()
    return insights.preview(
        members_df, "category", warehouse.spine(*preview_cols), preview_cols, size
    )
