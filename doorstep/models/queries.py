"""Ad hoc builds of individual warehouse tables from the feeds at a location.

Each function writes its table to shared scratch space as a scheduled run would, runs the table's
data quality checks, and returns the stored rows.
"""

from pyspark.sql import DataFrame, SparkSession

from doorstep.environment import Location
from doorstep.models import taxonomy
from doorstep.plans.runs import run
from doorstep.plans.tables import MEMBERSHIP_TABLES
from doorstep.plans.warehouse import Warehouse


def _build(spark: SparkSession, location: Location, table_name: str) -> DataFrame:
    warehouse = Warehouse.one_off(spark, location)
    run(warehouse, select=[table_name])
    return warehouse.read(table_name)


def household_spine(spark: SparkSession, location: Location) -> DataFrame:
    """Build one row per household, with the decoded consumer record of its representative person."""
    return _build(spark, location, "household_spine")


def individual_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Build each household's demographics and interests, with defaults for unknown values."""
    return _build(spark, location, "individual_profile")


def household_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Build each household's profile of home ownership, income, children and home value."""
    return _build(spark, location, "household_profile")


def purchase_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Build each household's profile of purchase categories, spend levels, spend estimates and shopping habits."""
    return _build(spark, location, "purchase_profile")


def media_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Build each household's profile of streaming services, TV providers, devices, genres and viewing habits."""
    return _build(spark, location, "media_profile")


def spine_compatibility_view(
    spark: SparkSession,
    location: Location,
    household_column: str = "audience_id",
    group_column: str = "audience_hh_id",
) -> DataFrame:
    """Build the spine and read it through the catalog view that renames its ID columns for downstream consumers."""
    warehouse = Warehouse.one_off(
        spark,
        location,
        in_catalog=True,
        household_column=household_column,
        group_column=group_column,
    )
    run(
        warehouse,
        select=["household_spine", "spine_compatibility_view"],
        with_checks=False,
    )
    return spark.table(f"{warehouse.environment.database}.spine_compatibility_view")


def identity_bridge(spark: SparkSession, location: Location) -> DataFrame:
    """Build the distinct mappings from IP addresses and device IDs to households."""
    return _build(spark, location, "identity_bridge")


def persona_segments(spark: SparkSession, location: Location) -> DataFrame:
    """Build the mapping from each household to the persona segment of its representative person."""
    return _build(spark, location, "persona_segments")


def device_audience_copy(spark: SparkSession, location: Location) -> DataFrame:
    """Copy the current members of the supplier's named device audiences."""
    return _build(spark, location, "device_audience_copy")


def taxonomy_metadata(spark: SparkSession, location: Location) -> DataFrame:
    """Build the table of taxonomy segments, split into levels, and their parent-child links."""
    return _build(spark, location, "taxonomy_metadata")


def taxonomy_categories(spark: SparkSession, location: Location) -> DataFrame:
    """Build the taxonomy metadata and read its sorted top-level categories through a catalog view."""
    warehouse = Warehouse.one_off(spark, location, in_catalog=True)
    run(warehouse, select=["taxonomy_metadata", "taxonomy_categories"])
    return spark.table(f"{warehouse.environment.database}.taxonomy_categories")


def taxonomy_household_segments(spark: SparkSession, location: Location) -> DataFrame:
    """Resolve active memberships to households and store them as one table per ID type."""
    warehouse = Warehouse.one_off(spark, location)
    run(warehouse, select=list(MEMBERSHIP_TABLES.values()))
    return warehouse.memberships()


def taxonomy_leaf_segments(
    spark: SparkSession, location: Location, category: str | None = None
) -> DataFrame:
    """Return memberships in one or all categories, excluding each identity's implied parent segments. Not stored."""
    warehouse = Warehouse.at(spark, location)
    return taxonomy.resolve_leaf_memberships(
        warehouse.feed("taxonomy_memberships"),
        warehouse.read("taxonomy_metadata"),
        warehouse.bridge(),
        category,
    )


def known_identity_memberships(spark: SparkSession, location: Location) -> DataFrame:
    """Build a copy of the membership feed filtered to identities that belong to a household."""
    return _build(spark, location, "known_identity_memberships")


def segment_fact(spark: SparkSession, location: Location) -> DataFrame:
    """Build the fact table of household segment memberships across all four audience sources."""
    return _build(spark, location, "segment_fact")


def segment_lookup(spark: SparkSession, location: Location) -> DataFrame:
    """Build the lookup table of names, levels and descriptions for all segments."""
    return _build(spark, location, "segment_lookup")


def campaign_exposure(spark: SparkSession, location: Location) -> DataFrame:
    """Build one row per ad transaction matched to a household, with all log columns and a conversion flag."""
    return _build(spark, location, "campaign_exposure")


def conversion_household_match(spark: SparkSession, location: Location) -> DataFrame:
    """Return one row per converted household and campaign, matched by device with IP as fallback. Not stored."""
    return Warehouse.at(spark, location).converted()
