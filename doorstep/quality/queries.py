"""Data quality audits of the supplier feeds at a location. Violations are reported without failing the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from doorstep.environment import Location
from doorstep.functions.identities import ID_TYPES
from doorstep.functions.measures import total
from doorstep.functions.times import utc_date
from doorstep.operators.frames import union_all, union_tagged
from doorstep.plans.warehouse import Warehouse
from doorstep.quality.checks import (
    count_by,
    is_unexpected,
    find_orphan_keys,
    range_violation,
    find_duplicate_keys,
)
from doorstep.sources import codebook

LARGE_FEEDS = (
    "id_graph_raw",
    "consumer_attributes",
    "impressions",
    "conversions",
    "taxonomy_memberships",
    "viewing_segments",
    "device_audiences",
)

UNIQUE_KEYS = {
    "impressions": ("transaction_id",),
    "id_graph_raw": ("identity", "id_type", "hh_id"),
    "taxonomy_memberships": ("identity", "id_type", "segment"),
    "viewing_segments": ("ip_address", "segment_id"),
    "device_audiences": ("device_id", "audience_name"),
}

ACCEPTED_VALUES = {
    "id_graph_raw": {"id_type": ID_TYPES},
    "taxonomy_memberships": {"id_type": ID_TYPES, "active_status": ("true", "false")},
    "consumer_attributes": {
        codebook.INCOME_COLUMN: tuple(codebook.INCOMES),
        codebook.NET_WORTH_COLUMN: tuple(codebook.NET_WORTHS),
        codebook.HOME_OWNERSHIP_COLUMN: tuple(codebook.HOME_OWNERSHIP),
    },
}

# Inclusive bounds for impression log columns, as SQL expressions.
ACCEPTED_RANGES = {
    "revenue": ("0", "1"),
    "net_value": ("0", "revenue"),
    "creative_duration": ("1", "max_duration"),
    "event_end_time": ("event_start_time", "NULL"),
}

# Maps each foreign key (feed, column) to the (feed, column) it references.
FOREIGN_KEYS = {
    ("id_graph_raw", "luid"): ("consumer_attributes", codebook.PERSON_KEY),
    ("taxonomy_memberships", "segment"): ("taxonomy_raw", "segment"),
    ("consumer_attributes", codebook.PERSONA_COLUMN): ("persona_codes", "persona_code"),
    ("impressions", "placement_id"): ("placement_mapping", "server_placement_id"),
    ("conversions", "campaign_id"): ("impressions", "campaign_id"),
}


def check_unique_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Return duplicate keys per feed. Nulls are ignored in single-column keys but compared in composite keys."""
    sources = Warehouse.at(spark, location).sources

    def find_duplicates(name: str, key: tuple[str, ...]) -> DataFrame:
        df = sources.read(name)
        if len(key) == 1:
            df = df.filter(col(key[0]).isNotNull())
        key_exprs = [
            f"string({column}) AS key_{index}"
            for index, column in enumerate(key, start=1)
        ]
        return find_duplicate_keys(df, key).selectExpr(*key_exprs, "row_count")

    duplicates_df = union_tagged(
        {name: find_duplicates(name, key) for name, key in UNIQUE_KEYS.items()},
        "table_name",
    )
    return duplicates_df.select("table_name", "key_1", "key_2", "key_3", "row_count")


def check_accepted_values(spark: SparkSession, location: Location) -> DataFrame:
    """Return invalid codes that the jobs would silently drop or decode to null. Each feed is scanned once."""
    sources = Warehouse.at(spark, location).sources

    def count_invalid_values(name: str, accepted: dict) -> DataFrame:
        invalid_exprs = [
            when(is_unexpected(column, values), col(column)).alias(column)
            for column, values in accepted.items()
        ]
        unpivoted_df = (
            sources.read(name)
            .select(*invalid_exprs)
            .unpivot([], list(accepted), "column_name", "bad_value")
        )
        return count_by(
            unpivoted_df.filter("bad_value IS NOT NULL"), "column_name", "bad_value"
        )

    return union_tagged(
        {
            name: count_invalid_values(name, rules)
            for name, rules in ACCEPTED_VALUES.items()
        },
        "table_name",
    )


def check_accepted_ranges(spark: SparkSession, location: Location) -> DataFrame:
    """Return warnings for impressions with out-of-range monetary, duration or timestamp values."""
    violation_exprs = [
        range_violation(column, expr(min_value), expr(max_value)).alias(column)
        for column, (min_value, max_value) in ACCEPTED_RANGES.items()
    ]
    id_columns = ["unique_identifier", "transaction_id"]
    impressions_df = Warehouse.at(spark, location).feed("impressions")
    return (
        impressions_df.select(*id_columns, *violation_exprs)
        .unpivot(id_columns, list(ACCEPTED_RANGES), "column_name", "violation")
        .filter("violation IS NOT NULL")
        .select("unique_identifier", "column_name", "transaction_id", "violation")
        .distinct()
    )


def check_relationships(spark: SparkSession, location: Location) -> DataFrame:
    """Return foreign key values that are missing from the referenced feed."""
    sources = Warehouse.at(spark, location).sources
    return union_all(
        find_orphan_keys(
            sources.read(feed), column, sources.read(parent_feed), parent_column
        ).selectExpr(
            f"'{feed}' AS table_name",
            f"'{column}' AS column_name",
            f"string({column}) AS missing_value",
            "row_count",
        )
        for (feed, column), (parent_feed, parent_column) in FOREIGN_KEYS.items()
    )


def late_arrival_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Report the impressions and revenue an end-of-day load would miss, and the latest load date, per event date.

    Use this to choose a backfill start date and how long to wait for late-arriving data before backfilling.
    """
    impressions_df = Warehouse.at(spark, location).feed("impressions")
    arrivals_df = impressions_df.select(
        "unique_identifier",
        "event_date",
        "revenue",
        utc_date("loaded_at").alias("landed"),
    ).distinct()
    is_late = col("landed") > col("event_date")
    return arrivals_df.groupBy("event_date").agg(
        count("*").alias("entries"),
        count_if(is_late).alias("missed_entries"),
        total("revenue", where=is_late).alias("missed_revenue"),
        F.max("landed").alias("complete_on"),
    )
