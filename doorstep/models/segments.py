"""Household memberships and the segment lookup table for all four audience sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from doorstep.functions.identities import IP
from doorstep.functions.text import normalize_name
from doorstep.models import taxonomy
from doorstep.models.bridge import fan_out_to_households
from doorstep.operators.frames import distinct_pairs, union_all, collect_value_sets
from doorstep.operators.sizing import broadcast_if_small
from doorstep.operators.skew import skew_join
from doorstep.sources import codebook
from doorstep.storage.scratch import materialize_large

# Maps each audience source to the feed and column that contain its segment IDs.
SEGMENT_IDS = {
    "viewing": ("viewing_segments", "segment_id"),
    taxonomy.SOURCE: ("taxonomy_raw", "segment"),
    "device": ("device_audiences", "audience_name"),
    "persona": ("persona_codes", "persona_code"),
}
SOURCES = tuple(SEGMENT_IDS)

# Segment IDs are unique only within a source.
SEGMENT_KEY = ("segment_source", "segment_id")


def drop_missing_segment_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null segment ID, which occur in the viewing supplier's feed."""
    return df.filter("segment_id IS NOT NULL")


def _with_segment_source(source: str, df: DataFrame) -> DataFrame:
    return df.withColumn("segment_source", lit(source))


def copy_device_audiences(audiences: DataFrame) -> DataFrame:
    """Return the current members of the supplier's named audiences, including duplicates."""
    return audiences.filter("audience_name IS NOT NULL").select(
        "device_id", "audience_name"
    )


def build_persona_segments(
    persons: DataFrame, consumers: DataFrame, persona_codes: DataFrame
) -> DataFrame:
    """Assign each household the persona of its representative person, excluding unknown persona codes."""
    valid_codes = broadcast_if_small(
        persona_codes.selectExpr("persona_code AS segment_id")
    )
    personas = consumers.selectExpr(
        f"{codebook.PERSON_KEY} AS luid", f"{codebook.PERSONA_COLUMN} AS segment_id"
    )
    joined = skew_join(
        persons,
        personas.join(valid_codes, "segment_id", "left_semi"),
        ["luid"],
        spread_by=["household_id"],
    )
    return _with_segment_source("persona", joined.select("household_id", "segment_id"))


def _resolve_members(
    source: str, feed: DataFrame, id_column: str, segment_column: str, bridge: DataFrame
) -> DataFrame:
    """Resolve memberships to households, shuffling one segment set per identity, partitioned by the join key."""
    memberships = feed.selectExpr(
        f"{id_column} AS identity", f"{segment_column} AS segment_id"
    )
    matched = fan_out_to_households(
        collect_value_sets(memberships, "identity", "segment_id"), bridge, ["identity"]
    )
    household_segments = matched.withColumn("segment_id", explode("segment_id"))
    return _with_segment_source(
        source, distinct_pairs(household_segments, "household_id", "segment_id")
    )


def resolve_viewing_members(viewing: DataFrame, bridge: DataFrame) -> DataFrame:
    """Resolve TV viewing segments to households by IP address only."""
    return _resolve_members(
        "viewing",
        viewing,
        "ip_address",
        "segment_id",
        bridge.filter(col("id_type") == IP),
    )


def resolve_device_members(audiences: DataFrame, bridge: DataFrame) -> DataFrame:
    """Resolve location-based audiences to households by any ID type, using the audience name as the segment ID."""
    return _resolve_members("device", audiences, "device_id", "audience_name", bridge)


def build_lookup(
    segments: DataFrame,
    viewing: DataFrame,
    audiences: DataFrame,
    persona_codes: DataFrame,
) -> DataFrame:
    """Build the searchable dimension table of all segments."""
    # Materialize the few distinct names first, or Spark would push normalization down to every feed row.
    viewing_names = materialize_large(
        viewing.select("segment_id", "segment_name").distinct()
    )
    audience_names = materialize_large(
        audiences.selectExpr("audience_name AS segment_id").distinct()
    )
    personas = persona_codes.selectExpr(
        "persona_code AS segment_id",
        "persona_name AS segment_name",
        "persona_name AS segment_description",
    )
    return union_all(
        [
            taxonomy.describe_segments(segments),
            _with_segment_source(
                "viewing",
                viewing_names.withColumn(
                    "segment_name", normalize_name("segment_name")
                ).distinct(),
            ),
            _with_segment_source(
                "device",
                audience_names.withColumn("segment_name", normalize_name("segment_id")),
            ),
            _with_segment_source("persona", personas),
        ]
    )
