"""Select households by taxonomy topic, search term or saved rule."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    sort_array,
    when,
)

from doorstep.functions.sql_text import literal
from doorstep.models.segments import SEGMENT_KEY
from doorstep.models.taxonomy import LEVELS
from doorstep.plans.warehouse import Warehouse

# A taxonomy path prefix. None is a wildcard for its level.
Topic = Sequence[str | None]


def under(topic: Topic) -> str:
    """Build a SQL predicate for segments at or below a topic. Levels match exactly, and the result is never null."""
    if len(topic) > len(LEVELS):
        raise ValueError(f"a topic has at most {len(LEVELS)} levels")
    predicates = [
        f"{level} <=> {literal(name)}"
        for level, name in zip(LEVELS, topic)
        if name is not None
    ]
    return f"({' AND '.join(predicates) or 'true'})"


def select_by_topics(
    warehouse: Warehouse, all_of: Sequence[Topic], none_of: Sequence[Topic] = ()
) -> DataFrame:
    """Return households with a segment under every topic in `all_of` and under no topic in `none_of`.

    Memberships are scanned and aggregated once, regardless of the number of topics.
    """
    if not all_of:
        raise ValueError("an audience needs at least one topic")
    topics = [*all_of, *none_of]
    levels = LEVELS[: max(map(len, topics))]
    members_df = warehouse.taxonomy_members(
        *levels, where=expr(" OR ".join(map(under, topics)))
    )
    predicates = [f"bool_or({under(topic)})" for topic in all_of] + [
        f"NOT bool_or({under(topic)})" for topic in none_of
    ]
    flagged_df = members_df.groupBy("household_id").agg(
        expr(" AND ".join(predicates)).alias("selected")
    )
    return flagged_df.filter("selected").drop("selected")


def search_segments(lookup_df: DataFrame, term: str) -> DataFrame:
    """Return segments from any source whose name contains the term (case-insensitive literal match)."""
    is_match = (
        lower("segment_name").contains(lower(lit(term))) & col("segment_id").isNotNull()
    )
    return lookup_df.filter(is_match).select(*SEGMENT_KEY).distinct()


def select_by_segments(warehouse: Warehouse, segments_df: DataFrame) -> DataFrame:
    """Return households in any of the given segments, with the count and sources of their matching segments."""
    members_df = warehouse.members_of(segments_df)
    # There are only four sources, so the collected set stays small.
    sources = array_join(sort_array(collect_set("segment_source")), ",")
    return members_df.groupBy("household_id").agg(
        count("*").alias("segments"), sources.alias("sources")
    )


def has_label(attribute: str, label: str) -> str:
    """Build a SQL predicate for an exact label in a comma-separated attribute: 'Golf' doesn't match 'Golf/PGA'."""
    return f"find_in_set({literal(label)}, {attribute}) > 0"


@dataclass(frozen=True)
class AudienceRule:
    """A saved audience definition: a filter condition plus required and excluded categories.

    `where` is a SQL predicate over the spine columns, `exposures` and `converted_exposures`. Null counts as false.
    """

    name: str
    where: str = "true"
    in_categories: Sequence[str] = ()
    not_in_categories: Sequence[str] = ()

    def condition(self) -> Column:
        inclusions = [
            f"array_contains(categories, {literal(name)})"
            for name in self.in_categories
        ]
        exclusions = [
            f"NOT array_contains(categories, {literal(name)})"
            for name in self.not_in_categories
        ]
        return expr(" AND ".join([f"({self.where})", *inclusions, *exclusions]))


def select_by_rules(warehouse: Warehouse, rules: Sequence[AudienceRule]) -> DataFrame:
    """Return one row per audience and matching household, evaluating all rules in a single pass."""
    rule_categories = sorted(
        {
            category
            for rule in rules
            for category in (*rule.in_categories, *rule.not_in_categories)
        }
    )
    # Collect only the categories referenced by a rule, to bound the size of each set.
    categories_df = (
        warehouse.taxonomy_members(
            "category", where=col("category").isin(rule_categories)
        )
        .groupBy("household_id")
        .agg(collect_set("category").alias("categories"))
    )
    exposure_counts_df = (
        warehouse.exposure("has_conversion")
        .groupBy("household_id")
        .agg(
            count("*").alias("exposures"),
            count_if("has_conversion").alias("converted_exposures"),
        )
    )
    defaults = {"categories": "array()", "exposures": "0", "converted_exposures": "0"}
    households_df = (
        warehouse.read("household_spine")
        .join(categories_df, "household_id", "left")
        .join(exposure_counts_df, "household_id", "left")
        .withColumns(
            {
                name: expr(f"ifnull({name}, {default})")
                for name, default in defaults.items()
            }
        )
    )
    matched_audiences = array(
        *[when(rule.condition(), rule.name) for rule in rules]
    ).cast("array<string>")
    return households_df.select(
        explode(matched_audiences).alias("audience"), "household_id"
    ).filter("audience IS NOT NULL")
