"""Reports on household attributes."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    posexplode,
    struct,
    when,
)

from doorstep.functions.decode import code_lookup, passthrough
from doorstep.functions.sql_text import quoted
from doorstep.functions.text import list_labels
from doorstep.models.spine import ATTRIBUTES, with_attributes
from doorstep.operators.frames import create_local_df, unpivot_as_strings
from doorstep.quality.checks import count_by
from doorstep.sources import codebook

# Maps each identity type to its output count column.
IDENTIFIER_KINDS = {
    "aaid": "maids",
    "idfa": "maids",
    "ip": "ips",
    "ctv": "ctvs",
    "email": "emails",
    "phone": "phones",
}

# These values come from fixed code tables, so there are at most 8 * 8 * 3 combinations.
WEIGHTING_ATTRIBUTES = ("age_bucket", "income_bucket", "home_ownership")


def unpivot_attributes(
    df: DataFrame, id_columns: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    return unpivot_as_strings(
        df, id_columns, attributes, "attribute", "attribute_value"
    )


def with_base_counts(
    counts: DataFrame, spine: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add the count and share of all households with each row's attribute value, including null."""
    base = (
        unpivot_as_strings(spine, [], attributes, "base_attribute", "base_value")
        .groupBy("base_attribute", "base_value")
        .agg(F.count("*").alias("base_households"))
    )
    total_households = F.sum("base_households").over(
        Window.partitionBy("base_attribute")
    )
    base = base.withColumn("base_share", col("base_households") / total_households)
    return counts.join(
        base, expr("attribute = base_attribute AND attribute_value <=> base_value")
    )


def explode_list_attributes(spine: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Explode list attributes to one row per household, attribute and label, with the label's 1-based position."""
    unpivoted = unpivot_attributes(spine, ["household_id"], attributes)
    labels = unpivoted.select(
        "household_id", "attribute", posexplode(list_labels("attribute_value"))
    )
    return labels.selectExpr(
        "household_id", "attribute", "col AS label", "pos + 1 AS ordinal"
    )


def unpivot_spend_levels(
    persons: DataFrame, consumers: DataFrame, *attributes: str
) -> DataFrame:
    """Unpivot non-empty spend levels to one row per household and purchase category, with the given spine attributes.

    Levels are read from the consumer file because parsing them from the profile text would be
    ambiguous when a level contains a comma.
    """
    decoders = {
        quoted(category): passthrough(column)
        for column, category in codebook.SPEND_LEVELS.items()
    }
    households = with_attributes(
        persons, consumers, {name: ATTRIBUTES[name] for name in attributes} | decoders
    )
    categories = list(codebook.SPEND_LEVELS.values())
    levels = unpivot_as_strings(
        households, ["household_id", *attributes], categories, "category", "spend_level"
    )
    return levels.filter("spend_level <> ''")


def value_counts(
    df: DataFrame, columns: Sequence[str], list_columns: Sequence[str]
) -> DataFrame:
    """Count occurrences of each non-null value per column. Labels in `list_columns` are counted individually."""
    unpivoted = unpivot_as_strings(df, [], columns, "column_name", "cell").filter(
        "cell IS NOT NULL"
    )
    values = when(
        col("column_name").isin(*list_columns), list_labels("cell")
    ).otherwise(array("cell"))
    return count_by(
        unpivoted.withColumn("column_value", explode(values)),
        "column_name",
        "column_value",
    )


def compute_spend_distribution(persons: DataFrame, consumers: DataFrame) -> DataFrame:
    """Compute the distribution of households across spend levels per income bucket and category."""
    levels = unpivot_spend_levels(persons, consumers, "income_bucket")
    counts = levels.groupBy("income_bucket", "category", "spend_level").agg(
        F.count("*").alias("households")
    )
    group_total = F.sum("households").over(
        Window.partitionBy("income_bucket", "category")
    )
    return counts.withColumn("share", col("households") / group_total)


def count_identifiers(graph: DataFrame) -> DataFrame:
    """Count each household's distinct persons and identities by kind.

    Six distinct aggregates would expand every row six times; stacking its two identifiers only doubles it.
    """
    kind = code_lookup(IDENTIFIER_KINDS, "id_type").sql
    identifiers = graph.filter("hh_id IS NOT NULL").selectExpr(
        "hh_id AS household_id",
        f"stack(2, 'persons', luid, {kind}, nullif(identity, '')) AS (kind, id)",
    )
    kinds = ["persons", *dict.fromkeys(IDENTIFIER_KINDS.values())]
    counts = [
        expr(f"count(id) FILTER (WHERE kind = '{kind}') AS {kind}") for kind in kinds
    ]
    return identifiers.distinct().groupBy("household_id").agg(*counts)


def rake_panel(households: DataFrame, iterations: int) -> DataFrame:
    """Weight `in_panel` households so that their marginal totals match those of the full population.

    Households with the same attribute levels share a weight, so iterative proportional fitting runs on
    a small contingency table. Households are scanned only to compute cell counts and to join the weights.
    """
    attributes = WEIGHTING_ATTRIBUTES
    cell_counts = (
        households.groupBy(*attributes)
        .agg(F.count("*"), count_if("in_panel"))
        .collect()
    )
    population_counts = {tuple(levels): count for *levels, count, _ in cell_counts}
    panel_counts = {tuple(levels): count for *levels, _, count in cell_counts if count}
    weights = dict.fromkeys(panel_counts, 1.0)
    for _ in range(iterations):
        for axis in range(len(attributes)):
            target_margins, current_margins = Counter(), Counter()
            for cell, count in population_counts.items():
                target_margins[cell[axis]] += count
            for cell, count in panel_counts.items():
                current_margins[cell[axis]] += count * weights[cell]
            weights = {
                cell: weight * target_margins[cell[axis]] / current_margins[cell[axis]]
                for cell, weight in weights.items()
            }

    members = households.filter("in_panel").select(
        "household_id", struct(*attributes).alias("cell")
    )
    schema = f"cell {members.schema['cell'].dataType.simpleString()}, weight double"
    weights_df = create_local_df(households.sparkSession, weights.items(), schema)
    # Struct equality is null-safe for fields, so null is treated as its own level.
    return members.join(broadcast(weights_df), "cell").select(
        "household_id", "cell.*", "weight"
    )
