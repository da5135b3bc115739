"""Audience insights: demographic profiles indexed against all households, and member previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, sha2

from doorstep.operators.frames import top_n_per_group
from doorstep.reports.households import unpivot_attributes, with_base_counts


def compute_profile_index(
    members_df: DataFrame,
    audience_col: str,
    spine_df: DataFrame,
    attributes: Sequence[str],
) -> DataFrame:
    """Compute the share and affinity index of each attribute value per audience (all households = 100)."""
    unpivoted_df = unpivot_attributes(
        members_df.join(spine_df, "household_id"), [audience_col], attributes
    )
    counts_df = unpivoted_df.groupBy(audience_col, "attribute", "attribute_value").agg(
        count("*").alias("households")
    )
    audience_size = F.sum("households").over(
        Window.partitionBy(audience_col, "attribute")
    )
    shares_df = counts_df.withColumn(
        "audience_share", col("households") / audience_size
    )
    return with_base_counts(shares_df, spine_df, attributes).selectExpr(
        *shares_df.columns,
        "base_share",
        "100 * audience_share / base_share AS affinity_index"
    )


def preview(
    members_df: DataFrame,
    audience_col: str,
    spine_df: DataFrame,
    attributes: Sequence[str],
    size: int,
) -> DataFrame:
    """Return a deterministic sample of each audience, ranked by a hash of the audience name and household id."""
    order_by = [sha2(concat_ws(":", audience_col, "household_id"), 256), "household_id"]
    sample_df = top_n_per_group(
        members_df, [audience_col], order_by, size, "sample_rank"
    )
    return sample_df.join(spine_df, "household_id").select(
        audience_col, "household_id", "sample_rank", *attributes
    )
