"""Heavy hitters and quantiles in bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, percentile_approx

from doorstep.models.segments import SEGMENT_KEY, drop_missing_segment_ids
from doorstep.operators.frames import union_tagged

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values that make up at least `min_share` of a column's non-null rows, with exact counts.

    A Misra-Gries summary finds candidates with no false negatives. A second scan counts only those,
    which avoids shuffling billions of distinct values.
    """

    def tag_candidates(column: str) -> DataFrame:
        values = df.selectExpr(f"{column} AS value").filter("value IS NOT NULL")
        # The summary holds at most 2 / min_share values.
        candidates = values.freqItems(["value"], min_share / 2).selectExpr(
            "explode(value_freqItems) AS identity"
        )
        return values.join(broadcast(candidates), expr("value = identity"), "left")

    return (
        union_tagged(
            {column: tag_candidates(column) for column in columns}, "column_name"
        )
        .groupBy("column_name", "identity")
        .agg(count("*").alias("rows_estimate"))
        .withColumn(
            "total_rows", F.sum("rows_estimate").over(Window.partitionBy("column_name"))
        )
        .filter(f"identity IS NOT NULL AND rows_estimate >= {min_share} * total_rows")
    )


def compute_spend_quantiles(
    members: DataFrame, household_spend: DataFrame
) -> DataFrame:
    """Compute approximate `spend` quantiles per segment, ignoring values that are not 1 to 9 digits."""
    numeric_spend = household_spend.filter(col("spend").rlike(r"\A[0-9]{1,9}\z"))
    quantiles = percentile_approx("spend", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        drop_missing_segment_ids(members)
        .join(
            numeric_spend.selectExpr("household_id", "bigint(spend) AS spend"),
            "household_id",
        )
        .groupBy(*SEGMENT_KEY)
        .agg(
            count("*").alias("households"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
