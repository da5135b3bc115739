"""Running and trailing aggregates over ordered groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    expr,
    lit,
    spark_partition_id,
)

from doorstep.operators.frames import union_all, union_tagged
from doorstep.operators.skew import find_hot_keys, is_hot_key
from doorstep.storage.scratch import materialize, materialize_large


def aggregate_preceding(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    agg_func: Callable[[str], Column],
    **output_cols: str,
) -> DataFrame:
    """Compute the sum, minimum or maximum over each row's preceding rows within its group.

    `output_cols` maps each output column to the input column that `agg_func` aggregates; a group's first
    row gets null. Non-skewed groups use a regular window. A hot group is range-partitioned into slices,
    and each slice starts with a synthetic carry-in row that holds the aggregate of all preceding slices.
    """

    def add_aggregates(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                name: agg_func(column).over(window)
                for name, column in output_cols.items()
            }
        )

    rows = materialize_large(rows)
    hot_keys = find_hot_keys(rows, group_cols)
    if not hot_keys:
        return add_aggregates(rows, _preceding_rows_window(group_cols, order_cols))

    is_hot = is_hot_key(hot_keys, group_cols)
    partitioned_df = rows.filter(is_hot).repartitionByRange(
        sum(hot_keys.values()), *group_cols, *order_cols
    )
    # Range boundaries are resampled on every evaluation, so materialize the slices before reusing them.
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
    value_cols = list(dict.fromkeys(output_cols.values()))
    carry_in_df = (
        sliced_df.groupBy(*group_cols, "_slice")
        .agg(*[agg_func(column).alias(column) for column in value_cols])
        .withColumns(
            {
                column: agg_func(column).over(
                    _preceding_rows_window(group_cols, ["_slice"])
                )
                for column in value_cols
            }
        )
        .withColumn("_stand_in", lit(True))
    )
    window = _preceding_rows_window(
        [*group_cols, "_slice"], [desc_nulls_last("_stand_in"), *order_cols]
    )
    combined_df = union_all([rows.filter(~is_hot), sliced_df, carry_in_df])
    return (
        add_aggregates(combined_df, window)
        .filter("_stand_in IS NULL")
        .drop("_slice", "_stand_in")
    )


def _preceding_rows_window(
    group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def compute_trailing_sums(
    points_df: DataFrame,
    events_df: DataFrame,
    group_cols: Sequence[str],
    lookback: int,
    half_lives: Mapping[str, int | None],
) -> DataFrame:
    """For each query point, sum its group's events over the inclusive window [at - lookback, at].

    Both DataFrames have an integer time column `at`. `half_lives` is keyed by the events' value columns;
    a value with a half-life decays exponentially with its age at the query point. Points and events are
    never joined. Time is bucketed into blocks of length `lookback`, so a window is the tail of one block
    plus the head of the next. Each part is a running sum of terms of similar magnitude, which avoids the
    precision loss of subtraction.

    Returns two rows per point, one per part, which the caller must sum in its next aggregation.
    """
    combined_df = union_tagged({False: events_df, True: points_df}, "_is_point")
    offset_sql = f"pmod(at, {lookback}L)"
    # Heads are prefix sums within a block. Tails are suffix sums, used by the points in the next block.
    parts_df = combined_df.selectExpr(
        "*",
        f"""stack(2,
            'head', at - {offset_sql}, {offset_sql},
            'tail', at - {offset_sql} + IF(_is_point, 0, {lookback}L), -{offset_sql}) AS (_part, _block, _step)""",
    )
    scale_factors = {
        name: expr(f"power(2, (at - _block) / {half_life}L)") if half_life else lit(1)
        for name, half_life in half_lives.items()
    }
    running_sums_df = aggregate_preceding(
        parts_df.withColumns(
            {name: col(name) * scale_factors[name] for name in half_lives}
        ),
        [*group_cols, "_part", "_block"],
        ["_step", "_is_point"],
        F.sum,
        **{name: name for name in half_lives},
    )
    sums = {name: coalesce(name, lit(0)) for name in half_lives}
    sums |= {
        name: sums[name] / scale_factors[name]
        for name, half_life in half_lives.items()
        if half_life
    }
    return (
        running_sums_df.filter("_is_point")
        .withColumns(sums)
        .select(*points_df.columns, *half_lives)
    )
