"""Curriculum data mixing with source weights that change during training, using only DataFrame functions.

A source's *schedule* lists its weights at evenly spaced knots from the start of training (position 0) to the
end (1), with linear interpolation between them. The area under the schedule is the source's overall weight,
and the area up to a position is its cumulative demand. A source's documents are shuffled and repeated for each
epoch, and each is assigned the position at which the cumulative demand reaches its midpoint.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    ifnull,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from doorstep.llm.frames import materialize_join_side
from doorstep.operators.sizing import get_shuffle_partitions
from doorstep.storage.scratch import materialize

SLICES_PER_PARTITION = 4

Schedule = Sequence[float]
# Maps a column of distinct sources to a column of their schedules.
Schedules = Callable[[Column], Column]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(ifnull(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def schedules_by_source(
    schedules: Mapping[str | None, Schedule], default: Schedule = (0.0,)
) -> Schedules:
    """Assign schedules by source name, using `default` for unlisted sources."""

    def get_schedule(source: Column) -> Column:
        cases = [
            when(source.eqNullSafe(name), _knots(schedule))
            for name, schedule in schedules.items()
        ]
        return coalesce(*cases, _knots(default))

    return get_schedule


def round_robin_schedules(schedules: Sequence[Schedule]) -> Schedules:
    """Assign schedules round-robin to the sources, ordered by code point with the null source last."""

    def get_schedule(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return array(*map(_knots, schedules))[source_index % len(schedules)]

    return get_schedule


def plan_curriculum(
    docs: DataFrame,
    schedules: Schedules,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each row of `docs` is sampled in training. Requires `doc_id` and `source` columns.

    The budget is `budget_share` times the total size, allocated by overall weight. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed to the other sources by weight.
    Documents are never split, so a source misses its target by at most half a document. The result is
    deterministic regardless of partitioning.

    Returns the input row as a `document` struct to avoid column name collisions, plus `size`, `source_size`, the
    source's `target`, and `positions` with one entry per time the row is sampled. Null is treated as a separate
    source. A null or negative size counts as 0, and such rows are never sampled. Duplicate rows and null ids get
    no special handling; ties in the shuffled order are broken by id, then size. Empty input produces empty output.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget can't be negative, and at least one epoch is needed"
        )
    # Split each source into ranges of its random sort key, so that no task sums more than a slice of a skewed source.
    slice_bits = (
        SLICES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession) - 1
    ).bit_length()
    keyed_docs = docs.select(
        struct("*").alias("document"),
        struct("source").alias("queue"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64("doc_id", lit(seed)).alias("turn"),
    ).withColumn("slice", shiftright("turn", 64 - slice_bits))
    slice_sizes = materialize(
        keyed_docs.groupBy("queue", "slice").agg(F.sum("size").alias("size"))
    )
    sources = slice_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        sources.withColumn("knots", schedules(col("queue.source"))),
        budget_share,
        max_epochs,
    )
    offsets = slice_sizes.select(
        "queue", "slice", _preceding_size_sum(["queue"], ["slice"]).alias("offset")
    )

    offset_in_slice = _preceding_size_sum(
        ["queue", "slice"], ["turn", "document.doc_id", "size"]
    )
    with_offsets = keyed_docs.withColumn("ahead", offset_in_slice).join(
        materialize_join_side(offsets.join(sources, "queue")), ["queue", "slice"]
    )
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size")
        + col("offset")
        + col("ahead")
        + col("size") / 2,
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled,
        lambda midpoint: _position_for_area(midpoint / col("target") * col("weight")),
    )
    return with_offsets.select(
        "document", "size", "source_size", "target", positions.alias("positions")
    )


def to_training_order(plan: DataFrame) -> DataFrame:
    """Return the original document rows, one per planned position, globally sorted by position and then id."""
    samples = plan.select("document", explode("positions").alias("position"))
    return samples.orderBy("position", "document.doc_id").select("document.*")


def _knots(schedule: Schedule) -> Column:
    if not schedule or min(schedule) < 0:
        raise ValueError("a schedule needs at least one weight, and none below 0")
    return lit(
        [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)
    )


def _preceding_size_sum(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Integrate the schedules and allocate the budget by water-filling. Expects one row per source.

    Sources saturate in ascending order of limit / weight. Assuming that all sources before a given one are
    saturated yields a rate per unit weight for the rest. No such rate exceeds the true rate, so take the maximum.
    """
    areas_sql = """aggregate(sequence(1, size(knots) - 1), array(0D), (so_far, i) ->
        array_append(so_far, so_far[i - 1] + (knots[i - 1] + knots[i]) / 2 / (size(knots) - 1)))"""
    with_weights = sources.withColumn("areas", expr(areas_sql)).withColumns(
        {"weight": element_at("areas", -1), "limit": col("source_size") * max_epochs}
    )
    saturation_window = Window.orderBy(
        try_divide("limit", "weight").asc_nulls_last(), "queue"
    )
    global_window = Window.partitionBy()
    budget = F.sum("source_size").over(global_window) * budget_share
    allocated = F.sum("limit").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("limit")
    reverse_window = Window.orderBy(
        try_divide("limit", "weight").desc_nulls_first(), desc("queue")
    )
    remaining_weight = F.sum("weight").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_rates = with_weights.withColumn(
        "rate", ifnull(try_divide(budget - allocated, remaining_weight), lit(0.0))
    )
    target = least(
        col("limit").cast("double"), F.max("rate").over(global_window) * col("weight")
    )
    return with_rates.select(
        "queue", "source_size", "knots", "areas", "weight", target.alias("target")
    )


def _position_for_area(area: Column) -> Column:
    """Return the position at which the schedule's cumulative area reaches `area`, which must be positive.

    Within a segment, the area is quadratic in position. This form of the quadratic formula also handles zero slope.
    """
    knots, areas = col("knots"), col("areas")
    n_segments = F.size(knots) - 1
    segment = (
        F.size(F.filter(areas, lambda cumulative_area: cumulative_area < area)) - 1
    )
    residual = (area - areas[segment]) * n_segments
    intercept = knots[segment]
    slope = knots[segment + 1] - knots[segment]
    return (
        segment
        + 2
        * residual
        / (
            intercept
            + sqrt(greatest(intercept * intercept + 2 * slope * residual, lit(0.0)))
        )
    ) / n_segments
