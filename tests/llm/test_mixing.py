import re
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit

from doorstep.llm import queries
from doorstep.llm.mixing import (
    schedules_by_source,
    round_robin_schedules,
    plan_curriculum,
    to_training_order,
    word_count,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, get_physical_plan


def compute_expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, redistributing the excess until no target exceeds three times its source size."""
    capped = {}
    while True:
        rate = (budget - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped.keys()
        )
        targets = {
            source: capped.get(source, rate * weights[source]) for source in sizes
        }
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


def test_redistributes_excess_budget_and_handles_edge_case_rows(docs):
    rows = [(n, "w " * 10, "a") for n in range(100)] + [
        (100, "w " * 20, "Z"),
        (101, "w w " * 110, "é"),
    ]
    rows += [(None, "w " * 50, None)] * 5
    rows += [
        (102, None, "a"),
        (103, " \n", "a"),
        (104, "", "b"),
        (105, "w " * 100, "ü"),
    ]
    plan = plan_curriculum(
        docs(rows), round_robin_schedules([[5], [2], [1]]), word_count("text")
    )
    plan_rows = plan.selectExpr("document.source", "*").collect()
    sizes = {"Z": 20, "a": 1000, "b": 0, "é": 110, "ü": 100, None: 250}
    targets = compute_expected_targets(sizes, dict(zip(sizes, [5, 2, 1] * 2)), 1480)
    assert [targets[source] for source in "Zéü"] == [60, 330, 300] and len(
        plan_rows
    ) == len(rows)
    assert {row.source: row.source_size for row in plan_rows} == sizes
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    sampled_sizes = sum(
        (Counter({row.source: row.size * len(row.positions)}) for row in plan_rows),
        Counter(),
    )
    assert sampled_sizes == {"Z": 60, "a": 530, "é": 330, "ü": 300, None: 250}
    assert not any(row.positions for row in plan_rows if row.size == 0)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(plan))


def test_positions_follow_inverse_cdf_of_schedules(docs):
    schedules = {"rising": [0, 2], "falling": [2, 0], "late": [0, 0, 4]}
    cdfs = {
        "rising": lambda t: t * t,
        "falling": lambda t: 2 * t - t * t,
        "late": lambda t: (2 * t - 1) ** 2,
    }
    rows = [(n, "w", source) for source in [*schedules, "unnamed"] for n in range(100)]
    plan = plan_curriculum(
        docs(rows), schedules_by_source(schedules), lit(1), budget_share=0.75
    )
    source_positions = collect_sorted_rows(
        plan.select("document.source", explode("positions"))
    )
    for name, cdf in cdfs.items():
        percentiles = sorted(
            100 * cdf(position)
            for source, position in source_positions
            if source == name
        )
        assert percentiles == pytest.approx([n + 0.5 for n in range(100)])
    order = [row.source for row in to_training_order(plan).collect()]
    assert Counter(order[:100]) == {"falling": 75, "rising": 25} and len(order) == 300


def test_plan_is_independent_of_partitioning_and_row_order(spark):
    rows = [(n, "w " * (n % 17), "hot" if n % 3 else "cold") for n in range(300)] + [
        (300, "w " * 200_000, "long")
    ]
    plans = []
    for num_partitions, input_rows in ((1, rows), (13, rows[::-1])):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        plans.append(
            collect_sorted_rows(
                plan_curriculum(
                    documents(session, input_rows),
                    queries.CURRICULUM,
                    word_count("text"),
                )
            )
        )
    assert plans[0] == plans[1]


def test_handles_empty_input_and_null_text(docs):
    for rows in ([], [(1, None)]):
        plan = plan_curriculum(docs(rows), queries.CURRICULUM, word_count("text"))
        assert collect_sorted_rows(plan.drop("document")) == [(0, 0, 0.0, [])] * len(
            rows
        )


def test_query_meets_every_target_within_half_a_document(spark, sample):
    mix = queries.source_mix(spark, sample).toPandas()
    sources = mix.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    expected = compute_expected_targets(
        dict(sources["size"]),
        dict(zip(sources.index, [5, 2, 1] * 7)),
        mix["size"].sum(),
    )
    assert dict(sources.target) == pytest.approx(expected)
    assert (
        (sources.taken - sources.target).abs()
        <= mix.groupby("source")["size"].max() / 2
    ).all()
    assert (mix.taken <= 3 * mix["size"]).all() and mix.positions.str[
        0
    ].dropna().is_monotonic_increasing
