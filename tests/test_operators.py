import itertools
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from doorstep.operators import components, kernels, narrowing
from doorstep.operators.frames import create_local_df
from doorstep.operators.markov import compute_success_probabilities
from doorstep.operators.overlap import compute_set_overlaps
from doorstep.operators.running import aggregate_preceding, compute_trailing_sums
from doorstep.operators.skew import (
    find_hot_keys,
    lookup_join,
    skew_join,
    skew_join_aggregate,
)
from tests.comparing import assert_same_rows, sort_rows, collect_sorted_rows


@pytest.fixture(params=["spark", "large_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def compute_expected_components(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: root for node, root in labels.items() if node != root}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(large_spark, how):
    keys = ["hot"] * 40 + [None] * 20 + ["unmatched"] * 20 + ["cold"]
    left_df = create_local_df(
        large_spark, [(key, n % 7) for n, key in enumerate(keys)], "key string, n int"
    )
    right_df = create_local_df(
        large_spark,
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)],
        "key string, m int",
    )
    assert sorted(find_hot_keys(left_df, ["key"]).values()) == [5, 5, 10]
    assert collect_sorted_rows(
        skew_join(left_df, right_df, ["key"], how, spread_by=["n"])
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_hot_key_detection_scales_with_partition_count_without_fixed_cap(spark):
    session = spark.newSession()
    session.conf.set("spark.doorstep.smallInputBytes", "0")
    session.conf.set("spark.doorstep.hotKeyRows", "4")
    df = session.range(40_000).selectExpr("IF(id < 24000, -1, id div 8) AS key")
    session.conf.set("spark.sql.shuffle.partitions", "10")
    assert list(find_hot_keys(df, ["key"]).values()) == [96]
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    assert sorted(find_hot_keys(df, ["key"]).values()) == [2] * 2000 + [6000]


def test_skew_join_aggregate_matches_plain_join(large_spark):
    keys = ["hot"] * 40 + [None] * 20 + ["unmatched"] * 20 + ["cold"]
    left_df = create_local_df(
        large_spark, [(key, n) for n, key in enumerate(keys)], "key string, n int"
    )
    right_df = create_local_df(
        large_spark,
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)],
        "key string, m int",
    )
    assert collect_sorted_rows(
        skew_join_aggregate(left_df, right_df, ["key"], spread_by="n")
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


@pytest.fixture
def half_on_one_key(spark):
    """Return the result of a salted shuffle join on 80,000 rows, half of which share one join key."""
    session = spark.newSession()
    session.conf.set("spark.doorstep.smallInputBytes", "0")
    session.conf.set("spark.doorstep.hotKeyRows", "500")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = (
        session.range(80_000)
        .selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
        .repartition("id")
    )
    return skew_join(
        skewed_df, session.range(80_000).toDF("key"), ["key"], spread_by=["id"]
    )


def test_skew_join_distributes_hot_key_across_partitions(half_on_one_key):
    partition_sizes = [
        row[1]
        for row in half_on_one_key.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 16_000


def test_skew_join_does_not_drop_or_duplicate_rows_after_shuffle_output_loss(
    spark, half_on_one_key
):
    sc = spark.sparkContext
    rdd = half_on_one_key.select("id").rdd
    first_half = sc.runJob(rdd, list, [0, 1, 2, 3])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    second_half = sc.runJob(rdd, list, [4, 5, 6, 7])
    assert sorted(row.id for row in first_half + second_half) == list(range(80_000))


@pytest.mark.parametrize("lookup_rows, is_broadcast", [(10, True), (20_000, False)])
def test_lookup_join_broadcasts_only_small_lookups(
    spark, capsys, lookup_rows, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.doorstep.smallInputBytes", "20000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = lookup_join(
        session.range(30_000),
        session.range(lookup_rows).selectExpr("id", "-id AS found"),
        ["id"],
    )
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert tuple(joined_df.selectExpr("count(*)", "count_if(found = -id)").first()) == (
        30_000,
        lookup_rows,
    )


def test_skew_join_rejects_full_outer_join(frame):
    with pytest.raises(ValueError):
        skew_join(frame("key int"), frame("key int"), ["key"], "full")


@pytest.mark.parametrize("filter_words, most_kept", [(1024, 7_500), (1, 100_000)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    large_spark, monkeypatch, filter_words, most_kept
):
    monkeypatch.setattr(narrowing, "FILTER_WORDS", filter_words)
    df = large_spark.range(100_000).selectExpr(
        "string(id) AS key", "id % 20 = 0 AS is_wanted"
    )
    filtered_df = narrowing.bloom_prefilter(df, df.filter("is_wanted"), ["key"])
    row_count, match_count = filtered_df.selectExpr(
        "count(*)", "count_if(is_wanted)"
    ).first()
    assert match_count == 5_000 and row_count <= most_kept


@pytest.mark.parametrize("combine, reduce", [(F.sum, sum), (F.max, max)])
def test_running_aggregates_match_brute_force(session, combine, reduce):
    rng = random.Random(1)
    rows = [
        (group, n, rng.choice([None, *range(-9, 99)]))
        for n, group in enumerate(["hot"] * 50 + [None] * 9 + list("aab"))
    ]
    expected = []
    for group, n, value in rows:
        preceding_values = [
            v for g, m, v in rows if g == group and m > n and v is not None
        ]
        expected.append(
            (group, n, value, reduce(preceding_values) if preceding_values else None)
        )
    df = create_local_df(session, rows, "team string, n int, value long")
    assert collect_sorted_rows(
        aggregate_preceding(df, ["team"], [desc("n")], combine, result="value")
    ) == sort_rows(expected)


def test_trailing_sums_match_brute_force(session):
    rng = random.Random(2)
    events = [
        (rng.choice("aab"), rng.randrange(-25, 25), 1, rng.random()) for _ in range(80)
    ]
    query_points = list(itertools.product("abc", range(-30, 40, 3)))
    expected = []
    for team, window_end in query_points:
        window_events = [
            (window_end - t, value)
            for g, t, _, value in events
            if g == team and 0 <= window_end - t <= 10
        ]
        expected.append(
            (
                team,
                window_end,
                len(window_events),
                sum((value * 0.5 ** (age / 4) for age, value in window_events), 0.0),
            )
        )
    partial_sums_df = compute_trailing_sums(
        create_local_df(session, query_points, "team string, at long"),
        create_local_df(
            session, events, "team string, at long, events long, faded double"
        ),
        ["team"],
        10,
        {"events": None, "faded": 4},
    )
    assert_same_rows(
        collect_sorted_rows(
            partial_sums_df.groupBy("team", "at").agg(F.sum("events"), F.sum("faded"))
        ),
        expected,
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.tuples(st.integers(0, 150), st.integers(0, 6)), max_size=400),
    st.integers(1, 300),
)
def test_shared_member_counts_do_not_depend_on_chunk_boundaries(rows, chunk_rows):
    rows = sorted(rows)
    table = pa.table(
        {
            "member": [str(m) for m, _ in rows],
            "set_number": pa.array([s for _, s in rows], pa.int64()),
        }
    )
    shared_counts = Counter()
    for batch in kernels.count_shared_members(table.to_batches(7), chunk_rows):
        for row in batch.to_pylist():
            shared_counts[row["low"], row["high"]] += row["shared"]
    assert shared_counts == Counter(
        (a, b) for (m, a), (n, b) in itertools.combinations(rows, 2) if m == n
    )


def test_oversized_bitmaps_are_split_by_member(monkeypatch):
    monkeypatch.setattr(kernels, "MAX_BITMAP_WORDS", 3)
    table = pa.table(
        {"member": np.repeat(np.arange(300), 2), "set_number": np.tile([7, 9], 300)}
    )
    partial_counts = [
        batch["shared"][0].as_py()
        for batch in kernels.count_shared_members(table.to_batches())
    ]
    assert sum(partial_counts) == 300 and max(partial_counts) == 64


def test_count_shared_members_does_not_buffer_all_input_rows():
    def generate_batches():
        for start in range(0, 200_000, 1_000):
            members = np.repeat(np.arange(start, start + 1_000), 10)
            yield pa.record_batch(
                {"member": members, "set_number": np.tile(np.arange(10), 1_000)}
            )

    # Warm up first so that lazy imports don't count toward peak memory.
    list(kernels.count_shared_members([next(generate_batches())]))
    tracemalloc.start()
    try:
        counts = pa.Table.from_batches(kernels.count_shared_members(generate_batches()))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts["shared"].to_pylist() == [200_000] * 45
    assert peak_bytes < 10_000_000


def test_set_overlaps_skip_disjoint_sets_and_order_each_pair(session):
    sets = {"z": range(200), "a": range(150, 250), "alone": [999]}
    members_df = create_local_df(
        session,
        [(name, m) for name, members in sets.items() for m in members],
        "name string, id int",
    )
    overlaps_df = compute_set_overlaps(members_df, ["name"], "id").select(
        "a.name", "a.size", "b.name", "b.size", "shared", "jaccard"
    )
    assert collect_sorted_rows(overlaps_df) == [("a", 100, "z", 200, 50, 0.2)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("abé", max_size=3), st.text("abé", max_size=3)), min_size=1
    )
)
def test_contract_edges_maps_each_node_to_component_minimum(edges):
    (batch,) = kernels.contract_edges(
        pa.table(list(zip(*edges)), ["high", "low"]).to_batches()
    )
    assert {
        row["high"]: row["low"] for row in batch.to_pylist()
    } == compute_expected_components(edges)


def test_star_steps_converge_quickly_on_long_chains_without_contraction(
    large_spark, monkeypatch
):
    chain = random.Random(3).sample([f"n{n}" for n in range(40)], 40)
    edges = [
        *itertools.pairwise(chain),
        *(("z", f"leaf{n}") for n in range(12)),
        ("x", "y"),
        ("y", "x"),
        ("s", "s"),
    ]
    contract_calls = []

    def fake_contract(edges_df):
        contract_calls.append(1)
        return components.materialize(edges_df.distinct())

    monkeypatch.setattr(components, "_contract", fake_contract)
    components_df = components.connected_components(
        create_local_df(large_spark, edges, "a string, b string")
    )
    assert dict(collect_sorted_rows(components_df)) == compute_expected_components(
        edges
    )
    assert len(contract_calls) <= 8


@pytest.mark.parametrize("block_states", [10, 1])
def test_success_probabilities_do_not_depend_on_block_size(frame, block_states):
    transitions_df = frame(
        "source string, target string, p double",
        ("a", "a", 0.25),
        ("a", "b", 0.25),
        ("a", "dead", 0.25),
    )
    states_df = frame(
        "state string, first double, success double",
        ("a", 0.5, 0.25),
        ("b", 0.5, 0.5),
        ("dead", 0.0, 0.0),
    )
    success_probs = dict(
        collect_sorted_rows(
            compute_success_probabilities(transitions_df, states_df, block_states)
        )
    )
    assert success_probs == {
        "a": pytest.approx(0.5 * 0.5),
        "b": pytest.approx((0.5 + 0.5 / 3) * 0.5),
        "dead": 0.0,
    }


def test_success_probabilities_match_matrix_inversion_on_long_chains_and_nearly_absorbing_cycles(
    frame,
):
    rng, num_states = np.random.default_rng(1), 90
    counts = np.eye(num_states, k=1) * 50 + (
        rng.random((num_states, num_states)) < 0.005
    )
    counts[7, 8] = counts[8, 7] = 1e6
    exit_counts = rng.integers(0, 2, num_states) + np.eye(num_states)[-1]
    transition_probs = counts / (counts.sum(axis=1) + exit_counts)[:, None]
    success_probs = exit_counts / 2 / (counts.sum(axis=1) + exit_counts)
    fundamental_matrix = np.linalg.inv(np.eye(num_states) - transition_probs)
    transitions = [
        (str(i), str(j), transition_probs[i, j]) for i, j in np.argwhere(counts)
    ]
    transitions_df = frame("source string, target string, p double", *transitions)
    states_df = frame(
        "state string, first double, success double",
        *[(str(i), 1 / num_states, success_probs[i]) for i in range(num_states)],
    )
    expected = (
        fundamental_matrix.mean(axis=0)
        / fundamental_matrix.diagonal()
        * (fundamental_matrix @ success_probs)
    )
    assert_same_rows(
        collect_sorted_rows(compute_success_probabilities(transitions_df, states_df)),
        zip(map(str, range(num_states)), expected.tolist()),
    )
