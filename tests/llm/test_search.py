import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.impacts import ImpactShard
from doorstep.llm.search import build_index, quantise_embeddings, top_k
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import get_physical_plan

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, score string, vector string"


@settings(deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.integers(1, 9),
    st.sampled_from([1, 3, 100, 10**8]),
    st.integers(1, 7),
    st.integers(0),
)
def test_shard_search_returns_exact_top_k(num_rows, dimensions, max_abs_value, k, seed):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(num_rows)
    values = rng.integers(-max_abs_value, max_abs_value + 1, (num_rows + 1, dimensions))
    query = values[0]
    vectors = values[1:]
    excluded = rng.random(num_rows) < rng.random()
    expected = sorted(zip(-(vectors @ query)[~excluded], ids[~excluded]))[:k]
    top_ids, scores = ImpactShard.build(ids, vectors).search(query, k, excluded)
    assert list(zip(-scores, top_ids)) == expected


def test_candidate_pruning_terminates_before_reading_all_postings(monkeypatch):
    vectors = np.random.default_rng(1).normal(0, 32, (5000, 64)).astype(np.int64)
    shard = ImpactShard.build(np.arange(5000), vectors)
    postings_read = []

    def spy_accumulate(
        self, accumulators, segments, gains, original=ImpactShard._accumulate
    ):
        postings_read.append(self.sizes.ravel()[segments].sum())
        original(self, accumulators, segments, gains)

    monkeypatch.setattr(ImpactShard, "_accumulate", spy_accumulate)
    assert len(shard.possible_members(vectors[0], 5, shard.ids == 0)) <= 500
    assert sum(postings_read) < 0.75 * vectors.size


def test_search_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        ImpactShard.build(np.arange(1), np.array([[2**40]])).search(
            np.array([2**40]), 1, np.array([False])
        )


def test_top_k_handles_edge_case_vectors_ties_and_duplicates(frame):
    rows = [(0, [1.0, -0.3]), (0, [1.0, -0.3]), (3, [0.5, 0.0]), (2, [0.5]), (2, [0.5])]
    rows += [(4, []), (5, [-0.01, 0.0, 9.0])]
    rows += [
        (6, None),
        (7, [9.0, None]),
        (8, [9.0, float("nan")]),
        (9, [float("inf"), 0.0]),
        (None, [9.0, 0.0]),
    ]
    vectors_df = quantise_embeddings(
        frame(EMBEDDINGS_SCHEMA, *[(*row, "clash", "clash") for row in rows]), scale=4
    )
    assert collect_sorted_rows(
        top_k(build_index(vectors_df), vectors_df.filter("vec_id IN (0, 6, 7)"), k=9)
    ) == [
        *[(0, 1, 2, 8), (0, 2, 2, 8), (0, 3, 3, 8)],
        *[(0, 4, 4, 0), (0, 5, 5, -4)],
    ]


def test_top_k_matches_brute_force_across_shards_and_blocks(frame):
    matrix = np.random.default_rng(2).integers(-3, 4, (400, 6))
    matrix[::3] = matrix[0]
    vectors_df = frame("vec_id long, vector array<long>", *enumerate(matrix.tolist()))
    top_k_df = top_k(
        build_index(vectors_df, shard_values=300),
        vectors_df.filter("vec_id % 10 = 0"),
        k=4,
        block_values=50,
    )
    expected = []
    for query_id in range(0, 400, 10):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(matrix @ matrix[query_id])
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:4], 1)
        ]
    assert collect_sorted_rows(top_k_df) == sort_rows(expected)
    assert not re.search("Broadcast|Cartesian", get_physical_plan(top_k_df))


def test_top_k_handles_empty_input(frame):
    vectors_df = quantise_embeddings(frame(EMBEDDINGS_SCHEMA), scale=256)
    assert top_k(build_index(vectors_df), vectors_df, k=5).isEmpty()
