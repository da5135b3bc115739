import random
from itertools import combinations

import pyarrow as pa
import pytest

from doorstep.llm.minhash import MinHash
from doorstep.llm.near_duplicates import find_near_duplicate_groups
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.test_operators import compute_expected_components


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_near_duplicates_brute_force(rows, threshold_pct: int) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    components = compute_expected_components(edges)
    return sort_rows(
        (
            doc_id,
            len(shingle_set),
            components.get(doc_id, doc_id),
            doc_id not in components,
        )
        for doc_id, shingle_set in doc_shingles
    )


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def test_matches_brute_force_on_edge_cases_chains_and_exact_threshold(docs):
    long_text = generate_text(1, 30_000)
    rows = list(enumerate(EDGE_CASE_TEXTS * 2))
    rows += [
        (20, "A b\tC"),
        (21, "a  B\nc"),
        (22, "a b"),
        (23, "É"),
        (24, "é"),
        (None, "one"),
    ]
    rows += [
        (25, "own"),
        (25, "own"),
        (26, "a b"),
        (26, "second text"),
        (27, "second text"),
    ]
    rows += [
        (30, make_numbered_words(0, 104)),
        (31, make_numbered_words(0, 89)),
        (32, make_numbered_words(200, 304)),
        (33, make_numbered_words(200, 288)),
    ]
    rows += [
        (90 - step, make_numbered_words(1000 + 5 * step, 1100 + 5 * step))
        for step in range(30)
    ]
    rows += [
        (100, long_text),
        (101, long_text[:-900]),
        (102, long_text[:90_000] + generate_text(2, 15_000)),
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(docs(rows), MinHash(percent=85))
    )
    assert actual == find_near_duplicates_brute_force(rows, 85)
    assert {
        (31, 85, 30, False),
        (33, 84, 33, True),
        (90, 96, 61, False),
        (27, 1, 22, False),
    } <= set(actual)


def test_tiling_large_group_preserves_matches_near_threshold(large_spark):
    rng, rows = random.Random(1), []
    for doc_id in range(150):
        words = make_numbered_words(0, 120).split()
        for index in rng.sample(range(5, 120, 9), rng.choice([1, 2, 3, 3, 4])):
            words[index] = rng.choice("xy")
        rows.append((doc_id, " ".join(words)))
    expected = find_near_duplicates_brute_force(rows, 85)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 100
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(
                documents(large_spark, rows), MinHash(percent=85), tile=8
            )
        )
        == expected
    )


def test_empty_input_returns_empty_result(docs):
    assert find_near_duplicate_groups(docs([])).isEmpty()


def test_signature_match_rate_approximates_jaccard_similarity():
    texts = [
        make_numbered_words(1000 * n + shift, 1000 * n + shift + 94)
        for n in range(200)
        for shift in (0, 10)
    ]
    (batch,) = MinHash().sketch(
        [pa.record_batch({"doc_id": range(400), "text": texts})]
    )

    def compute_match_rate(column: str) -> float:
        values = batch[column].to_pylist()
        matches = [
            a == b
            for left, right in zip(values[::2], values[1::2])
            for a, b in zip(left, right)
        ]
        return sum(matches) / len(matches)

    assert compute_match_rate("signature") == pytest.approx(0.8, abs=0.01)
    assert compute_match_rate("buckets") == pytest.approx(0.8**5, abs=0.02)
