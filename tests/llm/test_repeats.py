import random
import re
from hashlib import sha256

import pytest

from doorstep.llm import queries
from doorstep.llm.repeats import remove_repeats
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    read_documents,
)


def find_repeats_brute_force(rows, min_bytes: int) -> list[tuple]:
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - min_bytes + 1):
            first_doc_by_window.setdefault(text[start : start + min_bytes], doc_id)
    results = []
    for doc_id, text in rows:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + min_bytes]] < doc_id
            ):
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return sort_rows(results)


def test_keeps_first_occurrence_and_ignores_matches_below_min_bytes(docs):
    rows = [
        (1, "abcde"),
        (2, "xabcdey"),
        (3, "abcd-bcde"),
        (4, "qrstu qrstu"),
        (5, "ab"),
        (6, "cde"),
        (7, "bcdey"),
    ]
    deduped_texts = dict(
        collect_sorted_rows(
            remove_repeats(docs(rows), min_bytes=5).select("doc_id", "kept")
        )
    )
    assert deduped_texts == {
        1: b"abcde",
        2: b"xy",
        3: b"abcd-bcde",
        4: b"qrstu qrstu",
        5: b"ab",
        6: b"cde",
        7: b"",
    }


@pytest.mark.parametrize(
    "length, group_bytes, fan_out",
    [
        (50, 1 << 22, 1024),
        (50, 6000, 1024),
        (50, 6000, 4),
        (17, 20_000, 1024),
        (17, 20_000, 2),
        (1, 50_000, 1024),
    ],
)
def test_matches_brute_force_on_edge_cases_and_skewed_passages(
    docs, length, group_bytes, fan_out
):
    rng = random.Random(1)
    passage = generate_text(1, 40)
    long_text = generate_text(2, 20_000)
    excerpts = [passage[rng.randrange(60) : -rng.randrange(1, 120)] for _ in range(120)]
    rows = [
        (doc_id, generate_text(doc_id, 6) + excerpt + generate_text(-doc_id, 3))
        for doc_id, excerpt in enumerate(excerpts, 10)
    ]
    rows += [(200 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [(None, passage), (None, long_text[:99])]
    rows += [(3, "é" * 40), (3, "é" * 40), (3, passage[:70]), (4, "é" * 25 + "è")]
    rows += [
        (2**62, long_text),
        (-(2**62), long_text[70_000:70_300]),
        (2**62, "x" * 49),
        (2**63 - 1, long_text[-50:]),
    ]
    assert collect_sorted_rows(
        remove_repeats(docs(rows), length, group_bytes, fan_out)
    ) == find_repeats_brute_force(rows, length)


def test_handles_empty_input_and_reuses_shuffle_exchange(docs):
    assert remove_repeats(docs([])).isEmpty()
    result_df = remove_repeats(
        docs([(1, generate_text(1, 50)), (2, generate_text(1, 50))])
    )
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    location = str(data_dir / "sf0.001")
    assert collect_sorted_rows(queries.repeated_passages(spark, location)) == [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in find_repeats_brute_force(
            read_documents(location), 50
        )
    ]
