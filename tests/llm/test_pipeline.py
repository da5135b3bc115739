from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from doorstep.storage.scratch import materialize
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.llm.test_near_duplicates import find_near_duplicates_brute_force

EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)]),
    (3, "one"),
    (8, "ONE", None),
    (None, "no id", None),
]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def unlabelled(frame, tmp_path) -> str:
    frame("doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "name, doc_ids",
    [
        ("quality_filter", [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]),
        ("exact_dedup", [None, 1, 2, 3, 4, 5, 6, 7, 8]),
        ("near_dedup", [None, 0, 1, 2, 3, 3, 4, 5, 6, 7]),
        ("source_mix", None),
        ("piece_encoding", [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, docs, unlabelled, name, doc_ids
):
    input_df = docs(EDGE_CASE_ROWS)
    result_df = STAGES[name](spark, input_df, unlabelled)
    rows = collect_sorted_rows(result_df)
    if doc_ids is None:
        doc_id_counts = Counter(row[0] for row in rows)
        assert [doc_id_counts[doc_id] for doc_id in (None, 8, 7, 0, 1, 2)] == [
            3,
            3,
            1,
            0,
            0,
            0,
        ]
    else:
        assert [row[0] for row in rows] == doc_ids
    if name != "piece_encoding":
        assert result_df.dtypes == input_df.dtypes and set(rows) <= set(
            collect_sorted_rows(input_df)
        )
    assert STAGES[name](spark, docs([]), unlabelled).isEmpty()


def test_positions_follow_sort_order_when_larger_files_are_read_first(
    spark, docs, unlabelled
):
    increasing_length_df = docs(
        [(doc_id, generate_text(doc_id, 10 * doc_id)) for doc_id in range(60)] * 2
    )
    materialized_df = materialize(
        increasing_length_df.repartitionByRange(4, "doc_id").sortWithinPartitions(
            "doc_id"
        )
    )
    assert materialized_df.first().doc_id > 0
    encoded_df = STAGES["piece_encoding"](spark, materialized_df, unlabelled)
    assert collect_sorted_rows(encoded_df.select("place", "doc_id")) == [
        (position, position // 2) for position in range(120)
    ]


def test_pipeline_resumes_after_failure_and_restarts_when_input_changes(
    spark, docs, tmp_path, monkeypatch
):
    started_stages, scratch_files = [], []

    def make_copy_stage(name: str):
        def stage(session, input_df, location):
            started_stages.append(name)
            if started_stages == ["first", "second"]:
                raise ConnectionError
            materialized_df = materialize(input_df)
            scratch_files.extend(
                Path(urlparse(file).path) for file in materialized_df.inputFiles()
            )
            return materialized_df

        return name, stage

    def run_pipeline() -> list[tuple]:
        return collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/output")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_copy_stage("first"), make_copy_stage("second")]
    )
    initial_df = docs([(1, "early")])
    appended_df = docs([(2, "late")])
    initial_df.write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ConnectionError):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == collect_sorted_rows(
        initial_df
    ) and started_stages == ["first", "second", "second"]
    appended_df.write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    assert run_pipeline() == collect_sorted_rows(
        initial_df.union(appended_df)
    ) and started_stages[3:] == ["first", "second"]
    assert scratch_files and not any(file.exists() for file in scratch_files)


def test_pipeline_applies_every_stage(spark, sample, monkeypatch):
    stage_inputs = {}

    def make_spy_stage(name: str):
        def stage(session, input_df, location):
            stage_inputs[name] = collect_sorted_rows(input_df.select("doc_id", "text"))
            return STAGES[name](session, input_df, location)

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_spy_stage(name) for name in STAGES]
    )
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, sample).select("doc_id", "lossless")
    )
    _, filtered, exact_deduped, near_deduped, mixed = stage_inputs.values()

    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    assert sum(
        (label["doc_id"] in dict(filtered)) == label["quality"] for label in labels
    ) >= 0.98 * len(labels)
    assert exact_deduped == sort_rows(
        {text: (doc_id, text) for doc_id, text in filtered}.values()
    )
    assert [doc_id for doc_id, _ in near_deduped] == [
        doc_id
        for doc_id, *_, is_retained in find_near_duplicates_brute_force(
            exact_deduped, 80
        )
        if is_retained
    ]
    assert (
        len(filtered) > len(exact_deduped) > len(near_deduped) > len(set(mixed))
        and 1 < max(Counter(mixed).values()) <= 3
    )
    assert encoded == [(doc_id, True) for doc_id, _ in mixed]
