import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import left, lit

from doorstep.llm.exact_duplicates import STATE_SETTINGS, ExactDeduplicator
from doorstep.llm.frames import settings
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import get_physical_plan, generate_text


@pytest.fixture
def deliver(tmp_path):
    (tmp_path / "in box").mkdir()

    def write_input_file(name: str, rows) -> None:
        schema = pa.schema(
            {"doc_id": pa.int64(), "text": pa.string(), "digest": pa.string()}
        )
        path = tmp_path / "in box" / f"{name}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, (*row, "clash"))) for row in rows], schema
            ),
            path,
        )

    return write_input_file


@pytest.fixture
def stream(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return lambda **options: ExactDeduplicator(
        session, str(tmp_path / "in box"), str(tmp_path / "state"), **options
    )


def outcome(decisions_df) -> list[tuple]:
    return collect_sorted_rows(
        decisions_df.select("doc_id", "keep_id", "group_size", "kept")
    )


def test_deduplicates_edge_case_rows_keeping_largest_id(stream, deliver):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (4, "A"),
        (5, "a "),
        (None, "alone"),
    ]
    deliver("first", [*rows, (6, long_text), (7, long_text), (8, long_text + "!")])
    decisions_df = stream().catch_up()
    assert outcome(decisions_df) == sort_rows(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 3, False),
            (3, 3, 3, True),
            (None, 3, 3, False),
            (4, 4, 1, True),
        ]
        + [
            (5, 5, 1, True),
            (None, None, 1, True),
            (6, 7, 2, False),
            (7, 7, 2, True),
            (8, 8, 1, True),
        ]
    )
    assert "Python" not in get_physical_plan(decisions_df)


def test_state_survives_restart_and_byte_comparison_resolves_hash_collisions(
    stream, deliver, tmp_path, monkeypatch
):
    def make_weak_hash_stream():
        return stream(digest=lambda text: left(text, lit(1)))

    def record_then_fail(
        self, batch, batch_id, original_record=ExactDeduplicator._record
    ):
        original_record(self, batch, batch_id)
        raise OSError("stopped")

    deliver("first", [(5, "apple"), (6, "berry")])
    assert outcome(make_weak_hash_stream().catch_up()) == [
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]
    deliver(
        "a late one",
        [(1, "apple"), (7, "berry"), (8, "avocado"), (9, "avocado"), (2, "almond")],
    )
    os.utime(tmp_path / "in box" / "a late one.parquet", (0, 0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(ExactDeduplicator, "_record", record_then_fail)
        make_weak_hash_stream().catch_up()
    assert outcome(make_weak_hash_stream().catch_up()) == [
        *[(1, 5, 2, False), (2, 2, 1, True), (5, 5, 2, True), (6, 7, 2, False)],
        *[(7, 7, 2, True), (8, 9, 2, False), (9, 9, 2, True)],
    ]

    session = make_weak_hash_stream().spark
    assert all(session.conf.get(key, None) is None for key in STATE_SETTINGS)
    assert list((tmp_path / "state").rglob("*.changelog"))
    with settings(session, STATE_SETTINGS):
        state_df = session.read.format("statestore").load(
            str(tmp_path / "state" / "checkpoint")
        )
        assert collect_sorted_rows(state_df.select("key.digest")) == [("a",), ("b",)]


def test_no_files_or_empty_file_returns_empty_result(stream, deliver):
    assert stream().catch_up().isEmpty()
    deliver("empty", [])
    assert stream().catch_up().isEmpty()
