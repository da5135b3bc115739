import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from doorstep.concurrency import map_concurrently
from doorstep.storage import catalog
from doorstep.storage.merge import insert_missing, upsert
from doorstep.storage.scratch import materialize, get_shared_dir, short_lived_scratch
from doorstep.storage.table import TableLayout, Table
from tests.comparing import collect_sorted_rows

MON, TUE, WED = (date(2026, 3, day) for day in (2, 3, 4))
DATED_SCHEMA = "key int, day date, value string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), TableLayout(partition_by="day"))


def test_load_column_name_is_reserved_only_in_partitioned_tables(
    spark, table, frame, tmp_path
):
    df = frame("day date, load string", (MON, "heavy"))
    unpartitioned_table = Table(spark, str(tmp_path / "plain"))
    unpartitioned_table.append(df)
    unpartitioned_table.append(df)
    assert collect_sorted_rows(unpartitioned_table.read()) == [(MON, "heavy")] * 2
    with pytest.raises(ValueError, match="column 'load'"):
        table.replace(df)


def test_replace_preserves_snapshot_for_existing_readers(table, frame):
    table.replace(frame(DATED_SCHEMA, (1, MON, "old")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", lit("new")))
    assert collect_sorted_rows(snapshot_df) == [(1, MON, "old")]
    assert collect_sorted_rows(table.read()) == [(1, MON, "new")]


def test_failed_write_is_not_committed(table, frame):
    table.replace(frame(DATED_SCHEMA, (1, MON, "old")))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            table.read().withColumn("value", raise_error("broken").cast("string"))
        )
    assert collect_sorted_rows(table.read()) == [(1, MON, "old")]


def test_uncommitted_and_superseded_folders_are_ignored_and_listed_as_stale(
    table, frame
):
    table.write(frame(DATED_SCHEMA, (1, MON, "never published")))
    assert not table.exists()
    for value in ("first", "second"):
        table.replace(frame(DATED_SCHEMA, (1, MON, value)))
    assert collect_sorted_rows(table.read()) == [(1, MON, "second")]
    assert [
        len(table.stale_folders(versions_to_retain)) for versions_to_retain in (1, 2)
    ] == [2, 1]


def test_finds_latest_version_after_many_commits(table, frame):
    table.replace(frame(DATED_SCHEMA))
    for _ in range(25):
        table.amend(table.version(), [])
    assert table.version().number == 26


def test_rejects_conflicting_concurrent_commit(table, frame):
    table.replace(frame(DATED_SCHEMA, (1, MON, "a")))
    base_version = table.version()
    table.append(frame(DATED_SCHEMA, (2, MON, "b")))
    with pytest.raises(FileExistsError):
        table.amend(base_version, [table.write(frame(DATED_SCHEMA, (3, MON, "c")))])


def test_replace_partitions_drops_old_data_even_without_new_rows(table, frame):
    table.replace(frame(DATED_SCHEMA, (1, MON, "a"), (2, TUE, "b"), (3, WED, "c")))
    table.replace_partitions(frame(DATED_SCHEMA, (4, TUE, "d")), [TUE, WED])
    assert collect_sorted_rows(table.read()) == [(1, MON, "a"), (4, TUE, "d")]
    assert table.version().days == [MON, TUE]
    assert [Path(folder).name for folder in table.stale_folders(1)] == [
        f"day={TUE}",
        f"day={WED}",
    ]


def test_upsert_moves_row_and_rewrites_only_its_previous_partition(table, frame):
    upsert(
        table, frame(DATED_SCHEMA, (1, MON, "a"), (2, MON, "b"), (3, TUE, "c")), ["key"]
    )
    tuesday_files = set(table.read(partitions=[TUE]).inputFiles())
    batch_df = frame(DATED_SCHEMA, (1, WED, "moved"), (4, TUE, "new"))
    expected = [(1, WED, "moved"), (2, MON, "b"), (3, TUE, "c"), (4, TUE, "new")]
    upsert(table, batch_df, ["key"])
    assert collect_sorted_rows(table.read()) == expected
    assert tuesday_files < set(table.read().inputFiles())
    upsert(table, batch_df, ["key"])
    assert collect_sorted_rows(table.read()) == expected


def test_insert_only_merge_preserves_existing_rows_and_schema(table, frame):
    insert_missing(table, frame(DATED_SCHEMA, (1, MON, "a")), ["key"])
    extra_column_df = frame(
        DATED_SCHEMA + ", extra int", (1, MON, "changed", 0), (2, TUE, "b", 0)
    )
    for _ in range(2):
        insert_missing(table, extra_column_df, ["key"])
    assert collect_sorted_rows(table.read()) == [(1, MON, "a"), (2, TUE, "b")]


def test_append_rejects_mismatched_column_types(table, frame):
    table.replace(frame(DATED_SCHEMA, (1, MON, "a")))
    with pytest.raises(TypeError):
        table.append(frame("key string, day date, value string", ("2", MON, "b")))


def test_special_partition_values_round_trip(spark, frame, tmp_path):
    rows = list(enumerate(["ip", "IP", " ip ", "a/b=c", "{x}*", "100%", "007", None]))
    table = Table(spark, str(tmp_path), TableLayout(partition_by="kind"))
    table.replace(frame("key int, kind string", *rows))
    assert collect_sorted_rows(table.read()) == rows


def test_clustered_files_are_sorted_disjoint_and_split_a_hot_key(large_spark, tmp_path):
    session = large_spark.newSession()
    session.conf.set("spark.doorstep.smallInputBytes", "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Table(
        session, str(tmp_path), TableLayout(cluster_by=("key",), gather="range")
    )
    table.replace(
        session.range(0, 8000, 1, 8).selectExpr("IF(id % 2 = 0, 0, hash(id)) AS key")
    )
    keys_per_file = sorted(
        pq.read_table(file)["key"].to_pylist() for file in tmp_path.rglob("*.parquet")
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert keys == sorted(keys) and len(keys) == 8000
    assert max(map(len, keys_per_file)) < 2500


@pytest.mark.parametrize(
    "layout",
    [
        TableLayout("day"),
        TableLayout(None, ("key",)),
        TableLayout(None, ("key",), "range"),
    ],
)
def test_layout_is_identical_for_small_and_large_tables(spark, large_spark, layout):
    small_df, large_df = (
        layout.arrange(session.sql("SELECT 1 AS key, 2 AS day"))
        for session in (spark, large_spark)
    )
    assert (
        len(
            {
                re.sub(r"#\d+", "", df._jdf.queryExecution().analyzed().toString())
                for df in (small_df, large_df)
            }
        )
        == 1
    )


def test_catalog_table_reflects_new_versions_and_schema_changes(
    spark, table, frame, tmp_path
):
    catalog.create_database(spark, "storage_test", str(tmp_path / "catalog"))
    for apply_change in (
        lambda: table.replace(frame(DATED_SCHEMA, (1, MON, "a"), (2, TUE, "b"))),
        lambda: table.replace_partitions(frame(DATED_SCHEMA, (3, WED, "c")), [TUE]),
        lambda: table.replace(frame("day date, amount double", (MON, 1.5))),
        lambda: table.replace(frame("day date, amount double")),
    ):
        apply_change()
        catalog.register_table(table, "storage_test", "facts", {})
        assert collect_sorted_rows(
            spark.table("storage_test.facts")
        ) == collect_sorted_rows(table.read())
    assert table.read(table.version(1)).count() == 2


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_scratch_cleans_up_only_its_own_files(spark):
    persistent_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        (temp_df,) = map_concurrently(spark, materialize, [spark.range(3)])
        temp_files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files) and persistent_df.count() == 3


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
