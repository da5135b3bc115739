"""Tests that streaming results are unaffected by out-of-order data, restarts and replayed micro-batches."""

import os
import random
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from doorstep import Warehouse
from doorstep.models.sql import CAMPAIGN_EXPOSURE
from doorstep.storage import files
from doorstep.storage.table import Table, partition_of
from doorstep.streaming import sql
from doorstep.streaming.conversions import ConversionMatch
from doorstep.streaming.delivery import DeviceSessions, HourlyDelivery
from doorstep.streaming.exposure import CampaignExposure
from doorstep.streaming.feeds import read_stream, replay_feed
from doorstep.streaming.memberships import MembershipStatus, TaxonomySegments
from doorstep.streaming.queries import stream_conversion_match
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.feeds import (
    NOON,
    make_impression,
    conversion,
    make_id_graph_row,
    make_membership,
    generate_edge_case_feeds,
    write_feed,
)

REFERENCE_SQL_BY_JOB = {
    HourlyDelivery: sql.STREAM_HOURLY_DELIVERY,
    DeviceSessions: sql.STREAM_DEVICE_SESSIONS,
    ConversionMatch: sql.STREAM_CONVERSION_MATCH,
    MembershipStatus: sql.STREAM_MEMBERSHIP_STATUS,
    TaxonomySegments: sql.STREAM_TAXONOMY_SEGMENTS,
    CampaignExposure: CAMPAIGN_EXPOSURE,
}


@pytest.fixture
def apply_batch(warehouse_over):
    def apply(job, *rows) -> None:
        ((feed, columns),) = job.feeds.items()
        job.apply(
            job.prepare(warehouse_over(**{feed: rows}).feed(feed).select(*columns))
        )

    return apply


@pytest.mark.parametrize("job_class", REFERENCE_SQL_BY_JOB)
def test_result_is_unaffected_by_out_of_order_data_and_commit_failures(
    spark, feeds, tmp_path, monkeypatch, job_class
):
    rows_by_feed = generate_edge_case_feeds(seed=5)
    location = feeds(**rows_by_feed)
    job = job_class(Warehouse.at(spark, location), str(tmp_path / "job"))

    def write_batch(batch_index: int) -> None:
        for name in job.feeds:
            (tmp_path / name).mkdir(exist_ok=True)
            duplicate_rows = random.Random(batch_index).sample(rows_by_feed[name], 10)
            write_feed(
                tmp_path / name / f"{batch_index}.parquet",
                name,
                rows_by_feed[name][batch_index::2] + duplicate_rows,
            )

    def catch_up():
        streams = [
            read_stream(spark, str(tmp_path / name), name, columns, 1)
            for name, columns in job.feeds.items()
        ]
        return job.catch_up(*streams)

    def catch_up_with_failure(after_commit: bool) -> None:
        def failing_create_json(session, file, content, original=files.create_json):
            if "/result/" not in file or after_commit:
                original(session, file, content)
            if "/result/" in file:
                raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(files, "create_json", failing_create_json)
            catch_up()

    write_batch(0)
    catch_up()
    write_batch(1)
    catch_up_with_failure(after_commit=False)
    catch_up_with_failure(after_commit=True)
    assert assert_matches_sql(catch_up(), location, REFERENCE_SQL_BY_JOB[job_class]) > 0


def test_late_event_merges_two_existing_sessions_across_midnight(
    warehouse_over, apply_batch, tmp_path
):
    midnight = NOON.replace(hour=0)
    gap = timedelta(minutes=30)
    job = DeviceSessions(warehouse_over(), str(tmp_path))
    apply_batch(
        job,
        make_impression("u1", device="d", at=midnight - gap),
        make_impression("u3", device="d", at=midnight + gap, campaign_id="b"),
    )
    assert job.read().count() == 2
    apply_batch(job, make_impression("u2", device="d", at=midnight))
    assert collect_sorted_rows(job.read()) == [
        ("d", midnight - gap, midnight + gap, 3, 2)
    ]


def test_late_event_rewrites_only_partitions_with_changed_sessions(
    warehouse_over, apply_batch, tmp_path
):
    job = DeviceSessions(warehouse_over(), str(tmp_path))
    apply_batch(
        job,
        *[
            make_impression(f"u{day}", device="d", at=NOON + timedelta(days=day))
            for day in range(6)
        ],
    )
    folders_before = set(job.result.version().folders)
    late_events = [
        make_impression(
            f"late{day}", device="d", at=NOON + timedelta(days=day, minutes=1)
        )
        for day in (1, 3)
    ]
    apply_batch(job, make_impression("late", device="new device"), *late_events)
    assert sorted(
        map(partition_of, folders_before - set(job.result.version().folders))
    ) == ["2026-03-11", "2026-03-13"]
    assert [entries for _, _, _, entries, _ in collect_sorted_rows(job.read())] == [
        1,
        2,
        1,
        2,
        1,
        1,
        1,
    ]


def test_deactivation_is_persisted_and_not_overwritten_by_older_record(
    warehouse_over, apply_batch, tmp_path
):
    job = MembershipStatus(warehouse_over(), str(tmp_path), buckets=8)
    apply_batch(
        job,
        *[make_membership(f"i{n}", 1, landed=date(2026, 3, 2)) for n in range(20_000)],
    )
    folders_before = set(job.result.version().folders)
    restarted_job = MembershipStatus(warehouse_over(), str(tmp_path), buckets=5)
    for status, day in (("false", 3), ("true", 1)):
        apply_batch(
            restarted_job,
            make_membership("i7", 1, status=status, landed=date(2026, 3, day)),
        )
    result_df = job.result.read().drop("bucket")
    assert collect_sorted_rows(result_df.filter("NOT is_active")) == [
        ("i7", "ip", 1, False, date(2026, 3, 1), date(2026, 3, 3))
    ]
    assert (
        result_df.count() == 20_000
        and len(folders_before - set(job.result.version().folders)) == 1
    )


def test_micro_batch_runs_only_one_full_scan_of_exposure_table(
    warehouse_over, apply_batch, tmp_path, monkeypatch
):
    job = CampaignExposure(
        warehouse_over(id_graph_raw=[make_id_graph_row("h", "a")]), str(tmp_path)
    )
    full_scan_flags = []
    apply_batch(job, make_impression("u2", "a", transaction_id="t"))

    def spy_read(table, version=None, partitions=None, original=Table.read):
        full_scan_flags.append(
            partitions is None and (version is None or version.number > 0)
        )
        return original(table, version, partitions)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        apply_batch(job, make_impression("u1", "a", transaction_id="t"))
    assert sum(full_scan_flags) == 1 and collect_sorted_rows(
        job.read().select("unique_identifier")
    ) == [("u1",)]


def test_file_with_epoch_mtime_is_ingested_after_restart(
    spark, warehouse_over, tmp_path
):
    job = HourlyDelivery(warehouse_over(), str(tmp_path / "job"))
    source_dir = tmp_path / "log"
    source_dir.mkdir()
    for count, file_times in enumerate([None, (0, 0)], start=1):
        write_feed(
            source_dir / f"{count}.parquet",
            "impressions",
            [make_impression(f"u{count}")],
        )
        os.utime(source_dir / f"{count}.parquet", file_times)
        stream = read_stream(
            spark, str(source_dir), "impressions", job.feeds["impressions"], 1
        )
        assert job.catch_up(stream).first().entries == count


def test_conversion_match_keeps_all_matches_with_hot_key_in_both_streams(
    large_spark, feeds
):
    location = feeds(
        impressions=[make_impression(f"u{n}", device="d") for n in range(20)],
        conversions=[
            conversion(maid="d", at=NOON + timedelta(seconds=n)) for n in range(30)
        ],
    )
    matches_df = stream_conversion_match(large_spark, location)
    assert assert_matches_sql(matches_df, location, sql.STREAM_CONVERSION_MATCH) == 600


def test_replay_feed_emits_full_history_in_arrival_order(warehouse_over, tmp_path):
    impressions = [
        make_impression(f"u{day}", loaded_at=NOON + timedelta(days=day))
        for day in (5, 0, 3, 1, 1)
    ]
    stream = replay_feed(
        warehouse_over(impressions=impressions).sources,
        "impressions",
        ["unique_identifier"],
        batches=3,
    )
    batches = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(
            [impression_id for (impression_id,) in collect_sorted_rows(batch_df)]
        )
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert batches == [["u0", "u1", "u1"], ["u3"], ["u5"]]
