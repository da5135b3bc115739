import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from doorstep import BuildError, Environment, Warehouse, run
from doorstep.audiences import queries as audiences
from doorstep.audiences import sql as audiences_sql
from doorstep.cli import main
from doorstep.models.sql import TABLES
from doorstep.plans.dictionary import build_data_dictionary
from doorstep.plans.runs import CADENCES, check, checks_passed
from doorstep.plans.tables import SPECS
from doorstep.plans.warehouse import ONE_OFF_RUN_TIME
from doorstep.quality import checks
from doorstep.reports import queries as reports
from doorstep.reports import sql as reports_sql
from doorstep.storage.table import Table
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.feeds import (
    make_impression,
    make_id_graph_row,
    make_membership,
    generate_edge_case_feeds,
    write_feed,
    write_feeds,
)


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory):
    """Build a warehouse in its feed directory, restarting after a failure between writing and publishing segment_fact."""
    location = write_feeds(
        tmp_path_factory.mktemp("built"), **generate_edge_case_feeds(seed=2)
    )
    warehouse = Warehouse(
        spark, Environment(location, location, "built"), run_time=ONE_OFF_RUN_TIME
    )
    spec = SPECS["segment_fact"]

    def write_then_fail(warehouse, table):
        table.write(spec.build(warehouse).limit(5))
        raise OSError("disk full")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(BuildError) as exc_info:
        patch.setitem(SPECS, "segment_fact", replace(spec, merge=write_then_fail))
        run(warehouse, run_id="build", with_checks=False)
    was_published = warehouse.is_stored("segment_fact")
    return (
        warehouse,
        exc_info.value.report,
        was_published,
        run(warehouse, run_id="build"),
    )


def test_tables_are_declared_in_dependency_order():
    table_order = list(SPECS)
    assert all(
        table_order.index(dependency) < table_order.index(name)
        for name, spec in SPECS.items()
        for dependency in spec.reads
    )


def test_nightly_and_weekly_runs_exclude_monthly_tables():
    assert CADENCES["weekly"].tables == CADENCES["nightly"].tables
    assert not set(CADENCES["nightly"].tables) & set(CADENCES["monthly"].tables)


def test_restart_builds_only_missing_tables(restarted):
    warehouse, failed_report, was_published, restart_report = restarted
    assert failed_report.failed == {"segment_fact": "disk full"} and not was_published
    stored_tables = [
        name for name in restart_report.finished if warehouse.is_stored(name)
    ]
    assert [name for name in stored_tables if restart_report.finished[name] == 2] == [
        "segment_fact"
    ]
    assert all(warehouse.table(name).version().number == 1 for name in stored_tables)
    saved_report = json.loads(
        Path(
            warehouse.environment.target_location, "runs/build/attempt-2/report.json"
        ).read_text()
    )
    assert (
        saved_report["finished"] == restart_report.finished
        and len(saved_report["checks"]) == 35
    )


def test_restarted_build_matches_reference_sql(restarted):
    warehouse = restarted[0]
    tables = warehouse.snapshot(list(SPECS))
    assert tables.keys() == TABLES.keys()
    for name, df in tables.items():
        assert_matches_sql(df, warehouse.environment.source_location, TABLES[name])


@pytest.mark.parametrize(
    "query, sql",
    [
        (audiences.audience_rule_batch, audiences_sql.AUDIENCE_RULE_BATCH),
        (audiences.audience_by_search, audiences_sql.AUDIENCE_BY_SEARCH),
        (audiences.audience_exclusion, audiences_sql.AUDIENCE_EXCLUSION),
        (reports.campaign_demographics, reports_sql.CAMPAIGN_DEMOGRAPHICS),
        (reports.taxonomy_rollup_reach, reports_sql.TAXONOMY_ROLLUP_REACH),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_reports_on_built_warehouse_read_tables_instead_of_feeds(
    spark, restarted, query, sql
):
    location = restarted[0].environment.target_location
    result_df = query(spark, location)
    assert all("/data/load=" in file for file in result_df.inputFiles())
    assert_matches_sql(result_df, location, sql)


def test_every_column_is_documented_in_data_dictionary_and_catalog(spark, restarted):
    warehouse = restarted[0]
    entries = build_data_dictionary(warehouse).collect()
    assert all(entry.description and entry.table_description for entry in entries)
    (state_entry,) = [
        entry
        for entry in entries
        if (entry.table_name, entry.column_name) == ("household_spine", "state")
    ]
    assert (
        state_entry.tags == "categorical,pick_list"
        and 0 < state_entry.filled_rows < state_entry.row_count
    )
    catalog_descriptions = {
        column.name: column.description
        for column in spark.catalog.listColumns("built.household_spine")
    }
    assert catalog_descriptions["state"] == state_entry.description
    assert ("tags.state", state_entry.tags) in collect_sorted_rows(
        spark.sql("SHOW TBLPROPERTIES built.household_spine")
    )
    assert ("short_name", "audience_segments") in collect_sorted_rows(
        spark.sql("SHOW TBLPROPERTIES built.segment_fact")
    )
    documented_columns = {
        (entry.table_name, entry.short_name, entry.column_name, entry.tags)
        for entry in entries
    }
    assert documented_columns >= {
        ("spine_compatibility_view", "audience_attributes", "state", state_entry.tags),
        ("taxonomy_categories", None, "category", ""),
        ("identity_bridge", None, "id_type", "lower_case"),
    }


def test_expensive_checks_can_be_skipped(restarted):
    results = check(restarted[0], ["campaign_exposure"], expensive=False)
    assert {result.check_name for result in results} == {"not_null"}


def test_rebuild_preserves_view_and_column_metadata(spark, warehouse_over):
    settings = {"database": "consumers", "household_column": "audience-id"}
    run(
        warehouse_over(settings, id_graph_raw=[make_id_graph_row("old", "a")]),
        select=["household_spine", "spine_compatibility_view"],
    )
    rebuilt_warehouse = warehouse_over(
        settings, id_graph_raw=[make_id_graph_row("new", "a")]
    )
    run(rebuilt_warehouse, select=["household_spine"])
    assert collect_sorted_rows(
        spark.sql("SELECT `audience-id` FROM consumers.spine_compatibility_view")
    ) == [("new",)]
    assert (
        rebuilt_warehouse.read("spine_compatibility_view").columns
        == spark.table("consumers.household_spine").columns
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns("consumers.spine_compatibility_view")
    )
    assert rebuilt_warehouse.read("household_spine").schema["income"].metadata[
        "tags"
    ] == ["preview"]


def test_stale_memberships_are_retained_nightly_and_deleted_weekly(warehouse_over):
    def run_and_collect_segments(cadence: str, segment_id: int) -> list:
        warehouse = warehouse_over(
            id_graph_raw=[make_id_graph_row("h", "a")],
            taxonomy_raw=[(1, "A"), (2, "B")],
            taxonomy_memberships=[make_membership("a", segment_id)],
        )
        run(warehouse, cadence, select=["taxonomy_segments_ip"])
        assert not warehouse.is_stored("taxonomy_segments_ctv")
        return collect_sorted_rows(
            warehouse.read("taxonomy_segments_ip").select("segment_id")
        )

    assert run_and_collect_segments("nightly", 1) == [("1",)]
    assert run_and_collect_segments("nightly", 2) == [("1",), ("2",)]
    assert run_and_collect_segments("weekly", 2) == [("2",)]


def test_bridge_excludes_new_household_until_spine_is_rebuilt(warehouse_over):
    run(
        warehouse_over(id_graph_raw=[make_id_graph_row("old", "a")]),
        select=["household_spine"],
        with_checks=False,
    )
    updated_warehouse = warehouse_over(
        id_graph_raw=[make_id_graph_row("old", "a"), make_id_graph_row("new", "b")]
    )
    for tables, expected_households in (
        ([], [("old",)]),
        (["household_spine"], [("new",), ("old",)]),
    ):
        run(updated_warehouse, select=[*tables, "identity_bridge"], with_checks=False)
        assert (
            collect_sorted_rows(updated_warehouse.bridge().select("household_id"))
            == expected_households
        )


def test_stale_audience_members_are_deleted_and_duplicates_are_only_reported(
    warehouse_over,
):
    run(
        warehouse_over(device_audiences=[("gone", "Cafés")]),
        select=["device_audience_copy"],
        with_checks=False,
    )
    warehouse = warehouse_over(
        device_audiences=[("d", ""), ("d", ""), (None, "Cafés"), ("d", None)]
    )
    report = run(warehouse, "nightly", select=["device_audience_copy"])
    assert collect_sorted_rows(warehouse.read("device_audience_copy")) == [
        (None, "Cafés"),
        ("d", ""),
        ("d", ""),
    ]
    assert [result.failures for result in report.checks] == [
        1,
        0,
        1,
    ] and not report.passed


def test_failed_table_stays_readable_and_blocks_only_downstream_tables(warehouse_over):
    warehouse = warehouse_over(device_audiences=[("d", "Cafés")])
    run(warehouse, select=["device_audience_copy"])
    failing_df = warehouse.feed("device_audiences").withColumn(
        "device_id", raise_error("unreadable").cast("string")
    )
    selected_tables = ["device_audience_copy", "segment_lookup", "identity_bridge"]
    with pytest.raises(BuildError) as exc_info:
        run(warehouse.using(device_audiences=failing_df), select=selected_tables)
    assert list(exc_info.value.report.finished) == ["identity_bridge"]
    assert (
        exc_info.value.report.failed["segment_lookup"] == "needs device_audience_copy"
    )
    assert collect_sorted_rows(warehouse.read("device_audience_copy")) == [
        ("d", "Cafés")
    ]


def test_checks_count_failures_and_continue_after_a_check_raises(frame):
    tables = {
        "child": frame("id int", (1,), (None,), (None,), (7,), (7,), (9,)),
        "parent": frame("id int", (1,), (None,)),
    }
    table_checks = [
        *checks.not_null("id", "no_such_column"),
        checks.unique("id"),
        checks.accepted_values("id", [1, 9]),
        checks.accepted_range("id", 1, 7, checks.WARN),
        checks.accepted_range("id", 0, None),
        checks.relationships("id", "parent", "id"),
    ]
    results = checks.run_checks("child", table_checks, tables.get)
    assert [result.failures for result in results] == [2, None, 2, 1, 1, 0, 3]
    assert [result.status for result in results] == [
        "error",
        "error",
        "error",
        "error",
        "warn",
        "pass",
        "error",
    ]
    assert checks_passed(results[4:6]) and not checks_passed(results)
    assert collect_sorted_rows(
        table_checks[4].failing(tables["child"], tables.get)
    ) == [(9,)]


def test_cli_lands_streams_and_backfills(spark, feeds, tmp_path, capsys):
    source_dir = Path(
        feeds(
            id_graph_raw=[make_id_graph_row("h", "a")],
            impressions=[make_impression("on time", "a")],
        )
    )
    config_path = tmp_path / "environments.toml"
    locations = {
        "source": source_dir,
        "landing": tmp_path / "landed",
        "target": tmp_path / "tables",
    }
    config_path.write_text(
        "[staging]\n"
        + "".join(f'{kind}_location = "{path}"\n' for kind, path in locations.items())
    )

    def run_cli(command: str) -> None:
        assert main(["--config", str(config_path), *command.split()]) == 0

    run_cli("land")
    run_cli("run nightly --select campaign_exposure --no-checks")
    write_feed(
        source_dir / "impressions.parquet",
        "impressions",
        [make_impression("on time", "a"), make_impression("late", "a")],
    )
    for command in (
        "land --feeds impressions",
        "backfill 2026-03-10",
        "update-conversions",
        "stream hourly_delivery",
    ):
        run_cli(command)
    assert Table(spark, f"{tmp_path}/tables/campaign_exposure").read().count() == 2
    assert (
        Table(spark, f"{tmp_path}/tables/streams/hourly_delivery/result")
        .read()
        .first()
        .entries
        == 2
    )
    hourly_table = Table(spark, f"{tmp_path}/tables/streams/hourly_delivery/result")
    hourly_table.replace(hourly_table.read())
    run_cli("stale --versions-kept 1")
    output = capsys.readouterr().out
    for table in (
        "tables/campaign_exposure",
        "landed/impressions",
        "hourly_delivery/result",
    ):
        assert f"{table}/data/load=" in output
    assert "landed/id_graph_raw" not in output


def test_cli_builds_checks_and_queries(spark, feeds, tmp_path, capsys):
    location = feeds(
        id_graph_raw=[make_id_graph_row("h", "a")],
        taxonomy_raw=[(1, "Garden")],
        taxonomy_memberships=[make_membership("a", 1)],
        device_audiences=[("d", "Twice")] * 2,
    )
    config_path = tmp_path / "environments.toml"
    config_path.write_text(
        f'[prod]\nsource_location = "{location}"\ntarget_location = "{tmp_path}/tables"\n'
    )
    prod_args = ["--config", str(config_path), "--env", "prod"]
    assert main([*prod_args, "run", "nightly", "--select", "identity_bridge"]) == 0
    assert (
        main(
            [
                *prod_args,
                "run",
                "nightly",
                "--select",
                "device_audience_copy",
                "--no-checks",
            ]
        )
        == 0
    )
    assert main([*prod_args, "check"]) == 1
    assert "error device_audience_copy unique(*): 1" in capsys.readouterr().out
    queries = {
        "audience_by_category": ("category=Garden", ("h",)),
        "audience_rule_batch": (
            'rules=[{"name": "gardeners", "in_categories": ["Garden"]}]',
            ("gardeners", "h"),
        ),
    }
    for name, (setting, expected_row) in queries.items():
        assert (
            main(
                [
                    *prod_args,
                    "query",
                    name,
                    "--set",
                    setting,
                    "--output",
                    f"{tmp_path}/{name}",
                ]
            )
            == 0
        )
        assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}")) == [
            expected_row
        ]


@pytest.mark.parametrize("location", ["", "catalog:supplier"])
def test_environment_requires_target_directory(location):
    with pytest.raises(ValueError, match="target location"):
        Environment.of(location)
