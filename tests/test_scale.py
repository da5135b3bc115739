"""Tests for query plan properties that only matter at scale."""

import re

import pytest

from doorstep import Warehouse, run
from doorstep.audiences import queries as audiences
from doorstep.models.exposure import RESOLUTION_COLUMNS
from doorstep.models.segments import resolve_viewing_members
from doorstep.models.taxonomy import resolve_leaf_memberships
from doorstep.operators.frames import create_local_df
from doorstep.operators.sizing import broadcast_if_small
from doorstep.plans.tables import SPECS
from doorstep.quality.checks import find_duplicate_keys
from doorstep.reports import queries as reports
from doorstep.reports.crosswalk import build_crosswalk
from doorstep.reports.sql import GRAPH_HOUSEHOLD_CROSSWALK
from doorstep.sources.landing import land
from doorstep.storage.merge import insert_missing_bucketed
from doorstep.storage.table import TableLayout, Table
from doorstep.streaming import exposure as exposure_stream
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.feeds import (
    NOON,
    make_impression,
    conversion,
    make_id_graph_row,
    make_membership,
    generate_edge_case_feeds,
    make_person,
    write_feeds,
)


def capture_explain_output(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_report_prunes_columns_and_applies_group_limit_before_shuffle(
    spark, data_dir, capsys
):
    plan = capture_explain_output(
        reports.campaign_performance(spark, str(data_dir / "sf0.001")), capsys
    )
    assert (
        max(
            schema.count(":")
            for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        )
        <= 8
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_membership_filters_are_pushed_down_to_scan(spark, data_dir, capsys):
    plan = capture_explain_output(
        audiences.audience_by_category(spark, str(data_dir / "sf0.001")), capsys
    )
    assert "StringStartsWith(active_status,true)" in plan


def test_id_type_filter_prunes_landed_feed_partitions(spark, feeds, tmp_path, capsys):
    raw_warehouse = Warehouse.at(
        spark,
        feeds(
            taxonomy_memberships=[
                make_membership("a", 1),
                make_membership("b", 1, "ctv"),
            ]
        ),
    )
    land(
        raw_warehouse.sources,
        ["taxonomy_memberships", "taxonomy_raw", "id_graph_raw"],
        str(tmp_path),
    )
    plan = capture_explain_output(
        Warehouse.at(spark, str(tmp_path)).read("taxonomy_segments_ctv"), capsys
    )
    assert re.search(r"PartitionFilters: \[.*id_type#\d+ = ctv", plan)


@pytest.fixture(scope="module")
def with_hot_gateway(large_spark, tmp_path_factory):
    """Return a warehouse using large-input plans, with a persisted spine and bridge and one hot key per ID type."""
    location = write_feeds(
        tmp_path_factory.mktemp("hot"),
        id_graph_raw=[
            make_id_graph_row(f"h{n}", "gateway", id_type, str(n))
            for n in range(20)
            for id_type in ("ip", "ctv")
        ],
        impressions=[make_impression("t1", "gateway")],
    )
    warehouse = Warehouse.at(large_spark, location)
    run(warehouse, select=["household_spine", "identity_bridge"], with_checks=False)
    return warehouse


@pytest.fixture
def final_plans(large_spark):
    """Disable AQE, because adaptive plans also print dynamic pruning subqueries that are never executed."""
    large_spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    large_spark.conf.unset("spark.sql.adaptive.enabled")


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_table_build_plan(warehouse: Warehouse, table_name: str) -> str:
    return get_physical_plan(
        SPECS[table_name].layout.arrange(SPECS[table_name].build(warehouse))
    )


@pytest.mark.parametrize("leaves", [False, True])
def test_non_skewed_memberships_are_shuffled_once_by_identity_without_salting(
    with_hot_gateway, final_plans, leaves
):
    warehouse = with_hot_gateway
    inputs = (
        warehouse.feed("taxonomy_memberships"),
        warehouse.read("taxonomy_metadata"),
        warehouse.bridge(),
    )
    plan = get_physical_plan(
        resolve_leaf_memberships(*inputs)
        if leaves
        else warehouse.read("taxonomy_segments_ctv")
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((identity.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    # Expected order: bridge and memberships for non-skewed keys, then bridge, replicated rows and memberships for hot keys.
    unsalted = "identity, id_type"
    salted = "identity, id_type, _salt"
    assert shuffle_keys == [unsalted, unsalted, salted, salted, unsalted]


def test_id_type_filter_prunes_bridge_partitions(with_hot_gateway, capsys):
    plan = capture_explain_output(
        with_hot_gateway.read("taxonomy_segments_ctv"), capsys
    )
    assert (
        len(
            re.findall(
                r"identity_bridge.*\nPartitionFilters: \[.*id_type#\d+ = ctv", plan
            )
        )
        == 2
    )


def test_exposure_build_shuffles_wide_impression_rows_once(with_hot_gateway, capsys):
    spec = SPECS["campaign_exposure"]
    plan = capture_explain_output(
        spec.layout.arrange(spec.build(with_hot_gateway)), capsys
    )
    assert (
        sum(
            int(num_columns) > 70
            for num_columns in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
        )
        == 1
    )


def test_builds_avoid_unnecessary_shuffles_sampling_and_forced_hash_joins(
    with_hot_gateway,
):
    assert "Exchange" not in get_table_build_plan(
        with_hot_gateway, "individual_profile"
    )
    assert "Exchange" not in get_table_build_plan(with_hot_gateway, "household_profile")
    assert "rangepartitioning" not in get_table_build_plan(
        with_hot_gateway, "segment_fact"
    )
    assert "HashJoin" not in get_table_build_plan(with_hot_gateway, "purchase_profile")
    assert (
        get_table_build_plan(with_hot_gateway, "known_identity_memberships").count(
            "Exchange"
        )
        == 2
    )


def test_incremental_insert_does_not_shuffle_existing_rows(
    large_spark, tmp_path, monkeypatch
):
    table = Table(
        large_spark,
        str(tmp_path),
        TableLayout(cluster_by=("id",), gather=None, buckets=3),
    )
    plans = []

    def spy_append(self, df, original=Table.append):
        plans.append(get_physical_plan(df))
        original(self, df)

    monkeypatch.setattr(Table, "append", spy_append)
    for start, end in ((0, 60), (5, 5), (40, 100), (90, 110)):
        insert_missing_bucketed(table, large_spark.range(start, end))
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(110)]
    assert (
        "Bucketed: true" in plans[-1]
        and plans[-1].count("Exchange hashpartitioning") == 1
    )
    assert not [
        entry
        for entry in large_spark.catalog.listTables()
        if entry.name.startswith("doorstep_")
    ]


def test_broadcasts_only_when_size_check_passes(spark, large_spark, capsys):
    for session, expect_broadcast in ((spark, True), (large_spark, False)):
        joined_df = session.range(10**9).join(
            broadcast_if_small(session.range(10)), "id"
        )
        assert (
            "BroadcastHashJoin" in capture_explain_output(joined_df, capsys)
        ) == expect_broadcast


@pytest.mark.parametrize("crowded_from", [0, 4])
def test_crosswalk_is_exact_regardless_of_fanout_threshold(
    large_spark, feeds, crowded_from
):
    location = feeds(**generate_edge_case_feeds(seed=4))
    warehouse = Warehouse.at(large_spark, location)
    crosswalk_df = build_crosswalk(
        warehouse.bridge(), warehouse.feed("second_id_graph"), crowded_from
    )
    assert_matches_sql(crosswalk_df, location, GRAPH_HOUSEHOLD_CROSSWALK)


def test_hot_ip_does_not_cause_join_explosion(spark, feeds):
    """A naive many-to-many join on this IP would produce 900 million rows in each job."""
    num_rows = 30_000
    location = feeds(
        id_graph_raw=[make_id_graph_row(f"h{n:05d}", "venue") for n in range(num_rows)],
        second_id_graph=[(n, "venue", "ip", n) for n in range(num_rows)],
        impressions=[make_impression(f"t{n}", "venue") for n in range(num_rows)],
        conversions=[
            conversion("venue", at=NOON.replace(microsecond=n)) for n in range(num_rows)
        ],
    )
    matched_df = reports.impression_household_match(spark, location)
    assert collect_sorted_rows(
        matched_df.groupBy("household_id", "candidate_households").count()
    ) == [("h00000", num_rows, num_rows)]
    crosswalk_df = reports.graph_household_crosswalk(spark, location)
    assert collect_sorted_rows(
        crosswalk_df.groupBy("candidate_households", "is_mutual").count()
    ) == [(num_rows, False, num_rows - 1), (num_rows, True, 1)]
    (attribution,) = reports.multi_touch_attribution(spark, location).collect()
    assert (attribution.touches, attribution.linear_credit) == (
        num_rows * num_rows,
        pytest.approx(num_rows),
    )


def test_impression_string_columns_are_packed_before_shuffle(with_hot_gateway, capsys):
    plan = capture_explain_output(
        SPECS["campaign_exposure"].build(with_hot_gateway), capsys
    )
    (wide_exchange,) = re.findall(r"\) Exchange\nInput .*raw_user_agent.*", plan)
    assert "_packed" in wide_exchange


def test_micro_batch_materializes_only_resolution_columns(
    warehouse_over, tmp_path, monkeypatch
):
    warehouse = warehouse_over(
        id_graph_raw=[make_id_graph_row("h", "home")],
        impressions=[make_impression("t1", "home", site_id="news")],
    )
    job = exposure_stream.CampaignExposure(warehouse, str(tmp_path / "stream"))
    column_counts = []

    def spy_materialize(df, original=exposure_stream.materialize):
        column_counts.append(len(df.columns))
        return original(df)

    monkeypatch.setattr(exposure_stream, "materialize", spy_materialize)
    job.apply(warehouse.feed("impressions"))
    assert column_counts == [len(RESOLUTION_COLUMNS)]
    assert len(job.read().columns) == 77 and collect_sorted_rows(
        job.read().select("household_id", "site_id")
    ) == [("h", "news")]


def test_bridge_deduplicates_and_clusters_links_in_one_shuffle(
    large_spark, feeds, final_plans
):
    links = [make_id_graph_row(f"h{n}", "gateway") for n in range(20)] + [
        make_id_graph_row("g", "home"),
        make_id_graph_row("h", "home"),
    ]
    warehouse = Warehouse.at(large_spark, feeds(id_graph_raw=links * 2))
    assert get_table_build_plan(warehouse, "identity_bridge").count("Exchange") == 1
    partition_assignments = (
        warehouse.read("identity_bridge")
        .selectExpr("identity", "spark_partition_id()")
        .collect()
    )
    partition_identities = [identity for identity, _ in set(partition_assignments)]
    assert (
        len(partition_assignments) == len(links)
        and partition_identities.count("home") == 1
        and partition_identities.count("gateway") > 1
    )


def test_segment_feed_is_shuffled_once_and_keeps_null_segment_ids(
    large_spark, feeds, final_plans
):
    viewing_rows = [
        ("a", "1", "x"),
        ("a", "1", "y"),
        ("b", "1", "x"),
        ("a", None, "x"),
        ("c", None, "x"),
    ]
    location = feeds(
        id_graph_raw=[
            make_id_graph_row("h", "a"),
            make_id_graph_row("h", "b"),
            make_id_graph_row("g", "c"),
        ],
        viewing_segments=viewing_rows,
    )
    warehouse = Warehouse.at(large_spark, location)
    members_df = resolve_viewing_members(
        warehouse.feed("viewing_segments"), warehouse.bridge()
    ).drop("segment_source")
    # One shuffle each for the bridge, the feed and the per-household set aggregation.
    assert get_physical_plan(members_df).count("Exchange hashpartitioning") == 3
    assert sorted(map(tuple, members_df.collect()), key=str) == [
        ("g", None),
        ("h", "1"),
        ("h", None),
    ]


@pytest.mark.parametrize("households", [4, 20])
def test_directory_shuffles_by_state_only_for_hot_keys(
    large_spark, feeds, final_plans, households
):
    location = feeds(
        id_graph_raw=[
            make_id_graph_row(f"h{n:02d}", "venue", luid=str(n))
            for n in range(households)
        ],
        consumer_attributes=[
            make_person(str(n), stat_abbr=[None, "TX", "CA", "TX"][n % 4])
            for n in range(households)
        ],
    )
    directory_df = Warehouse.at(large_spark, location).directory()
    assert bool(
        re.search(
            r"Exchange hashpartitioning\(.*state#", get_physical_plan(directory_df)
        )
    ) == (households > 4)
    assert directory_df.collect() == [
        ("ip", "venue", "h00", {"TX": "h01", "CA": "h02"})
    ]


def test_spine_decodes_only_selected_persons_and_shuffles_them_once(
    with_hot_gateway, capsys
):
    spec = SPECS["household_spine"]
    spine_df = spec.layout.arrange(spec.build(with_hot_gateway))
    assert re.search(
        r"BroadcastHashJoin .*recd_luid.*LeftSemi", get_physical_plan(spine_df)
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*general_interests",
                capture_explain_output(spine_df, capsys),
            )
        )
        == 1
    )


def test_find_duplicate_keys_prefilters_by_hash_and_returns_exact_counts(large_spark):
    # The first two keys differ but have the same hash.
    keys = [
        ("a", None),
        (None, "a"),
        ("b", "c"),
        ("d", "e"),
        ("d", "e"),
        (None, None),
        (None, None),
        (None, None),
    ]
    duplicates_df = find_duplicate_keys(
        create_local_df(large_spark, keys, "x string, y string"), ["x", "y"]
    )
    assert "LeftSemi" in get_physical_plan(duplicates_df)
    assert set(duplicates_df.collect()) == {("d", "e", 2), (None, None, 3)}
