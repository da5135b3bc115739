from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doorstep import Delivery, Environment, Warehouse, run
from doorstep.cli import main
from doorstep.sources.footers import pick_file_per_schema
from doorstep.sources.landing import land
from doorstep.sources.reader import Sources, SourceSchemaError
from doorstep.sources.seeds import CSV_OPTIONS, load_seed
from doorstep.storage.table import Table
from tests.comparing import sort_rows, collect_sorted_rows
from tests.feeds import (
    make_impression,
    conversion,
    make_id_graph_row,
    make_membership,
    make_person,
    write_feed,
)


def test_schema_mismatch_is_reported_and_nothing_is_landed(spark, feeds, tmp_path):
    location = feeds()
    pq.write_table(
        pa.table({"segment": ["1"], "segment_name": ["A"]}),
        f"{location}/taxonomy_raw.parquet",
    )
    with pytest.raises(
        SourceSchemaError,
        match="segment is string, not bigint; segment_description is missing",
    ):
        land(
            Sources(spark, location),
            ["conversions", "taxonomy_raw"],
            str(tmp_path / "landed"),
        )
    assert not (tmp_path / "landed").exists()


@pytest.fixture
def graph_folder(tmp_path):
    """Create an identity graph feed directory containing one initial Parquet file."""
    feed_dir = tmp_path / "new deliveries" / "id_graph_raw.parquet"
    feed_dir.mkdir(parents=True)
    write_feed(feed_dir / "1.parquet", "id_graph_raw", [make_id_graph_row("h1", "a")])
    return feed_dir


def test_invalid_new_file_fails_landing_and_run_and_preserves_existing_table(
    spark, graph_folder, tmp_path
):
    environment = Environment(str(graph_folder.parent), str(tmp_path / "tables"))
    run(Warehouse(spark, environment), select=["identity_bridge"])
    pq.write_table(
        pq.read_table(graph_folder / "1.parquet").drop_columns("hh_id"),
        graph_folder / "2 [50%].parquet",
    )
    write_feed(
        graph_folder / "3.parquet", "id_graph_raw", [make_id_graph_row("h3", "c")]
    )
    warehouse = Warehouse(spark, environment)
    error_pattern = r"/2 \[50%\].parquet: hh_id is missing"
    with pytest.raises(SourceSchemaError, match=error_pattern):
        land(warehouse.sources, ["id_graph_raw"], str(tmp_path / "landed"))
    with pytest.raises(SourceSchemaError, match=error_pattern):
        run(warehouse, "nightly", select=["identity_bridge"])
    assert collect_sorted_rows(warehouse.read("identity_bridge")) == [
        ("a", "ip", "h1", "h1")
    ]


def test_run_validates_only_upstream_feeds(spark, feeds):
    location = feeds()
    environment = Environment(
        location, location, deliveries={"consumer_attributes": Delivery(name="absent")}
    )
    with pytest.raises(
        SourceSchemaError, match="absent.parquet: nothing was delivered"
    ):
        run(Warehouse(spark, environment), select=["individual_profile"])
    assert run(Warehouse(spark, environment), select=["identity_bridge"]).passed


def test_pick_file_per_schema_returns_all_files_on_spark_only_filesystem(spark):
    files = ["other://store/1.parquet", "other://store/2.parquet"]
    assert pick_file_per_schema(spark, files) == files


def test_landing_is_incremental_unless_existing_file_changes(
    spark, graph_folder, tmp_path
):
    def land_and_read():
        return land(
            Sources(spark, str(graph_folder.parent)), ["id_graph_raw"], str(tmp_path)
        ).read("id_graph_raw")

    initial_files = set(land_and_read().inputFiles())
    assert set(land_and_read().inputFiles()) == initial_files
    write_feed(
        graph_folder / "2 it's.parquet", "id_graph_raw", [make_id_graph_row("h2", "b")]
    )
    landed_df = land_and_read()
    assert initial_files < set(landed_df.inputFiles()) and collect_sorted_rows(
        landed_df
    ) == [make_id_graph_row("h1", "a"), make_id_graph_row("h2", "b")]
    write_feed(
        graph_folder / "1.parquet",
        "id_graph_raw",
        [make_id_graph_row("corrected", "a")],
    )
    assert collect_sorted_rows(land_and_read()) == [
        make_id_graph_row("corrected", "a"),
        make_id_graph_row("h2", "b"),
    ]


def test_feed_supports_custom_location_name_and_hyphenated_columns(
    spark, feeds, tmp_path
):
    location = feeds(id_graph_raw=[make_id_graph_row("h", "a", luid="1")])
    original_location = feeds(
        consumer_attributes=[make_person("1", mom_0_3yrs_hh="A")],
        impressions=[make_impression("u1", revenue=2.0)],
    )
    for feed, name, column_mapping in (
        ("consumer_attributes", "people", {"mom_0_3yrs_hh": "Mom_0-3yrs.hh"}),
        ("impressions", "impressions", {"revenue": "gross-value"}),
    ):
        arrow_table = pq.read_table(f"{original_location}/{feed}.parquet")
        pq.write_table(
            arrow_table.rename_columns(column_mapping), tmp_path / f"{name}.parquet"
        )
    (tmp_path / "environments.toml").write_text(f"""
        [staging]
        source_location = "{location}"
        target_location = "{tmp_path}/tables"
        deliveries.impressions = {{ location = "{tmp_path}", columns.revenue = "gross-value" }}
        [staging.deliveries.consumer_attributes]
        location = "{tmp_path}"
        name = "people"
        columns.mom_0_3yrs_hh = "Mom_0-3yrs.hh"
        """)
    for command in ("run monthly --select household_spine", "stream hourly_delivery"):
        assert (
            main(["--config", str(tmp_path / "environments.toml"), *command.split()])
            == 0
        )
    assert (
        Table(spark, f"{tmp_path}/tables/household_spine")
        .read()
        .first()
        .child_age_group
        == "0-3"
    )
    assert (
        Table(spark, f"{tmp_path}/tables/streams/hourly_delivery/result")
        .read()
        .first()
        .revenue
        == 2.0
    )


def test_rejects_delivery_config_with_unknown_column(spark):
    with pytest.raises(ValueError, match="household"):
        Sources(
            spark, "anywhere", {"id_graph_raw": Delivery(columns={"household": "hh"})}
        )


def test_read_does_not_modify_session_config(spark, feeds):
    session = spark.newSession()
    conf_before = session.conf.getAll
    Warehouse.at(session, feeds()).feed("conversions").collect()
    assert session.conf.getAll == conf_before


def test_landing_partitions_large_feeds_and_drops_undeclared_columns(
    spark, feeds, tmp_path
):
    location = feeds(
        impressions=[make_impression("u1"), make_impression("u1")],
        taxonomy_memberships=[make_membership("d", 1, "ctv")],
    )
    pq.write_table(
        pa.table({"audience_name": ["A"], "extra": [1], "device_id": ["d"]}),
        f"{location}/device_audiences.parquet",
    )
    landed_sources = land(
        Sources(spark, location),
        ["impressions", "taxonomy_memberships", "device_audiences"],
        str(tmp_path),
    )
    assert collect_sorted_rows(landed_sources.read("device_audiences")) == [("d", "A")]
    assert collect_sorted_rows(
        landed_sources.read("impressions")
    ) == collect_sorted_rows(Sources(spark, location).read("impressions"))
    assert "event_date=2026-03-10" in landed_sources.read("impressions").inputFiles()[0]
    assert "id_type=ctv" in landed_sources.read("taxonomy_memberships").inputFiles()[0]


def test_reads_feeds_from_catalog_tables(spark, feeds, tmp_path):
    location = feeds(conversions=[conversion("ip")])
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Denver")
    session.sql(f"CREATE DATABASE supplier LOCATION '{tmp_path}'")
    for name in ("conversions", "device_audiences"):
        session.catalog.createTable(
            f"supplier.{name}", f"{location}/conversions.parquet"
        )
    catalog_sources = Sources(session, "catalog:supplier")
    assert collect_sorted_rows(catalog_sources.read("conversions")) == [
        conversion("ip")
    ]
    with pytest.raises(SourceSchemaError, match="device_id is missing"):
        catalog_sources.read("device_audiences")


def test_arrival_window_includes_start_and_excludes_end(spark, feeds):
    impressions = [
        make_impression(f"u{day}", loaded_at=datetime(2026, 3, day))
        for day in (1, 2, 3)
    ]
    sources = Sources(spark, feeds(impressions=impressions)).arrived(
        since=date(2026, 3, 2), before=date(2026, 3, 3)
    )
    assert collect_sorted_rows(
        sources.read("impressions").select("unique_identifier")
    ) == [("u2",)]


def test_load_seed_preserves_special_characters_and_is_idempotent(
    spark, frame, tmp_path
):
    names = [
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "crlf\r\nend",
        "cr\r",
        " padded ",
        " ",
        "",
        "Überland",
        "back\\slash",
    ]
    names += ["#no comment", "\\N", "null", '""']
    codes = [(f"{n:03d}", name) for n, name in enumerate(names)] + [
        ("persona_code", "persona_name"),
        ("#1", "x"),
        ("", ""),
    ]
    csv_path = str(tmp_path / "codes.csv")
    frame("persona_code string, persona_name string", *codes).write.options(
        **CSV_OPTIONS
    ).csv(csv_path)
    for _ in range(2):
        load_seed(spark, csv_path, str(tmp_path))
    assert collect_sorted_rows(
        Sources(spark, str(tmp_path)).read("persona_codes")
    ) == sort_rows(codes)


def test_load_seed_accepts_crlf_line_endings(spark, tmp_path):
    (tmp_path / "codes.csv").write_bytes(
        b'persona_code,persona_name\r\nA01,Hosts\r\nB02,"Savers, Mostly"\r\n'
    )
    table = load_seed(spark, str(tmp_path / "codes.csv"), str(tmp_path))
    assert collect_sorted_rows(table.read()) == [
        ("A01", "Hosts"),
        ("B02", "Savers, Mostly"),
    ]


@pytest.mark.parametrize(
    "content",
    ["persona_name,persona_code\nHosts,A01\n", "persona_code,persona_name\nA01,a,b\n"],
)
def test_load_seed_rejects_malformed_csv(spark, tmp_path, content):
    (tmp_path / "codes.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_seed(spark, str(tmp_path / "codes.csv"), str(tmp_path))
