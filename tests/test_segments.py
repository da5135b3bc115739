import pytest

from doorstep import Warehouse, run
from doorstep.audiences import queries as audiences
from doorstep.audiences.selection import AudienceRule, has_label, select_by_topics
from doorstep.models.queries import taxonomy_categories, taxonomy_leaf_segments
from doorstep.models.taxonomy import filter_parent_links
from doorstep.reports.queries import (
    campaign_segment_index,
    taxonomy_deepest_segments,
    taxonomy_rollup_reach,
)
from tests.comparing import collect_sorted_rows
from tests.feeds import (
    make_impression,
    conversion,
    make_id_graph_row,
    make_membership,
    make_person,
)

TAXONOMY_ROWS = [
    (1, "Auto"),
    (2, "Auto > Luxury"),
    (3, "Auto > Luxury > Coupé"),
    (4, "Kids' Stuff"),
    (5, None),
]


@pytest.fixture
def location(feeds):
    """Write feeds where household 'chain' has a full taxonomy branch, 'gap' lacks the middle level, and 'split' spans two identities."""
    return feeds(
        taxonomy_raw=TAXONOMY_ROWS,
        id_graph_raw=[
            make_id_graph_row("chain", "a", luid="1"),
            make_id_graph_row("gap", "b", luid="2"),
            make_id_graph_row("split", "c"),
            make_id_graph_row("split", "d"),
        ],
        consumer_attributes=[
            make_person("1", rc_actintpga_tour_enthusiast="A"),
            make_person("2", rc_actintplay_golf="A"),
        ],
        taxonomy_memberships=[
            make_membership(identity, segment)
            for identity, segments in {
                "a": (1, 2, 3),
                "b": (1, 3, 4),
                "c": (1,),
                "d": (2,),
            }.items()
            for segment in segments
        ],
    )


def test_parent_links_match_paths_literally_and_do_not_skip_levels(spark, feeds):
    taxonomy_rows = [
        (1, "A > B_C"),
        (2, "A > BxC > D"),
        (3, "A > B_C > D"),
        (4, "A > B_C"),
        (5, "A > B_C > D > E > F"),
    ]
    links_df = filter_parent_links(
        Warehouse.at(spark, feeds(taxonomy_raw=taxonomy_rows)).read("taxonomy_metadata")
    )
    assert collect_sorted_rows(links_df.select("parent_segment", "child_segment")) == [
        ("1", "3"),
        ("4", "3"),
    ]


def test_categories_are_untrimmed_and_sorted_in_byte_order(spark, feeds):
    taxonomy_rows = list(
        enumerate(
            ["travel > A", "Été", "Travel  > B", "Travel", "Travel > C", " > D", None]
        )
    )
    categories = taxonomy_categories(spark, feeds(taxonomy_raw=taxonomy_rows)).collect()
    assert [row.category for row in categories] == [
        "",
        "Travel",
        "Travel ",
        "travel",
        "Été",
    ]


def test_membership_requires_active_status_named_segment_and_matching_id_type(
    spark, feeds
):
    memberships = [
        make_membership("a", 1, status="true\r"),
        make_membership("a", 1, status="false"),
        make_membership("a", 2, status="TRUE"),
    ]
    memberships += [
        make_membership("a", 3, "ctv"),
        make_membership("a", 5),
        make_membership("a", 99),
        make_membership(None, 4),
    ]
    location = feeds(
        taxonomy_raw=TAXONOMY_ROWS,
        id_graph_raw=[make_id_graph_row("h", "a"), make_id_graph_row("h", None)],
        taxonomy_memberships=memberships,
    )
    assert collect_sorted_rows(Warehouse.at(spark, location).memberships()) == [
        ("ip", "h", "1", "taxonomy")
    ]


def test_leaf_segments_drop_parent_only_if_same_identity_has_direct_child(
    spark, location
):
    def collect_leaf_segments(category):
        return collect_sorted_rows(
            taxonomy_leaf_segments(spark, location, category).select(
                "household_id", "segment_id"
            )
        )

    expected_auto = [
        ("chain", "3"),
        ("gap", "1"),
        ("gap", "3"),
        ("split", "1"),
        ("split", "2"),
    ]
    assert collect_leaf_segments("Auto") == expected_auto
    assert collect_leaf_segments(None) == sorted([*expected_auto, ("gap", "4")])


def test_deepest_segments_exclude_ancestors_and_rollup_reach_includes_descendants(
    spark, location
):
    expected = [("chain", "3", 3), ("gap", "3", 3), ("gap", "4", 1), ("split", "2", 2)]
    assert collect_sorted_rows(taxonomy_deepest_segments(spark, location)) == expected
    assert ("2", "Auto > Luxury", 1, 2, 3) in collect_sorted_rows(
        taxonomy_rollup_reach(spark, location)
    )


def test_viewing_segments_match_only_ips_and_device_audiences_match_any_id_type(
    spark, feeds
):
    location = feeds(
        id_graph_raw=[
            make_id_graph_row("by ip", "x"),
            make_id_graph_row("by tv", "x", "ctv"),
        ],
        viewing_segments=[
            ("x", "7", "News & Talk"),
            ("x", "7", "news and talk"),
            ("x", None, None),
        ],
        device_audiences=[("x", "7"), ("x", None)],
    )
    warehouse = Warehouse.at(spark, location)
    assert collect_sorted_rows(warehouse.read("segment_fact")) == [
        ("by ip", None, "viewing"),
        ("by ip", "7", "device"),
        ("by ip", "7", "viewing"),
        ("by tv", "7", "device"),
    ]
    lookup_df = warehouse.read("segment_lookup").select("segment_id", "segment_name")
    assert collect_sorted_rows(lookup_df) == [
        (None, None),
        ("7", "7"),
        ("7", "news-and-talk"),
    ]


def test_campaign_segment_index_excludes_null_segment_ids(spark, feeds):
    location = feeds(
        id_graph_raw=[make_id_graph_row("h", "x")],
        viewing_segments=[("x", "7", "News"), ("x", None, "Unnamed")],
        impressions=[make_impression("t", "x")],
        conversions=[conversion("x")],
    )
    assert collect_sorted_rows(
        campaign_segment_index(spark, location, min_households=1)
    ) == [("c", 1, "viewing", "7", 1, 1, 100.0)]


def test_select_by_topics_supports_intersection_and_exclusion(spark, location):
    warehouse = Warehouse.at(spark, location)
    assert collect_sorted_rows(
        select_by_topics(warehouse, [[None, "Luxury"], ["Kids' Stuff"]])
    ) == [("gap",)]
    assert collect_sorted_rows(
        select_by_topics(warehouse, [["Auto"]], none_of=[["Auto", "Luxury", "Coupé"]])
    ) == [("split",)]


def test_search_works_on_partially_built_warehouse(spark, location):
    run(Warehouse.at(spark, location), select=["taxonomy_segments_ip"])
    assert collect_sorted_rows(
        audiences.audience_by_search(spark, location, "KIDS'")
    ) == [("gap", 1, "taxonomy")]


def test_rules_match_exact_labels_and_exclude_nulls(spark, location):
    rules = [
        AudienceRule("golf", has_label("sports_interests", "Golf")),
        AudienceRule("not rich", "NOT income > 100000"),
        AudienceRule(
            "no kids",
            "exposures = 0",
            in_categories=["Auto"],
            not_in_categories=["Kids' Stuff"],
        ),
    ]
    result_df = audiences.audience_rule_batch(spark, location, rules)
    assert collect_sorted_rows(result_df) == [
        ("golf", "gap"),
        ("no kids", "chain"),
        ("no kids", "split"),
    ]


def test_export_overwrites_previous_export(spark, location, tmp_path):
    audiences.audience_identity_export(spark, location, "Auto", str(tmp_path))
    exported_df = audiences.audience_identity_export(
        spark, location, "Kids' Stuff", str(tmp_path)
    )
    (file_uri,) = exported_df.inputFiles()
    assert "/id_type=ip/" in file_uri
    with open(file_uri.removeprefix("file://")) as csv_file:
        assert csv_file.read() == "identity,audience_households,all_households\nb,1,1\n"
    assert collect_sorted_rows(spark.read.csv(str(tmp_path), header=True)) == [
        ("b", "1", "1", "ip")
    ]
    assert [path.name for path in tmp_path.rglob("*") if path.is_dir()] == [
        "id_type=ip"
    ]


def test_export_does_not_overwrite_unrelated_files(spark, location, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        audiences.audience_identity_export(spark, location, "Auto", str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
