from datetime import date, datetime

from doorstep import Environment, Warehouse
from tests.comparing import collect_sorted_rows
from tests.feeds import make_id_graph_row, make_person


def get_household_record(df, household_id: str) -> dict:
    (row,) = df.filter(df.hh_group_id == household_id).collect()
    return row.asDict()


def test_household_attributes_come_only_from_lowest_luid_in_byte_order(spark, feeds):
    id_graph_rows = [
        make_id_graph_row("h", "a", luid="9"),
        make_id_graph_row("h", "b", "email", "10"),
        make_id_graph_row("h", "c"),
        make_id_graph_row(None, "d", luid="1"),
    ]
    id_graph_rows += [
        make_id_graph_row("no record", "e", luid="2"),
        make_id_graph_row("no record", "f", luid="9"),
        make_id_graph_row("no person", None, None),
    ]
    consumers = [
        make_person("9", stat_abbr="NY", persona_code="A01"),
        make_person("10", stat_abbr="CA", persona_code="B02"),
    ]
    persona_codes = [("A01", "Hosts"), ("B02", "Savers")]
    warehouse = Warehouse.at(
        spark,
        feeds(
            id_graph_raw=id_graph_rows,
            consumer_attributes=consumers,
            persona_codes=persona_codes,
        ),
    )
    assert collect_sorted_rows(warehouse.spine("state")) == [
        ("h", "10", "CA"),
        ("no person", None, None),
        ("no record", "2", None),
    ]
    assert collect_sorted_rows(warehouse.read("persona_segments")) == [
        ("h", "B02", "persona")
    ]


def test_spine_decodes_attributes_and_uses_defaults_for_missing_records(spark, feeds):
    consumer = make_person(
        "1",
        pdm_gender_male="Y",
        pdm_gender_female="Y",
        person_rc_gndr_gndr_2="F",
        age_range_18_49="Y",
        age_range_18_34="Y",
        person__rc_ethnic___group_1="",
        person__rc_ethnic___group_2="O",
        person__rc_person__occupation_2="G",
        pdm_education_05_less_than_hs="Y",
        fin_fla_income="C",
        cfinet_asset_score="I",
        mom_1chld_hh="A",
        mom_2child_hh="A",
        rc_actint_book_reader="A",
        rc_actint_audio_book_listener="A",
        rc_actint_wine_lovers="Y",
    )
    location = feeds(
        id_graph_raw=[
            make_id_graph_row("h", "a", luid="1"),
            make_id_graph_row("bare", "b"),
        ],
        consumer_attributes=[consumer],
    )
    spine_df = Warehouse(
        spark, Environment.of(location), run_time=datetime(2026, 5, 20, 23, 30)
    ).read("household_spine")
    expected = {
        "partition_date": date(2026, 5, 20),
        "gender": "F",
        "age": 34,
        "age_bucket": 3,
        "ethnicity": None,
        "occupation": "Farmer",
        "education_level": "High School",
        "income": 42_500,
        "income_bucket": 3,
        "net_worth": 62_500,
        "net_worth_bucket": "F",
        "child_age_group": "",
        "number_of_children": "2+",
        "presence_of_children": 1,
        "general_interests": "Audio Books,Reading",
        "reading_interests": "Books,Audio Books",
    }
    assert expected.items() <= get_household_record(spine_df, "h").items()
    assert {
        "gender": None,
        "vehicle_makes": "",
        "presence_of_children": 0,
    }.items() <= get_household_record(spine_df, "bare").items()


def test_profiles_use_platform_column_names_and_defaults(spark, feeds):
    consumer = make_person(
        "1",
        stat_abbr="",
        rc_homeowner_combined_homeownerrenter="B",
        rc_estimated_home_value_range_="D",
        consumerspend_clothing="Top",
        consumerspend_dining_out="",
        consumerspend_jewelry="Low",
        rc_dse_dine_out="n/a",
        trx_online_transactors_frequent_spenders="Y",
        rc_rs_tv_brand_xfinity="Y",
        rc_tvmovies_hbo_watcher="A",
    )
    warehouse = Warehouse.at(
        spark,
        feeds(
            id_graph_raw=[make_id_graph_row("h", "a", luid="1")],
            consumer_attributes=[consumer],
        ),
    )
    expected = {
        "individual_profile": {
            "gender": "UNDETERMINED",
            "state": "Unknown",
            "occupation": None,
            "homeowner": 0,
        },
        "household_profile": {"hh_weight": 1.0, "median_home_value_by_state": "D"},
        "purchase_profile": {
            "purchase_buckets": "Clothing:Top,Jewelry:Low",
            "dse_dining": "n/a",
            "shopping_frequency": "Frequent Online",
            "is_coupon_user": 0,
        },
        "media_profile": {
            "networks_watched": "Xfinity,HBO",
            "genres_watched": "",
            "is_cord_cutter": 0,
        },
    }
    for profile_name, expected_values in expected.items():
        assert (
            expected_values.items()
            <= get_household_record(warehouse.read(profile_name), "h").items()
        )


def test_identity_bridge_keeps_distinct_addressable_ids_without_normalizing(
    spark, feeds
):
    id_graph_rows = [
        make_id_graph_row("h", "a", luid="1"),
        make_id_graph_row("h", "a", luid="2"),
        make_id_graph_row("h", "A "),
        make_id_graph_row("h", None),
        make_id_graph_row("h", "a", "ctv"),
    ]
    id_graph_rows += [
        make_id_graph_row("h", "b", "IP"),
        make_id_graph_row("h", "c", "email"),
        make_id_graph_row(None, "d"),
    ]
    bridge_df = Warehouse.at(spark, feeds(id_graph_raw=id_graph_rows)).read(
        "identity_bridge"
    )
    assert collect_sorted_rows(bridge_df.select("identity", "id_type")) == [
        (None, "ip"),
        ("A ", "ip"),
        ("a", "ctv"),
        ("a", "ip"),
    ]
