from datetime import UTC, date, datetime

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, lit, unix_seconds

from doorstep.functions import decode, text, times
from doorstep.functions.sql_text import literal
from doorstep.sources import codebook


def evaluate(frame, expression, *values, schema="value string"):
    df = frame(
        schema, *[value if isinstance(value, tuple) else (value,) for value in values]
    )
    return [
        row[0]
        for row in df.select(
            expr(expression) if isinstance(expression, str) else expression
        ).collect()
    ]


def test_codebook_columns_match_consumer_attributes_schema(data_dir):
    assert sorted(codebook.COLUMNS) == sorted(
        pq.read_schema(data_dir / "sf0.001" / "consumer_attributes.parquet").names
    )


def test_flag_decoders_require_exact_true_value(frame):
    flags = (decode.Flag("do-it", "A", "Do's"), decode.Flag("b", "Y", "B"))
    cases = [("A", "Y"), ("Y", "Y"), ("a", "Y "), (None, None)]

    def apply_decoder(decoder):
        return evaluate(frame, decoder.sql, *cases, schema="`do-it` string, b string")

    assert apply_decoder(decode.flag_list(flags)) == ["Do's,B", "B", "", ""]
    assert apply_decoder(decode.first_flag(flags)) == ["Do's", "B", None, None]
    assert apply_decoder(decode.any_flag(flags)) == [1, 1, 0, 0]
    assert apply_decoder(decode.exclusive_flag(flags, decode.passthrough("do-it"))) == [
        "A",
        "B",
        "a",
        None,
    ]


def test_code_lookup_falls_back_to_second_column_only_on_null(frame):
    decoder = decode.code_lookup({"A": 1, "B": 2}, "a", "b")
    cases = [("A", "B"), (None, "B"), ("", "B"), ("a", "B"), (None, None)]
    assert evaluate(frame, decoder.sql, *cases, schema="a string, b string") == [
        1,
        2,
        None,
        None,
        None,
    ]


def test_pairs_to_map_parses_pair_list_output(frame):
    labels = {"a": "Dining", "b": "Home (Other)"}
    map_expr = text.pairs_to_map(expr(decode.pair_list(labels).sql), labels.values())
    cases = [("Low", "x:1,y"), ("", "Top"), (None, None)]
    expected = [{"Dining": "Low", "Home (Other)": "x:1,y"}, {"Home (Other)": "Top"}, {}]
    assert evaluate(frame, map_expr, *cases, schema="a string, b string") == expected


def test_normalize_name_replaces_spaces_before_normalizing_slashes_and_hyphens(frame):
    cases = {
        "Food & Drink": "food-and-drink",
        "A / B": "a-/-b",
        "A - B": "a---b",
        "A\t/\nB\t-C\tÜ": "a/b-c\tü",
        None: None,
    }
    assert evaluate(frame, text.normalize_name("value"), *cases) == list(cases.values())


def test_path_prefixes_include_overlapping_separators(frame):
    cases = {
        "A > B > C": ["A", "A > B"],
        "A": [],
        "": [],
        " > B": [""],
        "A > > B": ["A", "A >"],
        "A>B": [],
    }
    assert evaluate(frame, text.path_prefixes(col("value")), *cases) == list(
        cases.values()
    )


def test_string_literals_round_trip_through_sql(spark):
    values = ["it's", "back\\slash", "a\nb", "", "${spark.app.name}"]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_utc_hour_and_date_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamp = lit(datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC))
    row = (
        session.range(1)
        .select(unix_seconds(times.utc_hour(timestamp)), times.utc_date(timestamp))
        .first()
    )
    assert tuple(row) == (-3600, date(1969, 12, 31))
