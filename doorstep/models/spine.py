"""The household spine: one row per household, with the wide consumer file decoded into analyst-facing columns."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.decode import (
    Decoder,
    any_flag,
    code_lookup,
    first_flag,
    flag_list,
    null_string,
    exclusive_flag,
    passthrough,
)
from doorstep.functions.sql_text import literal
from doorstep.functions.times import as_utc
from doorstep.operators.narrowing import bloom_prefilter
from doorstep.operators.sizing import is_small
from doorstep.operators.skew import skew_join
from doorstep.sources import codebook


def list_decoders(*names: str) -> dict[str, Decoder]:
    return {name: flag_list(codebook.LISTS[name]) for name in names}


def _money_band_decoders(
    name: str, column: str, bands: Mapping[str, tuple]
) -> dict[str, Decoder]:
    """Return decoders for the three published forms of a monetary band: raw code, dollar amount and bucket."""
    return {
        f"{name}_range": passthrough(column),
        name: code_lookup(
            {code: dollars for code, (dollars, _) in bands.items()}, column
        ),
        f"{name}_bucket": code_lookup(
            {code: bucket for code, (_, bucket) in bands.items()}, column
        ),
    }


ATTRIBUTES = {
    "gender": exclusive_flag(
        codebook.GENDER,
        otherwise=code_lookup(
            {"M": "M", "F": "F"}, codebook.SECOND_PERSON_GENDER_COLUMN
        ),
    ),
    "age": first_flag(codebook.AGES),
    "age_bucket": first_flag(codebook.AGE_BUCKETS),
    "ethnicity": code_lookup(codebook.ETHNICITIES, *codebook.ETHNICITY_COLUMNS),
    "education_level": first_flag(codebook.EDUCATION),
    "marital_status": first_flag(codebook.MARITAL_STATUS),
    "state": passthrough(codebook.STATE_COLUMN),
    "zip11": null_string(),
    "county_name": null_string(),
    "occupation": code_lookup(codebook.OCCUPATIONS, *codebook.OCCUPATION_COLUMNS),
    "occupation_title": code_lookup(codebook.TITLES, codebook.TITLE_COLUMN),
    "home_ownership_code": passthrough(codebook.HOME_OWNERSHIP_COLUMN),
    "home_ownership": code_lookup(
        codebook.HOME_OWNERSHIP, codebook.HOME_OWNERSHIP_COLUMN
    ),
    **_money_band_decoders("income", codebook.INCOME_COLUMN, codebook.INCOMES),
    **_money_band_decoders("net_worth", codebook.NET_WORTH_COLUMN, codebook.NET_WORTHS),
    "home_value_range": passthrough(codebook.HOME_VALUE_COLUMN),
    "num_people_in_household_group": null_string(),
    **list_decoders("child_age_group"),
    "number_of_children": first_flag(codebook.NUMBER_OF_CHILDREN),
    "presence_of_children": any_flag(
        codebook.LISTS["child_age_group"] + codebook.NUMBER_OF_CHILDREN
    ),
    **list_decoders(
        "general_interests", "sports_interests", "reading_interests", "travel_interests"
    ),
    **list_decoders("vehicle_makes", "vehicle_styles", "vehicle_class", "fuel_code"),
    "financial_health_bucket": passthrough(codebook.FINANCIAL_HEALTH_COLUMN),
    **list_decoders("credit_card_info", "investment_type"),
}

COLUMNS = (
    "household_id",
    "hh_group_id",
    "luid",
    "partition_date",
    *ATTRIBUTES,
    "updated_at",
)
LIST_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name in codebook.LISTS)

# Attributes used as dimensions in audience and campaign breakdowns.
DEMOGRAPHICS = (
    "gender",
    "age_bucket",
    "education_level",
    "marital_status",
    "state",
    "income_bucket",
    "home_ownership",
    "presence_of_children",
)


def select_representative_persons(id_graph: DataFrame) -> DataFrame:
    """Return each household with its representative person: the minimum `luid`, or null if it has none."""
    members = id_graph.filter("hh_id IS NOT NULL").withColumnRenamed(
        "hh_id", "household_id"
    )
    return members.groupBy("household_id").agg(F.min("luid").alias("luid"))


def with_attributes(
    households: DataFrame, consumers: DataFrame, attributes: Mapping[str, Decoder]
) -> DataFrame:
    """Join decoded attributes to households on `luid`, treating a missing consumer record as all nulls.

    Decoding runs before the join, so only a few decoded columns are shuffled instead of hundreds of flags.
    """
    decoded = consumers.selectExpr(
        f"{codebook.PERSON_KEY} AS luid",
        *[f"{decoder.sql} AS {name}" for name, decoder in attributes.items()],
    )
    attribute_exprs = [
        (
            name
            if decoder.when_missing is None
            else f"coalesce({name}, {literal(decoder.when_missing)}) AS {name}"
        )
        for name, decoder in attributes.items()
    ]
    if not is_small(consumers):
        # Force a sort-merge join: Spark sizes a projection by its share of the columns and underestimates `decoded`.
        households = households.hint("merge")
    joined = skew_join(
        households, decoded, ["luid"], "left", spread_by=["household_id"]
    )
    return joined.selectExpr(*households.columns, *attribute_exprs)


def build_spine(
    persons: DataFrame,
    consumers: DataFrame,
    run_time: datetime,
    columns: Sequence[str] = COLUMNS,
) -> DataFrame:
    """Build the household spine, decoding only the attributes requested in `columns`."""
    attributes = {name: ATTRIBUTES[name] for name in columns if name in ATTRIBUTES}
    if len(attributes) == len(ATTRIBUTES):
        # Decoding every attribute is expensive, so prefilter to each household's representative person.
        join_key = codebook.PERSON_KEY
        consumers = bloom_prefilter(
            consumers, persons.selectExpr(f"luid AS {join_key}"), [join_key]
        )
    households = (
        with_attributes(persons, consumers, attributes) if attributes else persons
    )
    run_time_utc = as_utc(run_time)
    derived_exprs = {
        "hh_group_id": "household_id",
        "partition_date": f"DATE '{run_time_utc.date()}'",
        "updated_at": f"TIMESTAMP '{run_time_utc.isoformat()}'",
    }
    return households.selectExpr(
        *[
            f"{derived_exprs[name]} AS {name}" if name in derived_exprs else name
            for name in columns
        ]
    )
