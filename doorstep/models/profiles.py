"""The four profile tables that the analytics platform reads. Each has one row per spine household."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from doorstep.functions.decode import (
    Decoder,
    any_flag,
    first_flag,
    pair_list,
    passthrough,
)
from doorstep.models.spine import list_decoders, with_attributes
from doorstep.sources import codebook

# The platform requires a weight column, even though all households are weighted equally.
WEIGHT = "1.0D"
HOMEOWNER = "int(home_ownership = 'Homeowner') AS homeowner"

PURCHASE_ATTRIBUTES = {
    **list_decoders("categories_purchased"),
    "purchase_buckets": pair_list(codebook.SPEND_LEVELS),
    **{name: passthrough(column) for column, name in codebook.SPEND_ESTIMATES.items()},
    **list_decoders("shopping_channels", "payment_methods"),
    "is_coupon_user": any_flag([codebook.COUPON_USER]),
    "shopping_frequency": first_flag(codebook.SHOPPING_FREQUENCY),
}

MEDIA_ATTRIBUTES = {
    **list_decoders(
        "app_services_used", "networks_watched", "input_devices_used", "genres_watched"
    ),
    **list_decoders("titles_watched", "ad_behaviors", "viewing_modes", "screen_sizes"),
    "is_cord_cutter": any_flag([codebook.CORD_CUTTER]),
}


def _null_columns(*names: str) -> list[str]:
    return [f"CAST(NULL AS STRING) AS {name}" for name in names]


def build_individual_profile(spine: DataFrame) -> DataFrame:
    """Map demographics and interests to the platform's schema, using its defaults for missing values."""
    return spine.selectExpr(
        "household_id",
        "hh_group_id",
        f"{WEIGHT} AS weight",
        "ifnull(gender, 'UNDETERMINED') AS gender",
        "age",
        "age_bucket",
        "ifnull(ethnicity, 'Unknown') AS ethnicity_prediction",
        "ifnull(education_level, 'Unknown') AS education",
        "ifnull(marital_status, 'Unknown') AS marital_status",
        "IF(state <> '', state, 'Unknown') AS state",
        *_null_columns("zip_code"),
        "occupation",
        HOMEOWNER,
        "income",
        "income_bucket",
        "net_worth_bucket",
        "general_interests",
        "sports_interests",
        "reading_interests",
        "travel_interests",
        "vehicle_makes AS make",
        "vehicle_styles AS vehicle_style",
        "vehicle_class",
        "fuel_code",
        "financial_health_bucket",
        "credit_card_info",
        "investment_type",
        *_null_columns("maids", "ips", "emails", "phones"),
        "partition_date",
    )


def build_household_profile(spine: DataFrame) -> DataFrame:
    """Select ownership, income, children and home value. The platform's "median" column holds the household's own range."""
    return spine.selectExpr(
        "hh_group_id",
        f"{WEIGHT} AS weight",
        f"{WEIGHT} AS hh_weight",
        HOMEOWNER,
        "income",
        "income_bucket",
        "child_age_group",
        "number_of_children",
        "presence_of_children",
        "num_people_in_household_group",
        "home_value_range AS median_home_value_by_state",
        "partition_date",
    )


def build_consumer_profile(
    spine: DataFrame, consumers: DataFrame, attributes: Mapping[str, Decoder]
) -> DataFrame:
    """Enrich each spine household with `PURCHASE_ATTRIBUTES` or `MEDIA_ATTRIBUTES` from its consumer record."""
    households = spine.select("household_id", "luid", "partition_date")
    return with_attributes(households, consumers, attributes).selectExpr(
        "household_id",
        "household_id AS hh_group_id",
        f"{WEIGHT} AS weight",
        *attributes,
        "partition_date",
    )
