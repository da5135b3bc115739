"""Descriptions and usage tags, which are stored with every version of a table and in the catalog.

The analytics platform interprets the tags as follows:

    categorical     an unordered label, to be one-hot encoded
    list            comma-separated labels
    pick_list       distinct values are offered as filter options
    preview         shown in audience previews
    not_a_feature   excluded from model features
    bookkeeping     an audit column recording when the row was built, not a household attribute
    lower_case      values are lowercase, and filters should be too
    audience_source a table used to define audiences
"""

from doorstep.functions.identities import ID_TYPES
from doorstep.sources import codebook

PICK_LIST = "pick_list"
PREVIEW = "preview"
LIST = "list"

TABLE_DESCRIPTIONS = {
    "household_spine": "One row per household, with the consumer record of its chosen person decoded.",
    "spine_compatibility_view": "The spine under the id column names that this environment's consumers expect.",
    "individual_profile": "Demographics and interests per household, with defaults for unknown values.",
    "household_profile": "Ownership, income, children and home value per household.",
    "purchase_profile": "Purchase categories, spend levels, spend estimates and shopping habits per household.",
    "media_profile": "Streaming services, TV providers, devices, genres and viewing habits per household.",
    "identity_bridge": "One row per link between an IP address or device id and a household.",
    "taxonomy_metadata": "The behavioural taxonomy: a row per segment and a row per parent and child link.",
    "taxonomy_categories": "The top-level categories of the behavioural taxonomy.",
    **{
        f"taxonomy_segments_{id_type}": f"Behavioural segments that households hold through {id_type} identities."
        for id_type in ID_TYPES
    },
    "known_identity_memberships": "The membership feed's rows whose identity belongs to a known household.",
    "device_audience_copy": "The current members of the supplier's place-based audiences.",
    "persona_segments": "The persona of each household's chosen person.",
    "segment_fact": "One row per household and segment that it is in, over all audience sources.",
    "segment_lookup": "Names, levels and descriptions of all segments. Search here, then join to segment_fact.",
    "campaign_exposure": "One row per ad transaction that reached a household, flagged with its conversion.",
}

AUDIENCE_SOURCES = (
    "household_spine",
    "spine_compatibility_view",
    "segment_fact",
    "segment_lookup",
)

# User-facing aliases for the platform's most frequently queried tables.
SHORT_NAMES = {
    "household_spine": "audience_attributes",
    "spine_compatibility_view": "audience_attributes",
    "campaign_exposure": "campaign_exposure",
    "segment_lookup": "segment_lookup",
    "segment_fact": "audience_segments",
}

_HOUSEHOLD_COLUMNS = {
    "household_id": "The household.",
    "hh_group_id": "The household's group, which is the household itself.",
    "luid": "The person whose consumer record describes the household.",
    "partition_date": "Day of the run that built the row.",
    "updated_at": "Time of the run that built the row.",
    "weight": "Weight of the row in platform totals.",
    "hh_weight": "Weight of the household in platform totals.",
    "gender": "M or F.",
    "age": "Years, as the middle of the narrowest known age range.",
    "age_bucket": "1 for ages 18 to 24, then one step per ten years, up to 7 for 75 and over.",
    "ethnicity": "Modelled ethnic group.",
    "ethnicity_prediction": "Modelled ethnic group, or Unknown.",
    "education_level": "Highest education.",
    "education": "Highest education, or Unknown.",
    "marital_status": "Married or Single.",
    "state": "Two-letter state of residence.",
    "occupation": "Kind of work.",
    "occupation_title": "Kind of business role.",
    "home_ownership_code": "The supplier's ownership code.",
    "home_ownership": "Homeowner or Renter.",
    "homeowner": "1 for owners and 0 for renters.",
    "income_range": "The supplier's income code, A to G.",
    "income": "Dollars a year, typical of the income code.",
    "income_bucket": "Income from 1, lowest, to 7.",
    "net_worth_range": "The supplier's net worth code, A to K.",
    "net_worth": "Dollars, typical of the net worth code.",
    "net_worth_bucket": "Net worth from D, lowest, to I.",
    "home_value_range": "The supplier's home value code, A to L.",
    "median_home_value_by_state": "The household's own home value code; despite the name, not a median.",
    "number_of_children": "1 or 2+.",
    "presence_of_children": "1 if anything points to children, else 0.",
    "financial_health_bucket": "Ability to pay, 1 to 4.",
    "child_age_group": "Age groups of the children.",
    "general_interests": "Hobbies and pastimes.",
    "sports_interests": "Sports played or followed.",
    "reading_interests": "Reading formats.",
    "travel_interests": "Kinds of travel and outings.",
    "vehicle_makes": "Makes of the vehicles owned.",
    "make": "Makes of the vehicles owned.",
    "vehicle_styles": "Body styles of the vehicles owned.",
    "vehicle_style": "Body styles of the vehicles owned.",
    "vehicle_class": "Size and luxury classes of the vehicles owned.",
    "fuel_code": "Alternative drives of the vehicles owned.",
    "credit_card_info": "Kinds of cards used.",
    "investment_type": "Ways of investing.",
    "categories_purchased": "Product categories bought; heavy spending has a label of its own.",
    "purchase_buckets": "Spend level per category, as category:level pairs.",
    **{
        name: f"Estimated dollars a year, as the supplier's text: {name.removeprefix('dse_').replace('_', ' ')}."
        for name in codebook.SPEND_ESTIMATES.values()
    },
    "shopping_channels": "Where the household buys.",
    "payment_methods": "How the household pays.",
    "is_coupon_user": "1 if the household uses coupons, else 0.",
    "shopping_frequency": "The channel in which the household buys often, stores first.",
    "app_services_used": "Video and audio streaming services.",
    "networks_watched": "TV providers and premium networks.",
    "input_devices_used": "Computers, phones and TV brands.",
    "genres_watched": "Film and TV genres.",
    "titles_watched": "Shows and events.",
    "ad_behaviors": "Attitudes to TV advertising.",
    "viewing_modes": "Whether TV is watched alone or in company.",
    "screen_sizes": "Sizes of the screens watched.",
    "is_cord_cutter": "1 if the household has given up cable TV, else 0.",
    **{
        name: f"Always null: a placeholder for {description}."
        for name, description in {
            "zip11": "the full postal code",
            "zip_code": "the postal code",
            "county_name": "the county",
            "num_people_in_household_group": "the number of residents",
            "maids": "mobile ids",
            "ips": "IP addresses",
            "emails": "e-mail addresses",
            "phones": "phone numbers",
        }.items()
    },
}

_SEGMENT_COLUMNS = {
    "identity": "An IP address or device id, exactly as supplied.",
    "id_type": "ip, aaid, idfa or ctv.",
    "record_type": "segment or parent_child.",
    "segment": "The taxonomy's id of the segment.",
    "category": "First level of the segment's path.",
    "depth": "Number of levels in the segment's path.",
    **{
        f"{prefix}l{level}": f"Level {level} of a taxonomy segment's path."
        for prefix in ("", "segment_")
        for level in range(1, 6)
    },
    "parent_segment": "The upper segment of a link.",
    "child_segment": "The lower segment of a link.",
    "active_status": "Starts with 'true' if the membership is active.",
    "load_date": "Day on which the row landed.",
    "audience_name": "Name of a place-based audience, which is also its segment id.",
    "segment_id": "The segment's id within its source.",
    "segment_source": "viewing, taxonomy, device or persona.",
    "segment_name": "The segment's name.",
    "segment_description": "What the segment means.",
}

_EXPOSURE_COLUMNS = {
    "conversion_campaign_id": "The measurement supplier's campaign, if the household converted.",
    "has_conversion": "Whether the household converted for this campaign, at any time.",
    "transaction_id": "The ad request.",
    "unique_identifier": "The log entry that was kept for the request.",
    "event_start_time": "When the ad started.",
    "event_end_time": "When the ad ended.",
    "event_date": "Day on which the ad started.",
    "ip_address": "The viewer's IP address.",
    "device_id": "A device's advertising id.",
    "device_id_prefix": "Type of the device id.",
    "platform_group": "CTV, Mobile or Desktop.",
    "placement_id": "The placement as logged.",
    "server_campaign_id": "The ad server's id of the booked campaign.",
    "server_placement_id": "The ad server's id of the booked placement.",
    "campaign_id": "The seller's id of the campaign.",
    "booked_placement_id": "The seller's id of the placement.",
    "advertiser": "Who advertised.",
    "agency": "Who booked for the advertiser.",
    "advertiser_category": "The advertiser's line of business.",
    "campaign_name": "Name of the campaign.",
    "placement_name": "Name of the placement.",
    "product_line": "The advertising product sold.",
    "campaign_start_date": "First booked day of the campaign.",
    "campaign_end_date": "Last booked day of the campaign.",
    "placement_start_date": "First booked day of the placement.",
    "placement_end_date": "Last booked day of the placement.",
    "creative_duration": "Length of the ad in seconds.",
    "max_duration": "Longest ad that the slot allows, in seconds.",
    "content_duration": "Length of the programme in seconds.",
    "revenue": "Dollars earned by the ad.",
    "net_value": "Dollars left of the revenue after costs.",
    "visitor_city": "The viewer's city.",
    "visitor_state_province": "The viewer's state, mostly in lower case.",
    "visitor_postal_code": "The viewer's postal code.",
    "visitor_dma": "The viewer's media market.",
    "visitor_country": "The viewer's country.",
    "visitor_time_zone_offset": "The viewer's offset from UTC in minutes.",
    "custom_visitor_id": "The publisher's id of the viewer.",
    "raw_user_agent": "The player's user agent as sent.",
    "parsed_user_agent": "The user agent as the ad server understood it.",
    "external_reseller": "Who resold the slot.",
    "sales_channel_type": "How the slot was sold.",
    "time_position_class": "Kind of ad break.",
    "time_position": "Where in the programme the break lies.",
    "slot_index": "Number of the slot among those of its kind.",
    "global_slot_index": "Number of the slot among all slots.",
    "position_in_slot": "Place of the ad within its slot.",
    "ad_unit_hash": "Hash of the ad unit.",
    "stream_type": "Live or on demand.",
    "ip_enabled_audience": "Whether the audience could be addressed by IP.",
    "matched_audience_item": "The audience rule that the request met.",
    "matched_inventory_package": "The inventory package that the request met.",
    "matched_targeting_items": "The targeting rules that the request met, separated by semicolons.",
    **{
        f"{entity}_id": f"The ad server's id of the {entity.replace('_', ' ')}."
        for entity in """
            ad_unit creative creative_rendition global_brand global_advertiser platform_browser platform_os
            platform_device content_provider_partner site site_section video_asset purchased_order content_brand
            genre language endpoint_owner endpoint standard_environment standard_os standard_device_type
            programmer content_channel
        """.split()
    },
}

COLUMN_DESCRIPTIONS = _HOUSEHOLD_COLUMNS | _SEGMENT_COLUMNS | _EXPOSURE_COLUMNS

DISPLAY_NAMES = {"event_date": "Exposure Date", "campaign_id": "Campaign ID"}

# Column tags that apply in every table.
_GENERAL_TAGS = {
    LIST: (*codebook.LISTS, "make", "vehicle_style"),
    "categorical": """
        gender ethnicity ethnicity_prediction education_level education marital_status state zip11 zip_code
        occupation occupation_title home_ownership income_range net_worth_range home_value_range child_age_group
        number_of_children reading_interests travel_interests vehicle_styles vehicle_style vehicle_class fuel_code
        credit_card_info investment_type
    """.split(),
    "not_a_feature": (
        "luid",
        "general_interests",
        "sports_interests",
        "vehicle_makes",
        "make",
        "updated_at",
    ),
    "bookkeeping": ("partition_date", "updated_at"),
    "lower_case": ("id_type",),
}

# Table-specific column tags.
TABLE_TAGS = {
    "household_spine": {
        PICK_LIST: ("state", "child_age_group", "investment_type"),
        PREVIEW: (
            "gender",
            "age",
            "education_level",
            "marital_status",
            "home_ownership",
            "income",
        ),
    },
    "segment_lookup": {
        PICK_LIST: ("segment_l1", "segment_l2", "segment_l3", "segment_l4")
    },
    "campaign_exposure": {
        PICK_LIST: (
            "advertiser",
            "agency",
            "advertiser_category",
            "product_line",
            "platform_group",
            "standard_device_type_id",
            "visitor_state_province",
            "matched_inventory_package",
        )
    },
}


def get_tagged_columns(table: str, tag: str) -> tuple[str, ...]:
    """Return the names of the columns that have the given tag in a table."""
    return tuple((_GENERAL_TAGS | TABLE_TAGS.get(table, {})).get(tag, ()))


def get_table_metadata(table: str) -> dict:
    tags = ["audience_source"] if table in AUDIENCE_SOURCES else []
    return {
        "description": TABLE_DESCRIPTIONS[table],
        "short_name": SHORT_NAMES.get(table),
        "tags": tags,
    }


def column_notes(table: str) -> dict[str, dict]:
    """Return Spark column metadata keyed by column name. Spark displays `comment` as the column's description."""
    columns_by_tag = _GENERAL_TAGS | TABLE_TAGS.get(table, {})
    return {
        name: {
            "comment": description,
            "tags": sorted(
                tag for tag, columns in columns_by_tag.items() if name in columns
            ),
            "display_name": DISPLAY_NAMES.get(name, name.replace("_", " ").title()),
        }
        for name, description in COLUMN_DESCRIPTIONS.items()
    }
