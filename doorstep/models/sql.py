"""Plain SQL definitions of the warehouse tables."""

from doorstep.plain_sql import with_ctes
from doorstep.sources import codebook


def _flag_labels_sql(flags) -> str:
    labels = ", ".join(
        f"if({flag.column} = '{flag.yes}', {flag.label!r}, NULL)" for flag in flags
    )
    return f"list_filter([{labels}], lambda label: label IS NOT NULL)"


def _list_columns_sql(*names: str) -> str:
    return ", ".join(
        f"coalesce(array_to_string({_flag_labels_sql(codebook.LISTS[n])}, ','), '') AS {n}"
        for n in names
    )


def _code_lookup_sql(
    code_expr: str, mapping: dict, value_index: int | None = None
) -> str:
    values = [
        value if value_index is None else value[value_index]
        for value in mapping.values()
    ]
    return f"{values!r}[list_position({list(mapping)!r}, {code_expr})]"


HOUSEHOLD_RECORDS = """
SELECT * FROM (SELECT hh_id AS household_id, min(luid) AS luid FROM id_graph_raw WHERE hh_id IS NOT NULL GROUP BY 1)
LEFT JOIN consumer_attributes ON luid = recd_luid
"""

HOUSEHOLD_SPINE = f"""
SELECT household_id, household_id AS hh_group_id, luid, DATE '2026-04-20' AS partition_date,
    CASE WHEN len({_flag_labels_sql(codebook.GENDER)}) = 1 THEN {_flag_labels_sql(codebook.GENDER)}[1]
         WHEN person_rc_gndr_gndr_2 IN ('M', 'F') THEN person_rc_gndr_gndr_2 END AS gender,
    {_flag_labels_sql(codebook.AGES)}[1] AS age,
    {_flag_labels_sql(codebook.AGE_BUCKETS)}[1] AS age_bucket,
    {_code_lookup_sql(f"coalesce({', '.join(codebook.ETHNICITY_COLUMNS)})", codebook.ETHNICITIES)} AS ethnicity,
    {_flag_labels_sql(codebook.EDUCATION)}[1] AS education_level,
    {_flag_labels_sql(codebook.MARITAL_STATUS)}[1] AS marital_status,
    stat_abbr AS state, NULL::VARCHAR AS zip11, NULL::VARCHAR AS county_name,
    {_code_lookup_sql(f"coalesce({', '.join(codebook.OCCUPATION_COLUMNS)})", codebook.OCCUPATIONS)} AS occupation,
    {_code_lookup_sql(codebook.TITLE_COLUMN, codebook.TITLES)} AS occupation_title,
    {codebook.HOME_OWNERSHIP_COLUMN} AS home_ownership_code,
    {_code_lookup_sql(codebook.HOME_OWNERSHIP_COLUMN, codebook.HOME_OWNERSHIP)} AS home_ownership,
    fin_fla_income AS income_range,
    {_code_lookup_sql("fin_fla_income", codebook.INCOMES, 0)} AS income,
    {_code_lookup_sql("fin_fla_income", codebook.INCOMES, 1)} AS income_bucket,
    cfinet_asset_score AS net_worth_range,
    {_code_lookup_sql("cfinet_asset_score", codebook.NET_WORTHS, 0)} AS net_worth,
    {_code_lookup_sql("cfinet_asset_score", codebook.NET_WORTHS, 1)} AS net_worth_bucket,
    rc_estimated_home_value_range_ AS home_value_range, NULL::VARCHAR AS num_people_in_household_group,
    {_list_columns_sql("child_age_group")},
    {_flag_labels_sql(codebook.NUMBER_OF_CHILDREN)}[1] AS number_of_children,
    (child_age_group <> '' OR number_of_children IS NOT NULL)::INT AS presence_of_children,
    {_list_columns_sql("general_interests", "sports_interests", "reading_interests", "travel_interests")},
    {_list_columns_sql("vehicle_makes", "vehicle_styles", "vehicle_class", "fuel_code")},
    fin_ability_to_pay AS financial_health_bucket,
    {_list_columns_sql("credit_card_info", "investment_type")},
    TIMESTAMP '2026-04-20' AS updated_at
FROM ({HOUSEHOLD_RECORDS})
"""

SPINE_COMPATIBILITY_VIEW = f"""
SELECT * RENAME (household_id AS audience_id, hh_group_id AS audience_hh_id) FROM ({HOUSEHOLD_SPINE})
"""

_HOMEOWNER = (
    "CASE home_ownership WHEN 'Homeowner' THEN 1 WHEN 'Renter' THEN 0 END AS homeowner"
)

INDIVIDUAL_PROFILE = f"""
SELECT household_id, hh_group_id, 1::DOUBLE AS weight, coalesce(gender, 'UNDETERMINED') AS gender, age, age_bucket,
    coalesce(ethnicity, 'Unknown') AS ethnicity_prediction, coalesce(education_level, 'Unknown') AS education,
    coalesce(marital_status, 'Unknown') AS marital_status, if(length(state) > 0, state, 'Unknown') AS state,
    NULL::VARCHAR AS zip_code, occupation, {_HOMEOWNER}, income, income_bucket, net_worth_bucket,
    general_interests, sports_interests, reading_interests, travel_interests,
    vehicle_makes AS make, vehicle_styles AS vehicle_style, vehicle_class, fuel_code,
    financial_health_bucket, credit_card_info, investment_type, NULL::VARCHAR AS maids, NULL::VARCHAR AS ips,
    NULL::VARCHAR AS emails, NULL::VARCHAR AS phones, partition_date
FROM ({HOUSEHOLD_SPINE})
"""

HOUSEHOLD_PROFILE = f"""
SELECT hh_group_id, 1::DOUBLE AS weight, 1::DOUBLE AS hh_weight, {_HOMEOWNER}, income, income_bucket,
    child_age_group, number_of_children, presence_of_children, num_people_in_household_group,
    home_value_range AS median_home_value_by_state, partition_date
FROM ({HOUSEHOLD_SPINE})
"""

_SPEND_PAIRS = ", ".join(
    f"'{label}:' || nullif({column}, '')"
    for column, label in codebook.SPEND_LEVELS.items()
)

PURCHASE_PROFILE = f"""
SELECT household_id, household_id AS hh_group_id, 1::DOUBLE AS weight, {_list_columns_sql("categories_purchased")},
    concat_ws(',', {_SPEND_PAIRS}) AS purchase_buckets,
    {", ".join(f"{column} AS {name}" for column, name in codebook.SPEND_ESTIMATES.items())},
    {_list_columns_sql("shopping_channels", "payment_methods")},
    (rc_buyer_coupon_users IS NOT DISTINCT FROM 'A')::INT AS is_coupon_user,
    {_flag_labels_sql(codebook.SHOPPING_FREQUENCY)}[1] AS shopping_frequency, DATE '2026-04-20' AS partition_date
FROM ({HOUSEHOLD_RECORDS})
"""

MEDIA_PROFILE = f"""
SELECT household_id, household_id AS hh_group_id, 1::DOUBLE AS weight,
    {_list_columns_sql("app_services_used", "networks_watched", "input_devices_used", "genres_watched")},
    {_list_columns_sql("titles_watched", "ad_behaviors", "viewing_modes", "screen_sizes")},
    (rc_obm_cordcuttersv1 IS NOT DISTINCT FROM 'Y')::INT AS is_cord_cutter, DATE '2026-04-20' AS partition_date
FROM ({HOUSEHOLD_RECORDS})
"""

IDENTITY_BRIDGE = """
SELECT identity, id_type, hh_id AS household_id, hh_id AS hh_group_id
FROM id_graph_raw WHERE hh_id IS NOT NULL AND id_type IN ('ip', 'aaid', 'idfa', 'ctv') GROUP BY ALL
"""

PERSONA_SEGMENTS = f"""
SELECT household_id, persona_code AS segment_id, 'persona' AS segment_source
FROM ({HOUSEHOLD_RECORDS}) SEMI JOIN persona_codes USING (persona_code)
"""

DEVICE_AUDIENCE_COPY = "SELECT device_id, audience_name FROM device_audiences WHERE audience_name IS NOT NULL"

TAXONOMY_SEGMENTS = """
SELECT segment::VARCHAR AS segment, segment_name, segment_description, path[1] AS category, len(path)::INT AS depth,
    path[1] AS l1, path[2] AS l2, path[3] AS l3, path[4] AS l4, path[5] AS l5
FROM (SELECT *, string_split(segment_name, ' > ') AS path FROM taxonomy_raw WHERE segment_name IS NOT NULL)
"""

TAXONOMY_ANCESTRY = f"""
SELECT above.segment AS parent_segment, below.segment AS child_segment, below.category,
    below.depth - above.depth = 1 AND below.category = above.category AS is_direct
FROM ({TAXONOMY_SEGMENTS}) above
JOIN ({TAXONOMY_SEGMENTS}) below ON starts_with(below.segment_name, above.segment_name || ' > ')
"""

TAXONOMY_METADATA = f"""
SELECT 'segment' AS record_type, * FROM ({TAXONOMY_SEGMENTS})
UNION ALL BY NAME
SELECT 'parent_child' AS record_type, * EXCLUDE (is_direct) FROM ({TAXONOMY_ANCESTRY}) WHERE is_direct
"""

TAXONOMY_CATEGORIES = f"SELECT DISTINCT category FROM ({TAXONOMY_SEGMENTS}) ORDER BY 1"

_ACTIVE_MEMBERSHIPS = """
SELECT identity, id_type, segment::VARCHAR AS segment_id, load_date
FROM taxonomy_memberships JOIN taxonomy_raw USING (segment)
WHERE starts_with(active_status, 'true') AND segment_name IS NOT NULL
"""

RESOLVED_MEMBERSHIPS = f"""
SELECT id_type, household_id, segment_id, 'taxonomy' AS segment_source, load_date
FROM ({_ACTIVE_MEMBERSHIPS}) JOIN ({IDENTITY_BRIDGE}) USING (identity, id_type)
"""

TAXONOMY_HOUSEHOLD_SEGMENTS = (
    f"SELECT DISTINCT * EXCLUDE (load_date) FROM ({RESOLVED_MEMBERSHIPS})"
)

TAXONOMY_PAIRS = f"SELECT DISTINCT household_id, segment_id, segment_source FROM ({RESOLVED_MEMBERSHIPS})"

TAXONOMY_LOOKUP = f"""
SELECT segment AS segment_id, concat_ws(', ', l1, l2, l3, l4, l5) AS segment_name, l1 AS segment_l1, l2 AS segment_l2,
    l3 AS segment_l3, l4 AS segment_l4, l5 AS segment_l5, segment_description, 'taxonomy' AS segment_source
FROM ({TAXONOMY_SEGMENTS})
"""

TAXONOMY_LEAF_SEGMENTS = with_ctes(
    """
    SELECT DISTINCT id_type, household_id, lookup.*
    FROM (SELECT identity, id_type, segment_id FROM held
          EXCEPT
          SELECT identity, id_type, parent_segment FROM held JOIN links ON child_segment = segment_id AND is_direct)
    JOIN bridge USING (identity, id_type) JOIN lookup USING (segment_id)
    """,
    held=_ACTIVE_MEMBERSHIPS,
    links=TAXONOMY_ANCESTRY,
    bridge=IDENTITY_BRIDGE,
    lookup=TAXONOMY_LOOKUP,
)

KNOWN_IDENTITY_MEMBERSHIPS = (
    f"FROM taxonomy_memberships SEMI JOIN ({IDENTITY_BRIDGE}) USING (identity, id_type)"
)

SEGMENT_FACT = with_ctes(
    f"""
    ({TAXONOMY_PAIRS}) UNION ({PERSONA_SEGMENTS})
    UNION SELECT household_id, segment_id, 'viewing'
          FROM viewing_segments JOIN bridge ON identity = ip_address AND id_type = 'ip'
    UNION SELECT household_id, audience_name, 'device'
          FROM ({DEVICE_AUDIENCE_COPY}) JOIN bridge ON identity = device_id
    """,
    bridge=IDENTITY_BRIDGE,
)


def _normalized(column: str) -> str:
    expr = f"replace(replace(lower({column}), ' ', '-'), '&', 'and')"
    for separator in "/-":
        expr = f"regexp_replace({expr}, '[[:space:]]*{separator}[[:space:]]*', '{separator}', 'g')"
    return expr


SEGMENT_LOOKUP = f"""
({TAXONOMY_LOOKUP})
UNION ALL BY NAME
SELECT DISTINCT segment_id, {_normalized("segment_name")} AS segment_name, 'viewing' AS segment_source
FROM viewing_segments
UNION ALL BY NAME
SELECT DISTINCT audience_name AS segment_id, {_normalized("audience_name")} AS segment_name, 'device' AS segment_source
FROM ({DEVICE_AUDIENCE_COPY})
UNION ALL BY NAME
SELECT persona_code AS segment_id, persona_name AS segment_name, persona_name AS segment_description,
    'persona' AS segment_source
FROM persona_codes
"""


def conversion_households_sql(conversions_query: str) -> str:
    """Return SQL that joins each conversion to every matching household, by device with IP as fallback."""
    return with_ctes(
        """
        SELECT reported.*, household_id, 'device' AS match_type FROM reported JOIN devices ON identity = maid
        UNION ALL
        SELECT rest.*, household_id, 'ip'
        FROM (FROM reported ANTI JOIN devices ON identity = maid) rest JOIN ips ON identity = ip
        """,
        reported=conversions_query,
        devices=f"FROM ({IDENTITY_BRIDGE}) WHERE id_type <> 'ip'",
        ips=f"FROM ({IDENTITY_BRIDGE}) WHERE id_type = 'ip'",
    )


def _converted_households_sql(conversion_filter: str) -> str:
    return f"""
    SELECT DISTINCT ON (household_id, campaign_id) household_id, campaign_id, conversion_campaign_id, match_type
    FROM ({conversion_households_sql(f"FROM conversions WHERE {conversion_filter}")})
    ORDER BY match_type, conversion_campaign_id NULLS FIRST
    """


CONVERSION_HOUSEHOLD_MATCH = _converted_households_sql("true")

# Each impression log entry joined to all of its candidate households.
CANDIDATES = f"""
SELECT entry.*, household_id, coalesce(upper(visitor_state_province) = stat_abbr, false) AS state_matched
FROM (SELECT *, unnest([true, false]) AS by_ip, unnest([ip_address, device_id]) AS probe FROM impressions) entry
JOIN ({IDENTITY_BRIDGE}) ON identity = probe AND by_ip = (id_type = 'ip')
JOIN (SELECT household_id, stat_abbr FROM ({HOUSEHOLD_RECORDS})) USING (household_id)
WHERE transaction_id IS NOT NULL
"""


def best_candidates_sql(impression_filter: str = "true") -> str:
    return f"""
    SELECT DISTINCT ON (transaction_id) * FROM ({CANDIDATES}) WHERE {impression_filter}
    ORDER BY by_ip DESC, state_matched DESC, household_id, unique_identifier
    """


def exposures(impression_filter: str = "true", conversions_seen: str = "true") -> str:
    """Return SQL for the exposure rows built from the impressions and conversions that satisfy each predicate."""
    return f"""
    SELECT won.household_id, conversion_campaign_id, match_type IS NOT NULL AS has_conversion,
        won.* EXCLUDE (household_id, loaded_at, by_ip, probe, state_matched)
    FROM ({best_candidates_sql(impression_filter)}) won
    LEFT JOIN ({_converted_households_sql(conversions_seen)}) converted
        ON converted.household_id = won.household_id AND converted.campaign_id = won.campaign_id
    """


CAMPAIGN_EXPOSURE = exposures()

# Queries keyed by stored table name, with the four membership tables combined into one.
TABLES = {
    "household_spine": HOUSEHOLD_SPINE,
    "individual_profile": INDIVIDUAL_PROFILE,
    "household_profile": HOUSEHOLD_PROFILE,
    "purchase_profile": PURCHASE_PROFILE,
    "media_profile": MEDIA_PROFILE,
    "identity_bridge": IDENTITY_BRIDGE,
    "taxonomy_metadata": TAXONOMY_METADATA,
    "device_audience_copy": DEVICE_AUDIENCE_COPY,
    "persona_segments": PERSONA_SEGMENTS,
    "segment_lookup": SEGMENT_LOOKUP,
    "taxonomy_household_segments": TAXONOMY_HOUSEHOLD_SEGMENTS,
    "segment_fact": SEGMENT_FACT,
    "campaign_exposure": CAMPAIGN_EXPOSURE,
}
