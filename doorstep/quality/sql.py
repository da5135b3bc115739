"""Data quality checks for the source feeds, in plain SQL."""

from doorstep.plain_sql import union_all
from doorstep.quality.queries import LARGE_FEEDS
from doorstep.sources.schemas import SCHEMAS

CHECK_NOT_NULL = union_all(
    f"""SELECT '{name}' AS table_name, *, null_count = 0 AS passed FROM (
            SELECT unnest({SCHEMAS[name].names!r}) AS column_name, count(*) AS row_count,
                unnest([{", ".join(f"count(*) - count({c})" for c in SCHEMAS[name].names)}]) AS null_count,
                unnest([{", ".join(f"count(if({c}::VARCHAR = '', 1, NULL))" for c in SCHEMAS[name].names)}])
                    AS empty_count
            FROM {name})""" for name in LARGE_FEEDS
)

CHECK_UNIQUE_KEYS = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'id_graph_raw' AS table_name, identity AS key_1, id_type AS key_2, hh_id AS key_3 FROM id_graph_raw
    UNION ALL SELECT 'impressions', transaction_id, NULL, NULL FROM impressions WHERE transaction_id IS NOT NULL
    UNION ALL SELECT 'taxonomy_memberships', identity, id_type, segment::VARCHAR FROM taxonomy_memberships
    UNION ALL SELECT 'viewing_segments', ip_address, segment_id, NULL FROM viewing_segments
    UNION ALL SELECT 'device_audiences', device_id, audience_name, NULL FROM device_audiences
) GROUP BY ALL HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value, count(*) AS row_count
        FROM {table} WHERE NOT regexp_full_match({column}, '{pattern}') GROUP BY {column}"""
    for table, column, pattern in [
        ("id_graph_raw", "id_type", "ip|aaid|idfa|ctv"),
        ("taxonomy_memberships", "id_type", "ip|aaid|idfa|ctv"),
        ("taxonomy_memberships", "active_status", "true|false"),
        ("consumer_attributes", "fin_fla_income", "[A-G]"),
        ("consumer_attributes", "cfinet_asset_score", "[A-K]"),
        ("consumer_attributes", "rc_homeowner_combined_homeownerrenter", "[AB]"),
    ]
)

CHECK_ACCEPTED_RANGES = union_all(
    f"""SELECT DISTINCT unique_identifier, '{column}' AS column_name, transaction_id,
            if({column} < {low}, 'below', 'above') AS violation
        FROM impressions WHERE {column} < {low} OR {column} > {high}"""
    for column, low, high in [
        ("revenue", "0", "1"),
        ("net_value", "0", "revenue"),
        ("creative_duration", "1", "max_duration"),
        ("event_end_time", "event_start_time", "NULL"),
    ]
)

CHECK_RELATIONSHIPS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value,
            count(*) AS row_count
        FROM {table} ANTI JOIN {parent_key.partition(".")[0]} ON {table}.{column} = {parent_key}
        WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, parent_key in [
        ("id_graph_raw", "luid", "consumer_attributes.recd_luid"),
        ("taxonomy_memberships", "segment", "taxonomy_raw.segment"),
        ("consumer_attributes", "persona_code", "persona_codes.persona_code"),
        ("impressions", "placement_id", "placement_mapping.server_placement_id"),
        ("conversions", "campaign_id", "impressions.campaign_id"),
    ]
)

LATE_ARRIVAL_AUDIT = """
SELECT event_date, count(*) AS entries, count(*) FILTER (loaded_at >= event_date + 1) AS missed_entries,
    coalesce(sum(revenue) FILTER (loaded_at >= event_date + 1), 0) AS missed_revenue,
    max(loaded_at)::DATE AS complete_on
FROM (SELECT DISTINCT * FROM impressions) GROUP BY 1
"""
