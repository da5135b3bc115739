"""Plain SQL implementations of the reports."""

from doorstep.functions.identities import GATEWAY_IP, ZERO_ID
from doorstep.models.spine import DEMOGRAPHICS, LIST_ATTRIBUTES
from doorstep.models.sql import (
    CAMPAIGN_EXPOSURE,
    CANDIDATES,
    CONVERSION_HOUSEHOLD_MATCH,
    HOUSEHOLD_RECORDS,
    HOUSEHOLD_SPINE,
    IDENTITY_BRIDGE,
    RESOLVED_MEMBERSHIPS,
    SEGMENT_FACT,
    SEGMENT_LOOKUP,
    TABLES,
    TAXONOMY_ANCESTRY,
    TAXONOMY_PAIRS,
    TAXONOMY_SEGMENTS,
    conversion_households_sql,
    best_candidates_sql,
)
from doorstep.plain_sql import with_ctes, union_all
from doorstep.sources import codebook

_HOUSEHOLD_COUNT = "(SELECT nullif(count(DISTINCT hh_id), 0) FROM id_graph_raw)"
_SEGMENT_MEMBERS = f"FROM ({SEGMENT_FACT}) WHERE segment_id IS NOT NULL"
_BOOKED_EXPOSURES = f"FROM ({CAMPAIGN_EXPOSURE}) WHERE campaign_id IS NOT NULL"
_PLACEHOLDER_IDENTITIES = f"('', '{GATEWAY_IP}', '{ZERO_ID}')"


def _unpivot_sql(columns, name_column: str, value_column: str) -> str:
    value_exprs = ", ".join(f"{column}::VARCHAR" for column in columns)
    return f"unnest({list(columns)!r}) AS {name_column}, unnest([{value_exprs}]) AS {value_column}"


DEMOGRAPHIC_VALUES = f"""
SELECT *, count(*) OVER (PARTITION BY attribute, attribute_value) AS with_value,
    count(*) OVER (PARTITION BY attribute) AS everyone
FROM (SELECT household_id, {_unpivot_sql(DEMOGRAPHICS, "attribute", "attribute_value")} FROM ({HOUSEHOLD_SPINE}))
"""

HOUSEHOLD_ATTRIBUTE_VALUES = f"""
SELECT household_id, attribute, unnest(string_split(labels, ',')) AS label,
    generate_subscripts(string_split(labels, ','), 1)::INT AS ordinal
FROM (SELECT household_id, {_unpivot_sql(LIST_ATTRIBUTES, "attribute", "labels")} FROM ({HOUSEHOLD_SPINE}))
WHERE labels <> ''
"""

HOUSEHOLD_SPEND_LEVELS = f"""
FROM (SELECT household_id, unnest({list(codebook.SPEND_LEVELS.values())!r}) AS category,
          unnest([{", ".join(codebook.SPEND_LEVELS)}]) AS spend_level FROM ({HOUSEHOLD_RECORDS}))
WHERE spend_level <> ''
"""

HOUSEHOLD_IDENTIFIER_COUNTS = """
SELECT hh_id AS household_id, count(DISTINCT luid) AS persons,
    count(DISTINCT id) FILTER (id_type IN ('aaid', 'idfa')) AS maids,
    count(DISTINCT id) FILTER (id_type = 'ip') AS ips, count(DISTINCT id) FILTER (id_type = 'ctv') AS ctvs,
    count(DISTINCT id) FILTER (id_type = 'email') AS emails, count(DISTINCT id) FILTER (id_type = 'phone') AS phones
FROM (SELECT *, nullif(identity, '') AS id FROM id_graph_raw) WHERE hh_id IS NOT NULL GROUP BY 1
"""

PURCHASE_BUCKET_LEVELS = f"""
SELECT income_bucket, category, spend_level, count(*) AS households,
    count(*) / sum(count(*)) OVER (PARTITION BY income_bucket, category) AS share
FROM ({HOUSEHOLD_SPEND_LEVELS}) JOIN ({HOUSEHOLD_SPINE}) USING (household_id) GROUP BY 1, 2, 3
"""

_PICK_LISTS = {
    "campaign_exposure": """advertiser agency advertiser_category product_line platform_group standard_device_type_id
                            visitor_state_province matched_inventory_package""",
    "segment_lookup": "segment_l1 segment_l2 segment_l3 segment_l4",
    "household_spine": "state",
}

COLUMN_VALUE_CATALOG = with_ctes(
    f"""
    SELECT *, count(*) AS row_count FROM (
        FROM cells UNION ALL
        SELECT 'household_spine', attribute, label FROM ({HOUSEHOLD_ATTRIBUTE_VALUES})
        WHERE attribute IN ('child_age_group', 'investment_type')
    ) WHERE column_value IS NOT NULL GROUP BY ALL
    """,
    cells=union_all(
        f"""SELECT '{name}' AS table_name, {_unpivot_sql(columns.split(), "column_name", "column_value")}
            FROM ({TABLES[name]})"""
        for name, columns in _PICK_LISTS.items()
    ),
)

VIEWING_PANEL_WEIGHTS = f"""
WITH RECURSIVE
spine AS (
    SELECT household_id, age_bucket, income_bucket, home_ownership,
        [age_bucket::VARCHAR, income_bucket::VARCHAR, home_ownership] AS levels,
        [count(*) OVER (PARTITION BY age_bucket), count(*) OVER (PARTITION BY income_bucket),
         count(*) OVER (PARTITION BY home_ownership)] AS targets
    FROM ({HOUSEHOLD_SPINE})),
raked AS (
    SELECT *, 1::DOUBLE AS weight, 0 AS step FROM spine
    WHERE household_id IN (SELECT household_id FROM ({SEGMENT_FACT}) WHERE segment_source = 'viewing')
    UNION ALL
    SELECT * REPLACE (
        weight * targets[step % 3 + 1] / sum(weight) OVER (PARTITION BY levels[step % 3 + 1]) AS weight,
        step + 1 AS step)
    FROM raked WHERE step < 60)
SELECT household_id, age_bucket, income_bucket, home_ownership, weight FROM raked WHERE step = 60
"""

SEGMENT_NAME_CONFLICTS = f"""
SELECT segment_source, segment_id, segment_name, count(*) OVER (PARTITION BY segment_source, segment_id) AS names_of_id,
    count(*) OVER (PARTITION BY segment_source, segment_name) AS ids_of_name
FROM ({SEGMENT_LOOKUP}) QUALIFY names_of_id > 1 OR ids_of_name > 1
"""

SEGMENT_SIZES = f"""
SELECT *, households / {_HOUSEHOLD_COUNT} AS penetration,
    rank() OVER (PARTITION BY segment_source ORDER BY households DESC)::INT AS size_rank
FROM (SELECT segment_source, segment_id, min(segment_name) AS segment_name, count(DISTINCT household_id) AS households
      FROM ({SEGMENT_LOOKUP}) LEFT JOIN ({SEGMENT_FACT}) USING (segment_source, segment_id)
      WHERE segment_id IS NOT NULL GROUP BY 1, 2)
"""

SEGMENT_OVERLAPS = with_ctes(
    """
    SELECT a.segment_source, a.segment_id, b.segment_source AS other_source, b.segment_id AS other_id,
        count(*) AS shared_households, count(*) / (a.size + b.size - count(*)) AS jaccard,
        a.size * b.size AS size_product
    FROM sized a JOIN sized b USING (household_id)
    WHERE a.segment_source <> b.segment_source OR a.segment_id <> b.segment_id GROUP BY 1, 2, 3, 4, a.size, b.size
    """,
    sized=f"SELECT *, count(*) OVER (PARTITION BY segment_source, segment_id) AS size {_SEGMENT_MEMBERS}",
)

SEGMENT_AFFINITY_TOP = f"""
SELECT segment_source, segment_id,
    row_number() OVER (PARTITION BY segment_source, segment_id ORDER BY jaccard DESC, other_source, other_id)::INT
        AS affinity_rank,
    other_source, other_id, shared_households, jaccard, shared_households * {_HOUSEHOLD_COUNT} / size_product AS lift
FROM ({SEGMENT_OVERLAPS}) QUALIFY affinity_rank <= 10
"""

TAXONOMY_ROLLUP_REACH = with_ctes(
    """
    SELECT segment AS segment_id, segment_name AS segment_path, count(DISTINCT relative) - 1 AS descendants,
        count(household_id) FILTER (relative = segment) AS direct_households,
        count(DISTINCT household_id) AS total_households
    FROM nodes
    JOIN (SELECT segment, segment AS relative FROM nodes UNION SELECT parent_segment, child_segment FROM links)
        USING (segment)
    LEFT JOIN held ON held.segment_id = relative GROUP BY 1, 2
    """,
    nodes=TAXONOMY_SEGMENTS,
    links=TAXONOMY_ANCESTRY,
    held=TAXONOMY_PAIRS,
)

TAXONOMY_DEEPEST_SEGMENTS = with_ctes(
    f"""
    SELECT household_id, segment_id, depth
    FROM (SELECT household_id, segment_id FROM held
          EXCEPT SELECT household_id, parent_segment FROM held JOIN links ON child_segment = segment_id)
    JOIN ({TAXONOMY_SEGMENTS}) ON segment = segment_id
    """,
    held=TAXONOMY_PAIRS,
    links=TAXONOMY_ANCESTRY,
)

TAXONOMY_LEAF_REDUCTION = with_ctes(
    """
    SELECT category, count(*) AS memberships, count(*) FILTER (is_parent IS NULL) AS leaves,
        count(is_parent) / count(*) AS reduction
    FROM held
    LEFT JOIN (SELECT DISTINCT identity, id_type, parent_segment AS segment, true AS is_parent
               FROM held JOIN links ON child_segment = segment AND is_direct) USING (identity, id_type, segment)
    GROUP BY 1
    """,
    held=f"""SELECT DISTINCT identity, id_type, named.segment, category
             FROM taxonomy_memberships feed JOIN ({TAXONOMY_SEGMENTS}) named ON named.segment = feed.segment::VARCHAR
             WHERE starts_with(active_status, 'true') AND identity IS NOT NULL
                 AND id_type IN ('ip', 'aaid', 'idfa', 'ctv')""",
    links=TAXONOMY_ANCESTRY,
)

SEGMENT_SOURCE_COVERAGE = f"""
SELECT state, in_viewing, in_taxonomy, in_device, in_persona, count(*) AS households, sum(held)::BIGINT AS memberships
FROM (SELECT household_id, state, count(segment_id) AS held,
          count(*) FILTER (segment_source = 'viewing') > 0 AS in_viewing,
          count(*) FILTER (segment_source = 'taxonomy') > 0 AS in_taxonomy,
          count(*) FILTER (segment_source = 'device') > 0 AS in_device,
          count(*) FILTER (segment_source = 'persona') > 0 AS in_persona
      FROM ({HOUSEHOLD_SPINE}) LEFT JOIN ({_SEGMENT_MEMBERS}) USING (household_id) GROUP BY 1, 2)
GROUP BY ALL
"""

SEGMENT_MEMBERSHIP_CHANGES = f"""
SELECT segment_id, count(*) FILTER (later AND NOT earlier) AS joined,
    count(*) FILTER (earlier AND NOT later) AS departed, count(*) FILTER (earlier AND later) AS stayed,
    departed / (joined + departed + stayed) AS stale_share
FROM (SELECT household_id, segment_id, min(load_date) < DATE '2026-03-16' AS earlier,
          max(load_date) >= DATE '2026-02-15' AS later
      FROM ({RESOLVED_MEMBERSHIPS}) GROUP BY 1, 2)
GROUP BY 1
"""

IDENTITY_MATCH_RATES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(DISTINCT line) AS row_count,
            count(DISTINCT line) FILTER (household_id IS NOT NULL) AS matched_rows,
            count(DISTINCT feed.{column}) AS identities, count(DISTINCT bridge.identity) AS matched_identities,
            count(DISTINCT household_id) AS households, matched_identities / nullif(identities, 0) AS match_rate
        FROM (SELECT *, row_number() OVER () AS line FROM {table}) feed
        LEFT JOIN ({IDENTITY_BRIDGE}) bridge ON bridge.identity = feed.{column} AND bridge.id_type {id_type_filter}"""
    for table, column, id_type_filter in [
        ("impressions", "ip_address", "= 'ip'"),
        ("impressions", "device_id", "<> 'ip'"),
        ("conversions", "ip", "= 'ip'"),
        ("conversions", "maid", "<> 'ip'"),
        ("viewing_segments", "ip_address", "= 'ip'"),
        ("device_audiences", "device_id", "IS NOT NULL"),
        ("taxonomy_memberships", "identity", "= feed.id_type"),
    ]
)

SHARED_IDENTITIES = f"""
SELECT id_type, identity, households, states, count(DISTINCT unique_identifier) AS log_entries
FROM (SELECT id_type, identity, count(*) AS households, count(DISTINCT nullif(stat_abbr, '')) AS states
      FROM ({IDENTITY_BRIDGE}) JOIN ({HOUSEHOLD_RECORDS}) USING (household_id)
      WHERE identity IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
LEFT JOIN (SELECT unique_identifier, unnest([true, false]) AS by_ip, unnest([ip_address, device_id]) AS probe
           FROM impressions) ON probe = identity AND by_ip = (id_type = 'ip')
GROUP BY ALL
"""

IMPRESSION_HOUSEHOLD_MATCH = f"""
SELECT transaction_id, won.household_id,
    CASE WHEN won.by_ip THEN 'ip' WHEN NOT won.by_ip THEN 'device' ELSE 'none' END AS match_type,
    count(DISTINCT rival.household_id) AS candidate_households, coalesce(won.state_matched, false) AS state_matched,
    coalesce(min(rival.household_id) < won.household_id, false) AS decided_by_state
FROM (SELECT DISTINCT transaction_id FROM impressions WHERE transaction_id IS NOT NULL)
LEFT JOIN ({best_candidates_sql()}) won USING (transaction_id)
LEFT JOIN ({CANDIDATES}) rival USING (transaction_id, by_ip)
GROUP BY transaction_id, won.household_id, won.by_ip, won.state_matched
"""

GRAPH_HOUSEHOLD_CROSSWALK = f"""
SELECT second_hh_id, household_id, shared_identities, count(*) OVER (PARTITION BY second_hh_id) AS candidate_households,
    row_number() OVER (PARTITION BY household_id ORDER BY shared_identities DESC, second_hh_id) = 1 AS is_mutual
FROM (SELECT second_hh_id, household_id, count(*) AS shared_identities
      FROM (SELECT DISTINCT second_hh_id, identity, id_type FROM second_id_graph WHERE second_hh_id IS NOT NULL)
      JOIN ({IDENTITY_BRIDGE}) USING (identity, id_type) GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY second_hh_id ORDER BY shared_identities DESC, household_id) = 1
"""


def _identity_match_sql(graph_table: str, household_column: str) -> str:
    subquery_prefix = (
        f"SELECT 1 FROM {graph_table} WHERE {household_column} IS NOT NULL AND"
    )
    return f"""EXISTS ({subquery_prefix} id_type = 'ip' AND identity = ip_address)
               OR EXISTS ({subquery_prefix} id_type IN ('aaid', 'idfa', 'ctv') AND identity = device_id)"""


SECOND_GRAPH_MATCH_GAIN = f"""
SELECT event_date, platform_group, count(*) AS entries, count(*) FILTER (ours AND NOT theirs) AS first_only,
    count(*) FILTER (theirs AND NOT ours) AS second_only, count(*) FILTER (ours AND theirs) AS in_both,
    count(*) FILTER (NOT ours AND NOT theirs) AS in_neither
FROM (SELECT DISTINCT unique_identifier, event_date, platform_group, {_identity_match_sql("id_graph_raw", "hh_id")} AS ours,
          {_identity_match_sql("second_id_graph", "second_hh_id")} AS theirs FROM impressions)
GROUP BY 1, 2
"""

_RESPONSE_AGGREGATES = """count(DISTINCT household_id) AS households,
    count(DISTINCT household_id) FILTER (has_conversion) AS converted_households"""

CAMPAIGN_PERFORMANCE = f"""
SELECT campaign_id, exposures, households, exposures / households AS avg_frequency, revenue, net_value,
    converted_households, converted_households / households AS conversion_rate,
    revenue / nullif(converted_households, 0) AS revenue_per_conversion
FROM (SELECT campaign_id, count(*) AS exposures, coalesce(sum(revenue), 0) AS revenue,
          coalesce(sum(net_value), 0) AS net_value, {_RESPONSE_AGGREGATES}
      FROM ({CAMPAIGN_EXPOSURE}) GROUP BY 1)
"""

CAMPAIGN_FREQUENCY_RESPONSE = with_ctes(
    """
    SELECT campaign_id, frequency, count(*) AS households,
        (SELECT count(*) FROM seen more WHERE more.campaign_id = seen.campaign_id AND more.frequency >= seen.frequency)
            AS households_at_least,
        count(*) FILTER (has_conversion) AS converted_households, converted_households / households AS conversion_rate
    FROM seen GROUP BY 1, 2
    """,
    seen=f"SELECT campaign_id, household_id, has_conversion, count(*) AS frequency {_BOOKED_EXPOSURES} GROUP BY ALL",
)

CAMPAIGN_REACH_CURVE = with_ctes(
    """
    SELECT campaign_id, day AS event_date, count(*) FILTER (seen_on = day) AS exposures,
        count(DISTINCT household_id) FILTER (seen_on = day) AS households,
        count(DISTINCT household_id) - count(DISTINCT household_id) FILTER (seen_on < day) AS new_households,
        count(DISTINCT household_id) FILTER (seen_on >= day - 6) AS households_7d,
        count(DISTINCT household_id) AS cumulative_households
    FROM (SELECT DISTINCT campaign_id, seen_on AS day FROM ads) JOIN ads USING (campaign_id)
    WHERE seen_on <= day GROUP BY 1, 2
    """,
    ads=f"SELECT campaign_id, household_id, event_date AS seen_on {_BOOKED_EXPOSURES}",
)

DELIVERY_ROLLUP = with_ctes(
    union_all(
        f"""SELECT '{grain}' AS grain, {advertiser}::VARCHAR AS advertiser, {campaign}::VARCHAR AS campaign_id,
                {market}::VARCHAR AS visitor_dma, count(*) AS exposures, count(DISTINCT household_id) AS households,
                coalesce(sum(revenue), 0) AS revenue
            FROM ads GROUP BY ALL"""
        for grain, advertiser, campaign, market in [
            ("total", "NULL", "NULL", "NULL"),
            ("advertiser", "advertiser", "NULL", "NULL"),
            ("campaign", "advertiser", "campaign_id", "NULL"),
            ("market", "advertiser", "campaign_id", "visitor_dma"),
        ]
    ),
    ads=CAMPAIGN_EXPOSURE,
)

PLACEMENT_FLIGHT_AUDIT = """
SELECT coalesce(placement_id, server_placement_id) AS placement_id, campaign_id,
    CASE WHEN count(server_placement_id) = 0 THEN 'unbooked' WHEN count(unique_identifier) = 0 THEN 'undelivered'
         ELSE 'delivered' END AS status,
    count(unique_identifier) AS entries, count(*) FILTER (event_date < placement_start_date) AS before_flight,
    count(*) FILTER (event_date < placement_start_date OR event_date > placement_end_date) - before_flight
        AS after_flight,
    coalesce(sum(revenue) FILTER (event_date < placement_start_date OR event_date > placement_end_date), 0)
        AS revenue_outside
FROM (SELECT DISTINCT unique_identifier, placement_id, event_date, revenue FROM impressions
      WHERE placement_id IS NOT NULL)
FULL JOIN placement_mapping ON placement_id = server_placement_id GROUP BY 1, 2
"""

CAMPAIGN_PLATFORM_REACH = f"""
SELECT campaign_id, platform_group, count(DISTINCT household_id) AS households,
    count(DISTINCT household_id) FILTER (here = anywhere) AS exclusive_households,
    count(*) FILTER (place = 1) AS first_reached_households
FROM (SELECT campaign_id, household_id, platform_group,
          count(*) OVER (PARTITION BY campaign_id, household_id, platform_group) AS here,
          count(*) OVER (PARTITION BY campaign_id, household_id) AS anywhere,
          row_number() OVER (PARTITION BY campaign_id, household_id ORDER BY event_start_time, transaction_id) AS place
      {_BOOKED_EXPOSURES})
GROUP BY 1, 2
"""

CAMPAIGN_OVERLAP = with_ctes(
    """
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.size AS households_a, b.size AS households_b,
        count(*) AS shared_households, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (household_id) WHERE a.campaign_id < b.campaign_id GROUP BY 1, 2, 3, 4
    """,
    sized=f"""SELECT *, count(*) OVER (PARTITION BY campaign_id) AS size
              FROM (SELECT DISTINCT campaign_id, household_id {_BOOKED_EXPOSURES})""",
)

CAMPAIGN_DEMOGRAPHICS = f"""
SELECT campaign_id, attribute, attribute_value, count(*) AS exposures, {_RESPONSE_AGGREGATES},
    households / min(with_value) AS penetration
FROM ({_BOOKED_EXPOSURES}) JOIN ({DEMOGRAPHIC_VALUES}) USING (household_id) GROUP BY 1, 2, 3
"""

CAMPAIGN_SEGMENT_INDEX = with_ctes(
    f"""
    SELECT campaign_id,
        row_number() OVER (PARTITION BY campaign_id
            ORDER BY converted_households / households DESC, households DESC, segment_source, segment_id)::INT
            AS segment_rank,
        segment_source, segment_id, households AS exposed_households, converted_households,
        100 * converted_households / households / overall AS conversion_index
    FROM (SELECT campaign_id, segment_source, segment_id, {_RESPONSE_AGGREGATES}
          FROM seen JOIN ({_SEGMENT_MEMBERS}) USING (household_id) GROUP BY 1, 2, 3)
    JOIN (SELECT campaign_id, avg(has_conversion::INT) AS overall FROM seen GROUP BY 1) USING (campaign_id)
    WHERE households >= 5 AND converted_households >= 1 QUALIFY segment_rank <= 20
    """,
    seen=f"SELECT DISTINCT campaign_id, household_id, has_conversion {_BOOKED_EXPOSURES}",
)

FREQUENCY_CAP_BREACHES = with_ctes(
    """
    SELECT campaign_id, household_id, count(*) AS exposures, count(*) FILTER (ad_load > 3) AS excess_exposures,
        max(ad_load) AS peak_load, coalesce(sum(revenue) FILTER (ad_load > 3), 0) AS excess_revenue
    FROM (SELECT campaign_id, household_id, ad.transaction_id, ad.revenue, count(*) AS ad_load
          FROM ads ad JOIN ads earlier USING (campaign_id, household_id)
          WHERE (earlier.event_start_time, earlier.transaction_id) <= (ad.event_start_time, ad.transaction_id)
              AND earlier.event_start_time > ad.event_start_time - INTERVAL 24 HOURS
          GROUP BY ALL)
    GROUP BY 1, 2 HAVING peak_load > 3
    """,
    ads=f"SELECT campaign_id, household_id, transaction_id, event_start_time, revenue {_BOOKED_EXPOSURES}",
)

CONVERSION_LIFT = with_ctes(
    """
    SELECT campaign_id, sum(exposed)::BIGINT AS exposed_households, sum(exposed_hits)::BIGINT AS exposed_converted,
        sum(controls)::BIGINT AS control_households, sum(control_hits)::BIGINT AS control_converted,
        coalesce(sum(exposed * control_hits / nullif(controls, 0)), 0) AS expected_converted,
        exposed_converted / nullif(expected_converted, 0) AS lift
    FROM (SELECT campaign_id, income_bucket, count(was_seen) AS exposed, count(*) - exposed AS controls,
              count(match_type) FILTER (was_seen) AS exposed_hits, count(match_type) - exposed_hits AS control_hits
          FROM (SELECT household_id, income_bucket, unnest((SELECT list(DISTINCT campaign_id) FROM seen)) AS campaign_id
                FROM spine)
          LEFT JOIN seen USING (campaign_id, household_id) LEFT JOIN converted USING (campaign_id, household_id)
          GROUP BY 1, 2)
    GROUP BY 1
    """,
    spine=HOUSEHOLD_SPINE,
    seen=f"SELECT DISTINCT campaign_id, household_id, true AS was_seen {_BOOKED_EXPOSURES}",
    converted=CONVERSION_HOUSEHOLD_MATCH,
)

_TOUCH_CTES = {
    "actions": """
        SELECT *, row_number() OVER (ORDER BY maid, ip, campaign_id, conversion_campaign_id, conversion_time) AS action
        FROM (SELECT DISTINCT maid, ip, campaign_id, conversion_campaign_id, conversion_time FROM conversions)
        WHERE campaign_id IS NOT NULL AND conversion_time IS NOT NULL""",
    "actors": conversion_households_sql(
        f"""SELECT action, campaign_id, conversion_time, if(maid IN {_PLACEHOLDER_IDENTITIES}, NULL, maid) AS maid,
                if(ip IN {_PLACEHOLDER_IDENTITIES}, NULL, ip) AS ip FROM actions"""
    ),
    "touches": f"""
        SELECT DISTINCT action, campaign_id, transaction_id, household_id, placement_id,
            epoch_us(conversion_time) - epoch_us(event_start_time) AS age
        FROM actors JOIN ({CAMPAIGN_EXPOSURE}) USING (campaign_id, household_id)
        WHERE event_start_time BETWEEN conversion_time - INTERVAL 14 DAYS AND conversion_time""",
}

LAST_TOUCH_ATTRIBUTION = with_ctes(
    """
    SELECT actions.* EXCLUDE (action), transaction_id, household_id, placement_id, age // 1000000 AS lag_seconds
    FROM actions LEFT JOIN (SELECT DISTINCT ON (action) * FROM touches ORDER BY age, transaction_id) USING (action)
    """,
    **_TOUCH_CTES,
)

CONVERSION_LAG_DISTRIBUTION = f"""
SELECT campaign_id, lag_days, count(*) AS conversions, max(share) AS cumulative_share
FROM (SELECT campaign_id, (lag_seconds // 86400)::INT AS lag_days,
          cume_dist() OVER (PARTITION BY campaign_id ORDER BY lag_seconds) AS share
      FROM ({LAST_TOUCH_ATTRIBUTION}) WHERE transaction_id IS NOT NULL)
GROUP BY 1, 2
"""

MULTI_TOUCH_ATTRIBUTION = with_ctes(
    """
    SELECT campaign_id, placement_id, count(*) AS touches, sum(even) AS linear_credit, sum(recent) AS decay_credit
    FROM (SELECT *, 1 / count(*) OVER (PARTITION BY action) AS even,
              weight / sum(weight) OVER (PARTITION BY action) AS recent
          FROM (SELECT *, pow(0.5, age / 1e6 / 86400 / 7) AS weight FROM touches))
    GROUP BY 1, 2
    """,
    **_TOUCH_CTES,
)

HOUSEHOLD_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE
links AS (FROM ({IDENTITY_BRIDGE}) WHERE identity NOT IN {_PLACEHOLDER_IDENTITIES}),
neighbours AS (
    SELECT DISTINCT a.household_id AS here, b.household_id AS there
    FROM links a JOIN links b USING (identity, id_type)),
reachable(household_id, other) AS (
    SELECT hh_id, hh_id FROM id_graph_raw WHERE hh_id IS NOT NULL
    UNION
    SELECT household_id, there FROM reachable JOIN neighbours ON here = other)
SELECT household_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY 1
"""
