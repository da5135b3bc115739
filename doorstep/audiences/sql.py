"""Plain SQL equivalents of the audience jobs."""

from doorstep.functions.identities import GATEWAY_IP, ZERO_ID
from doorstep.models.sql import (
    CAMPAIGN_EXPOSURE,
    HOUSEHOLD_SPINE,
    IDENTITY_BRIDGE,
    SEGMENT_FACT,
    SEGMENT_LOOKUP,
    TAXONOMY_LOOKUP,
    TAXONOMY_PAIRS,
)
from doorstep.plain_sql import with_ctes
from doorstep.reports.sql import DEMOGRAPHIC_VALUES

_HOUSEHOLD_SEGMENTS = f"({TAXONOMY_PAIRS}) JOIN ({TAXONOMY_LOOKUP}) USING (segment_id)"

CATEGORY_MEMBERS = (
    f"SELECT DISTINCT segment_l1 AS category, household_id FROM {_HOUSEHOLD_SEGMENTS}"
)

AUDIENCE_BY_CATEGORY = (
    f"SELECT household_id FROM ({CATEGORY_MEMBERS}) WHERE category = 'Automotive'"
)

AUDIENCE_BY_SUBCATEGORY = f"""
SELECT household_id, segment_l1, count(*) AS segments FROM {_HOUSEHOLD_SEGMENTS} WHERE segment_l2 = 'Luxury' GROUP BY ALL
"""

_LUXURY_CARS = f"SELECT household_id FROM ({AUDIENCE_BY_SUBCATEGORY}) WHERE segment_l1 = 'Automotive'"
_LUXURY_TRAVEL = (
    f"SELECT household_id FROM ({AUDIENCE_BY_SUBCATEGORY}) WHERE segment_l1 = 'Travel'"
)

AUDIENCE_INTERSECTION = f"({_LUXURY_CARS}) INTERSECT ({_LUXURY_TRAVEL})"

AUDIENCE_EXCLUSION = f"({_LUXURY_CARS}) EXCEPT ({_LUXURY_TRAVEL})"

AUDIENCE_BY_SEARCH = f"""
SELECT household_id, count(*) AS segments, string_agg(DISTINCT segment_source, ',' ORDER BY segment_source) AS sources
FROM ({SEGMENT_FACT})
SEMI JOIN (FROM ({SEGMENT_LOOKUP}) WHERE contains(lower(segment_name), 'luxury')) USING (segment_source, segment_id)
GROUP BY ALL
"""

AUDIENCE_RULE_BATCH = with_ctes(
    """
    SELECT 'affluent_auto' AS audience, household_id FROM spine JOIN members USING (household_id)
    WHERE income >= 100000 AND home_ownership = 'Homeowner' AND category = 'Automotive'
    UNION ALL
    SELECT 'active_families', household_id FROM spine WHERE presence_of_children = 1
        AND ('Fitness' IN string_split(general_interests, ',') OR 'Golf' IN string_split(sports_interests, ','))
    UNION ALL
    SELECT 'unreached_travel', household_id FROM members ANTI JOIN exposure USING (household_id)
    WHERE category = 'Travel'
    UNION ALL
    SELECT 'retarget', household_id FROM exposure GROUP BY 2 HAVING count(*) >= 3 AND NOT bool_or(has_conversion)
    """,
    spine=HOUSEHOLD_SPINE,
    members=CATEGORY_MEMBERS,
    exposure=CAMPAIGN_EXPOSURE,
)

AUDIENCE_IDENTITY_EXPORT = f"""
SELECT id_type, identity, count(*) FILTER (household_id IN ({AUDIENCE_BY_CATEGORY})) AS audience_households,
    count(*) AS all_households
FROM ({IDENTITY_BRIDGE}) WHERE identity NOT IN ('', '{GATEWAY_IP}', '{ZERO_ID}')
GROUP BY 1, 2 HAVING audience_households > 0
"""

AUDIENCE_PROFILE_INDEX = f"""
SELECT category, attribute, attribute_value, count(*) AS households, count(*) / min(audience) AS audience_share,
    min(with_value / everyone) AS base_share, 100 * audience_share / base_share AS affinity_index
FROM (SELECT *, count(*) OVER (PARTITION BY category) AS audience FROM ({CATEGORY_MEMBERS}))
JOIN ({DEMOGRAPHIC_VALUES}) USING (household_id) GROUP BY 1, 2, 3
"""

AUDIENCE_PREVIEW_SAMPLE = f"""
SELECT category, household_id,
    row_number() OVER (PARTITION BY category ORDER BY sha256(category || ':' || household_id), household_id)::INT
        AS sample_rank,
    gender, age, education_level, marital_status, home_ownership, income
FROM ({CATEGORY_MEMBERS}) JOIN ({HOUSEHOLD_SPINE}) USING (household_id) QUALIFY sample_rank <= 100
"""
