"""Reference SQL for the final results of the streaming jobs, independent of micro-batching and arrival order."""

from doorstep.functions.identities import ZERO_ID
from doorstep.models.exposure import SUMMARY_COLUMNS
from doorstep.models.sql import CAMPAIGN_EXPOSURE, TAXONOMY_PAIRS

_DEDUPLICATED_IMPRESSIONS = """
SELECT DISTINCT unique_identifier, device_id, campaign_id, event_start_time, loaded_at, revenue FROM impressions
"""

STREAM_CAMPAIGN_EXPOSURE = (
    f"SELECT {', '.join(SUMMARY_COLUMNS)} FROM ({CAMPAIGN_EXPOSURE})"
)

STREAM_TAXONOMY_SEGMENTS = TAXONOMY_PAIRS

STREAM_MEMBERSHIP_STATUS = """
SELECT identity, id_type, segment,
    count(*) FILTER (load_date = latest AND starts_with(active_status, 'true')) > 0 AS is_active,
    min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM (SELECT *, max(load_date) OVER (PARTITION BY identity, id_type, segment) AS latest FROM taxonomy_memberships)
WHERE identity IS NOT NULL AND id_type IS NOT NULL AND segment IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_HOURLY_DELIVERY = f"""
SELECT date_trunc('hour', event_start_time) AS hour_start, campaign_id, count(*) AS entries,
    count(*) FILTER (loaded_at > event_start_time + INTERVAL 24 HOURS) AS late_entries,
    coalesce(sum(revenue), 0) AS revenue
FROM ({_DEDUPLICATED_IMPRESSIONS}) GROUP BY 1, 2
"""

STREAM_CONVERSION_MATCH = f"""
SELECT DISTINCT unique_identifier, conversion_time, maid, campaign_id, event_start_time,
    (epoch_us(conversion_time) - epoch_us(event_start_time)) // 1000000 AS lag_seconds
FROM impressions JOIN conversions USING (campaign_id)
WHERE device_id = maid AND maid NOT IN ('', '{ZERO_ID}')
    AND conversion_time BETWEEN event_start_time AND event_start_time + INTERVAL 7 DAYS
"""

STREAM_DEVICE_SESSIONS = f"""
SELECT device_id, min(event_start_time) AS session_start, max(event_start_time) AS session_end, count(*) AS entries,
    count(DISTINCT campaign_id) AS campaigns
FROM (SELECT *, count(*) FILTER (event_start_time > previous + INTERVAL 30 MINUTES)
          OVER (PARTITION BY device_id ORDER BY event_start_time) AS pauses
      FROM (SELECT *, lag(event_start_time) OVER (PARTITION BY device_id ORDER BY event_start_time) AS previous
            FROM ({_DEDUPLICATED_IMPRESSIONS}) WHERE device_id NOT IN ('', '{ZERO_ID}')))
GROUP BY device_id, pauses
"""
