"""Reference SQL for the results of the scheduled runs."""

from doorstep.models.exposure import SUMMARY_COLUMNS
from doorstep.models.sql import (
    CAMPAIGN_EXPOSURE,
    RESOLVED_MEMBERSHIPS,
    SEGMENT_FACT,
    SPINE_COMPATIBILITY_VIEW,
    TABLES,
    exposures,
)
from doorstep.plain_sql import filled_cells, with_ctes, union_all

_SUMMARY_SELECT_LIST = ", ".join(SUMMARY_COLUMNS)
_EARLIEST_LOAD_FILTER = "loaded_at < TIMESTAMP '2026-03-01'"
_EARLIER_LOAD_FILTER = "loaded_at < TIMESTAMP '2026-03-16'"
_EARLIER_MEMBERSHIPS_FILTER = "load_date < DATE '2026-03-16'"
_RETAINED_MEMBERSHIPS_FILTER = "load_date >= DATE '2026-02-15'"

TAXONOMY_INSERT_ONLY_MERGE = f"""
SELECT id_type, household_id, segment_id, segment_source, if(bool_or({_EARLIER_MEMBERSHIPS_FILTER}), 1, 2) AS added_in_run
FROM ({RESOLVED_MEMBERSHIPS}) GROUP BY ALL
"""


def _incremental_load_sql(existing_sql: str, load_filter: str) -> str:
    return with_ctes(
        "FROM batch UNION ALL FROM stored ANTI JOIN batch USING (transaction_id, household_id)",
        stored=existing_sql,
        batch=exposures(
            f"{load_filter} AND event_date > (SELECT max(event_date) FROM stored)",
            load_filter,
        ),
    )


_FIRST_NIGHT_EXPOSURE = exposures(_EARLIER_LOAD_FILTER, _EARLIER_LOAD_FILTER)

CAMPAIGN_EXPOSURE_INCREMENTAL = f"""
SELECT {_SUMMARY_SELECT_LIST} FROM ({_incremental_load_sql(_incremental_load_sql(exposures(_EARLIEST_LOAD_FILTER, _EARLIEST_LOAD_FILTER), _EARLIER_LOAD_FILTER), "true")})
"""

EXPOSURE_BACKFILL = with_ctes(
    f"SELECT {_SUMMARY_SELECT_LIST} FROM (FROM settled UNION ALL FROM reloaded ANTI JOIN settled USING (transaction_id))",
    settled=f"FROM ({_FIRST_NIGHT_EXPOSURE}) WHERE event_date < DATE '2026-03-12'",
    reloaded=exposures("event_date >= DATE '2026-03-12'"),
)

EXPOSURE_CONVERSION_UPDATE = f"""
SELECT transaction_id, was.household_id, was.campaign_id, was.event_date, was.has_conversion AS old_has_conversion,
    was.conversion_campaign_id AS old_conversion_campaign_id, now.has_conversion, now.conversion_campaign_id
FROM ({exposures(conversions_seen=_EARLIER_LOAD_FILTER)}) was JOIN ({CAMPAIGN_EXPOSURE}) now USING (transaction_id)
WHERE was.has_conversion <> now.has_conversion OR was.conversion_campaign_id IS DISTINCT FROM now.conversion_campaign_id
"""

_MONTHLY_TABLES = {
    name: sql for name, sql in TABLES.items() if name.endswith(("_spine", "_profile"))
}

MONTHLY_RUN = union_all(
    with_ctes(
        f"""SELECT '{name}' AS table_name, count(*) AS row_count, {filled_cells("built")} AS filled_cells,
                max(partition_date) AS partition_date FROM built""",
        built=sql,
    )
    for name, sql in {
        **_MONTHLY_TABLES,
        "spine_compatibility_view": SPINE_COMPATIBILITY_VIEW,
    }.items()
)


def _nightly_tables_sql(membership_filter: str, exposure_sql: str) -> dict[str, str]:
    memberships_sql = f"SELECT DISTINCT * EXCLUDE (load_date) FROM ({RESOLVED_MEMBERSHIPS}) WHERE {membership_filter}"
    fact_sql = f"FROM ({SEGMENT_FACT}) WHERE segment_source <> 'taxonomy' UNION SELECT * EXCLUDE (id_type) FROM ({memberships_sql})"
    rebuilt_tables = {
        name: sql for name, sql in TABLES.items() if name not in _MONTHLY_TABLES
    }
    return rebuilt_tables | {
        "taxonomy_household_segments": memberships_sql,
        "segment_fact": fact_sql,
        "campaign_exposure": exposure_sql,
    }


FIRST_NIGHT_TABLES = _nightly_tables_sql(
    _EARLIER_MEMBERSHIPS_FILTER, _FIRST_NIGHT_EXPOSURE
)
_SECOND_NIGHT_TABLES = _nightly_tables_sql(
    "true", _incremental_load_sql(_FIRST_NIGHT_EXPOSURE, "true")
)
_REFRESHED_TABLES = _nightly_tables_sql(
    _RETAINED_MEMBERSHIPS_FILTER, _SECOND_NIGHT_TABLES["campaign_exposure"]
)
_TABLES_WITHOUT_HOUSEHOLD_ID = (
    "taxonomy_metadata",
    "device_audience_copy",
    "segment_lookup",
)

NIGHTLY_RUN = union_all(
    f"""SELECT {night} AS night, '{name}' AS table_name, count(*) AS row_count,
            {"NULL::BIGINT" if name in _TABLES_WITHOUT_HOUSEHOLD_ID else "count(DISTINCT household_id)"} AS households
        FROM ({sql})"""
    for night, tables in ((1, FIRST_NIGHT_TABLES), (2, _SECOND_NIGHT_TABLES))
    for name, sql in tables.items()
)

WEEKLY_FULL_REFRESH = union_all(
    with_ctes(
        f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM was) AS rows_before,
                (SELECT count(*) FROM now) AS rows_after,
                (SELECT count(*) FROM (FROM now EXCEPT FROM was)) AS rows_added,
                (SELECT count(*) FROM (FROM was EXCEPT FROM now)) AS rows_removed""",
        was=FIRST_NIGHT_TABLES[name],
        now=sql,
    )
    for name, sql in _REFRESHED_TABLES.items()
)

# Maps each checked table to its unique key and non-nullable columns.
_CHECKED_COLUMNS = {
    "household_spine": ("household_id", "household_id partition_date"),
    "individual_profile": ("household_id", "household_id partition_date"),
    "household_profile": ("hh_group_id", "hh_group_id partition_date"),
    "purchase_profile": ("household_id", "household_id partition_date"),
    "media_profile": ("household_id", "household_id partition_date"),
    "identity_bridge": ("identity, id_type, household_id", ""),
    "device_audience_copy": ("device_id, audience_name", "device_id audience_name"),
    "segment_lookup": ("segment_id, segment_source", "segment_id segment_source"),
    "segment_fact": (
        "household_id, segment_id, segment_source",
        "household_id segment_id segment_source",
    ),
    "campaign_exposure": (
        "transaction_id",
        "household_id has_conversion transaction_id event_date",
    ),
}

_UNKNOWN_SOURCES_CLAUSE = "WHERE segment_source NOT IN ('viewing', 'taxonomy', 'device', 'persona') GROUP BY segment_source"

# Each entry is (table, check, column, SQL clause that selects the failures, whether the check is expensive).
_CHECKS = [
    *[
        (t, "not_null", c, f"WHERE {c} IS NULL", False)
        for t, (_, columns) in _CHECKED_COLUMNS.items()
        for c in columns.split()
    ],
    *[
        (
            t,
            "unique",
            "*",
            f"GROUP BY {key} HAVING count(*) > 1",
            t in ("segment_fact", "campaign_exposure"),
        )
        for t, (key, _) in _CHECKED_COLUMNS.items()
    ],
    *[
        (t, "accepted_values", "segment_source", _UNKNOWN_SOURCES_CLAUSE, False)
        for t in ("segment_lookup", "segment_fact")
    ],
    (
        "household_spine",
        "accepted_range",
        "income",
        "WHERE income NOT BETWEEN 0 AND 200000",
        False,
    ),
    (
        "campaign_exposure",
        "relationships",
        "household_id",
        "ANTI JOIN household_spine USING (household_id)",
        True,
    ),
]

WAREHOUSE_CHECKS = with_ctes(
    union_all(
        f"""SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name, count(*) AS failures,
                if(count(*) = 0, 'pass', '{"warn" if check == "accepted_range" else "error"}') AS status,
                {expensive} AS expensive
            FROM (SELECT 1 FROM {table} {failure_clause})"""
        for table, check, column, failure_clause, expensive in _CHECKS
    ),
    **{name: TABLES[name] for name in _CHECKED_COLUMNS},
)
