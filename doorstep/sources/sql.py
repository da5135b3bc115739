"""The landing report in plain SQL."""

from doorstep.plain_sql import union_all
from doorstep.sources.schemas import SCHEMAS

_PARTITION_EXPRS = {
    "impressions": "event_date::VARCHAR",
    "taxonomy_memberships": "nullif(id_type, '')",
}

SOURCE_LANDING = union_all(
    f"""SELECT '{name}' AS table_name, {_PARTITION_EXPRS.get(name, "NULL::VARCHAR")} AS slice, count(*) AS row_count,
            sum(list_count([{", ".join(f"nullif({column}::VARCHAR, '')" for column in schema.names)}]))::BIGINT
                AS filled_cells
        FROM {name} GROUP BY 1, 2"""
    for name, schema in SCHEMAS.items()
    if name not in ("second_id_graph", "placement_mapping")
)
