"""The data dictionary that the analytics platform imports."""

from pyspark.sql import DataFrame

from doorstep.operators.frames import create_local_df, union_tagged
from doorstep.plans.documentation import get_table_metadata
from doorstep.plans.tables import SPECS, ViewSpec
from doorstep.plans.warehouse import Warehouse
from doorstep.quality.profiling import missing_values

_DICTIONARY_SCHEMA = """
    table_name string, short_name string, table_description string, table_tags string, position int,
    column_name string, data_type string, display_name string, description string, tags string
"""


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of the stored tables and views, with its stored metadata and populated row count."""
    tables = {
        name: warehouse.table(name).version().notes
        for name in filter(warehouse.is_stored, SPECS)
    }
    views = [
        name
        for name, spec in SPECS.items()
        if isinstance(spec, ViewSpec) and spec.table in tables
    ]
    entries, missing_counts = [], {}
    for name, table_metadata in (
        tables | {view: get_table_metadata(view) for view in views}
    ).items():
        df = warehouse.read(name)
        table_fields = (
            name,
            table_metadata.get("short_name"),
            table_metadata.get("description"),
            ",".join(table_metadata.get("tags", ())),
        )
        for position, column in enumerate(
            df.schema if name in views else warehouse.table(name).version().schema, 1
        ):
            column_metadata = column.metadata
            column_fields = (
                column_metadata.get("display_name"),
                column_metadata.get("comment"),
                ",".join(column_metadata.get("tags", ())),
            )
            entries.append(
                (
                    *table_fields,
                    position,
                    column.name,
                    column.dataType.simpleString(),
                    *column_fields,
                )
            )
        missing_counts[name] = missing_values(df)
    counts_df = union_tagged(missing_counts, "table_name")
    metadata_df = create_local_df(counts_df.sparkSession, entries, _DICTIONARY_SCHEMA)
    return metadata_df.join(counts_df, ["table_name", "column_name"]).selectExpr(
        *metadata_df.columns,
        "row_count",
        "row_count - null_count - empty_count AS filled_rows"
    )
