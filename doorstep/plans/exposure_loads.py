"""Daily incremental loads, backfills and late-arriving conversion updates for the exposure table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from doorstep.models.exposure import (
    CONVERSION_COLUMNS,
    RESOLUTION_COLUMNS,
    build_exposure,
    complete_exposures,
    prefilter_directory,
    flag_conversions,
    resolve_impressions,
)
from doorstep.operators.narrowing import bloom_prefilter
from doorstep.operators.sizing import broadcast_if_small, is_small
from doorstep.storage.merge import get_partition_values, upsert
from doorstep.storage.scratch import materialize
from doorstep.storage.table import Table


def load_new_days(
    table: Table,
    impressions_df: DataFrame,
    directory_df: DataFrame,
    conversions_df: DataFrame,
) -> None:
    """Upsert exposures dated after the table's high-water mark. The first run loads all impressions.

    Late-arriving rows for an already loaded date are skipped, and an existing empty table has no
    high-water mark, so nothing is loaded. Use `backfill` in both cases.
    """
    if table.exists():
        loaded_dates = table.version().days
        impressions_df = impressions_df.filter(
            col("event_date") > lit(loaded_dates[-1]) if loaded_dates else lit(False)
        )
        if impressions_df.select("event_date").isEmpty():
            table.amend(table.version(), [])
            return
        directory_df = prefilter_directory(impressions_df, directory_df)
    upsert(
        table,
        build_exposure(impressions_df, directory_df, conversions_df),
        ["transaction_id", "household_id"],
    )


def backfill(
    table: Table,
    impressions_df: DataFrame,
    directory_df: DataFrame,
    conversions_df: DataFrame,
    start_date: date,
) -> None:
    """Rebuild all partitions from `start_date` onward. Earlier partitions and their transactions are unchanged."""
    impressions_df = impressions_df.filter(col("event_date") >= lit(start_date))
    loaded_dates = table.version().days
    backfill_dates = [day for day in loaded_dates if day >= start_date]
    retained_ids_df = table.read(
        partitions=set(loaded_dates) - set(backfill_dates)
    ).select("transaction_id")
    resolved_df = resolve_impressions(
        impressions_df.select(*RESOLUTION_COLUMNS),
        prefilter_directory(impressions_df, directory_df),
    )
    backfill_df = resolved_df.join(
        bloom_prefilter(retained_ids_df, impressions_df, ["transaction_id"]),
        "transaction_id",
        "left_anti",
    )
    table.replace_partitions(
        complete_exposures(backfill_df, impressions_df, conversions_df), backfill_dates
    )


def update_conversions(table: Table, conversions_df: DataFrame) -> DataFrame:
    """Update the stored conversion flags and return the changed rows with their old and new values.

    Change detection reads only six columns, and only the affected date partitions are rewritten.
    """
    key_cols = ["transaction_id", "household_id", "campaign_id", "event_date"]
    existing_df = table.read().selectExpr(
        *key_cols,
        "has_conversion AS old_has_conversion",
        "conversion_campaign_id AS old_conversion_campaign_id",
    )
    conversions_df = broadcast_if_small(materialize(conversions_df))
    changes_df = materialize(
        flag_conversions(existing_df, conversions_df, are_stored=True)
        .filter(
            " OR ".join(
                f"{column} IS DISTINCT FROM old_{column}"
                for column in CONVERSION_COLUMNS
            )
        )
        .select(*existing_df.columns, "has_conversion", "conversion_campaign_id")
    )
    changed_dates = get_partition_values(table, changes_df)
    if changed_dates:
        stale_df = table.read(partitions=changed_dates).drop(*CONVERSION_COLUMNS)
        # When the conversions are broadcast, the wide rows are rewritten without a shuffle.
        target = table.gathering(not is_small(conversions_df))
        target.replace_partitions(
            flag_conversions(stale_df, conversions_df, are_stored=True), changed_dates
        )
    return changes_df
