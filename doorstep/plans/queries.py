"""Simulations of the warehouse's scheduled runs against the feeds at a given location.

Each simulation builds in shared scratch space. Any previous run is replayed from the rows that had
arrived by its run date, so the effect of a schedule can be previewed before it is deployed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doorstep.environment import Location
from doorstep.models.exposure import SUMMARY_COLUMNS
from doorstep.operators.frames import union_all, union_tagged
from doorstep.plans import exposure_loads
from doorstep.plans.dictionary import build_data_dictionary
from doorstep.plans.runs import run
from doorstep.plans.tables import (
    MEMBERSHIP_TABLES,
    MONTHLY,
    NIGHTLY,
    get_scheduled_tables,
)
from doorstep.plans.warehouse import Warehouse
from doorstep.quality.checks import results_to_df

# The replayed earlier run reads only rows that arrived before this date.
EARLIER_RUN_DATE = date(2026, 3, 16)

# By the later run, the supplier has withdrawn the memberships delivered before this date.
MEMBERSHIP_RETENTION_START = date(2026, 2, 15)


def _drop_withdrawn_memberships(
    warehouse: Warehouse, retention_start: date
) -> Warehouse:
    return warehouse.arrived(since=retention_start, feeds=["taxonomy_memberships"])


def taxonomy_insert_only_merge(
    spark: SparkSession,
    location: Location,
    earlier_run_date: date = EARLIER_RUN_DATE,
    retention_start: date = MEMBERSHIP_RETENTION_START,
) -> DataFrame:
    """Return the four membership tables after two nightly merges, with the run that inserted each row."""
    warehouse = Warehouse.one_off(spark, location)
    for snapshot in (
        warehouse.arrived(before=earlier_run_date),
        _drop_withdrawn_memberships(warehouse, retention_start),
    ):
        run(snapshot, "nightly", select=list(MEMBERSHIP_TABLES.values()))

    def read_with_run_number(name: str) -> DataFrame:
        table = warehouse.table(name)
        inserts_by_run = {1: table.version(1), 2: table.added_since(1)}
        return union_all(
            table.read(inserts).withColumn("added_in_run", lit(n))
            for n, inserts in inserts_by_run.items()
        )

    return union_tagged(
        {
            id_type: read_with_run_number(name)
            for id_type, name in MEMBERSHIP_TABLES.items()
        },
        "id_type",
    )


def _load_exposures(warehouse: Warehouse, full_refresh: bool = False) -> None:
    run(
        warehouse,
        "nightly",
        select=["campaign_exposure"],
        full_refresh=full_refresh,
        with_checks=False,
    )


def campaign_exposure_incremental(
    spark: SparkSession,
    location: Location,
    earlier_run_dates: Sequence[date] = (date(2026, 3, 1), EARLIER_RUN_DATE),
) -> DataFrame:
    """Return the exposure table after incremental loads on the given dates and a final load with all data available.

    The final load requests a full refresh, as a weekly run does, but the table is protected from full refreshes.
    """
    warehouse = Warehouse.one_off(spark, location)
    warehouse.keep_directory()
    for run_date in earlier_run_dates:
        _load_exposures(warehouse.arrived(before=run_date))
    _load_exposures(warehouse, full_refresh=True)
    return warehouse.read("campaign_exposure").select(*SUMMARY_COLUMNS)


def exposure_backfill(
    spark: SparkSession,
    location: Location,
    start_date: date = date(2026, 3, 12),
    earlier_run_date: date = EARLIER_RUN_DATE,
) -> DataFrame:
    """Return the exposure table after an earlier load and a backfill of late-arriving rows from `start_date` onward."""
    warehouse = Warehouse.one_off(spark, location)
    directory_df = warehouse.keep_directory()
    _load_exposures(warehouse.arrived(before=earlier_run_date))
    table = warehouse.table("campaign_exposure")
    exposure_loads.backfill(
        table,
        warehouse.feed("impressions"),
        directory_df,
        warehouse.converted(),
        start_date,
    )
    return table.read().select(*SUMMARY_COLUMNS)


def exposure_conversion_update(
    spark: SparkSession, location: Location, earlier_run_date: date = EARLIER_RUN_DATE
) -> DataFrame:
    """Return the stored exposures whose conversion flags change when late-arriving conversions are applied."""
    warehouse = Warehouse.one_off(spark, location)
    _load_exposures(warehouse.arrived(before=earlier_run_date, feeds=["conversions"]))
    return exposure_loads.update_conversions(
        warehouse.table("campaign_exposure"), warehouse.converted()
    )


def warehouse_checks(spark: SparkSession, location: Location) -> DataFrame:
    """Build a fresh warehouse and return the results of all declared data quality checks, including expensive ones."""
    return results_to_df(spark, run(Warehouse.one_off(spark, location)).checks)


def table_documentation(spark: SparkSession, location: Location) -> DataFrame:
    """Build a fresh warehouse and return each column's stored description, tags and populated row count."""
    warehouse = Warehouse.one_off(spark, location, in_catalog=True)
    run(warehouse, with_checks=False)
    return build_data_dictionary(warehouse)
