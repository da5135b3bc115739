"""Resolve a household audience to identities that an ad server can target, and export them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from doorstep.functions.identities import is_valid_identity
from doorstep.operators.skew import skew_join
from doorstep.sources.seeds import CSV_OPTIONS
from doorstep.storage import files
from doorstep.storage.scratch import materialize
from doorstep.storage.table import TableLayout

logger = logging.getLogger(__name__)

BY_ID_TYPE = TableLayout(partition_by="id_type")


def get_targetable_identities(
    audience_df: DataFrame, bridge_df: DataFrame
) -> DataFrame:
    """The audience's identities without placeholders, and how far each spills over to other households."""
    valid_links_df = bridge_df.filter(is_valid_identity("identity"))
    members_df = audience_df.selectExpr("household_id", "true AS is_member")
    return (
        skew_join(
            valid_links_df, members_df, ["household_id"], "left", spread_by=["identity"]
        )
        .groupBy("id_type", "identity")
        .agg(
            count("is_member").alias("audience_households"),
            count("*").alias("all_households"),
        )
        .filter("audience_households > 0")
    )


def export_identities(identities_df: DataFrame, location: str) -> DataFrame:
    """Overwrite the previous export with CSV files with headers, partitioned by id type, and read them back.

    The rows are materialized first, so a failure while computing them leaves the previous export intact. Spark's
    `_SUCCESS` marker tells the ad server that the new export is complete. Raises `FileExistsError` if the location
    contains anything other than an export.
    """
    spark = identities_df.sparkSession
    if unexpected_names := [
        name
        for name in files.list_names(spark, location)
        if not name.startswith("id_type=")
    ]:
        raise FileExistsError(
            f"{location} holds {unexpected_names[0]}, which is not part of an export"
        )
    staged_df = BY_ID_TYPE.arrange(materialize(identities_df))
    writer = staged_df.write.options(
        partitionOverwriteMode="static", **CSV_OPTIONS
    ).partitionBy("id_type")
    writer.csv(location, mode="overwrite")
    logger.info("exported to %s", location)
    return (
        spark.read.schema(identities_df.schema)
        .options(**CSV_OPTIONS)
        .csv(location)
        .select(*identities_df.columns)
    )
