"""Seed data: lookup tables maintained manually as CSV files."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.sources.reader import get_landed_table
from doorstep.sources.schemas import SCHEMAS
from doorstep.storage.table import Table

# RFC 4180 quoting, with whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_seed(spark: SparkSession, csv_path: str, name: str) -> DataFrame:
    """Read a seed CSV with its declared schema, failing on a mismatched header or a malformed line.

    Line endings are auto-detected. Seeds have no nulls, so empty fields are read as ''.
    """
    options = {key: value for key, value in CSV_OPTIONS.items() if key != "lineSep"}
    reader = spark.read.schema(SCHEMAS[name]).options(
        mode="FAILFAST", enforceSchema="false", **options
    )
    return reader.csv(csv_path).fillna("")


def load_seed(
    spark: SparkSession, csv_path: str, location: str, name: str = "persona_codes"
) -> Table:
    """Overwrite a landed seed table with the contents of its CSV file."""
    table = get_landed_table(spark, location, name)
    table.replace(read_seed(spark, csv_path, name))
    return table
