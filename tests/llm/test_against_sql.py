"""Check that the corpus queries expressible in SQL match their reference SQL."""

import duckdb
import pytest

from doorstep.llm import queries, sql
from tests.comparing import DUCKDB_TYPES, assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "license_scan", "near_duplicates", "exact_duplicates"]
)
def test_query_matches_reference_sql(spark, sample, name):
    result = getattr(queries, name)(spark, sample)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'"
            )
        expected = connection.sql(getattr(sql, name.upper()))
        assert result.dtypes == list(
            zip(
                expected.columns, [DUCKDB_TYPES[str(dtype)] for dtype in expected.types]
            )
        )
        assert_same_rows(collect_sorted_rows(result), expected.fetchall())
