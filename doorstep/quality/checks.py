"""Declarative data quality checks. Each check selects failing rows; the runner counts them and reports a status."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from doorstep.operators.frames import create_local_df, union_all
from doorstep.operators.narrowing import bloom_prefilter

logger = logging.getLogger(__name__)

PASS, WARN, ERROR = "pass", "warn", "error"

TableReader = Callable[[str], DataFrame]


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`. Nulls are treated as equal.

    Key hashes are counted first, so only candidate duplicates are shuffled and counted exactly.
    """
    hashed_df = df.select(*key, xxhash64(*key).alias("_hash"))
    candidates_df = bloom_prefilter(
        hashed_df, count_by(hashed_df, "_hash").filter("row_count > 1"), ["_hash"]
    )
    return count_by(candidates_df, *key).filter("row_count > 1")


def is_unexpected(column: str, accepted: Sequence) -> Column:
    """Return a predicate matching values outside the accepted set. Nulls are not flagged."""
    return ~col(column).isin(*accepted)


def find_unexpected_values(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """Return the distinct values outside the accepted set, with their `row_count`."""
    return count_by(df.filter(is_unexpected(column, accepted)), column)


def range_violation(
    column: str, min_value: Column | float | None, max_value: Column | float | None
) -> Column:
    """Return 'below', 'above' or null. Bounds are inclusive; null values pass and a null bound means unbounded."""
    return when(col(column) < lit(min_value), "below").when(
        col(column) > lit(max_value), "above"
    )


def find_orphan_keys(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return keys missing from the parent column, with their `row_count`. Both sides are aggregated before the join."""
    key_counts_df = count_by(df.filter(col(column).isNotNull()), column)
    return key_counts_df.join(
        parent_df.select(col(parent_column).alias(column)).distinct(),
        column,
        "left_anti",
    )


@dataclass(frozen=True, kw_only=True)
class Check:
    """A data quality rule, defined by a predicate for invalid rows (`is_bad`) or a query for violations (`search`)."""

    name: str
    column: str
    is_bad: Callable[[], Column] | None = None
    search: Callable[[DataFrame, TableReader], DataFrame] | None = None
    measure: str = "count(*)"
    severity: str = ERROR
    expensive: bool = False

    def failing(self, df: DataFrame, read_table: TableReader) -> DataFrame:
        """Return the rows, keys or values that violate the rule. `measure` aggregates them into the failure count."""
        return df.filter(self.is_bad()) if self.is_bad else self.search(df, read_table)


def not_null(*columns: str) -> list[Check]:
    return [
        Check(name="not_null", column=column, is_bad=partial(isnull, column))
        for column in columns
    ]


def unique(*key: str, expensive: bool = False) -> Check:
    return Check(
        name="unique",
        column="*",
        search=lambda df, _: find_duplicate_keys(df, key),
        expensive=expensive,
    )


def accepted_values(column: str, accepted: Sequence) -> Check:
    return Check(
        name="accepted_values",
        column=column,
        search=lambda df, _: find_unexpected_values(df, column, accepted),
    )


def accepted_range(
    column: str, min_value: float | None, max_value: float | None, severity: str = ERROR
) -> Check:
    def is_out_of_range() -> Column:
        return range_violation(column, min_value, max_value).isNotNull()

    return Check(
        name="accepted_range", column=column, is_bad=is_out_of_range, severity=severity
    )


def relationships(
    column: str, parent_table: str, parent_column: str, expensive: bool = False
) -> Check:
    return Check(
        name="relationships",
        column=column,
        search=lambda df, read_table: find_orphan_keys(
            df, column, read_table(parent_table), parent_column
        ),
        measure="ifnull(sum(row_count), 0)",
        expensive=expensive,
    )


class CheckResult(NamedTuple):
    """The outcome of one check. `failures` is None if the check itself could not run."""

    table_name: str
    check_name: str
    column_name: str
    failures: int | None
    status: str
    expensive: bool


def results_to_df(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    schema = "table_name string, check_name string, column_name string, failures long, status string, expensive boolean"
    return create_local_df(spark, results, schema)


def run_checks(
    table_name: str, checks: Sequence[Check], read_table: TableReader
) -> list[CheckResult]:
    """Evaluate a table's checks in one query and log those that don't pass."""
    results = []
    for check, failures in zip(
        checks, _count_failures(table_name, checks, read_table), strict=True
    ):
        status = ERROR if failures is None else check.severity if failures else PASS
        if status != PASS:
            logger.warning(
                "%s: %s(%s) on %s, failures: %s",
                status,
                check.name,
                check.column,
                table_name,
                failures,
            )
        results.append(
            CheckResult(
                table_name, check.name, check.column, failures, status, check.expensive
            )
        )
    return results


def _count_failures(
    table_name: str, checks: Sequence[Check], read_table: TableReader
) -> list[int | None]:
    """Count failures per check. If the batched query fails, retry each check so one error can't mask other results."""
    if not checks:
        return []
    df = read_table(table_name)
    try:
        return _count_failures_batched(df, checks, read_table)
    except (PySparkException, Py4JJavaError):
        if len(checks) > 1:
            return [
                count
                for check in checks
                for count in _count_failures(table_name, [check], read_table)
            ]
        logger.exception(
            "%s(%s) on %s could not run", checks[0].name, checks[0].column, table_name
        )
        return [None]


def _count_failures_batched(
    df: DataFrame, checks: Sequence[Check], read_table: TableReader
) -> list[int]:
    """Count failures in one query. Predicate checks share a scan, and each `search` check adds a union branch."""
    count_dfs = [
        check.failing(df, read_table).selectExpr(
            f"{index} AS place", f"{check.measure} AS failures"
        )
        for index, check in enumerate(checks)
        if check.search
    ]
    predicate_counts = [
        struct(lit(index).alias("place"), count_if(check.is_bad()).alias("failures"))
        for index, check in enumerate(checks)
        if check.is_bad
    ]
    if predicate_counts:
        count_dfs.append(
            df.agg(array(*predicate_counts).alias("counts")).selectExpr(
                "inline(counts)"
            )
        )
    return [row.failures for row in sorted(union_all(count_dfs).collect())]
