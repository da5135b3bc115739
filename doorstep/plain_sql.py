"""Helpers for composing the reference SQL that defines each job's expected output.

Every package has a `sql` module with naive implementations of its jobs, in DuckDB's dialect over tables
named after the feeds. Jobs never run this SQL: tests use it as an independent reference for their output.
"""


def with_ctes(query: str, **tables: str) -> str:
    """Wrap a query with the given named CTEs. A CTE may shadow a feed of the same name."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in tables.items())
    return f"WITH {ctes}\nSELECT * FROM ({query})"


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def filled_cells(table: str) -> str:
    """Return a scalar subquery that counts a table's values that are neither null nor ''."""
    return f"""(SELECT count(*) FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*)
                INTO NAME cell_name VALUE cell) WHERE cell <> '')"""
