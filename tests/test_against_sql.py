"""Check that every job expressible in plain SQL returns the same rows as its reference query.

Each job runs on the sample tables, on edge-case feeds using the plans for large and skewed data, and on empty feeds.
"""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from doorstep.cli import discover_queries
from doorstep.concurrency import submit
from tests.comparing import assert_matches_sql
from tests.feeds import generate_edge_case_feeds, write_feeds


def _get_reference_sql(query) -> str | None:
    module_name = query.__module__.replace(".queries", ".sql")
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if _get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, large_spark, data_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, because a single small job leaves most cores idle."""
    scenarios = {
        "sample": (spark, str(data_dir / "sf0.01")),
        "messy": (
            large_spark,
            write_feeds(
                tmp_path_factory.mktemp("messy"), **generate_edge_case_feeds(seed=1)
            ),
        ),
        "empty": (spark, write_feeds(tmp_path_factory.mktemp("empty"))),
    }

    def compare_with_sql(name: str, scenario: str) -> None:
        session, location = scenarios[scenario]
        rows = assert_matches_sql(
            QUERIES[name](session, location),
            location,
            _get_reference_sql(QUERIES[name]),
        )
        assert rows or scenario == "empty", "the feeds give this job nothing to find"

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): submit(
            pool, spark, compare_with_sql, case["name"], case["data"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
