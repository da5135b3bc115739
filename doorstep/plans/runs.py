"""Entry point for resumable table builds and their quality checks, selected by cadence or by name."""

import logging
import uuid
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import chain

from doorstep.concurrency import map_concurrently, submit
from doorstep.plans import documentation
from doorstep.plans.tables import (
    MONTHLY,
    NIGHTLY,
    SPECS,
    TableSpec,
    ViewSpec,
    get_source_feeds,
    get_scheduled_tables,
)
from doorstep.plans.warehouse import Warehouse
from doorstep.quality.checks import ERROR, CheckResult, run_checks
from doorstep.storage import catalog, files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Cadence:
    """The tables, refresh mode and check settings for a scheduled run."""

    tables: Sequence[str]
    full_refresh: bool = False
    expensive_checks: bool = True


CADENCES = {
    "monthly": Cadence(get_scheduled_tables(MONTHLY)),
    "nightly": Cadence(get_scheduled_tables(NIGHTLY), expensive_checks=False),
    # Nightly merges never delete, so a weekly full refresh removes stale household-segment pairs.
    "weekly": Cadence(get_scheduled_tables(NIGHTLY), full_refresh=True),
    "all": Cadence(get_scheduled_tables(MONTHLY, NIGHTLY)),
}


@dataclass(frozen=True)
class RunReport:
    """The outcome of a run. `finished` maps tables to the attempt that built them, `failed` to error messages."""

    run_id: str
    attempt: int
    finished: dict[str, int]
    failed: dict[str, str]
    checks: list[CheckResult]

    @property
    def passed(self) -> bool:
        """Whether everything was built and no check reported an error. Warnings are ignored."""
        return not self.failed and checks_passed(self.checks)


class BuildError(RuntimeError):
    """Raised when tables fail to build. Rerun with the report's `run_id` to retry only those tables."""

    def __init__(self, report: RunReport) -> None:
        super().__init__(
            f"run {report.run_id} did not build {', '.join(report.failed)}"
        )
        self.report = report


def checks_passed(results: Sequence[CheckResult]) -> bool:
    return all(result.status != ERROR for result in results)


def check(
    warehouse: Warehouse, table_names: Sequence[str], *, expensive: bool = True
) -> list[CheckResult]:
    """Run the checks declared for the given tables, optionally skipping the expensive ones."""
    check_fn = partial(_check_table, warehouse, expensive=expensive)
    return list(
        chain.from_iterable(
            map_concurrently(
                warehouse.spark, check_fn, table_names, warehouse.environment.threads
            )
        )
    )


def _check_table(warehouse: Warehouse, name: str, expensive: bool) -> list[CheckResult]:
    rules = [rule for rule in SPECS[name].checks if expensive or not rule.expensive]
    return run_checks(name, rules, warehouse.read)


def run(
    warehouse: Warehouse,
    cadence: str = "all",
    *,
    select: Sequence[str] | None = None,
    full_refresh: bool = False,
    with_checks: bool = True,
    run_id: str | None = None,
) -> RunReport:
    """Build the cadence's tables, or the selected tables, in dependency order.

    All required feeds are validated first, so an invalid delivery raises `SourceSchemaError` before any write.
    Each table is published with the id of the run that built it, so passing the `run_id` of an
    interrupted run skips its completed tables. A failed build blocks only its downstream tables
    and raises `BuildError` at the end. Failed checks are reported but don't block any builds.
    """
    cadence_config = CADENCES[cadence]
    table_names = _sort_in_build_order(
        cadence_config.tables if select is None else select
    )
    spark = warehouse.spark
    environment = warehouse.environment
    map_concurrently(
        spark,
        warehouse.sources.verify,
        get_source_feeds(_with_derived_inputs(warehouse, table_names)),
    )
    run_id = run_id or f"{cadence}-{warehouse.run_time:%Y%m%d}-{uuid.uuid4().hex[:8]}"
    log_dir = f"{environment.target_location}/runs/{run_id}"
    attempt = len(files.list_names(spark, log_dir)) + 1
    files.create_json(
        spark, f"{log_dir}/attempt-{attempt}/started.json", {"tables": table_names}
    )

    def build(spec: TableSpec | ViewSpec, upstream_futures: dict[str, Future]) -> int:
        if failed_upstream := [
            name for name, future in upstream_futures.items() if future.exception()
        ]:
            raise RuntimeError(f"needs {', '.join(failed_upstream)}")
        build_attempt = attempt
        if isinstance(spec, TableSpec):
            build_attempt = _publish_table(
                warehouse,
                spec,
                full_refresh or cadence_config.full_refresh,
                run_id,
                attempt,
            )
        register_in_catalog(warehouse, spec.name)
        return build_attempt

    def check_after_build(name: str, build_future: Future) -> list[CheckResult]:
        return (
            []
            if build_future.exception()
            else _check_table(warehouse, name, cadence_config.expensive_checks)
        )

    # Each task waits only on tasks submitted before it, so the pool can't deadlock.
    build_futures: dict[str, Future] = {}
    with ThreadPoolExecutor(environment.threads) as pool:
        for name in table_names:
            upstream_futures = {
                table: build_futures[table]
                for table in _get_upstream_tables(name)
                if table in build_futures
            }
            build_futures[name] = submit(
                pool, spark, build, SPECS[name], upstream_futures
            )
        check_futures = [
            submit(pool, spark, check_after_build, name, build_futures[name])
            for name in table_names
            if with_checks
        ]

    errors = {
        name: future.exception()
        for name, future in build_futures.items()
        if future.exception()
    }
    finished = {
        name: future.result()
        for name, future in build_futures.items()
        if name not in errors
    }
    results = [result for future in check_futures for result in future.result()]
    report = RunReport(
        run_id,
        attempt,
        finished,
        {name: str(error) for name, error in errors.items()},
        results,
    )
    payload = {
        "finished": finished,
        "failed": report.failed,
        "checks": [result._asdict() for result in results],
    }
    files.create_json(spark, f"{log_dir}/attempt-{attempt}/report.json", payload)
    logger.log(
        logging.INFO if report.passed else logging.WARNING,
        "run %s passed: %s",
        run_id,
        report.passed,
    )
    if errors:
        raise BuildError(report) from next(iter(errors.values()))
    return report


def _sort_in_build_order(table_names: Sequence[str]) -> list[str]:
    if unknown := set(table_names) - set(SPECS):
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
    return [name for name in SPECS if name in table_names]


def _get_upstream_tables(name: str) -> set[str]:
    spec = SPECS[name]
    return {
        table
        for parent in (*spec.reads, *spec.reads_if_stored)
        for table in {parent, *_get_upstream_tables(parent)}
    }


def _with_derived_inputs(warehouse: Warehouse, table_names: Sequence[str]) -> list[str]:
    """Return the given tables plus any dependencies that aren't stored and must be derived from the feeds."""
    required = list(table_names)
    for name in reversed(SPECS):
        if name in required:
            required += [
                table
                for table in SPECS[name].reads
                if table not in required and not warehouse.is_stored(table)
            ]
    return required


def _publish_table(
    warehouse: Warehouse, spec: TableSpec, full_refresh: bool, run_id: str, attempt: int
) -> int:
    """Merge or overwrite a table unless this run already published it. Return the attempt that published it."""
    table = warehouse.table(spec.name).noting(run_id=run_id, attempt=attempt)
    if table.last_published_with(run_id=run_id):
        logger.info("%s was finished by an earlier attempt", spec.name)
    elif spec.merge and (spec.protected or not full_refresh):
        spec.merge(warehouse, table)
    else:
        table.replace(spec.build(warehouse))
    return table.version().notes["attempt"]


def register_in_catalog(warehouse: Warehouse, name: str) -> None:
    """Register a view or a table's latest version in the catalog, if the environment has a database."""
    spark = warehouse.spark
    environment = warehouse.environment
    spec = SPECS[name]
    database = environment.database
    if not database:
        return
    catalog.create_database(spark, database, f"{environment.target_location}/catalog")
    if isinstance(spec, TableSpec):
        catalog.register_table(
            warehouse.table(name), database, name, environment.id_names
        )
        return

    base_table = catalog.qualified_name(database, spec.table)
    if not spark.catalog.tableExists(base_table):
        register_in_catalog(warehouse, spec.table)
    column_metadata = {
        column.name: column.metadata for column in warehouse.read(name).schema
    }
    view_metadata = documentation.get_table_metadata(name)
    catalog.create_view(
        spark,
        catalog.qualified_name(database, name),
        spec.sql.format(table=base_table),
        view_metadata,
        column_metadata,
    )
