"""Command-line interface. See `python -m doorstep --help`."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime

from doorstep.environment import Environment
from doorstep.plans import exposure_loads
from doorstep.plans.runs import (
    CADENCES,
    BuildError,
    check,
    checks_passed,
    register_in_catalog,
    run,
)
from doorstep.plans.tables import SPECS
from doorstep.plans.warehouse import Warehouse
from doorstep.quality.checks import CheckResult
from doorstep.session import build_session
from doorstep.sources.landing import land
from doorstep.sources.reader import Sources
from doorstep.sources.schemas import SCHEMAS
from doorstep.sources.seeds import load_seed
from doorstep.storage.table import list_tables
from doorstep.streaming.conversions import ConversionMatch
from doorstep.streaming.delivery import DeviceSessions, HourlyDelivery
from doorstep.streaming.exposure import CampaignExposure
from doorstep.streaming.feeds import read_stream
from doorstep.streaming.memberships import MembershipStatus, TaxonomySegments

STREAM_JOBS = {
    "campaign_exposure": CampaignExposure,
    "conversion_match": ConversionMatch,
    "device_sessions": DeviceSessions,
    "hourly_delivery": HourlyDelivery,
    "membership_status": MembershipStatus,
    "taxonomy_segments": TaxonomySegments,
}

QUERY_PACKAGES = (
    "models",
    "plans",
    "sources",
    "quality",
    "audiences",
    "reports",
    "sketches",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Callable]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"doorstep.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: query_fn
        for module in modules
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def _print_checks(results: Sequence[CheckResult]) -> None:
    for result in results:
        print(
            f"{result.status:5} {result.table_name} {result.check_name}({result.column_name}): {result.failures}"
        )


def _landing_location(environment: Environment) -> str:
    if not environment.landing_location:
        raise SystemExit("the environment has no landing_location")
    return environment.landing_location


def _land(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Validate the raw feeds and copy new data to the landing location, partitioned for downstream jobs."""
    raw_sources = Sources.delivered(warehouse.spark, warehouse.environment)
    land(
        raw_sources,
        options.feeds or list(SCHEMAS),
        _landing_location(warehouse.environment),
    )
    return True


def _seed(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Load the persona code list from its CSV file into the landing location."""
    load_seed(warehouse.spark, options.csv, _landing_location(warehouse.environment))
    return True


def _run(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Build the tables for a cadence, or the selected tables, and run their data quality checks."""
    try:
        report = run(
            warehouse,
            options.cadence,
            select=options.select,
            full_refresh=options.full_refresh,
            with_checks=not options.no_checks,
            run_id=options.run_id,
        )
    except BuildError as error:
        report = error.report
    print(
        f"run {report.run_id}, attempt {report.attempt}: built {', '.join(report.finished) or 'nothing'}"
    )
    for name, reason in report.failed.items():
        print(f"failed {name}: {reason}")
    _print_checks(report.checks)
    return report.passed


def _check(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Run the declared data quality checks on the stored tables."""
    table_names = options.select or [
        name for name in SPECS if warehouse.is_stored(name)
    ]
    if not table_names:
        raise SystemExit(
            f"no table is stored at {warehouse.environment.target_location}"
        )
    results = check(warehouse, table_names, expensive=not options.skip_expensive)
    _print_checks(results)
    return checks_passed(results)


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Backfill the exposure table from a start date to include late-arriving impressions."""
    table = warehouse.table("campaign_exposure")
    impressions_df = warehouse.feed("impressions")
    exposure_loads.backfill(
        table,
        impressions_df,
        warehouse.directory(),
        warehouse.converted(),
        options.first_date,
    )
    register_in_catalog(warehouse, "campaign_exposure")
    return True


def _update_conversions(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """Apply late-arriving conversions to previously loaded exposures."""
    changes_df = exposure_loads.update_conversions(
        warehouse.table("campaign_exposure"), warehouse.converted()
    )
    register_in_catalog(warehouse, "campaign_exposure")
    print(f"{changes_df.count()} exposures changed")
    return True


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Run a streaming job that updates its table from files arriving in the feed directories."""
    spark = warehouse.spark
    environment = warehouse.environment
    raw_sources = Sources.delivered(spark, environment)
    job = STREAM_JOBS[options.name](
        warehouse, f"{environment.target_location}/streams/{options.name}"
    )
    streams = [
        read_stream(
            spark,
            raw_sources.path(feed),
            feed,
            columns,
            options.files_per_batch,
            raw_sources.delivery(feed),
        )
        for feed, columns in job.feeds.items()
    ]
    job.start(*streams, every=options.every).awaitTermination()
    return True


def _stale(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """List stale directories of tables, landed feeds and streams. Delete them only while no job is writing."""
    spark = warehouse.spark
    environment = warehouse.environment
    streams_dir = f"{environment.target_location}/streams"
    roots = [
        environment.target_location,
        environment.landing_location,
        *[f"{streams_dir}/{job}" for job in STREAM_JOBS],
    ]
    for root in dict.fromkeys(filter(None, roots)):
        for table in list_tables(spark, root):
            for stale_dir in table.stale_folders(options.versions_kept):
                print(stale_dir)
    return True


def _query(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Run a report, audience, audit or model query, and display or save the result."""
    query_fn = discover_queries()[options.name]
    parameters = inspect.signature(query_fn).parameters
    kwargs = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in options.set):
        if name not in list(parameters)[2:]:
            raise SystemExit(
                f"{options.name} has no parameter {name!r}, only {list(parameters)[2:]}"
            )
        kwargs[name] = _parse_parameter(parameters[name].default, raw_value)
    result_df = query_fn(warehouse.spark, warehouse.environment, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
    return True


def _parse_parameter(default: object, raw_value: str) -> object:
    """Parse a parameter based on its default's type: strings unchanged, dates as ISO 8601, other types as JSON."""
    if default is None or isinstance(default, str):
        return raw_value
    if isinstance(default, date):
        return date.fromisoformat(raw_value)
    value = json.loads(raw_value)
    default_item = default[0] if isinstance(default, tuple) else None
    if isinstance(default_item, date):
        return [date.fromisoformat(day) for day in value]
    return (
        [type(default_item)(**fields) for fields in value]
        if is_dataclass(default_item)
        else value
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "doorstep", description="Household audience and ad attribution warehouse."
    )
    parser.add_argument("--config", help="TOML file with one section per environment")
    parser.add_argument(
        "--env", default="staging", help="section of the config file (default: staging)"
    )
    parser.add_argument(
        "--source", help="location of the feeds, if there is no config file"
    )
    parser.add_argument(
        "--target",
        help="location of the tables, if there is no config file (default: the source)",
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="time to stamp rows with (default: now)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    select_kwargs = {"nargs": "+", "choices": list(SPECS), "metavar": "TABLE"}
    add_command("land", _land).add_argument(
        "--feeds", nargs="+", choices=list(SCHEMAS), metavar="FEED"
    )
    add_command("seed", _seed).add_argument("csv")
    run_parser = add_command("run", _run)
    run_parser.add_argument("cadence", choices=list(CADENCES))
    run_parser.add_argument("--select", **select_kwargs)
    run_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild merged tables, except the exposures",
    )
    run_parser.add_argument("--no-checks", action="store_true")
    run_parser.add_argument(
        "--run-id", help="give the id of a stopped run to resume it"
    )
    check_parser = add_command("check", _check)
    check_parser.add_argument("--select", **select_kwargs)
    check_parser.add_argument("--skip-expensive", action="store_true")
    add_command("backfill", _backfill).add_argument(
        "first_date", type=date.fromisoformat
    )
    add_command("update-conversions", _update_conversions)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=list(STREAM_JOBS))
    stream_parser.add_argument(
        "--every",
        help="keep polling at an interval such as '1 hour' (default: catch up and stop)",
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=10_000)
    add_command("stale", _stale).add_argument("--versions-kept", type=int, default=2)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("--set", nargs="+", default=[], metavar="PARAMETER=VALUE")
    query_parser.add_argument(
        "--output", help="a new folder to write the result to as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a table build failed or a check reported an error."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.config:
        environment = Environment.from_file(options.config, options.env)
    elif options.source:
        environment = Environment(options.source, options.target or options.source)
    else:
        parser.error("give either --config or --source")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    return (
        0
        if options.action(
            Warehouse(build_session(), environment, run_time=options.run_time), options
        )
        else 1
    )
