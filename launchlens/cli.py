"""Command-line interface: ``python -m launchlens daily | backfill | load | superseded | run | list``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame

from launchlens import analysis, audits, models, plans, steps, streaming
from launchlens.config import DEFAULT_SETTINGS, FAMILIES, Settings
from launchlens.plans.loads import LOADED_TABLES, read_loaded_table
from launchlens.plans.refresh import BACKFILL_BATCH_SIZES, SALES_TABLES, backfill
from launchlens.plans.report import (
    FAMILIES_BY_MODE,
    REPORT_TABLES,
    USER_TABLES,
    run_daily,
)
from launchlens.session import build_session
from launchlens.sources.result_store import ResultStore
from launchlens.sources.tables import VersionedFolder
from launchlens.sources.warehouse import (
    OPTIONAL_TABLES,
    get_database_source,
    read_optional_table,
    read_table,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, audits, analysis, models, streaming, steps)
    for name in package.__all__
}
# Job-specific options of the run command, mapped to the job parameters they set.
_JOB_OPTIONS = {
    "store": "store_folder",
    "loaded": "loaded_folder",
    "live": "live_folder",
    "namespace": "namespace",
}


def _build_settings(args: argparse.Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name)
        for field in fields(Settings)
        if field.name in args
    }
    return Settings(**overrides | {"allowed_boxes": tuple(args.allowed_boxes)})


def _open_tables_and_store(
    args: argparse.Namespace, table_names: Collection[str]
) -> tuple[dict[str, DataFrame], ResultStore]:
    """Read the named tables from the sources given on the command line and open the result store."""
    spark, tables = build_session(), {}
    for name in {*table_names, "prior_store"}:
        if args.loaded and name in LOADED_TABLES:
            tables[name] = read_loaded_table(spark, args.loaded, name)
        else:
            tables[name] = (
                read_optional_table if name in OPTIONAL_TABLES else read_table
            )(spark, args.source, name)
    return tables, ResultStore(
        spark, _build_settings(args), args.store, prior=tables.pop("prior_store")
    )


def _cmd_daily(args: argparse.Namespace) -> None:
    families = FAMILIES_BY_MODE[args.mode]
    user_tables = [name for family in families for name in USER_TABLES[family]]
    tables, store = _open_tables_and_store(
        args, [*REPORT_TABLES, "product_names", *user_tables]
    )
    run_daily(
        tables, store, families, args.output, datetime.now().strftime("%Y-%m-%d %H:%M")
    )


def _cmd_backfill(args: argparse.Namespace) -> None:
    tables, store = _open_tables_and_store(args, SALES_TABLES)
    store.warn_of_other_versions()
    backfill(
        tables,
        store,
        {family: getattr(args, f"{family}_batch") for family in FAMILIES},
        args.attempt,
    )


def _cmd_load(args: argparse.Namespace) -> None:
    load_summary = plans.partitioned_warehouse_load(
        build_session(), args.data, args.loaded, args.first_day, args.last_day
    )
    summary_in_range = load_summary.filter(
        load_summary.dt.between(str(args.first_day), str(args.last_day))
    )
    summary_in_range.groupBy("table_name", "outcome").sum("row_count").orderBy(
        "table_name", "outcome"
    ).show()


def _cmd_superseded(args: argparse.Namespace) -> None:
    spark = build_session()
    if args.store:
        folders = [
            ResultStore(spark, Settings(market=args.market), args.store).editions
        ]
    else:
        folders = [
            VersionedFolder(spark, f"{args.loaded}/{table}") for table in LOADED_TABLES
        ]
    for folder in folders:
        for version in folder.superseded():
            print(version.path)


def _cmd_run(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {"settings": _build_settings(args)} if "settings" in parameters else {}
    for option, parameter in _JOB_OPTIONS.items():
        if value := getattr(args, option):
            if parameter not in parameters:
                raise SystemExit(f"{args.job} does not take --{option}")
            job_kwargs[parameter] = value

    if "source" not in parameters and not isinstance(args.source, str):
        raise SystemExit(f"{args.job} follows a folder of files, so it needs --data")
    result = job(build_session(), args.source, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _cmd_list(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    data_help = "folder that holds the tables as <name>.parquet"

    common_parser = argparse.ArgumentParser(add_help=False)
    source_group = common_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", dest="source", metavar="FOLDER", help=data_help)
    source_group.add_argument(
        "--database",
        dest="source",
        metavar="NAME",
        type=get_database_source,
        help="database of the tables",
    )
    common_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        required=True,
        help="the day of the run, as YYYY-MM-DD",
    )
    common_parser.add_argument(
        "--loaded",
        help="folder that the load command filled, to read user-level rows from",
    )
    common_parser.add_argument(
        "--market", default=DEFAULT_SETTINGS.market, help="country code to report"
    )
    common_parser.add_argument(
        "--lookback-months",
        type=int,
        default=DEFAULT_SETTINGS.lookback_months,
        help="months to report",
    )
    common_parser.add_argument(
        "--lag-days",
        type=int,
        default=DEFAULT_SETTINGS.lag_days,
        help="days from the cutoff to the run",
    )
    common_parser.add_argument(
        "--horizon",
        type=int,
        default=DEFAULT_SETTINGS.horizon,
        help="last day since launch to show",
    )
    common_parser.add_argument(
        "--excluded-suffix",
        default=DEFAULT_SETTINGS.excluded_suffix,
        help="ending of foreign boxes' names",
    )
    common_parser.add_argument(
        "--allowed-boxes",
        nargs="*",
        default=DEFAULT_SETTINGS.allowed_boxes,
        help="boxes kept in spite of it",
    )
    common_parser.add_argument(
        "--store-version",
        type=int,
        default=DEFAULT_SETTINGS.store_version,
        help="raise it to rebuild",
    )
    common_parser.add_argument(
        "--prior-store-market",
        default=DEFAULT_SETTINGS.prior_store_market,
        help="the market that prior_store was computed for; the new store of any other starts empty",
    )

    store_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    store_parser.add_argument(
        "--store", required=True, help="folder of the result store"
    )

    parser = argparse.ArgumentParser(
        prog="launchlens", description="Launch analytics for limited-time products."
    )
    subparsers = parser.add_subparsers(required=True)

    daily_parser = subparsers.add_parser(
        "daily", parents=[store_parser], help="refresh the store and publish the report"
    )
    daily_parser.add_argument(
        "--output", required=True, help="folder to publish the report and its JSON in"
    )
    daily_parser.add_argument("--mode", choices=FAMILIES_BY_MODE, default="full")
    daily_parser.set_defaults(command=_cmd_daily)

    backfill_parser = subparsers.add_parser(
        "backfill",
        parents=[store_parser],
        help="fill the store in batches that survive a stop",
    )
    backfill_parser.add_argument(
        "--attempt",
        type=int,
        default=1,
        help="recorded with each entry that is computed",
    )
    for family, batch_size in BACKFILL_BATCH_SIZES.items():
        backfill_parser.add_argument(
            f"--{family}-batch", type=int, default=batch_size, help="products per batch"
        )
    backfill_parser.set_defaults(command=_cmd_backfill)

    load_parser = subparsers.add_parser(
        "load", help="store the user-level tables in day partitions"
    )
    load_parser.add_argument("--data", required=True, help=data_help)
    load_parser.add_argument("--loaded", required=True, help="folder to load into")
    load_parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=date.min,
        help="first day to replace",
    )
    load_parser.add_argument(
        "--last-day",
        type=date.fromisoformat,
        default=date.max,
        help="last day to replace",
    )
    load_parser.set_defaults(command=_cmd_load)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders that may be cleared away"
    )
    location_group = superseded_parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument("--store", help="folder of the result store")
    location_group.add_argument("--loaded", help="folder that the load command filled")
    superseded_parser.add_argument(
        "--market", default=DEFAULT_SETTINGS.market, help="country code of the store"
    )
    superseded_parser.set_defaults(command=_cmd_superseded)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job by name"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--store", help="folder of the result store, for the jobs that use one"
    )
    run_parser.add_argument(
        "--live",
        help="folder of a live table, in which a stream_* job goes on where it stopped",
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are printed",
    )
    run_parser.add_argument(
        "--namespace",
        help="catalog namespace in which catalog_mart_publish keeps its tables",
    )
    run_parser.set_defaults(command=_cmd_run)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_cmd_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("launchlens").setLevel(logging.INFO)
    args.command(args)
