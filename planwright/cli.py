"""Run the jobs and reports from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import time
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from planwright import queries
from planwright.jobs.cycle import (
    LOAD_ITEMS,
    SEED_STATUS,
    STEPS,
    counts_of,
    run_cycle,
    run_due_jobs,
)
from planwright.jobs.migration import migrate_planning
from planwright.jobs.work_sync import refresh_and_sync_work
from planwright.rules import Rules
from planwright.schemas import (
    BILLING_DOCS,
    BILLING_LINES,
    BOM,
    ORDER_LINES,
    SALES_ORDERS,
    WORK_HISTORY,
    Tables,
)
from planwright.session import build_session
from planwright.sources.catalog import CatalogTargets
from planwright.sources.database import Database
from planwright.sources.database_targets import DatabaseTargets
from planwright.sources.folders import FolderTargets
from planwright.sources.parquet import ParquetTables, stream_parquet
from planwright.sources.scratch import scratch_scope
from planwright.sources.targets import Targets
from planwright.streaming import billing, shop_floor, syncs
from planwright.streaming.runner import DEFAULT_TRIGGER_INTERVAL, AVAILABLE_NOW

Settings = dict[str, Any]

SYNC_SECONDS = 600

# Maps each stream name to its job function, followed by its input tables.
STREAMS = {
    "work_items": (syncs.stream_work_items, ORDER_LINES),
    "recipes": (syncs.stream_recipes, BOM),
    "backlog": (billing.stream_backlog, BILLING_LINES),
    "invoice_matches": (billing.stream_invoice_matches, SALES_ORDERS, BILLING_DOCS),
    "report_ingest": (shop_floor.stream_report_ingest, WORK_HISTORY),
    "live_status": (shop_floor.stream_live_status, WORK_HISTORY),
    "hourly_output": (shop_floor.stream_hourly_output, WORK_HISTORY),
    "stalls": (shop_floor.stream_stalls, WORK_HISTORY),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("planwright").setLevel(logging.INFO)
    settings = (
        tomllib.loads(args.settings.read_text(encoding="utf-8"))
        if args.settings
        else {}
    )
    return args.run(args, settings)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in queries: functions in `planwright.queries` that take `spark` and `data_dir` first."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, func in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]:
                queries_by_name[name] = func
    return queries_by_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="planwright", description=__doc__)
    parser.add_argument(
        "--settings",
        type=Path,
        help="TOML file with [rules], and [source] or [target] for JDBC",
    )
    subparsers = parser.add_subparsers(required=True)

    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--source", required=True, help="folder of ERP tables, or a JDBC URL"
    )
    io_parser.add_argument(
        "--target", required=True, help="folder for the planning tables, or a JDBC URL"
    )
    io_parser.add_argument(
        "--start-from",
        help="folder of existing planning tables that a target folder begins with",
    )
    io_parser.add_argument(
        "--catalog-database", help="also name a target folder's tables in this database"
    )

    cycle = subparsers.add_parser(
        "cycle",
        parents=[io_parser],
        help="run the work sync, purge and recipe sync once",
    )
    cycle.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    cycle.add_argument(
        "--only", nargs="+", choices=STEPS, default=STEPS, help="run just these steps"
    )
    cycle.set_defaults(run=_cycle)

    repeat = subparsers.add_parser(
        "repeat", parents=[io_parser], help="sync every ten minutes and purge daily"
    )
    repeat.add_argument(
        "--inbox",
        help="folder in which the shop floor submits its edits to status rows",
    )
    repeat.set_defaults(run=_repeat)

    upkeep = subparsers.add_parser(
        "upkeep", parents=[io_parser], help="refresh the stored work items, then sync"
    )
    upkeep.set_defaults(run=_upkeep)

    migrate = subparsers.add_parser(
        "migrate",
        parents=[io_parser],
        help="move planning tables from source to target",
    )
    migrate.set_defaults(run=_migrate)

    stream = subparsers.add_parser(
        "stream", parents=[io_parser], help="apply rows as their files arrive"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--arrivals",
        required=True,
        help="folder with a subfolder of new files per table",
    )
    stream.add_argument(
        "--checkpoint", required=True, help="folder by which the stream resumes"
    )
    stream.add_argument(
        "--once", action="store_true", help="stop after what has arrived so far"
    )
    stream.set_defaults(run=_stream)

    report = subparsers.add_parser("report", help="run one ready-made query")
    report.add_argument("name", choices=discover_queries(), metavar="name")
    report.add_argument(
        "--data", required=True, help="folder of ERP and planning tables"
    )
    report.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    report.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    report.set_defaults(run=_report)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def _cycle(args: argparse.Namespace, settings: Settings) -> int:
    erp, targets = _open_tables(build_session(), args, settings)
    cycle = run_cycle(
        erp, targets, args.run_date, _build_rules(settings), steps=args.only
    )
    step_counts = {name: counts_of(report) for name, report in cycle.reports.items()}
    print(
        json.dumps(
            step_counts
            | {name: {"error": str(error)} for name, error in cycle.failures.items()},
            indent=2,
        )
    )
    return 1 if cycle.failures else 0


def _repeat(args: argparse.Namespace, settings: Settings) -> int:
    spark = build_session()
    erp, targets = _open_tables(spark, args, settings)
    while True:
        next_run = time.monotonic() + SYNC_SECONDS
        with scratch_scope(spark):
            run_due_jobs(erp, targets, date.today(), _build_rules(settings), args.inbox)
        time.sleep(max(0.0, next_run - time.monotonic()))


def _upkeep(args: argparse.Namespace, settings: Settings) -> int:
    _, load_report, seed_report = refresh_and_sync_work(
        *_open_tables(build_session(), args, settings), _build_rules(settings)
    )
    print(
        json.dumps(
            {LOAD_ITEMS: counts_of(load_report), SEED_STATUS: counts_of(seed_report)},
            indent=2,
        )
    )
    return 0


def _migrate(args: argparse.Namespace, settings: Settings) -> int:
    print(
        json.dumps(
            migrate_planning(*_open_tables(build_session(), args, settings)), indent=2
        )
    )
    return 0


def _stream(args: argparse.Namespace, settings: Settings) -> int:
    spark = build_session()
    erp, targets = _open_tables(spark, args, settings)
    job, *input_tables = STREAMS[args.name]
    input_streams = [
        stream_parquet(spark, f"{args.arrivals}/{table.name}", table)
        for table in input_tables
    ]
    job_kwargs = _filter_supported_kwargs(
        job, erp=erp, planning=targets, rules=_build_rules(settings)
    )
    trigger = AVAILABLE_NOW if args.once else DEFAULT_TRIGGER_INTERVAL
    job(
        *input_streams,
        targets=targets,
        checkpoint=args.checkpoint,
        every=trigger,
        **job_kwargs,
    ).awaitTermination()
    return 0


def _report(args: argparse.Namespace, settings: Settings) -> int:
    query = discover_queries()[args.name]
    result = query(
        build_session(),
        args.data,
        **_filter_supported_kwargs(
            query, rules=_build_rules(settings), run_date=args.run_date
        ),
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return 0


def _list(args: argparse.Namespace, settings: Settings) -> int:
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _filter_supported_kwargs(func: Callable[..., Any], **kwargs: Any) -> dict[str, Any]:
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(func).parameters
    }


def _build_rules(settings: Settings) -> Rules:
    return Rules(**settings.get("rules", {}))


def _open_tables(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> tuple[Tables, Targets]:
    if args.source.startswith("jdbc:"):
        erp = Database(spark, args.source, **settings.get("source", {}))
    else:
        erp = ParquetTables(spark, args.source)

    if args.target.startswith("jdbc:"):
        if args.start_from or args.catalog_database:
            raise SystemExit(
                "--start-from and --catalog-database need a folder as the target"
            )
        return erp, DatabaseTargets(
            Database(spark, args.target, **settings.get("target", {}))
        )
    if args.catalog_database:
        targets = CatalogTargets(spark, args.target, args.catalog_database)
    else:
        targets = FolderTargets(spark, args.target)
    return erp, (
        targets.adopt(ParquetTables(spark, args.start_from))
        if args.start_from
        else targets
    )
