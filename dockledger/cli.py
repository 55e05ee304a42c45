"""Order and delivery analytics on Spark: run a batch job, a streaming job or any query."""

from __future__ import annotations

import inspect
import json
import typing
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dockledger import catalog
from dockledger.alerts.volume import DROP_THRESHOLD
from dockledger.feeds import FEEDS, ORDERS
from dockledger.incremental import latest, loads, tables
from dockledger.jobs import batch, mart
from dockledger.operators.reshape import union_all
from dockledger.plans.layers import build_clean_table
from dockledger.quality.csv_files import audit_files
from dockledger.session import build_session
from dockledger.sources.csv_tables import write_csv
from dockledger.sources.files import SharedPath
from dockledger.sources.store import Store
from dockledger.sources.tables import read_feed, read_feeds
from dockledger.sources.versions import VersionedOutput
from dockledger.streaming import deadlines, intake, views, windows
from dockledger.streaming.base import MAX_BATCH_BYTES

STREAM_JOBS = {
    "csv-ingest": intake.CsvIngest,
    "drop-resends": intake.DropResends,
    "clean-orders": views.CleanOrders,
    "daily-kpi": views.DailyKpi,
    "quality-report": views.QualityReport,
    "volume-alerts": windows.VolumeAlerts,
    "defect-windows": windows.DefectWindows,
    "feed-sessions": windows.FeedSessions,
    "orphan-wait": deadlines.OrphanWait,
    "overdue-orders": deadlines.OverdueOrders,
}

# Stored tables that support incremental updates, mapped to their source feeds and merge function.
STORED_TABLES = {
    "orders": ((ORDERS,), latest.register_orders),
    "kpis": (FEEDS, tables.merge_into_kpis),
    "clean": (FEEDS, tables.merge_into_clean),
}


def _summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _parameters(query: Callable) -> dict[str, object]:
    """Return a query's parameters and their defaults, excluding the session and data directory."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return {
        name: value
        for name, _, value in (assignment.partition("=") for assignment in assignments)
    }


def _parse_query_arguments(
    query: Callable, settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` settings into keyword arguments: strings as is, datetimes as ISO 8601, the rest as JSON."""
    type_hints = typing.get_type_hints(query)
    params = _parameters(query)
    parsers = {str: str, str | None: str, datetime | None: datetime.fromisoformat}
    kwargs = {}
    for name, raw_value in _parse_assignments(settings).items():
        if name not in params:
            raise ValueError(
                f"{query.__name__} has no setting {name!r}; it has: {', '.join(params) or 'none'}"
            )
        kwargs[name] = parsers.get(type_hints[name], json.loads)(raw_value)
    return kwargs


def _raw_files(args: Namespace) -> batch.RawFiles:
    multiline = [feed.name for feed in FEEDS if args.multiline]
    schema_opts = {
        name: getattr(args, name, False) for name in ("fractional", "keep_further")
    }
    return batch.RawFiles(
        args.orders,
        args.deliveries,
        multiline,
        _parse_assignments(args.date_layout),
        **schema_opts,
    )


def _show_or_save(
    args: Namespace, build_df: Callable[[SparkSession], DataFrame]
) -> None:
    spark = build_session()
    if not args.save_to:
        build_df(spark).show(args.rows, truncate=40)
    elif SharedPath(spark, args.save_to).exists():
        raise FileExistsError(f"{args.save_to} already exists")
    elif args.csv:
        write_csv(build_df(spark), args.save_to)
    else:
        build_df(spark).write.parquet(args.save_to)


def run_kpi(args: Namespace) -> None:
    """Clean and join raw CSV files, and publish the clean table and the daily KPIs."""
    batch.run_kpi_job(build_session(), _raw_files(args), args.output)


def run_monitor(args: Namespace) -> None:
    """Check raw CSV files and saved KPIs, and publish the quality report and the alert log."""
    batch.run_monitoring_job(
        build_session(),
        _raw_files(args),
        args.kpis,
        args.output,
        args.threshold,
        args.run_time,
    )


def run_alerts(args: Namespace) -> None:
    """Publish the alert log using only saved KPIs."""
    batch.run_alert_job(
        build_session(), args.kpis, args.output, args.threshold, args.run_time
    )


def run_refresh(args: Namespace) -> None:
    """Publish all four outputs, skipping steps completed by a previous run."""
    settings = (args.threshold, args.run_time, args.stop_after_kpis)
    batch.run_full_refresh(build_session(), _raw_files(args), args.output, *settings)


def run_audit(args: Namespace) -> None:
    """Audit raw CSV input for header drift, malformed lines and empty files."""
    files = _raw_files(args)
    _show_or_save(
        args,
        lambda spark: union_all(
            audit_files(lines, feed) for feed, lines in files.lines(spark)
        ),
    )


def run_import(args: Namespace) -> None:
    """Append raw CSV files to the feed tables in a data directory."""
    batch.run_import_job(build_session(), _raw_files(args), args.data, args.run_time)


def run_update(args: Namespace) -> None:
    """Incrementally update a stored table with the records that have arrived since its last update."""
    spark, (feeds, merge_fn) = build_session(), STORED_TABLES[args.table]
    store = Store(spark, args.store)
    if store.marks.setdefault("table", args.table) != args.table:
        raise ValueError(
            f"{args.store} is the store of {store.marks['table']!r}; each table needs its own"
        )
    loads.catch_up_by_month(
        store, [read_feed(spark, args.data, feed) for feed in feeds], merge_fn
    )


def run_backfill(args: Namespace) -> None:
    """Backfill a range of order dates in a stored clean table."""
    spark = build_session()
    tables.backfill_clean(
        Store(spark, args.store),
        *read_feeds(spark, args.data),
        args.first_day,
        args.last_day,
    )


def run_mart(args: Namespace) -> None:
    """Publish the clean table as fact and dimension tables for dashboards, keeping keys stable across runs."""
    spark = build_session()
    mart.publish_mart(
        Store(spark, args.store), build_clean_table(*read_feeds(spark, args.data))
    )


def run_stream(args: Namespace) -> None:
    """Run a streaming job once over the available files, or keep it running on a trigger interval."""
    job = STREAM_JOBS[args.job](
        build_session(), args.inbox, args.store, args.max_batch_bytes
    )
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
        job.result().show(args.rows, truncate=40)


def run_query(args: Namespace) -> None:
    """Run a query over a data directory, and show the first rows or save the full result."""
    query = catalog.all_queries()[args.query]
    kwargs = _parse_query_arguments(query, args.set)
    _show_or_save(args, lambda spark: query(spark, args.data, **kwargs))


def list_queries(args: Namespace) -> None:
    """List all queries."""
    for package in catalog.AREAS:
        print(f"\n{package}")
        for name, query in catalog.discover_queries(package).items():
            print(f"  {name:<28} {_summary(query)}")


def describe_query(args: Namespace) -> None:
    """Print a query's description and available settings."""
    query = catalog.all_queries()[args.query]
    print(inspect.getdoc(query).replace("``", "`"), end="\n\n")
    for name, default in _parameters(query).items():
        print(f"  --set {name}=...  (default: {json.dumps(default)})")


def list_outdated(args: Namespace) -> None:
    """List directories that are no longer in use in an output directory or store. Nothing is deleted."""
    spark = build_session()
    outputs = [
        VersionedOutput(spark, f"{args.folder}/{name}")
        for name in SharedPath(spark, args.folder).names()
    ]
    for storage in [Store(spark, args.folder), *outputs]:
        for folder in storage.outdated_folders():
            print(folder)


OPTIONS = {
    "query": {
        "choices": catalog.all_queries(),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "job": {"choices": STREAM_JOBS},
    "table": {"choices": STORED_TABLES},
    "folder": {"help": "an output folder or a store"},
    "--orders": {"required": True, "help": "order CSV file, or a folder of them"},
    "--deliveries": {
        "required": True,
        "help": "delivery CSV file, or a folder of them",
    },
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks inside quoted values",
    },
    "--date-layout": {
        "action": "append",
        "default": [],
        "metavar": "COLUMN=LAYOUT",
        "help": "such as dd.MM.yyyy",
    },
    "--fractional": {"action": "store_true", "help": "accept quantities such as 12.5"},
    "--keep-further": {
        "action": "store_true",
        "help": "keep the files' other columns in the clean table",
    },
    "--kpis": {"required": True, "help": "saved KPI file or folder"},
    "--output": {
        "required": True,
        "help": "folder in which each output gets its own folder",
    },
    "--data": {"required": True, "help": "folder with the feed tables"},
    "--store": {
        "required": True,
        "help": "folder for this one job's tables and progress",
    },
    "--inbox": {
        "required": True,
        "help": "watched folder, holding orders/ and deliveries/",
    },
    "--first-day": {"required": True, "type": date.fromisoformat},
    "--last-day": {"required": True, "type": date.fromisoformat},
    "--threshold": {
        "type": float,
        "default": DROP_THRESHOLD,
        "help": "alert below this relative change",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time to record for this run; by default now",
    },
    "--stop-after-kpis": {
        "action": "store_true",
        "help": "leave monitoring to the next start",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, for example every '5 minutes'",
    },
    "--max-batch-bytes": {
        "type": int,
        "default": MAX_BATCH_BYTES,
        "help": "leave further files to the next batch",
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "--save-to": {"help": "new folder for the whole result"},
    "--csv": {"action": "store_true", "help": "save as CSV instead of Parquet"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "see the describe command",
    },
}

_FILE_OPTIONS = ("--orders", "--deliveries", "--multiline", "--date-layout")
_SCHEMA_OPTIONS = ("--fractional", "--keep-further")
_ALERT_OPTIONS = ("--threshold", "--run-time")
_RESULT_OPTIONS = ("--rows", "--save-to", "--csv")

# Handler and options for each subcommand.
COMMANDS = {
    "kpi": (run_kpi, *_FILE_OPTIONS, *_SCHEMA_OPTIONS, "--output"),
    "monitor": (
        run_monitor,
        *_FILE_OPTIONS,
        "--fractional",
        "--kpis",
        "--output",
        *_ALERT_OPTIONS,
    ),
    "alerts": (run_alerts, "--kpis", "--output", *_ALERT_OPTIONS),
    "refresh": (
        run_refresh,
        *_FILE_OPTIONS,
        *_SCHEMA_OPTIONS,
        "--output",
        *_ALERT_OPTIONS,
        "--stop-after-kpis",
    ),
    "audit": (run_audit, *_FILE_OPTIONS, *_RESULT_OPTIONS),
    "import": (run_import, *_FILE_OPTIONS, "--data", "--run-time"),
    "update": (run_update, "table", "--data", "--store"),
    "backfill": (run_backfill, "--data", "--store", "--first-day", "--last-day"),
    "mart": (run_mart, "--data", "--store"),
    "stream": (
        run_stream,
        "job",
        "--inbox",
        "--store",
        "--every",
        "--max-batch-bytes",
        "--rows",
    ),
    "query": (run_query, "query", "--data", "--set", *_RESULT_OPTIONS),
    "list": (list_queries,),
    "describe": (describe_query, "query"),
    "outdated": (list_outdated, "folder"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="dockledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_summary(handler), description=_summary(handler)
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or Spark's configuration files."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.error(str(error))
