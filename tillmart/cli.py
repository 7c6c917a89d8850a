"""Load a cafe chain's feeds into a warehouse, publish its reports and query it."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql.functions import col, desc, lit

from tillmart.landing import ingest
from tillmart.landing.uploads import read_uploads
from tillmart.plans import adhoc, audit, clean_zone, conform, increments
from tillmart.plans.erasure import erase_lapsed_customers
from tillmart.plans.on_arrival import run_on_arrival
from tillmart.plans.registration import register_tables
from tillmart.plans.run import LoadOptions, run_warehouse
from tillmart.plans.run_log import latest_run
from tillmart.plans.summaries import load_summaries
from tillmart.plans.upkeep import compact_current_tables
from tillmart.registry import all_queries
from tillmart.reports.publish import REPORTS, export_sheets, publish_report
from tillmart.schema import (
    INVENTORY,
    LANDING_LINES,
    RECEIPTS,
    TARGETS,
    UPLOAD_LOG,
    to_struct,
)
from tillmart.session import get_or_create_session
from tillmart.sources.csv_files import CsvLayout
from tillmart.sources.scratch import scratch_scope
from tillmart.streaming import arrivals, loads, signals, totals
from tillmart.warehouse import Warehouse

RECEIPT_STREAMS = {
    "clean": loads.ingest_feed,
    "fact": loads.keep_receipt_fact,
    "hourly": totals.keep_hourly_sales,
    "cards": totals.keep_card_totals,
    "targets": lambda warehouse, receipts, trigger_interval: totals.keep_target_progress(
        warehouse, receipts, warehouse.feed(TARGETS), trigger_interval
    ),
}

_DATE_ARG_OPTIONS = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_CSV_OPTIONS = ["--multiline", "--upload-columns"]

ARGUMENTS = {
    "input": {"help": "folder with the three CSV feeds under their object keys"},
    "root": {"help": "root folder of the warehouse"},
    "history": {
        "help": "folder with one <table>.parquet per feed, or the root of a warehouse"
    },
    "inbox": {"help": "folder in which files arrive"},
    "lines": {"help": "Parquet table with the numbered lines of the uploaded files"},
    "script": {"type": Path, "help": "file of SQL queries"},
    "output": {"help": "folder for the results"},
    "job": {"choices": list(RECEIPT_STREAMS), "help": "the table to keep current"},
    "query": {"help": "a name that `queries` lists"},
    "--name": {
        "default": "tillmart",
        "help": "prefix of the warehouse's catalog databases",
    },
    "--run-date": {
        **_DATE_ARG_OPTIONS,
        "help": "names the report folder; today by default",
    },
    "--report": {
        "choices": list(REPORTS),
        "action": "append",
        "help": "all three by default",
    },
    "--keep-history": {
        "action": "store_true",
        "help": "add to the clean zone, don't replace it",
    },
    "--multiline": {
        "action": "store_true",
        "help": "values hold line breaks; files won't split",
    },
    "--upload-columns": {
        "action": "store_true",
        "help": "records end in uploadno and uploaddate",
    },
    "--latest-only": {
        "action": "store_true",
        "help": "keep one version per dimension key",
    },
    "--csv": {
        "metavar": "FOLDER",
        "help": "also copy the sheets to a new folder as CSV files",
    },
    "--first-day": {**_DATE_ARG_OPTIONS, "help": "leave earlier dates alone"},
    "--last-day": {**_DATE_ARG_OPTIONS, "help": "leave later dates alone"},
    "--since": {
        **_DATE_ARG_OPTIONS,
        "help": "first upload date to take; all uploads by default",
    },
    "--absent-since": {
        **_DATE_ARG_OPTIONS,
        "required": True,
        "help": "a visit from this day on keeps details",
    },
    "--load-no": {
        "type": int,
        "required": True,
        "help": "number that marks this load's rows",
    },
    "--every": {
        "help": "keep running at an interval such as '5 minutes', instead of stopping"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the result to a new folder, don't preview it",
    },
}


def run(args: argparse.Namespace) -> None:
    """Run the full pipeline from feeds to reports, or resume an interrupted run."""
    options = LoadOptions(args.keep_history, _get_csv_layout(args), args.latest_only)
    record = run_warehouse(_get_warehouse(args), args.input, args.run_date, options)
    print(f"run {record.run_no} published the reports of {record.run_date}")


def status(args: argparse.Namespace) -> None:
    """Show the latest run's status and the output row counts of its completed stages."""
    warehouse = _get_warehouse(args)
    record = latest_run(warehouse)
    if record is None:
        raise SystemExit(f"no run is recorded below {args.root}")
    print(f"run {record.run_no} is {'complete' if record.completed else 'unfinished'}")
    if record.outputs:
        counts = audit.output_counts(warehouse, record).orderBy("folder")
        counts.show(sum(map(len, record.outputs.values())), truncate=False)


def clean(args: argparse.Namespace) -> None:
    """Load the CSV feeds into the clean zone."""
    clean_zone.load_clean_zone(
        _get_warehouse(args), args.input, args.keep_history, _get_csv_layout(args)
    )


def dimensions(args: argparse.Namespace) -> None:
    """Rebuild the five dimensions from the clean zone."""
    conform.load_dimensions(_get_warehouse(args), args.latest_only)


def facts(args: argparse.Namespace) -> None:
    """Rebuild the three fact tables from the clean zone and the stored dimensions."""
    conform.load_facts(_get_warehouse(args))


def publish(args: argparse.Namespace) -> None:
    """Publish reports from the stored star schema."""
    for report in args.report or REPORTS:
        sheets = publish_report(_get_warehouse(args), report, args.run_date)
        if args.csv:
            export_sheets(sheets, f"{args.csv}/{report}")


def register(args: argparse.Namespace) -> None:
    """Sync the catalog with the stored clean and conform tables."""
    register_tables(_get_warehouse(args))


def summaries(args: argparse.Namespace) -> None:
    """Rebuild the monthly rollup, the product history and the customer sketches."""
    load_summaries(_get_warehouse(args))


def sql(args: argparse.Namespace) -> None:
    """Run a SQL script against the star schema and save each query's result."""
    script = args.script.read_text(encoding="utf-8")
    for table in adhoc.run_script(_get_warehouse(args), script, args.output).values():
        print(table.path)


def land(args: argparse.Namespace) -> None:
    """Load valid lines from uploaded files into the clean zone and quarantine invalid ones."""
    warehouse = _get_warehouse(args)
    with scratch_scope(warehouse.spark):
        ingest.ingest_all_feeds(warehouse, read_uploads(warehouse.spark, args.inbox))


def compact(args: argparse.Namespace) -> None:
    """Deduplicate re-sent rows, drop superseded revisions and compact small files."""
    warehouse = _get_warehouse(args)
    for feed in (RECEIPTS, INVENTORY):
        if warehouse.clean(feed).exists():
            clean_zone.compact_feed(warehouse, feed, args.first_day, args.last_day)
    compact_current_tables(warehouse)


def merge(args: argparse.Namespace) -> None:
    """Merge new clean-zone uploads into the current receipt lines, customers and pastry counts."""
    warehouse = _get_warehouse(args)
    is_new = col("uploaddate") >= args.since if args.since else lit(True)
    receipts, inventory = (
        warehouse.feed(feed).filter(is_new) for feed in (RECEIPTS, INVENTORY)
    )
    increments.merge_receipt_lines(warehouse, receipts, args.load_no)
    increments.upsert_customers(warehouse, receipts, args.load_no)
    increments.upsert_pastry_counts(warehouse, inventory, args.load_no)


def stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from incoming receipt CSV files."""
    warehouse = _get_warehouse(args)
    spark = warehouse.spark
    layout = _get_csv_layout(args)
    receipts = arrivals.read_csv_stream(
        spark, args.inbox, RECEIPTS, args.files_per_batch, layout
    )
    with scratch_scope(spark):
        RECEIPT_STREAMS[args.job](warehouse, receipts, args.every).awaitTermination()


def watch(args: argparse.Namespace) -> None:
    """Stream Parquet upload notifications and write a start signal for each complete delivery."""
    warehouse = _get_warehouse(args)
    upload_log = arrivals.read_parquet_stream(warehouse.spark, args.inbox, UPLOAD_LOG)
    signals.signal_deliveries(warehouse, upload_log, args.every).awaitTermination()


def ready(args: argparse.Namespace) -> None:
    """List the complete deliveries that `watch` has found, newest first."""
    deliveries = signals.start_signals_table(_get_warehouse(args)).read().drop("bucket")
    recent = (
        deliveries.filter(col("ready_at") >= args.since) if args.since else deliveries
    )
    for row in recent.orderBy(desc("ready_at"), "deliveryno").toLocalIterator():
        print(
            f"delivery {row.deliveryno} is ready since {row.ready_at:%Y-%m-%d %H:%M:%S}"
        )


def arrive(args: argparse.Namespace) -> None:
    """Load the uploads of complete deliveries, then refresh the star schema and reports."""
    warehouse = _get_warehouse(args)
    upload_log = arrivals.read_parquet_stream(warehouse.spark, args.inbox, UPLOAD_LOG)
    lines = warehouse.spark.read.schema(to_struct(LANDING_LINES)).parquet(args.lines)
    rebuilt = run_on_arrival(
        warehouse, upload_log, lines, args.run_date, args.latest_only
    )
    print("the reports are published" if rebuilt else "no delivery has become complete")


def erase(args: argparse.Namespace) -> None:
    """Erase the personal data of customers who have been inactive since a given date."""
    erase_lapsed_customers(_get_warehouse(args), args.absent_since, args.latest_only)


def queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:38}{query_fn.__doc__}")


def query(args: argparse.Namespace) -> None:
    """Run a built-in query and preview or save its result."""
    query_fn = all_queries().get(args.query)
    if query_fn is None:
        raise SystemExit(f"there is no query named {args.query}")
    spark = get_or_create_session()
    with scratch_scope(spark):
        result = query_fn(spark, args.history)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show()


COMMANDS: dict[Callable[[argparse.Namespace], None], Sequence[str]] = {
    run: [
        "input",
        "root",
        "--run-date",
        "--keep-history",
        *_CSV_OPTIONS,
        "--latest-only",
    ],
    status: ["root"],
    clean: ["input", "root", "--keep-history", *_CSV_OPTIONS],
    dimensions: ["root", "--latest-only"],
    facts: ["root"],
    publish: ["root", "--report", "--run-date", "--csv"],
    register: ["root"],
    summaries: ["root"],
    sql: ["root", "script", "output"],
    land: ["inbox", "root"],
    compact: ["root", "--first-day", "--last-day"],
    merge: ["root", "--load-no", "--since"],
    stream: ["job", "inbox", "root", "--every", "--files-per-batch", *_CSV_OPTIONS],
    watch: ["inbox", "root", "--every"],
    ready: ["root", "--since"],
    arrive: ["inbox", "lines", "root", "--run-date", "--latest-only"],
    erase: ["root", "--absent-since", "--latest-only"],
    queries: [],
    query: ["query", "history", "--save"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with a message and status 1 on missing input or existing output."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(args)
    except (FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in [*arg_names, "--name"] if "root" in arg_names else arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(get_or_create_session(), args.root.rstrip("/"), args.name)


def _get_csv_layout(args: argparse.Namespace) -> CsvLayout:
    return CsvLayout(args.multiline, args.upload_columns)
