"""End-to-end pipeline from the three CSV feeds to the clean zone, star schema and reports."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from time import sleep
from typing import NamedTuple

from tillmart.plans.clean_zone import load_clean_zone
from tillmart.plans.conform import load_dimensions, load_facts
from tillmart.plans.registration import register_tables
from tillmart.plans.run_log import RunRecord, latest_run, save_run
from tillmart.reports.publish import REPORTS, publish_report
from tillmart.session import run_concurrently
from tillmart.sources import csv_files
from tillmart.sources.tables import Table
from tillmart.warehouse import Warehouse

log = logging.getLogger(__name__)

# Output zone of each stage, in execution order.
STAGE_ZONES = {
    "clean": "clean",
    "dimensions": "conform",
    "facts": "conform",
    "reports": "reports",
}

# Seconds to wait before the first and the second retry of a failed load.
RETRY_WAITS = (10, 20)

StageFn = Callable[[], dict[str, Table]]


class LoadOptions(NamedTuple):
    """Options passed to ``load_clean_zone`` and ``load_dimensions``."""

    keep_history: bool = False
    layout: csv_files.CsvLayout = csv_files.CsvLayout()
    latest_only: bool = False


def run_warehouse(
    warehouse: Warehouse,
    input_folder: str,
    run_date: dt.date | None = None,
    options: LoadOptions = LoadOptions(),
    retry_waits: Sequence[float] = RETRY_WAITS,
) -> RunRecord:
    """Load the feeds, rebuild the star schema, register the tables and publish the three reports.

    Nothing is written unless all three feeds are present. If the previous run was interrupted and
    the input files and options are unchanged, completed stages are skipped and the incomplete
    stage is rerun. Otherwise all stages run. The run date defaults to that of the resumed run, or
    to today for a fresh run.
    """
    spark = warehouse.spark
    csv_files.require_feeds(spark, input_folder)
    fingerprint = f"{csv_files.fingerprint(spark, input_folder)} {options}"
    run = _build_next_run(latest_run(warehouse), fingerprint, run_date)
    save_run(warehouse, run)

    load_stages: dict[str, StageFn] = {
        "clean": lambda: load_clean_zone(
            warehouse, input_folder, options.keep_history, options.layout
        ),
        "dimensions": lambda: load_dimensions(warehouse, options.latest_only),
        "facts": lambda: load_facts(warehouse),
    }
    for stage, stage_fn in load_stages.items():
        if stage in run.finished_in:
            log.info("keeping stage %s of run %d", stage, run.finished_in[stage])
        else:
            _record_stage_completion(
                warehouse, run, stage, _run_with_retries(stage, stage_fn, retry_waits)
            )

    register_tables(warehouse)
    _record_stage_completion(
        warehouse,
        run,
        "reports",
        publish_all(warehouse, dt.date.fromisoformat(run.run_date)),
    )
    return run


def _build_next_run(
    previous: RunRecord | None, fingerprint: str, run_date: dt.date | None
) -> RunRecord:
    run_no = previous.run_no + 1 if previous else 1
    if previous and not previous.completed and previous.inputs == fingerprint:
        run_date_iso = run_date.isoformat() if run_date else previous.run_date
        return RunRecord(
            run_no, run_date_iso, fingerprint, previous.finished_in, previous.outputs
        )
    return RunRecord(run_no, (run_date or dt.date.today()).isoformat(), fingerprint)


def _run_with_retries(
    stage: str, stage_fn: StageFn, retry_waits: Sequence[float]
) -> dict[str, Table]:
    for wait_seconds in retry_waits:
        try:
            return stage_fn()
        except Exception:
            log.exception(
                "stage %s failed; trying again in %s seconds", stage, wait_seconds
            )
            sleep(wait_seconds)
    return stage_fn()


def publish_all(warehouse: Warehouse, run_date: dt.date) -> dict[str, Table]:
    """Publish the three reports concurrently and return all their sheets."""
    reports = run_concurrently(
        warehouse.spark,
        lambda report: publish_report(warehouse, report, run_date),
        REPORTS,
    )
    return {
        name: sheet for sheets in reports.values() for name, sheet in sheets.items()
    }


def _record_stage_completion(
    warehouse: Warehouse, run: RunRecord, stage: str, tables: dict[str, Table]
) -> None:
    run.finished_in[stage] = run.run_no
    run.outputs[stage] = {
        name: table.path.removeprefix(f"{warehouse.root}/")
        for name, table in tables.items()
    }
    run.completed = run.finished_in.keys() == STAGE_ZONES.keys()
    save_run(warehouse, run)
    log.info("run %d finished stage %s with %d outputs", run.run_no, stage, len(tables))
