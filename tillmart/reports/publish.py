"""Publish reports from the stored star schema, one Parquet dataset per sheet."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillmart.reports import customers, employees, sales
from tillmart.session import run_concurrently
from tillmart.sources.csv_files import WRITE_OPTIONS
from tillmart.sources.scratch import scratch_scope
from tillmart.sources.tables import Table
from tillmart.star.model import StarSchema
from tillmart.warehouse import Warehouse

REPORTS = {
    "sales": sales.sheets,
    "customers": customers.sheets,
    "employees": employees.sheets,
}


def publish_report(
    warehouse: Warehouse, report: str, run_date: dt.date | None = None
) -> dict[str, Table]:
    """Write a report's sheets to ``reports<dd-MM-yyyy>/<report>/<sheet>`` and return them.

    ``run_date`` defaults to today and only sets the output folder; it does not filter the data.
    A rerun overwrites this report for that date without affecting other reports or dates.
    """
    spark = warehouse.spark
    folder = warehouse.report_folder(report, run_date or dt.date.today())
    with scratch_scope(spark):
        sheets = REPORTS[report](StarSchema.from_warehouse(warehouse))
        return run_concurrently(
            spark, lambda name: Table.store(sheets[name], f"{folder}/{name}"), sheets
        )


def export_sheets(sheets: Mapping[str, Table], folder: str) -> None:
    """Export each sheet as CSV to a new ``<folder>/<sheet>`` folder, for use in spreadsheets."""
    for name, sheet in sheets.items():
        sort_in_published_order(sheet).write.options(**WRITE_OPTIONS).csv(
            f"{folder}/{name}"
        )


def sort_in_published_order(sheet: Table) -> DataFrame:
    """Read a sheet in its published order: by file name, then by row index within each file."""
    return sheet.read().orderBy("_metadata.file_name", "_metadata.row_index")
