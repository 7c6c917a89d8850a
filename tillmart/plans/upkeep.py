"""Compaction of tables that accumulate files from incremental loads and streaming micro-batches."""

from __future__ import annotations

from tillmart.plans import increments
from tillmart.session import run_concurrently
from tillmart.streaming import signals, totals
from tillmart.warehouse import Warehouse


def compact_current_tables(warehouse: Warehouse) -> None:
    """Compact small files and drop stale revisions. Run only while no stream or merge is writing."""
    tables = [
        increments.receipt_lines_table(warehouse),
        increments.customers_table(warehouse),
        increments.pastry_counts_table(warehouse),
        signals.deliveries_table(warehouse),
        totals.hourly_sales_table(warehouse),
        totals.daily_sales_table(warehouse),
        totals.card_totals_table(warehouse),
        totals.target_progress_table(warehouse),
        *[
            totals.seen_lines_table(warehouse, stream)
            for stream in totals.LINE_ATTRIBUTES
        ],
    ]
    existing_tables = [table for table in tables if table.exists()]
    run_concurrently(warehouse.spark, lambda table: table.compact(), existing_tables)
