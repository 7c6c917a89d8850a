"""Materialized summary tables that let dashboards avoid scanning the receipts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillmart.analytics.estimates import customer_sketches
from tillmart.analytics.outlets import monthly_rollup
from tillmart.schema import RECEIPTS
from tillmart.session import run_concurrently
from tillmart.sources.tables import Table
from tillmart.star.dimensions import product_history
from tillmart.warehouse import Warehouse

SUMMARIES = {
    "monthly_sales": monthly_rollup,
    "product_history": product_history,
    "customer_sketches": customer_sketches,
}


def store_summary(warehouse: Warehouse, receipts: DataFrame, name: str) -> Table:
    """Compute the named summary from ``receipts`` and overwrite ``summaries/<name>``."""
    return Table.store(SUMMARIES[name](receipts), f"{warehouse.root}/summaries/{name}")


def load_summaries(warehouse: Warehouse) -> dict[str, Table]:
    """Rebuild all summary tables from the clean receipts."""
    write_summary = partial(store_summary, warehouse, warehouse.feed(RECEIPTS))
    return run_concurrently(warehouse.spark, write_summary, SUMMARIES)
