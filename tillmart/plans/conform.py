"""The conform zone: star schema tables rebuilt from the clean zone."""

from __future__ import annotations

from tillmart.schema import INVENTORY, RECEIPTS, TARGETS, Feed
from tillmart.session import run_concurrently
from tillmart.sources.scratch import scratch_scope
from tillmart.sources.tables import Table
from tillmart.star import facts
from tillmart.star.stored import write_dimensions, store_receipt_fact, read_dimensions
from tillmart.warehouse import Warehouse


def load_dimensions(
    warehouse: Warehouse, latest_only: bool = False
) -> dict[str, Table]:
    """Rebuild the five dimension tables from the clean receipts.

    With ``latest_only`` each key keeps one version, so facts and reports do not double-count lines.
    """
    return write_dimensions(warehouse, warehouse.feed(RECEIPTS), latest_only)


def load_facts(warehouse: Warehouse) -> dict[str, Table]:
    """Rebuild the three fact tables by joining clean zone rows to the stored dimensions."""
    dimensions = read_dimensions(warehouse)
    builders = {TARGETS: facts.daily_target_fact, INVENTORY: facts.inventory_fact}

    def load_fact(feed: Feed) -> Table:
        df = warehouse.feed(feed)
        if feed is RECEIPTS:
            return store_receipt_fact(warehouse, df)
        return warehouse.conform(feed.name).replace(builders[feed](df, dimensions))

    with scratch_scope(warehouse.spark):
        tables = run_concurrently(warehouse.spark, load_fact, [RECEIPTS, *builders])
    return {feed.name: table for feed, table in tables.items()}
