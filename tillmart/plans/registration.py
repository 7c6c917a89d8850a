"""Keep the catalog in sync with the stored tables."""

from __future__ import annotations

from tillmart.schema import FEEDS, STAR_TABLES
from tillmart.warehouse import Warehouse


def register_tables(warehouse: Warehouse) -> None:
    """Register every fully written clean and conform table as ``<name>_<zone>.<table>``.

    Rerun after a load to pick up new partitions and files. No data is copied or deleted.
    Registrations outlive the process only if the session has a metastore.
    """
    tables_by_zone = {
        "clean": {feed.name: warehouse.clean(feed) for feed in FEEDS},
        "conform": {name: warehouse.conform(name) for name in STAR_TABLES},
    }
    for zone, tables in tables_by_zone.items():
        warehouse.register(
            zone, {name: table for name, table in tables.items() if table.exists()}
        )
