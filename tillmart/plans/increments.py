"""Incremental loads that update tables from new uploads instead of rebuilding from full history.

Unlike the conform zone, these tables hold one row per sale line, customer or pastry count. Each
load has a caller-assigned number and is idempotent, so it is safe to retry.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillmart.functions.keys import key_bucket, surrogate_key
from tillmart.functions.missing import not_null
from tillmart.operators.rows import max_per_key, missing_copies
from tillmart.schema import (
    CUSTOMER,
    DATE_TYPE,
    INT,
    INVENTORY,
    PASTRY_COUNTS,
    PASTRY_KEY,
    RECEIPTS,
    SALE,
    STAR_TABLES,
    STRING,
    UPLOAD,
    Columns,
)
from tillmart.sources.keyed_tables import KeyedTable
from tillmart.sources.scratch import scratch_scope
from tillmart.sources.tables import Table
from tillmart.star.dimensions import latest_versions, get_version_order_columns
from tillmart.star.facts import build_receipt_id_columns
from tillmart.star.lines import find_new_lines
from tillmart.warehouse import Warehouse

# Numbers of the loads that inserted a row and last updated its values.
LOAD_AUDIT_COLUMNS: Columns = {"inserted_in": INT, "updated_in": INT}


def receipt_lines_table(warehouse: Warehouse) -> Table:
    """Return the current receipt lines table.

    Natural keys are kept alongside surrogate keys so that deduplication scans narrow columns.
    """
    id_columns = build_receipt_id_columns()
    columns = SALE | dict.fromkeys(id_columns, STRING) | {"load_no": INT}
    table = warehouse.daily_table("current", RECEIPTS.name, columns)
    return dataclasses.replace(table, generated=id_columns)


def current_receipt_fact(warehouse: Warehouse) -> DataFrame:
    """Return the merged lines with the receipt fact columns and ``load_no``."""
    lines = receipt_lines_table(warehouse).read()
    lines = lines.withColumn("transactionno", col("transactionno").cast("string"))
    return lines.select(*STAR_TABLES[RECEIPTS.name], "load_no")


def merge_receipt_lines(
    warehouse: Warehouse, receipts: DataFrame, load_no: int
) -> Table:
    """Append sale lines missing from the current receipt fact, however late they arrive."""
    table = receipt_lines_table(warehouse)
    with scratch_scope(warehouse.spark):
        return table.append(
            find_new_lines(table, receipts).withColumn("load_no", lit(load_no))
        )


def customers_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of current customer attributes, with their source sale date and upload."""
    columns = (
        STAR_TABLES[CUSTOMER.name]
        | {"transactiondate": DATE_TYPE}
        | UPLOAD
        | LOAD_AUDIT_COLUMNS
    )
    columns |= {"bucket": INT}
    table = warehouse.table("current", CUSTOMER.name, columns, "bucket", CUSTOMER.key)
    return KeyedTable(table, ["bucket", CUSTOMER.key])


def upsert_customers(
    warehouse: Warehouse, receipts: DataFrame, load_no: int
) -> KeyedTable:
    """Upsert each customer from their latest sale; late arrivals never overwrite newer data."""
    key_columns = {
        "customerno": col("customerno").cast("string"),
        "customer_id": surrogate_key("customerno"),
        "bucket": key_bucket("customerno"),
    }
    table = customers_table(warehouse)
    latest_df = latest_versions(receipts, CUSTOMER)
    order_columns = get_version_order_columns(CUSTOMER)
    return _upsert_latest(
        table,
        latest_df.withColumns(key_columns),
        order_columns,
        CUSTOMER.attributes,
        load_no,
    )


def pastry_counts_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of current pastry counts, keyed by outlet, product and date."""
    table = warehouse.daily_table(
        "current", INVENTORY.name, INVENTORY.columns | LOAD_AUDIT_COLUMNS
    )
    return KeyedTable(table, PASTRY_KEY)


def upsert_pastry_counts(
    warehouse: Warehouse, inventory: DataFrame, load_no: int
) -> KeyedTable:
    """Upsert the latest count per outlet, product and date; quarantine rows with a null key."""
    has_null_key = ~not_null(*PASTRY_KEY)
    keyless_counts_table(warehouse).append_new(
        inventory.filter(has_null_key), missing_copies
    )
    table = pastry_counts_table(warehouse)
    order_columns = ["uploaddate", "uploadno", *PASTRY_COUNTS]
    latest_df = max_per_key(inventory.filter(~has_null_key), PASTRY_KEY, order_columns)
    return _upsert_latest(table, latest_df, order_columns, PASTRY_COUNTS, load_no)


def keyless_counts_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for pastry counts with a null outlet, product or date."""
    return warehouse.table("quarantine", INVENTORY.name, INVENTORY.columns)


def upsert_action(load_no: int) -> Column:
    """Classify each row as ``inserted``, ``updated`` or ``unchanged`` by the given load."""
    return (
        when(col("inserted_in") == load_no, "inserted")
        .when(col("updated_in") == load_no, "updated")
        .otherwise("unchanged")
    )


def _upsert_latest(
    table: KeyedTable,
    updates_df: DataFrame,
    order_columns: Collection[str],
    value_columns: Collection[str],
    load_no: int,
) -> KeyedTable:
    """Upsert rows, replacing an existing row only if the new one ranks higher by ``order_columns``.

    ``updates_df`` must have one row per key. A row is marked as updated only if one of its
    ``value_columns`` changes.
    """

    def select_fields(row: Column, names: Collection[str]) -> Column:
        return struct(*[row[name].alias(name) for name in names])

    def resolve_conflict(old: Column, new: Column) -> Column:
        last_change = when(
            select_fields(old, value_columns) == select_fields(new, value_columns), old
        ).otherwise(new)
        updated_row = new.withField("inserted_in", old["inserted_in"])
        updated_row = updated_row.withField("updated_in", last_change["updated_in"])
        is_newer = select_fields(new, order_columns) > select_fields(old, order_columns)
        return when(old.isNull(), new).when(is_newer, updated_row).otherwise(old)

    return table.merge(
        updates_df.withColumns(dict.fromkeys(LOAD_AUDIT_COLUMNS, lit(load_no))),
        resolve_conflict,
    )
