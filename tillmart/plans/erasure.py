"""Erase the PII of lapsed customers while retaining all sales records."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from tillmart.operators.compact_rows import TextColumnPacker
from tillmart.operators.joins import lookup_join
from tillmart.plans.increments import customers_table
from tillmart.schema import (
    CUSTOMER,
    DATE_TYPE,
    BOOLEAN,
    LONG,
    PLACEHOLDER,
    RECEIPTS,
    STRING,
)
from tillmart.sources import absorbed_uploads
from tillmart.sources.keyed_tables import KeyedTable
from tillmart.sources.scratch import materialize, scratch_scope
from tillmart.sources.sizes import is_broadcastable
from tillmart.sources.tables import Table
from tillmart.star.dimensions import build_dimension
from tillmart.warehouse import Warehouse

log = logging.getLogger(__name__)

# Redacted with the POS placeholder used for walk-in customers. The date of birth is set to null.
PII_TEXT_COLUMNS = (
    "customerfirstname",
    "customersurname",
    "customeremail",
    "loyaltycardnumber",
)


def erase_lapsed_customers(
    warehouse: Warehouse, cutoff: dt.date, latest_only: bool = False
) -> None:
    """Erase PII from the clean receipts and current customers flagged by ``with_lapsed``.

    The customer dimension is then rebuilt; pass ``latest_only`` if the star schema was built with
    it. Only affected date partitions are rewritten, and the job is idempotent. Input files, the
    quarantine, the live card totals and published reports are not modified.
    """
    # Preserve the columns that ingestion, streaming and compaction use to identify their rows.
    receipts = warehouse.clean(RECEIPTS).with_columns(
        lineno=LONG, batch_tag=STRING, compacted=BOOLEAN
    )
    customers = customers_table(warehouse)
    with scratch_scope(warehouse.spark):
        active_df = materialize(
            active_customers(receipts.read(), cutoff), "active-customers"
        )
        _erase_receipt_pii(receipts, active_df, cutoff)
        if customers.exists():
            _erase_current_customer_pii(customers, active_df, cutoff)
    dimension = build_dimension(warehouse.feed(RECEIPTS), CUSTOMER, latest_only)
    warehouse.conform(CUSTOMER.name).replace(dimension)
    for folder in [*receipts.leftovers(), *customers.revisions.leftovers()]:
        log.warning(
            "a stopped job left rows in %s; delete it to finish the erasure", folder
        )


def active_customers(clean_receipts: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return the distinct keys of customers with a receipt on or after ``cutoff``."""
    return (
        clean_receipts.filter(col("date") >= cutoff)
        .select(CUSTOMER.key)
        .dropna()
        .distinct()
    )


def with_lapsed(
    clean_receipts: DataFrame, active_df: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Add a ``lapsed`` flag, true unless the customer is active or ``date >= cutoff``."""
    joined_df = lookup_join(
        clean_receipts, active_df.withColumn("lapsed", lit(False)), [CUSTOMER.key]
    )
    return joined_df.withColumn(
        "lapsed", coalesce("lapsed", col("date") < cutoff, lit(True))
    )


def _erase_receipt_pii(table: Table, active_df: DataFrame, cutoff: dt.date) -> None:
    is_lapsed = col("lapsed")
    redactions = {
        name: when(is_lapsed, value).otherwise(col(name))
        for name, value in _redacted_columns().items()
    }

    def redact(df: DataFrame) -> DataFrame:
        # Full rows are shuffled by customer key only if active_df is too large to broadcast.
        packer = TextColumnPacker(
            df, keep=df.columns if is_broadcastable(active_df) else ()
        )
        flagged_df = packer.split(with_lapsed(packer.join(df), active_df, cutoff))
        return table.gathered(flagged_df.withColumns(redactions))

    partition_filter = table.touched_by(
        _filter_pending_erasure(table.read(), active_df, cutoff)
    )
    absorbed_uploads.record(table, table.read().filter(partition_filter))
    table.rewrite(partition_filter, redact)


def _erase_current_customer_pii(
    table: KeyedTable, active_df: DataFrame, cutoff: dt.date
) -> None:
    """Redact lapsed customers, then compact the table to purge PII from earlier revisions."""
    customers_df = table.read().withColumn("date", col("transactiondate"))
    active_keys_df = active_df.select(col(CUSTOMER.key).cast(STRING))
    table.merge(
        _filter_pending_erasure(customers_df, active_keys_df, cutoff).withColumns(
            _redacted_columns()
        )
    ).compact()


def _filter_pending_erasure(
    df: DataFrame, active_df: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Return the lapsed rows that still contain PII."""
    has_pii = greatest(
        *[~col(name).eqNullSafe(value) for name, value in _redacted_columns().items()]
    )
    candidates_df = df.filter((col("date") < cutoff) | col("date").isNull())
    return with_lapsed(candidates_df.filter(has_pii), active_df, cutoff).filter(
        "lapsed"
    )


def _redacted_columns() -> dict[str, Column]:
    return dict.fromkeys(PII_TEXT_COLUMNS, lit(PLACEHOLDER)) | {
        "dateofbirth": lit(None).cast(DATE_TYPE)
    }
