"""Emit the start signal for a warehouse run once all files of a delivery have arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    call_function,
    col,
    forall,
    isnotnull,
    least,
    lit,
    struct,
    unix_micros,
    when,
    zip_with,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tillmart.functions.keys import serial_bucket
from tillmart.landing.deliveries import get_first_arrivals
from tillmart.schema import TIMESTAMP, INT, LONG, OBJECT_KEYS
from tillmart.sources.keyed_tables import KeyedTable
from tillmart.sources.scratch import materialize
from tillmart.sources.tables import Table
from tillmart.streaming.batches import MicroBatch, for_each_batch
from tillmart.warehouse import Warehouse

_DELIVERY_KEY = ["bucket", "deliveryno"]


def deliveries_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each required file's first arrival time per delivery, null if pending."""
    columns = {"bucket": INT, "deliveryno": LONG, "arrivals": ArrayType(TIMESTAMP)}
    return KeyedTable(
        warehouse.table("live", "deliveries", columns, *_DELIVERY_KEY), _DELIVERY_KEY
    )


def start_signals_table(warehouse: Warehouse) -> Table:
    """Return the table of first arrival and completion times, one row per complete delivery."""
    time_columns = {
        "first_file_at": TIMESTAMP,
        "ready_at": TIMESTAMP,
        "wait_seconds": LONG,
    }
    columns = {"deliveryno": LONG, **time_columns, "bucket": INT}
    return warehouse.table("live", "start_signals", columns, "bucket")


def signal_deliveries(
    warehouse: Warehouse,
    notices: DataFrame,
    every: str | None = None,
    required: Sequence[str] = OBJECT_KEYS,
) -> StreamingQuery:
    """Upsert a start signal for each delivery once all required files have a notification.

    Notifications can be arbitrarily late, so delivery state can never be evicted. It is stored in
    a table, and each batch reads only the relevant part. A late notification corrects a signal's
    timestamps but never creates a duplicate signal.
    """
    deliveries = deliveries_table(warehouse)

    def merge_earliest_arrivals(old: Column, new: Column) -> Column:
        earliest_times = zip_with(
            old["arrivals"], new["arrivals"], lambda a, b: least(a, b)
        )
        return when(old.isNull(), new).otherwise(
            struct(earliest_times.alias("arrivals"))
        )

    def upsert_signals(batch: MicroBatch) -> None:
        updates = get_first_arrivals(batch.rows, required)
        updates = materialize(
            updates.withColumn("bucket", serial_bucket("deliveryno")), "arrivals"
        )
        affected_df = (
            deliveries.merge(updates, merge_earliest_arrivals)
            .near(updates)
            .join(updates, deliveries.keys, "semi")
        )
        start_signals_table(warehouse).upsert(
            materialize(_build_start_signals(affected_df), "signals"), _DELIVERY_KEY
        )

    required_notices = notices.filter(col("objectkey").isin(*required))
    return for_each_batch(
        required_notices, upsert_signals, warehouse, "deliveries", every
    )


def _build_start_signals(deliveries: DataFrame) -> DataFrame:
    first_file_at = array_min("arrivals")
    ready_at = array_max("arrivals")
    wait_seconds = call_function(
        "div", unix_micros(ready_at) - unix_micros(first_file_at), lit(1_000_000)
    )
    return deliveries.filter(forall("arrivals", isnotnull)).select(
        *_DELIVERY_KEY,
        first_file_at.alias("first_file_at"),
        ready_at.alias("ready_at"),
        wait_seconds.alias("wait_seconds"),
    )
