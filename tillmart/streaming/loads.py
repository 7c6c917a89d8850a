"""Streaming ingestion of feed rows into the clean zone and new lines into the receipt fact."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillmart.operators.rows import missing_copies
from tillmart.plans.increments import merge_receipt_lines
from tillmart.schema import RECEIPTS, SALE, STRING, Feed
from tillmart.streaming.batches import MicroBatch, for_each_batch, prune_columns
from tillmart.warehouse import Warehouse, with_trading_date


def ingest_feed(
    warehouse: Warehouse,
    arrivals: DataFrame,
    every: str | None = None,
    feed: Feed = RECEIPTS,
) -> StreamingQuery:
    """Append each incoming row to the feed's clean table exactly once.

    Spark's file sink would hide files from other writers when the table is read. Appending plain
    files instead lets batch loads, compaction and the catalog use the same table between batches.
    """
    process_batch = partial(append_batch, warehouse, feed)
    return for_each_batch(
        arrivals, process_batch, warehouse, f"clean_{feed.name}", every
    )


def append_batch(warehouse: Warehouse, feed: Feed, batch: MicroBatch) -> None:
    """Append a batch. On replay, append only the rows that have not been written yet."""
    table = warehouse.clean(feed).with_columns(batch_tag=STRING)
    tagged_df = with_trading_date(batch.rows, feed).withColumn(
        "batch_tag", lit(batch.tag)
    )
    if batch.is_replay:
        is_same_batch = col("batch_tag") == batch.tag
        table.append_new(
            tagged_df,
            lambda new, stored: missing_copies(new, stored.filter(is_same_batch)),
        )
    else:
        table.append(tagged_df, feed.repetitive)


def keep_receipt_fact(
    warehouse: Warehouse, receipts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append new sale lines to the current receipt fact, skipping duplicates."""

    def merge_batch(batch: MicroBatch) -> None:
        merge_receipt_lines(warehouse, batch.rows, batch.number)

    return for_each_batch(
        prune_columns(receipts, *SALE), merge_batch, warehouse, RECEIPTS.name, every
    )
