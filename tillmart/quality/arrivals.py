"""Data quality checks for late-arriving records, duplicate uploads and missing data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    isnull,
    lead,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillmart.functions.missing import not_null
from tillmart.operators.joins import lookup_join
from tillmart.schema import INVENTORY, RECEIPTS, SALE, UPLOAD, Feed
from tillmart.sources.scratch import materialize

# Outlets deliver once a week, so anything older has missed its delivery.
LATE_AFTER_DAYS = 7


def late_arrivals(
    receipts: DataFrame, inventory: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Return total and late record counts and the max and mean delay in days per feed and outlet.

    Delay is measured from a record's trading date to its first upload; re-uploads are ignored.
    The maximum delay gives the lookback window that a refresh needs.
    """
    delay = col("delay")

    def profile_delays(
        feed_name: str, df: DataFrame, dedup_columns: Iterable[str]
    ) -> DataFrame:
        return (
            df.filter(not_null("transactiondate"))
            .groupBy(*dedup_columns)
            .agg(date_diff(F.min("uploaddate"), "transactiondate").alias("delay"))
            .groupBy(lit(feed_name).alias("table_name"), "salesoutletno")
            .agg(
                count("*").alias("record_count"),
                count_if(delay > late_after_days).alias("late_count"),
                F.max(delay).alias("max_delay_days"),
                (F.sum(delay) / count("*")).alias("mean_delay_days"),
            )
        )

    receipt_delays_df = profile_delays(RECEIPTS.name, receipts, SALE)
    return receipt_delays_df.unionByName(
        profile_delays(INVENTORY.name, inventory, INVENTORY.file_columns)
    )


def resent_uploads(df: DataFrame, feed: Feed) -> DataFrame:
    """Find uploads that duplicate an earlier one, ignoring row order, and identify the original.

    Files are compared by their row count and the sum of their rows' 64-bit hashes. This shuffles
    only one narrow row per upload and avoids pairwise file comparisons.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr for name in feed.file_columns for expr in (col(name), isnull(name))
    ]
    uploads_df = df.groupBy("uploadno").agg(
        F.min("uploaddate").alias("uploaddate"),
        count("*").alias("row_count"),
        F.sum(xxhash64(*hash_inputs).cast("decimal(38, 0)")).alias("checksum"),
    )
    uploads_df = materialize(uploads_df, "uploads")
    fingerprint_columns = ["row_count", "checksum"]
    first_upload = min_by("uploadno", struct("uploaddate", "uploadno")).alias("copy_of")
    originals_df = uploads_df.groupBy(*fingerprint_columns).agg(
        first_upload, count("*").alias("times")
    )
    return (
        lookup_join(
            uploads_df,
            originals_df.filter(col("times") > 1),
            fingerprint_columns,
            "inner",
        )
        .filter(col("uploadno") != col("copy_of"))
        .select(lit(feed.name).alias("table_name"), *UPLOAD, "copy_of", "row_count")
    )


def receipt_gaps(receipts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find date ranges with no receipts between two trading days of an outlet.

    ``days_with_pastry_sales`` counts the days in a gap on which the inventory feed shows sales.
    If positive, the outlet was open and a receipt file is missing; if zero, it was probably closed.
    """
    keys = ["salesoutletno", "transactiondate"]
    transaction_date = col("transactiondate")
    receipt_days_df = receipts.select(*keys, lit(True).alias("rung_up"))
    activity_df = receipt_days_df.union(
        inventory.filter(col("soldquantity") > 0).select(*keys, lit(False))
    )
    active_days_df = (
        activity_df.filter(not_null(*keys))
        .groupBy(*keys)
        .agg(bool_or("rung_up").alias("rung_up"))
    )
    outlet_window = Window.partitionBy("salesoutletno")
    last_receipt_date = F.max(when(col("rung_up"), transaction_date)).over(
        outlet_window.orderBy(transaction_date)
    )
    next_receipt_date = lead("traded").over(outlet_window.orderBy("traded"))
    return (
        active_days_df.withColumn("traded", last_receipt_date)
        .groupBy("salesoutletno", "traded")
        .agg(count_if(~col("rung_up")).alias("days_with_pastry_sales"))
        .select(
            "salesoutletno",
            date_add("traded", 1).alias("first_day"),
            date_sub(next_receipt_date, 1).alias("last_day"),
            (date_diff(next_receipt_date, "traded") - 1).alias("day_count"),
            "days_with_pastry_sales",
        )
        .filter(col("day_count") > 0)
    )
