"""The clean zone: all source rows, stored unchanged as Parquet partitioned by trading date."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from tillmart.operators.compact_rows import TextColumnPacker
from tillmart.operators.joins import lookup_join
from tillmart.operators.rows import missing_copies
from tillmart.schema import FEEDS, BOOLEAN, LONG, UPLOAD, Feed
from tillmart.session import run_concurrently
from tillmart.sources import absorbed_uploads, csv_files
from tillmart.sources.csv_files import CsvLayout
from tillmart.sources.scratch import materialize, scratch_scope
from tillmart.sources.sizes import compute_num_partitions
from tillmart.sources.tables import Table
from tillmart.warehouse import Warehouse, with_trading_date

# Target rows per file when compacting a date partition. Each file is written by one task.
ROWS_PER_FILE = 2_000_000

# Smaller date partitions share a task, up to about this many rows.
ROWS_PER_TASK = 100_000


def load_clean_zone(
    warehouse: Warehouse,
    input_folder: str,
    keep_history: bool = False,
    layout: CsvLayout = CsvLayout(),
) -> dict[str, Table]:
    """Load the three CSV feeds from ``input_folder``, writing nothing if any is missing.

    The input overwrites the zone, or is appended with ``keep_history``. Both modes are idempotent
    and read the files once, apart from a small sample. If the zone already has data, all three
    feeds are fully parsed before any write, so a malformed file leaves it unchanged.
    """
    spark = warehouse.spark
    csv_files.require_feeds(spark, input_folder)
    write = refresh_feed if keep_history else store_feed
    feed_dfs = {
        feed: csv_files.read_feed(spark, input_folder, feed, layout) for feed in FEEDS
    }

    def stage_feed(feed: Feed) -> DataFrame:
        return materialize(feed_dfs[feed], feed.name, bulky=True)

    with scratch_scope(spark):
        if any(warehouse.clean(feed).is_started() for feed in FEEDS):
            feed_dfs = run_concurrently(spark, stage_feed, FEEDS)
        tables = run_concurrently(
            spark, lambda feed: write(warehouse, feed, feed_dfs[feed]), FEEDS
        )
    return {feed.name: table for feed, table in tables.items()}


def store_feed(warehouse: Warehouse, feed: Feed, rows: DataFrame) -> Table:
    """Overwrite a feed's clean table with ``rows``."""
    with scratch_scope(warehouse.spark):
        return warehouse.clean(feed).replace(
            with_trading_date(rows, feed), feed.repetitive
        )


def refresh_feed(warehouse: Warehouse, feed: Feed, uploads: DataFrame) -> Table:
    """Append complete uploads to a clean table as new files in the affected date partitions.

    Existing files are never replaced, so an interruption loses no data. Only row copies missing
    from the table are appended, so a retry completes a partial write and is otherwise a no-op,
    even after compaction.
    """

    def exclude_existing(df: DataFrame, existing_df: DataFrame) -> DataFrame:
        date_range = df.agg(
            *[agg("uploaddate").cast("string") for agg in (F.min, F.max)]
        ).first()
        # Parquet statistics let this filter skip older uploads without reading their rows.
        overlap_df = existing_df.filter(col("uploaddate").between(*date_range))
        return missing_copies(df, overlap_df) if overlap_df.count() else df

    table = warehouse.clean(feed)
    with scratch_scope(warehouse.spark):
        incoming_df = absorbed_uploads.exclude_absorbed(
            table, with_trading_date(uploads, feed)
        )
        return table.append_new(incoming_df, exclude_existing)


def compact_feed(
    warehouse: Warehouse,
    feed: Feed,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
) -> Table:
    """Deduplicate rows, keeping the earliest upload, and merge each partition's small files.

    Duplicates always share a date, so a large table can be compacted one date range at a time.
    Compacted files are flagged, and partitions with no new files are skipped.
    """
    table = warehouse.clean(feed)
    if not table.partition_by:
        raise ValueError(
            f"{feed.name} restates its rows on purpose and has no dates to compact"
        )
    needs_compaction = col("compacted").isNull()
    if start_date:
        needs_compaction &= col("date") >= start_date
    if end_date:
        needs_compaction &= col("date") <= end_date
    flagged_table = table.with_columns(compacted=BOOLEAN)
    with scratch_scope(warehouse.spark):
        uncompacted_df = flagged_table.read().filter(needs_compaction)
        absorbed_uploads.record(table, uncompacted_df)
        flagged_table.rewrite(flagged_table.touched_by(uncompacted_df), first_uploads)
    return table


def first_uploads(rows: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Return each distinct row of a clean table with its earliest upload, flagged as compacted.

    A single shuffle co-locates both duplicates and the rows of each output file. The upload date
    and number are packed into one decimal, which lets Spark avoid a sort-based aggregation. Files
    get consecutive IDs and are assigned round-robin, so no task has to hold many of them.
    """
    packer = TextColumnPacker(rows)
    num_partitions = compute_num_partitions(
        rows.sparkSession, rows.count(), min(rows_per_file, ROWS_PER_TASK)
    )
    rows = packer.join(rows)
    dedup_cols = rows.drop(*UPLOAD, "compacted").columns
    rows = rows.withColumn("day", struct("date"))
    file_counts = rows.groupBy("day").agg(
        ceil(count("*") / rows_per_file).alias("files")
    )
    file_counts = file_counts.withColumn(
        "last_file", F.sum("files").over(Window.orderBy("day"))
    )
    file_id = (col("last_file") - pmod(xxhash64(*dedup_cols), "files")).cast("int")
    rows = lookup_join(rows, file_counts, ["day"]).withColumn("file", file_id)
    shuffled_df = rows.select("file", *dedup_cols, *UPLOAD).repartitionById(
        num_partitions, "file"
    )

    base = lit(Decimal(2**64))
    earliest = col("first")
    packed_upload = unix_date("uploaddate") * base + col("uploadno") + Decimal(2**63)
    unpacked_cols = {
        "uploadno": (pmod(earliest, base) - Decimal(2**63)).cast(LONG),
        "uploaddate": date_from_unix_date(
            ((earliest - pmod(earliest, base)) / base).cast("int")
        ),
        "compacted": lit(True),
    }
    deduped_df = shuffled_df.groupBy("file", *dedup_cols).agg(
        F.min(packed_upload).alias("first")
    )
    return packer.split(deduped_df.withColumns(unpacked_cols).drop("file", "first"))
