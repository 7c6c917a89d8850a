"""Streaming file sources. Files must be placed in the source folder atomically, by a rename."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    lower,
    struct,
    to_csv,
    translate,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillmart.operators.joins import lookup_join
from tillmart.operators.rows import missing_copies
from tillmart.schema import STRING, Columns, Feed, to_struct
from tillmart.sources import csv_files
from tillmart.sources.csv_files import CsvLayout
from tillmart.sources.scratch import materialize
from tillmart.sources.tables import Table
from tillmart.warehouse import Warehouse

INSPECTION_COLUMN = "_inspection"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(to_struct(columns))
        .parquet(folder)
    )


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    files_per_batch: int | None = None,
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Stream a feed's CSV files from ``folder`` and its subfolders.

    Malformed input never fails the query, as the failure would recur on every restart. Each record
    has the feed's typed columns, plus validation metadata in ``INSPECTION_COLUMN`` that
    ``for_each_batch`` uses to quarantine invalid records.
    """
    raw_df = csv_files.read_raw_records(
        _build_stream_reader(spark, files_per_batch), folder, feed, layout
    )
    rejection_reason = csv_files.rejection_reason(raw_df, feed)
    inspection = struct(
        col("_metadata.file_path").alias("file"),
        rejection_reason.alias("reason"),
        when(rejection_reason.isNotNull(), csv_files.record_to_csv(raw_df)).alias(
            "record"
        ),
        lit(",".join(csv_files.field_names(raw_df))).alias("header"),
    )
    return raw_df.select(
        *csv_files.typed_columns(raw_df, feed), inspection.alias(INSPECTION_COLUMN)
    )


def rejected_records_table(warehouse: Warehouse) -> Table:
    """Return the table of CSV records rejected by streams, with their source file and reason."""
    columns = dict.fromkeys(["file", "reason", "record"], STRING)
    return warehouse.table("quarantine", "stream_records", columns)


def quarantine_invalid_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Return the valid rows of a ``read_csv_stream`` batch and idempotently quarantine the rest.

    A file without the feed's header is rejected entirely, as its column order may differ.
    """
    data_columns = records.drop(INSPECTION_COLUMN).columns
    records = materialize(records, "records", bulky=True).select(
        *data_columns, f"{INSPECTION_COLUMN}.*"
    )
    normalized_record = translate(lower("record"), '"\ufeff\r\n', "")
    is_header = normalized_record.eqNullSafe(col("header"))
    headerless_files = records.groupBy("file").agg(
        (~bool_or(is_header)).alias("headless")
    )
    headerless_files = materialize(
        headerless_files.filter("headless"), "headless-files"
    )
    validated_df = lookup_join(
        records.filter(~is_header), headerless_files, ["file"]
    ).withColumns(
        {
            "reason": when(col("headless"), "wrong header").otherwise(col("reason")),
            "record": coalesce(
                "record", to_csv(struct(*data_columns), csv_files.WRITE_OPTIONS)
            ),
        }
    )
    rejected_df = validated_df.dropna(subset="reason").select(
        "file", "reason", "record"
    )
    if not rejected_df.isEmpty():
        rejected_records_table(warehouse).append_new(rejected_df, missing_copies)
    return validated_df.filter(col("reason").isNull()).select(data_columns)


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
