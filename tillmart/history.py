"""Readers for feed history, the input to all ``queries`` modules.

A history folder contains one ``<table>.parquet`` per feed or log. The three feeds can also be
read from the clean zone of a loaded warehouse by passing its root folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart import schema
from tillmart.schema import Columns, Feed
from tillmart.warehouse import Warehouse


def _read_table(
    spark: SparkSession, folder: str, name: str, columns: Columns
) -> DataFrame:
    return spark.read.schema(schema.to_struct(columns)).parquet(
        f"{folder}/{name}.parquet"
    )


def feed(spark: SparkSession, folder: str, feed_spec: Feed) -> DataFrame:
    """Read all uploaded rows of a feed, including duplicates."""
    warehouse = Warehouse(spark, folder)
    if warehouse.clean(feed_spec).exists():
        return warehouse.feed(feed_spec)
    return _read_table(spark, folder, feed_spec.name, feed_spec.columns)


def receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Read receipt lines with their staff, customer, product, outlet and date attributes."""
    return feed(spark, folder, schema.RECEIPTS)


def targets(spark: SparkSession, folder: str) -> DataFrame:
    """Read monthly revenue goals per outlet."""
    return feed(spark, folder, schema.TARGETS)


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Read daily pastry counts per outlet and product."""
    return feed(spark, folder, schema.INVENTORY)


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw text lines of uploads that have not been ingested yet."""
    return _read_table(spark, folder, "landing_lines", schema.LANDING_LINES)


def upload_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log of file upload notifications."""
    return _read_table(spark, folder, "upload_log", schema.UPLOAD_LOG)
