"""Validation and ingestion queries over a history folder's upload log and landing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart import history
from tillmart.landing import deliveries, discovery, ingest
from tillmart.schema import INVENTORY, RECEIPTS, TARGETS, UPLOAD, Feed
from tillmart.warehouse import Warehouse


def _load_accepted_rows(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    table = ingest.ingest_lines(warehouse, history.landing_lines(spark, folder), feed)
    data_columns = [
        name for name in warehouse.clean(feed).columns if name not in UPLOAD
    ]
    return table.read().select("uploadno", "lineno", *data_columns)


def delivery_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each delivery has its three required files and list any that are missing."""
    return deliveries.check_delivery_readiness(history.upload_log(spark, folder))


def discovered_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns and inferred types of the uploaded files."""
    return discovery.discover_columns(history.landing_lines(spark, folder))


def accepted_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uploaded receipt lines that pass validation, as loaded into the clean zone."""
    return _load_accepted_rows(spark, folder, RECEIPTS)


def accepted_inventory_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uploaded pastry counts that pass validation, as loaded into the clean zone."""
    return _load_accepted_rows(spark, folder, INVENTORY)


def accepted_target_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uploaded targets that pass validation, as loaded into the clean zone."""
    return _load_accepted_rows(spark, folder, TARGETS)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uploaded lines that fail validation, with their rejection reasons."""
    lines = history.landing_lines(spark, folder)
    return ingest.quarantine_lines(Warehouse.scratch(spark), lines).read()
