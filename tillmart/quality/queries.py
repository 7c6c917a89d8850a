"""Data quality queries over the feeds in a history folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart import history
from tillmart.operators.rows import union_all
from tillmart.quality import arrivals, keys, receipts
from tillmart.schema import INVENTORY, RECEIPTS


def receipt_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per rule, the receipt rows that would distort the reports or be excluded from them."""
    return receipts.rule_failures(history.receipts(spark, folder))


def receipt_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null, placeholder and approximate distinct counts for each receipt column."""
    return receipts.column_profile(history.receipts(spark, folder))


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find dimension keys with multiple versions and the attributes that differ between them."""
    return keys.key_conflicts(history.receipts(spark, folder))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find inventory and target keys with no matching dimension row."""
    return keys.orphan_keys(
        history.receipts(spark, folder),
        history.targets(spark, folder),
        history.inventory(spark, folder),
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return arrival delay statistics for each outlet's receipts and pastry counts."""
    return arrivals.late_arrivals(
        history.receipts(spark, folder), history.inventory(spark, folder)
    )


def fact_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how dimension join fan-out inflates fact rows and revenue per outlet and month."""
    return keys.fact_inflation(history.receipts(spark, folder))


def resent_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate uploads of receipt and inventory files."""
    feeds = (RECEIPTS, INVENTORY)
    return union_all(
        arrivals.resent_uploads(history.feed(spark, folder, feed), feed)
        for feed in feeds
    )


def receipt_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each outlet's receipt dates and whether its pastry counts show it was open."""
    return arrivals.receipt_gaps(
        history.receipts(spark, folder), history.inventory(spark, folder)
    )
