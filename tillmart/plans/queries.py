"""Queries that run load jobs on a history folder in a scratch warehouse and report the results.

Incremental jobs use uploads before ``cutoff`` as the initial load and all remaining uploads as
the increment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from tillmart import history
from tillmart.operators.rows import union_all
from tillmart.plans import adhoc, audit, clean_zone, conform, erasure, increments
from tillmart.plans.registration import register_tables
from tillmart.reports.publish import publish_report
from tillmart.schema import (
    CUSTOMER,
    FEEDS,
    INVENTORY,
    RECEIPTS,
    STAR_TABLES,
    TARGETS,
    Feed,
)
from tillmart.session import run_concurrently
from tillmart.sources.scratch import materialize
from tillmart.sources.tables import Table
from tillmart.star import stored
from tillmart.star.dimensions import build_dimension
from tillmart.warehouse import Warehouse

INCREMENT_START = dt.date(2024, 3, 1)
RETENTION_START = dt.date(2023, 10, 1)


def _build_clean_warehouse(spark: SparkSession, folder: str, *feeds: Feed) -> Warehouse:
    warehouse = Warehouse.scratch(spark)

    def load_feed(feed: Feed) -> Table:
        return clean_zone.store_feed(warehouse, feed, history.feed(spark, folder, feed))

    run_concurrently(spark, load_feed, feeds)
    return warehouse


def _build_and_publish_report(
    spark: SparkSession, folder: str, report: str
) -> dict[str, Table]:
    warehouse = Warehouse.scratch(spark)
    receipts = history.receipts(spark, folder)
    stored.write_dimensions(warehouse, receipts)
    stored.store_receipt_fact(warehouse, receipts)
    return publish_report(warehouse, report)


def _split_loads(df: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("uploaddate") < cutoff
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def _snapshot_date_counts(table: Table) -> DataFrame:
    """Materialize row counts per date so that later writes to the table do not affect them."""
    counts = (
        table.read()
        .groupBy(col("date").alias("day"))
        .agg(count("*").alias("rows_before"))
    )
    return materialize(counts, "counts")


def _join_before_counts(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    joined_df = after_df.join(before_df, col("date").eqNullSafe(col("day")), "left")
    return joined_df.fillna({"rows_before": 0})


def clean_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the receipt feed as stored in the clean zone, partitioned by trading date."""
    return _build_clean_warehouse(spark, folder, RECEIPTS).clean(RECEIPTS).read()


def clean_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pastry inventory feed as stored in the clean zone, partitioned by trading date."""
    return _build_clean_warehouse(spark, folder, INVENTORY).clean(INVENTORY).read()


def clean_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales target feed as stored in the clean zone."""
    return _build_clean_warehouse(spark, folder, TARGETS).clean(TARGETS).read()


def registered_table_counts(
    spark: SparkSession, folder: str, cutoff: dt.date = INCREMENT_START
) -> DataFrame:
    """Report the rows and dates visible in the catalog after the initial and incremental loads."""
    warehouse = Warehouse.scratch(spark)
    loads = {
        feed: _split_loads(history.feed(spark, folder, feed), cutoff) for feed in FEEDS
    }

    def load_and_count(pass_no: int) -> DataFrame:
        uploads = {feed: loads[feed][pass_no - 1] for feed in FEEDS}
        run_concurrently(
            spark,
            lambda feed: clean_zone.refresh_feed(warehouse, feed, uploads[feed]),
            FEEDS,
        )
        register_tables(warehouse)
        counts = audit.registered_clean_counts(warehouse)
        return counts.select(lit(pass_no).alias("pass_no"), "*")

    return union_all([materialize(load_and_count(1), "counts"), load_and_count(2)])


def refreshed_dates(
    spark: SparkSession, folder: str, cutoff: dt.date = INCREMENT_START
) -> DataFrame:
    """Compare clean receipts per date before and after an increment is applied and retried."""
    warehouse = Warehouse.scratch(spark)
    initial_df, increment_df = _split_loads(history.receipts(spark, folder), cutoff)
    table = clean_zone.store_feed(warehouse, RECEIPTS, initial_df)
    before_df = _snapshot_date_counts(table)
    clean_zone.refresh_feed(warehouse, RECEIPTS, increment_df)
    clean_zone.refresh_feed(warehouse, RECEIPTS, increment_df)
    by_date = table.read().groupBy("date")
    after_df = by_date.agg(
        count("*").alias("rows_after"),
        bool_or(col("uploaddate") >= cutoff).alias("touched"),
        F.sum("saleamount").cast("double").alias("saleamount"),
    )
    return _join_before_counts(after_df, before_df).select(
        "date", "rows_before", *after_df.columns[1:]
    )


def compacted_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare clean receipts per date before and after deduplication."""
    warehouse = _build_clean_warehouse(spark, folder, RECEIPTS)
    before_df = _snapshot_date_counts(warehouse.clean(RECEIPTS))
    by_date = clean_zone.compact_feed(warehouse, RECEIPTS).read().groupBy("date")
    after_df = by_date.agg(
        count("*").alias("rows_after"),
        F.sum("saleamount").cast("double").alias("saleamount"),
        F.max("uploaddate").alias("last_new_upload"),
    )
    return _join_before_counts(after_df, before_df).select(
        "date", "rows_before", *after_df.columns[1:]
    )


def loaded_dimension_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the five dimensions from the clean zone and return their row and ID counts."""
    warehouse = _build_clean_warehouse(spark, folder, RECEIPTS)
    conform.load_dimensions(warehouse)
    return audit.dimension_counts(warehouse)


def loaded_fact_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three fact tables from the clean zone and return their row counts and totals."""
    warehouse = _build_clean_warehouse(spark, folder, *FEEDS)
    conform.load_dimensions(warehouse)
    conform.load_facts(warehouse)
    return audit.fact_totals(warehouse)


def published_sales_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and control totals for the nine published sales report sheets."""
    totals = audit.sheet_totals(_build_and_publish_report(spark, folder, "sales"))
    return totals.withColumn("total", col("total").cast("double"))


def published_customer_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and control totals for the ten published customer report sheets."""
    totals = audit.sheet_totals(_build_and_publish_report(spark, folder, "customers"))
    return totals.withColumn("total", col("total").cast("long"))


def published_employee_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows of the two published employee report sheets."""
    column_names = ("sheet", "employee", "salesoutletno", "ratio", "datee")
    sheets = _build_and_publish_report(spark, folder, "employees")
    return union_all(
        table.read().select(lit(name), "*").toDF(*column_names)
        for name, table in sheets.items()
    )


def starter_question_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the example SQL script for analysts and return each result's row count and columns."""
    warehouse = _build_clean_warehouse(spark, folder, *FEEDS)
    conform.load_dimensions(warehouse)
    conform.load_facts(warehouse)
    results = adhoc.run_script(
        warehouse, adhoc.starter_questions(), f"{warehouse.root}/answers"
    )
    return union_all(
        table.read().agg(
            lit(name).alias("statement"),
            count("*").alias("row_count"),
            lit(",".join(table.columns)).alias("column_names"),
        )
        for name, table in results.items()
    )


def merged_receipt_lines(
    spark: SparkSession, folder: str, cutoff: dt.date = INCREMENT_START
) -> DataFrame:
    """Return the receipt lines after an incremental merge, each with the load that inserted it."""
    warehouse = Warehouse.scratch(spark)
    initial_df, increment_df = _split_loads(history.receipts(spark, folder), cutoff)
    increments.merge_receipt_lines(warehouse, initial_df, 1)
    increments.merge_receipt_lines(warehouse, increment_df, 2)
    return increments.current_receipt_fact(warehouse)


def upserted_customers(
    spark: SparkSession, folder: str, cutoff: dt.date = INCREMENT_START
) -> DataFrame:
    """Return the current row per customer, with the increment's upsert action."""
    warehouse = Warehouse.scratch(spark)
    initial_df, increment_df = _split_loads(history.receipts(spark, folder), cutoff)
    increments.upsert_customers(warehouse, initial_df, 1)
    upserted_df = increments.upsert_customers(warehouse, increment_df, 2).read()
    return upserted_df.select(
        *STAR_TABLES[CUSTOMER.name], increments.upsert_action(2).alias("action")
    )


def upserted_pastry_counts(
    spark: SparkSession, folder: str, cutoff: dt.date = INCREMENT_START
) -> DataFrame:
    """Return the current count per outlet, pastry and date, with the increment's upsert action."""
    warehouse = Warehouse.scratch(spark)
    initial_df, increment_df = _split_loads(history.inventory(spark, folder), cutoff)
    increments.upsert_pastry_counts(warehouse, initial_df, 1)
    upserted_df = increments.upsert_pastry_counts(warehouse, increment_df, 2).read()
    return upserted_df.select(
        *INVENTORY.columns, increments.upsert_action(2).alias("action")
    )


def erased_customer_details(
    spark: SparkSession, folder: str, cutoff: dt.date = RETENTION_START
) -> DataFrame:
    """Return the customer attributes left on the receipts after erasing lapsed customers' PII."""
    warehouse = _build_clean_warehouse(spark, folder, RECEIPTS)
    warehouse.conform(CUSTOMER.name).replace(
        build_dimension(warehouse.feed(RECEIPTS), CUSTOMER)
    )
    erasure.erase_lapsed_customers(warehouse, cutoff)
    receipts = warehouse.clean(RECEIPTS).read()
    receipts = erasure.with_lapsed(
        receipts, erasure.active_customers(receipts, cutoff), cutoff
    )
    by_customer_version = receipts.groupBy(
        CUSTOMER.key, *CUSTOMER.attributes, col("lapsed").alias("erased")
    )
    return by_customer_version.agg(count("*").alias("row_count"))
