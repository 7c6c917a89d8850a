"""Row counts and control totals for job outputs, always read back from storage."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from tillmart.functions.missing import not_null
from tillmart.operators.rows import union_all
from tillmart.plans.run import STAGE_ZONES
from tillmart.plans.run_log import RunRecord
from tillmart.schema import (
    DATE_TYPE,
    DIMENSIONS,
    FEEDS,
    INVENTORY,
    MONEY_TOTAL,
    RECEIPTS,
    TARGETS,
    Dimension,
    Feed,
)
from tillmart.session import run_concurrently
from tillmart.sources.tables import Table
from tillmart.warehouse import Warehouse

# The column summed to produce the control total for each feed and sheet.
FEED_CONTROL_COLUMNS = {
    RECEIPTS: "saleamount",
    TARGETS: "totalgoal",
    INVENTORY: "stoctquantity",
}
SHEET_CONTROL_COLUMNS = {
    "cat_trans_daytime_dow": "no_of_transactions",
    "prod_sold_pcat_7days": "cumulative_number",
    "prod_sold_pgroup_7days": "cumulative_sum",
    "prod_sold_ptype_7days": "cumulative_sum",
    "prod_sold_total_7days": "cumulative_sum",
    "volume_pcat": "total_sold",
    "non_coffee_daytime": "total_sold",
    "percentage": "revenue",
    "netto_sales": "net_revenue",
    "customer_age": "no_of_customers",
    "customer_age_groups": "no_of_customers",
    "trans_with_registered_clients": "no_of_transactions_with_registered_customers",
    "loyalty_card_holders": "no_of_loyalty_card_holders",
    "transactions_loyalty_card": "no_of_transactions",
    "products_loyalty_card": "no_of_products",
    "prod_trans_gender": "no_of_products",
    "query_prod_trans_age_groups": "no_of_products",
    "prod_trans_gender_cat": "no_of_products",
    "prod_trans_age_g_cat": "no_of_products",
    "employee_trans_ratio": "ratio_earn_per_transaction_last_week",
    "employee_non_tea_coffee_ratio": "ratio_non_coffee_tea_chocolate_to_all_sold",
}

_DIMENSION_IDS = {"month_id", *(dimension.id for dimension in DIMENSIONS)}


def clean_zone_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total per clean table and date (null for targets)."""

    def compute_totals(feed: Feed) -> DataFrame:
        table = warehouse.clean(feed)
        date = col("date") if table.partition_by else lit(None).cast(DATE_TYPE)
        by_date = table.read().groupBy(_table_name(feed), date.alias("date"))
        return by_date.agg(
            _row_count(),
            F.sum(FEED_CONTROL_COLUMNS[feed]).cast("double").alias("total"),
        )

    return union_all(map(compute_totals, FEEDS))


def registered_clean_counts(warehouse: Warehouse) -> DataFrame:
    """Return row and date partition counts for each clean table, read through the catalog."""

    def compute_counts(feed: Feed) -> DataFrame:
        df = warehouse.spark.table(warehouse.catalog_name("clean", feed.name))
        date_count = count_distinct(struct("date")) if "date" in df.columns else lit(0)
        partition_count = date_count.cast("long").alias("partition_count")
        return df.agg(_table_name(feed), _row_count(), partition_count)

    return union_all(map(compute_counts, FEEDS))


def receipt_upload_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, units and sale amount of the clean receipts per upload and date."""
    amount = F.sum("saleamount").cast("double").alias("saleamount")
    by_upload = warehouse.clean(RECEIPTS).read().groupBy("uploadno", "date")
    return by_upload.agg(_row_count(), F.sum("quantity").alias("units"), amount)


def dimension_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row, distinct ID and null ID counts for each dimension."""

    def compute_counts(dimension: Dimension) -> DataFrame:
        df = warehouse.conform(dimension.name).read()
        return df.agg(
            _table_name(dimension),
            _row_count(),
            count_distinct(dimension.id).alias("id_count"),
            count_if(isnull(dimension.id)).alias("null_id_rows"),
        )

    return union_all(map(compute_counts, DIMENSIONS))


def fact_totals(warehouse: Warehouse) -> DataFrame:
    """Return each fact's row count, count of rows with a null dimension ID, and control total."""

    def compute_totals(feed: Feed) -> DataFrame:
        df = warehouse.conform(feed.name).read()
        has_null_id = ~not_null(
            *[name for name in df.columns if name in _DIMENSION_IDS]
        )
        return df.agg(
            _table_name(feed),
            _row_count(),
            count_if(has_null_id).alias("unlinked_rows"),
            F.sum(FEED_CONTROL_COLUMNS[feed]).cast("double").alias("total"),
        )

    return union_all(map(compute_totals, FEEDS))


def sheet_totals(sheets: Mapping[str, Table]) -> DataFrame:
    """Return the row count and exact control total for each published sheet."""

    def compute_totals(name: str) -> DataFrame:
        total = F.sum(col(SHEET_CONTROL_COLUMNS[name]).cast(MONEY_TOTAL)).alias("total")
        return sheets[name].read().agg(lit(name).alias("sheet"), _row_count(), total)

    return union_all(map(compute_totals, sheets))


def output_counts(warehouse: Warehouse, run: RunRecord) -> DataFrame:
    """Return the stage, zone, folder and row count of each run output, including empty ones."""
    spark = warehouse.spark
    metadata = [
        {"stage": stage, "zone": STAGE_ZONES[stage], "name": name, "folder": folder}
        for stage, outputs in run.outputs.items()
        for name, folder in outputs.items()
    ]

    def read_output(folder: str) -> DataFrame:
        table = Table(spark, f"{warehouse.root}/{folder}", columns={})
        return table.read().withColumn("folder", lit(folder))

    df = union_all(
        run_concurrently(
            spark, read_output, [entry["folder"] for entry in metadata]
        ).values()
    )
    counts = df.groupBy("folder").agg(_row_count())
    outputs = spark.createDataFrame(pa.Table.from_pylist(metadata))
    return outputs.join(counts, "folder", "left").fillna({"row_count": 0})


def stage_counts(warehouse: Warehouse, run: RunRecord) -> DataFrame:
    """Return each completed stage's output count, row count and the run that completed it."""
    finished_in = [
        when(col("stage") == stage, run_no) for stage, run_no in run.finished_in.items()
    ]
    by_stage = output_counts(warehouse, run).groupBy("stage")
    return by_stage.agg(
        coalesce(*finished_in).alias("finished_in_run"),
        count("*").cast("int").alias("outputs"),
        F.sum("row_count").alias("row_count"),
    )


def _table_name(source: Feed | Dimension) -> Column:
    return lit(source.name).alias("table_name")


def _row_count() -> Column:
    return count("*").alias("row_count")
