"""Build individual star schema tables from a history folder, write them and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart import history, schema
from tillmart.plans.summaries import store_summary
from tillmart.schema import Dimension
from tillmart.star import dimensions, facts, stored
from tillmart.warehouse import Warehouse


def _materialize_table(name: str, df: DataFrame) -> DataFrame:
    return Warehouse.scratch(df.sparkSession).conform(name).replace(df).read()


def _materialize_dimension(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    receipts = history.receipts(spark, folder)
    return _materialize_table(
        dimension.name, dimensions.build_dimension(receipts, dimension)
    )


def _build_all_dimensions(spark: SparkSession, folder: str) -> dimensions.Dimensions:
    receipts = history.receipts(spark, folder)
    return {
        dimension: dimensions.build_dimension(receipts, dimension)
        for dimension in schema.DIMENSIONS
    }


def staff_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return all versions of each staff member."""
    return _materialize_dimension(spark, folder, schema.STAFF)


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return all versions of each customer."""
    return _materialize_dimension(spark, folder, schema.CUSTOMER)


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return all versions of each product."""
    return _materialize_dimension(spark, folder, schema.PRODUCT)


def outlet_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return all versions of each outlet that has receipts."""
    return _materialize_dimension(spark, folder, schema.OUTLET)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return all trading days with the calendar attributes recorded by the tills."""
    return _materialize_dimension(spark, folder, schema.DATE)


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return dated versions of each product's prices, promotion flag and category."""
    receipts = history.receipts(spark, folder)
    return store_summary(Warehouse.scratch(spark), receipts, "product_history").read()


def receipt_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return receipt lines with surrogate keys, duplicated for each matching dimension row."""
    warehouse = Warehouse.scratch(spark)
    receipts = history.receipts(spark, folder)
    stored.write_dimensions(warehouse, receipts)
    return stored.store_receipt_fact(warehouse, receipts).read()


def target_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per target with surrogate keys, so that goals can be summed."""
    fact = facts.build_target_fact(
        history.targets(spark, folder), _build_all_dimensions(spark, folder)
    )
    return _materialize_table(schema.TARGETS.name, fact)


def daily_target_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return targets at the conform zone's grain: one per date row with the same month name."""
    fact = facts.daily_target_fact(
        history.targets(spark, folder), _build_all_dimensions(spark, folder)
    )
    return _materialize_table(schema.TARGETS.name, fact)


def inventory_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return pastry counts with surrogate keys, duplicated for each matching dimension row."""
    fact = facts.inventory_fact(
        history.inventory(spark, folder), _build_all_dimensions(spark, folder)
    )
    return _materialize_table(schema.INVENTORY.name, fact)
