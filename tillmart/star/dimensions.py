"""Dimension tables, built from the distinct rows of each group of receipt columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from tillmart.functions.keys import surrogate_key
from tillmart.functions.missing import not_null
from tillmart.functions.people import birth_year
from tillmart.operators.rows import max_per_key
from tillmart.schema import CUSTOMER, DATE, STAR_NAMES, Dimension

Dimensions = Mapping[Dimension, DataFrame]

# Columns tracked by the product history, in tie-breaking order for conflicts within a day.
PRODUCT_STATE_COLUMNS = (
    "currentretailprice",
    "currentwholesaleprice",
    "ispromoitem",
    "productcategory",
)


def versions(receipts: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct combinations of a dimension's key and attributes, with feed column names.

    Birth years are compared as numbers, so ``' 1990'`` and ``'1990'`` are the same version.
    """
    typed_df = (
        receipts.withColumn("birthyear", birth_year())
        if dimension is CUSTOMER
        else receipts
    )
    return typed_df.select(dimension.key, *dimension.attributes).distinct()


def get_version_order_columns(dimension: Dimension) -> list[str]:
    """Return the columns that order a key's versions: sale date, upload, then attribute values."""
    recency_cols = ["transactiondate", "uploaddate", "uploadno"]
    return [
        name for name in (*recency_cols, *dimension.attributes) if name != dimension.key
    ]


def latest_versions(receipts: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each non-null key with the ``get_version_order_columns`` values of its latest row."""
    valid_df = receipts.filter(not_null(dimension.key)).withColumn(
        "birthyear", birth_year()
    )
    return max_per_key(valid_df, [dimension.key], get_version_order_columns(dimension))


def build_dimension(
    receipts: DataFrame,
    dimension: Dimension,
    latest_only: bool = False,
    make_id: Callable[[str], Column] = surrogate_key,
) -> DataFrame:
    """Build a dimension table. All versions of a key share one id, and a null key has a null id."""
    df = (latest_versions if latest_only else versions)(receipts, dimension)
    id_col = make_id(dimension.key).alias(dimension.id)
    df = df.select(dimension.key, *dimension.attributes, id_col)
    if dimension is DATE:
        df = df.withColumn("month_id", make_id("monthname"))
    else:
        df = df.withColumn(dimension.key, col(dimension.key).cast("string"))
    return df.withColumnsRenamed(STAR_NAMES)


def product_history(receipts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's prices, promotion flag and category.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the
    latest). Receipts are reduced to one state per product and day before any window function runs.
    """
    date_col = "transactiondate"
    valid_df = receipts.filter(not_null("productno", date_col))
    daily_df = max_per_key(valid_df, ["productno", date_col], PRODUCT_STATE_COLUMNS)
    window = Window.partitionBy("productno").orderBy(date_col)
    state = struct(*PRODUCT_STATE_COLUMNS)
    flagged_df = daily_df.withColumn(
        "changed", ~state.eqNullSafe(lag(state).over(window))
    )
    return flagged_df.filter("changed").select(
        "productno",
        row_number().over(window).alias("version_no"),
        *PRODUCT_STATE_COLUMNS,
        col(date_col).alias("valid_from"),
        lead(date_col).over(window).alias("valid_to"),
    )
