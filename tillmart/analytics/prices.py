"""Sales impact of price changes and of promotions starting or ending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from tillmart.functions.missing import not_null
from tillmart.functions.numbers import ratio, sum_or_zero
from tillmart.sources.scratch import materialize
from tillmart.star.dimensions import product_history
from tillmart.star.facts import sale_lines

COMPARISON_WINDOW_DAYS = 28

_PRODUCT_DAY_KEY = ["productno", "transactiondate"]


def compute_price_change_effects(
    receipts: DataFrame, days: int = COMPARISON_WINDOW_DAYS
) -> DataFrame:
    """Compare a product's units and revenue over ``days`` days before and after each change.

    The after period includes the change date. ``lift`` is the product's unit growth relative to
    all other products, which controls for seasonality and new outlets. Sale lines are aggregated
    per product and day first, so downstream size is bounded by the number of products and dates.
    """
    grouped_lines = sale_lines(receipts.filter(not_null(*_PRODUCT_DAY_KEY))).groupBy(
        *_PRODUCT_DAY_KEY
    )
    aggregates = [
        sum_or_zero("quantity").alias("units"),
        F.sum("saleamount").alias("revenue"),
    ]
    daily_df = materialize(grouped_lines.agg(*aggregates), "product-days")
    totals_df = daily_df.groupBy("transactiondate").agg(
        F.sum("units").alias("menu_units")
    )

    changes_df = _detect_price_changes(product_history(receipts))
    date_spine_df = changes_df.withColumn(
        "day_no", explode(sequence(lit(-days), lit(days - 1)))
    )
    date_spine_df = date_spine_df.withColumn(
        "transactiondate", date_add("change_date", "day_no")
    )
    sales_df = date_spine_df.join(daily_df, _PRODUCT_DAY_KEY, "left").join(
        totals_df, "transactiondate", "left"
    )

    def sum_before(measure: str) -> Column:
        return sum_or_zero(when(col("day_no") < 0, col(measure)))

    def sum_after(measure: str) -> Column:
        return sum_or_zero(when(col("day_no") >= 0, col(measure)))

    baseline_growth = ratio(
        sum_after("menu_units") - sum_after("units"),
        sum_before("menu_units") - sum_before("units"),
    )
    return sales_df.groupBy(changes_df.columns).agg(
        sum_before("units").alias("units_before"),
        sum_after("units").alias("units_after"),
        sum_before("revenue").cast("double").alias("revenue_before"),
        sum_after("revenue").cast("double").alias("revenue_after"),
        ratio(ratio(sum_after("units"), sum_before("units")), baseline_growth).alias(
            "lift"
        ),
    )


def _detect_price_changes(versions: DataFrame) -> DataFrame:
    """Return product versions whose retail price or promotion flag differs from the previous one."""
    price = col("currentretailprice")
    promo = col("ispromoitem")
    pricing = struct(price.alias("price"), promo.alias("promo"))
    previous_pricing = lag(pricing).over(
        Window.partitionBy("productno").orderBy("version_no")
    )
    lagged_df = versions.withColumns({"old": previous_pricing, "new": pricing})
    return lagged_df.filter(col("old") != col("new")).select(
        "productno",
        col("valid_from").alias("change_date"),
        col("old.price").alias("old_price"),
        col("new.price").alias("new_price"),
        col("old.promo").alias("old_promo"),
        col("new.promo").alias("new_promo"),
    )
