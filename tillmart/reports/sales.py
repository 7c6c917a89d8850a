"""Sales report: product sales over time.

Each sheet pre-aggregates lines by date and product. The result is bounded by the number of dates
and products, so downstream joins, windows and sorts stay small regardless of the chain's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    desc_nulls_last,
    lit,
    when,
)

from tillmart.functions.numbers import ratio_to_cents
from tillmart.schema import DATE, MONEY_TOTAL, PRODUCT
from tillmart.star.model import StarSchema, aggregate_measures, weight_by_copies

# Product categories excluded from the non-coffee sheets.
COFFEE_CATEGORIES = ("Coffee", "Coffee beans")
ROLLING_DATES = 7


def sheets(star: StarSchema) -> dict[str, DataFrame]:
    """Return the nine sheets by name, using a single fact table scan."""
    star = star.summarised(DATE.id, PRODUCT.id, "day_time")
    return {
        "cat_trans_daytime_dow": sales_by_weekday_and_time(star),
        "prod_sold_pcat_7days": rolling_lines_by_category(star),
        "prod_sold_pgroup_7days": rolling_lines_by_group(star),
        "prod_sold_ptype_7days": rolling_lines_by_type(star),
        "prod_sold_total_7days": rolling_lines_by_product(star),
        "volume_pcat": units_by_serving_size(star),
        "non_coffee_daytime": non_coffee_units_by_time(star),
        "percentage": non_coffee_daily_shares(star),
        "netto_sales": daily_list_margins(star),
    }


def sales_by_weekday_and_time(star: StarSchema) -> DataFrame:
    """Aggregate lines, units and revenue by product category, weekday and daypart."""
    category = col("productcategory").alias("product_category")
    weekday = col("dayofweekname").alias("dayofweek")
    lines = _daily_product_totals(
        star, [category], "inner", day=weekday, keep=["day_time"]
    )
    return (
        aggregate_measures(lines, "product_category", "dayofweek", "day_time")
        .select(
            "product_category",
            "dayofweek",
            "day_time",
            col("lines").alias("no_of_transactions"),
            col("units").alias("no_of_products"),
            col("revenue").cast("double").alias("saleamount"),
        )
        .orderBy(asc_nulls_last("dayofweek"), asc_nulls_last("day_time"))
    )


def rolling_lines_by_category(star: StarSchema) -> DataFrame:
    """Count daily lines by product category, with a rolling sum over its last seven sale dates."""
    return _rolling_lines(star, "productcategory").toDF(
        "category_of_product",
        "number_of_product_sold_from_category",
        "date",
        "cumulative_number",
    )


def rolling_lines_by_group(star: StarSchema) -> DataFrame:
    """Count daily lines by product group, with a rolling sum over its last seven sale dates."""
    return _rolling_lines(star, "productgroup").toDF(
        "group_of_product",
        "number_of_product_sold_from_group",
        "date",
        "cumulative_sum",
    )


def rolling_lines_by_type(star: StarSchema) -> DataFrame:
    """Count daily lines by product type, with a rolling sum over its last seven sale dates."""
    return _rolling_lines(star, "producttype").toDF(
        "group_of_type", "number_of_product_sold_from_type", "date", "cumulative_sum"
    )


def rolling_lines_by_product(star: StarSchema) -> DataFrame:
    """Count daily lines by product name, with a rolling sum over its last seven sale dates."""
    return _rolling_lines(star, "productname").toDF(
        "product_name", "number_of_products_sold", "date", "cumulative_sum"
    )


def units_by_serving_size(star: StarSchema) -> DataFrame:
    """Sum units by product category and serving size (e.g. ``12 oz``), highest total first."""
    serving_size = concat(
        col("volume").cast("string"), lit(" "), "unitofmeasure"
    ).alias("size")
    lines = _daily_product_totals(star, ["productcategory", serving_size], "left")
    return (
        aggregate_measures(lines, "productcategory", "size")
        .select("productcategory", "size", "units")
        .toDF("product_category", "volume", "total_sold")
        .orderBy(desc_nulls_last("total_sold"))
    )


def non_coffee_units_by_time(
    star: StarSchema, coffee_categories: Sequence[str] = COFFEE_CATEGORIES
) -> DataFrame:
    """Sum units by daypart and category, excluding coffee and null categories."""
    lines = _daily_product_totals(star, ["productcategory"], "inner", keep=["day_time"])
    return (
        aggregate_measures(
            lines.filter(~col("productcategory").isin(*coffee_categories)),
            "day_time",
            "productcategory",
        )
        .select("day_time", "productcategory", "units")
        .toDF("day_time", "product_category", "total_sold")
        .orderBy(asc_nulls_last("day_time"), desc_nulls_last("total_sold"))
    )


def non_coffee_daily_shares(
    star: StarSchema, coffee_categories: Sequence[str] = COFFEE_CATEGORIES
) -> DataFrame:
    """Compute each non-coffee category's daily units, revenue and percentage of non-coffee units."""
    lines = _daily_product_totals(star, ["productcategory"], "inner")
    daily_totals = aggregate_measures(
        lines.filter(~col("productcategory").isin(*coffee_categories)),
        "productcategory",
        "date",
    )
    day_units = F.sum("units").over(Window.partitionBy("date"))
    percentage = ratio_to_cents(col("units").cast(MONEY_TOTAL) * 100, col("day_units"))
    return (
        daily_totals.withColumn("day_units", day_units)
        .select(
            col("productcategory").alias("category"),
            "date",
            col("units").cast("double").alias("quantity"),
            col("revenue").cast("double").alias("revenue"),
            percentage.alias("percentage"),
        )
        .orderBy(desc_nulls_last("revenue"))
    )


def daily_list_margins(star: StarSchema) -> DataFrame:
    """Sum list price minus wholesale price by date and product name, per line rather than unit."""
    price_columns = ["currentretailprice", "currentwholesaleprice"]
    retail, wholesale = (
        F.sum(col(price) * weight_by_copies("lines")) for price in price_columns
    )
    return (
        _daily_product_totals(star, ["productname", *price_columns], "left")
        .groupBy("date", col("productname").alias("product_name"))
        .agg((retail - wholesale).cast("double").alias("net_revenue"))
        .orderBy(asc_nulls_last("date"))
    )


def _daily_product_totals(
    star: StarSchema,
    product_columns: Sequence[Column | str],
    how: str,
    day: Column | str = "date",
    keep: Sequence[str] = (),
) -> DataFrame:
    lines = aggregate_measures(star.lines, DATE.id, PRODUCT.id, *keep)
    return star.describe(
        star.describe(lines, DATE, day, how=how), PRODUCT, *product_columns, how=how
    )


def _rolling_lines(star: StarSchema, attribute: str) -> DataFrame:
    """Compute daily and rolling line counts by product attribute. Null values get a count of 0."""
    daily_totals = aggregate_measures(
        _daily_product_totals(star, [attribute], "left"), attribute, "date"
    )
    line_count = when(col(attribute).isNotNull(), col("lines")).otherwise(0)
    date_order = asc_nulls_last("date")
    rolling_window = (
        Window.partitionBy(attribute)
        .orderBy(date_order)
        .rowsBetween(1 - ROLLING_DATES, 0)
    )
    return daily_totals.select(
        attribute, line_count, "date", F.sum(line_count).over(rolling_window)
    ).orderBy(date_order)
