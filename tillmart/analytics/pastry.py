"""Pastry inventory analytics: waste cost, point-of-sale (POS) reconciliation and sellouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    row_number,
    unix_date,
    when,
)

from tillmart.functions.missing import not_null
from tillmart.functions.numbers import ratio, sum_or_zero
from tillmart.functions.times import month_start
from tillmart.operators.as_of import as_of_join
from tillmart.operators.joins import lookup_join
from tillmart.operators.rows import max_per_key
from tillmart.schema import PASTRY_KEY, SALE
from tillmart.star.facts import sale_lines


def get_latest_counts(inventory: DataFrame) -> DataFrame:
    """Return the latest uploaded count per outlet, product and day. Ties go to the highest count."""
    sort_keys = ["uploaddate", "uploadno", "stoctquantity", "soldquantity", "waste"]
    return max_per_key(inventory.filter(not_null(*PASTRY_KEY)), PASTRY_KEY, sort_keys)


def waste_cost(inventory: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute monthly waste per outlet and product, valued at each day's as-of wholesale price.

    The as-of price is the product's highest price across all outlets on its latest sale date on or
    before the count date. Counts before its first sale are ``unpriced_days`` and have zero cost.
    """
    prices_df = (
        receipts.filter(not_null("currentwholesaleprice"))
        .groupBy("productno", "transactiondate")
        .agg(F.max("currentwholesaleprice").alias("price"))
    )
    counts_df = get_latest_counts(inventory)
    priced_df = as_of_join(
        counts_df, prices_df, ["productno"], "transactiondate", key_source=inventory
    )
    units_stocked = sum_or_zero("stoctquantity")
    units_wasted = sum_or_zero("waste")
    return priced_df.groupBy("salesoutletno", "productno", month_start()).agg(
        units_stocked.alias("stocked"),
        units_wasted.alias("wasted"),
        sum_or_zero(col("waste") * col("price")).cast("double").alias("waste_cost"),
        ratio(units_wasted, units_stocked).alias("waste_rate"),
        count_if(isnull("price")).alias("unpriced_days"),
    )


def find_count_mismatches(inventory: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find mismatches between inventory and POS units sold per outlet, pastry and day.

    A pastry is any product that appears in the inventory. ``status`` is ``no_count`` for POS sales
    with no inventory count, and ``differs`` otherwise.
    """
    pastries_df = inventory.select("productno").distinct()
    pastry_sales_df = lookup_join(
        receipts.select(*SALE), pastries_df, ["productno"], "left_semi"
    )
    lines_df = sale_lines(pastry_sales_df).filter(not_null(*PASTRY_KEY))
    pos_totals_df = lines_df.groupBy(*PASTRY_KEY).agg(
        F.sum("quantity").alias("till_sold")
    )
    counts_df = get_latest_counts(inventory).withColumnRenamed(
        "soldquantity", "counted_sold"
    )
    counted_sold = col("counted_sold")
    return (
        counts_df.select(*PASTRY_KEY, counted_sold)
        .join(pos_totals_df, list(PASTRY_KEY), "full")
        .fillna({"till_sold": 0})
        .withColumn("difference", coalesce(counted_sold, lit(0)) - col("till_sold"))
        .withColumn(
            "status", when(counted_sold.isNull(), "no_count").otherwise("differs")
        )
        .filter(col("difference") != 0)
    )


def find_sellout_streaks(inventory: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of at least ``min_days`` calendar days when an outlet sold out of a pastry."""
    stock = col("stoctquantity")
    date = col("transactiondate")
    keys = ["salesoutletno", "productno"]
    # Gaps and islands: date minus row number is constant over consecutive days.
    streak_id = unix_date(date) - row_number().over(
        Window.partitionBy(*keys).orderBy(date)
    )
    return (
        get_latest_counts(inventory)
        .filter((stock > 0) & (col("soldquantity") >= stock))
        .withColumn("run", streak_id)
        .groupBy(*keys, "run")
        .agg(
            F.min(date).alias("first_day"),
            F.max(date).alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.sum("soldquantity").alias("units"),
        )
        .filter(col("day_count") >= min_days)
        .drop("run")
    )
