"""Outlet and staff KPIs. Metric windows run on daily or monthly aggregates, not on sale lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    get,
    grouping,
    lag,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from tillmart.functions.missing import not_null
from tillmart.functions.numbers import ratio, sum_or_zero
from tillmart.functions.times import month_start
from tillmart.reports.employees import DRINK_CATEGORIES
from tillmart.schema import SALE
from tillmart.sources.sizes import compute_num_partitions
from tillmart.star.facts import LINES_PER_TASK, sale_lines

PRODUCT_HIERARCHY = ("productgroup", "productcategory", "producttype")

# 52 weeks, so that the comparison date falls on the same weekday.
YEAR_OVER_YEAR_LAG_DAYS = 364


def compute_daily_kpis(receipts: DataFrame) -> DataFrame:
    """Compute daily receipts, units and revenue per outlet, with rolling and prior-year revenue.

    ``revenue_7_days`` covers seven calendar days. ``revenue_year_ago`` is null if the outlet had
    no sales 52 weeks earlier.
    """
    keys = ["salesoutletno", "transactiondate"]
    grouped_lines = sale_lines(receipts).filter(not_null(*keys)).groupBy(*keys)
    date_window = Window.partitionBy("salesoutletno").orderBy(
        unix_date("transactiondate")
    )

    def sum_revenue_between(start: int, end: int) -> Column:
        return (
            F.sum("revenue").over(date_window.rangeBetween(start, end)).cast("double")
        )

    return grouped_lines.agg(_count_receipts(), _sum_units(), _revenue()).withColumns(
        {
            "revenue": col("revenue").cast("double"),
            "revenue_per_receipt": ratio(col("revenue"), col("receipts")),
            "revenue_7_days": sum_revenue_between(-6, 0),
            "revenue_year_ago": sum_revenue_between(
                -YEAR_OVER_YEAR_LAG_DAYS, -YEAR_OVER_YEAR_LAG_DAYS
            ),
        }
    )


def monthly_rollup(receipts: DataFrame) -> DataFrame:
    """Aggregate monthly sales per outlet, with subtotals at each product hierarchy level.

    ``depth`` is the number of hierarchy levels a row is grouped by. It distinguishes a subtotal
    from a group with a null key. Subtotals are summed from leaf-level aggregates, not sale lines.
    """
    keys = ["salesoutletno", "month_start"]
    grouping_sets = [
        [*keys, *PRODUCT_HIERARCHY[:depth]]
        for depth in range(len(PRODUCT_HIERARCHY) + 1)
    ]
    depth = sum(1 - grouping(level) for level in PRODUCT_HIERARCHY).alias("depth")
    receipt_counts = {
        f"receipts_{n}": count_if(col("opens_from") <= n)
        for n in range(len(grouping_sets))
    }
    aggregates = {
        "line_count": count("*"),
        "units": _sum_units(),
        "revenue": _revenue(),
        **receipt_counts,
    }
    return (
        _mark_first_receipt_lines(receipts)
        .groupBy(*grouping_sets[-1])
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(depth, *[sum_or_zero(name).alias(name) for name in aggregates])
        .withColumn("receipts", get(array(*receipt_counts), "depth"))
        .withColumn("revenue", col("revenue").cast("double"))
        .select(
            *keys,
            "depth",
            *PRODUCT_HIERARCHY,
            "line_count",
            "receipts",
            "units",
            "revenue",
        )
    )


def get_top_products_by_margin(receipts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top products per outlet and month by margin (sale amount minus wholesale cost)."""
    required_columns = [
        "salesoutletno",
        "transactiondate",
        "productno",
        "quantity",
        "saleamount",
    ]
    cost_column = "currentwholesaleprice"
    margin = F.sum(col("saleamount") - col("quantity") * col(cost_column))
    keys = ["salesoutletno", "month_start"]
    rank_window = Window.partitionBy(*keys).orderBy(desc("margin"), "productno")
    return (
        sale_lines(receipts, cost_column)
        .filter(not_null(*required_columns, cost_column))
        .groupBy("salesoutletno", month_start(), "productno")
        .agg(_sum_units(), margin.alias("margin"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*keys, "place", "productno", "units", col("margin").cast("double"))
    )


def build_weekly_staff_scorecard(
    receipts: DataFrame, drink_categories: Sequence[str] = DRINK_CATEGORIES
) -> DataFrame:
    """Compute activity, revenue and non-drink share per staff member and week (starting Monday)."""
    weekday = F.weekday("transactiondate")
    # Count days with a weekday bitmask to avoid a third distinct aggregation.
    days_worked = bit_count(bit_or(call_function("shiftleft", lit(1), weekday)))
    category = col("productcategory")
    revenue = sum_or_zero("saleamount")
    return (
        sale_lines(receipts, "productcategory")
        .filter(not_null("staffno", "transactiondate"))
        .groupBy("staffno", date_sub("transactiondate", weekday).alias("week_start"))
        .agg(
            days_worked.cast("long").alias("days_worked"),
            count_distinct("salesoutletno").alias("outlets"),
            _count_receipts(),
            revenue.cast("double").alias("revenue"),
            ratio(revenue, count_distinct("transactionno")).alias(
                "revenue_per_receipt"
            ),
            ratio(count_if(~category.isin(*drink_categories)), count(category)).alias(
                "other_share"
            ),
        )
    )


def _mark_first_receipt_lines(receipts: DataFrame) -> DataFrame:
    """Deduplicate sale lines and mark each receipt's first line in every hierarchy group.

    ``opens_from`` is the minimum depth at which a line is the first in its group. Sorting by the
    hierarchy makes a receipt's lines in one group adjacent, along with any duplicates. Counting
    first lines then gives distinct receipt counts without holding lines or receipt IDs in memory.
    """
    receipt_keys = ["salesoutletno", "month_start", "transactionno"]
    sort_keys = [
        *PRODUCT_HIERARCHY,
        *[name for name in SALE if name not in receipt_keys],
    ]
    num_partitions = compute_num_partitions(
        receipts.sparkSession, receipts.count(), LINES_PER_TASK
    )
    df = receipts.select(*SALE, *PRODUCT_HIERARCHY, month_start()).repartition(
        num_partitions, *receipt_keys
    )
    line = struct(*sort_keys)
    previous = col("previous")
    df = df.withColumn(
        "previous", lag(line).over(Window.partitionBy(receipt_keys).orderBy(sort_keys))
    )
    min_depth = when(previous.isNull(), 0)
    for depth, level in enumerate(PRODUCT_HIERARCHY, 1):
        min_depth = min_depth.when(~previous[level].eqNullSafe(col(level)), depth)
    deduplicated_df = df.filter(~line.eqNullSafe(previous))
    return deduplicated_df.withColumn(
        "opens_from", when(not_null("transactionno"), min_depth)
    )


def _count_receipts() -> Column:
    return count_distinct("transactionno").alias("receipts")


def _sum_units() -> Column:
    return sum_or_zero("quantity").alias("units")


def _revenue() -> Column:
    return sum_or_zero("saleamount").alias("revenue")
