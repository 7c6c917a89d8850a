"""Employee report: two running ratios over each employee's most recent shifts.

A shift is an employee's work at one outlet on one date. Employees are keyed by full name, so those
with the same name are merged. Running totals accumulate in reverse chronological order. If an
employee has several shifts on a date, every numerator is joined to every denominator for that date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    rank,
    when,
)

from tillmart.functions.missing import not_null
from tillmart.functions.numbers import ratio_to_cents
from tillmart.operators.joins import lookup_join
from tillmart.schema import CUSTOMER, DATE, MONEY_TOTAL, OUTLET, PRODUCT, STAFF
from tillmart.session import shuffle_partitions
from tillmart.sources.scratch import materialize
from tillmart.star.model import StarSchema, aggregate_measures

# Hot drink categories. Lines in any other category count as extras sold by the employee.
DRINK_CATEGORIES = ("Tea", "Coffee", "Drinking Chocolate")
ROLLING_SHIFTS = 7

_SHIFT_KEY = ["employee", "salesoutletno", "datee"]


def sheets(star: StarSchema) -> dict[str, DataFrame]:
    """Return the two sheets by name, using a single fact table scan."""
    shifts = materialize(shift_totals(star), "shifts")
    return {
        "employee_trans_ratio": running_revenue_per_line(shifts),
        "employee_non_tea_coffee_ratio": running_share_of_extras(shifts),
    }


def shift_totals(
    star: StarSchema, drink_categories: Sequence[str] = DRINK_CATEGORIES
) -> DataFrame:
    """Aggregate revenue and the ``numbered_lines``, ``extras`` and ``categorised`` counts by shift.

    Each line counts once per customer version. For ``extras`` and ``categorised``, it also counts
    once per qualifying product version. Both are null if no line in the shift matches a product.
    """
    category = col("productcategory")
    version_counts = {
        "extras": count_if(~category.isin(*drink_categories)),
        "categorised": count(category),
    }
    products = (
        star.dimensions[PRODUCT].groupBy(PRODUCT.id).agg(*version_counts.values())
    )
    products = products.toDF(PRODUCT.id, *version_counts)
    lines = star.per_version(star.lines, CUSTOMER)
    lines = lookup_join(lines, products, [PRODUCT.id], key_source=star.hot_ids)
    lines = lines.withColumns(
        {name: col(name) * col("lines") for name in version_counts}
    )

    measures = ["revenue", "numbered_lines", *version_counts]
    employee = concat("stafffirstname", lit(" "), "stafflastname").alias("employee")
    lines = aggregate_measures(lines, STAFF.id, OUTLET.id, DATE.id, measures=measures)
    lines = star.describe(lines, DATE, col("date").alias("datee"), how="inner")
    lines = star.describe(lines, OUTLET, "salesoutletno")
    lines = star.describe(lines, STAFF, employee, how="inner").filter(
        not_null("employee")
    )
    return aggregate_measures(lines, *_SHIFT_KEY, measures=measures)


def running_revenue_per_line(shifts: DataFrame) -> DataFrame:
    """Divide running revenue by the running count of lines with a receipt number."""
    amounts = _unpivot_ratio_terms(
        shifts, numerator=col("revenue"), denominator=col("numbered_lines")
    )
    return _running_ratio(amounts, "ratio_earn_per_transaction_last_week")


def running_share_of_extras(shifts: DataFrame) -> DataFrame:
    """Divide the running line count of extras by the running count of lines with a known category.

    The numerator's window covers the most recent shifts *with extras*, so the share can exceed 1.
    """
    extras = when(col("extras") > 0, col("extras"))
    amounts = _unpivot_ratio_terms(
        shifts, numerator=extras, denominator=col("categorised")
    )
    non_null_amounts = amounts.filter(not_null("amount"))
    return _running_ratio(
        non_null_amounts, "ratio_non_coffee_tea_chocolate_to_all_sold"
    )


def _unpivot_ratio_terms(shifts: DataFrame, **terms: Column) -> DataFrame:
    """Unpivot to one ``amount`` per shift and ratio ``side``, so both terms share one window."""
    amounts = {term: amount.cast(MONEY_TOTAL) for term, amount in terms.items()}
    return shifts.withColumns(amounts).unpivot(
        _SHIFT_KEY, list(terms), "side", "amount"
    )


def _running_ratio(amounts: DataFrame, output_column: str) -> DataFrame:
    totals = materialize(_running_totals(amounts), "running-totals")
    numerators = totals.filter(col("side") == "numerator")
    denominators = totals.filter(col("side") == "denominator").select(
        "employee", "datee", col("total").alias("divisor")
    )
    # Common names have shifts at many outlets per date, so repartition to spread the join fan-out.
    numerators = numerators.repartition(
        shuffle_partitions(totals.sparkSession), *_SHIFT_KEY
    )
    joined = lookup_join(
        numerators, denominators, ["employee", "datee"], "inner", totals
    )
    ratio = ratio_to_cents(col("total"), col("divisor")).alias(output_column)
    sheet = joined.select("employee", "salesoutletno", ratio, "datee")
    # Rows are skewed towards a few dates. Extra sort keys let Spark split a date across partitions.
    return sheet.orderBy("datee", "employee", asc_nulls_last("salesoutletno"))


def _running_totals(amounts: DataFrame) -> DataFrame:
    """Compute running totals of each ratio term over each employee's most recent shifts.

    Spark applies the rank limit within each task first, so older shifts are never shuffled.
    """
    employee_window = Window.partitionBy("side", "employee")
    ranked = amounts.withColumn(
        "rank", rank().over(employee_window.orderBy(desc("datee")))
    )
    latest_first_window = employee_window.orderBy(
        desc("datee"), asc_nulls_last("salesoutletno")
    )
    total = F.sum("amount").over(latest_first_window.rowsBetween(1 - ROLLING_SHIFTS, 0))
    recent_shifts = ranked.filter(col("rank") <= ROLLING_SHIFTS)
    return recent_shifts.select("side", *_SHIFT_KEY, total.alias("total"))
