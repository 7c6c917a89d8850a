"""Approximate aggregations using sketches whose size is bounded regardless of input row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from tillmart.functions.missing import not_null
from tillmart.functions.numbers import distinct_sketch
from tillmart.functions.times import month_start
from tillmart.star.facts import sale_lines

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def customer_sketches(receipts: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of customers per outlet and month, intended for storage."""
    valid_df = receipts.filter(
        not_null("customerno", "salesoutletno", "transactiondate")
    )
    sketch = distinct_sketch("customerno").alias("sketch")
    return valid_df.groupBy("salesoutletno", month_start()).agg(sketch)


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customer counts per outlet and month, per outlet, per month and overall.

    Only sketches are read. They may overlap, so sketches for new uploads can simply be appended.
    """
    by_outlet = grouping("salesoutletno") == 0
    by_month = grouping("month_start") == 0
    grain = (
        when(by_outlet & by_month, "outlet_month")
        .when(by_outlet, "outlet")
        .when(by_month, "month")
        .otherwise("all")
    )
    customer_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.cube("salesoutletno", "month_start")
        .agg(grain.alias("grain"), customer_count.alias("customers"))
        .select("grain", "salesoutletno", "month_start", "customers")
    )


def estimate_receipt_value_quantiles(receipts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 receipt value per outlet. A null outlet marks the overall row."""
    receipt_keys = ["salesoutletno", "transactionno"]
    lines_df = sale_lines(receipts).filter(not_null(*receipt_keys, "saleamount"))
    totals_df = lines_df.groupBy(*receipt_keys).agg(
        F.sum("saleamount").cast("double").alias("value")
    )
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_columns = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return totals_df.rollup("salesoutletno").agg(
        count("*").alias("receipts"), *quantile_columns
    )
