"""Sums and ratios. Monetary values stay decimal until the final output, so sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, hll_sketch_agg, lit, try_divide, when

from tillmart.schema import MONEY_TOTAL

# 2^14 registers give a standard error of 0.8%; low-cardinality sketches stay sparse.
HLL_LG_CONFIG_K = 14


def distinct_sketch(column: Column | str) -> Column:
    """Build a HyperLogLog sketch of distinct non-null values that can be stored and merged."""
    return hll_sketch_agg(column, HLL_LG_CONFIG_K)


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the floating-point quotient, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_to_cents(numerator: Column, denominator: Column) -> Column:
    """Round the exact quotient to two decimals, half away from zero; null if the denominator is 0.

    Decimal division has limited scale, so rounding its result can cause double-rounding errors.
    Subtracting the remainder first makes the division exact.
    """
    dividend = F.abs(numerator.cast(MONEY_TOTAL))
    divisor = F.abs(denominator.cast(MONEY_TOTAL))
    shifted = dividend * 200 + divisor
    cents = (shifted - shifted % (divisor * 2)) / (divisor * 2)
    signed_cents = when((numerator < 0) == (denominator < 0), cents).otherwise(-cents)
    return when(denominator != 0, (signed_cents / 100).cast("double"))
