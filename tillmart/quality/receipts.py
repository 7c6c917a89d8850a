"""Data quality checks and column profiling for the raw receipt feed, each in a single scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dayofmonth,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    spark_partition_id,
    struct,
    weekofyear,
    when,
    xxhash64,
    year,
)

from tillmart.functions.missing import not_null
from tillmart.functions.numbers import distinct_sketch, sum_or_zero
from tillmart.functions.times import clock_hour
from tillmart.operators.rows import union_all
from tillmart.schema import DIMENSIONS, PLACEHOLDER, RECEIPTS, SALE, STRING, Columns

# Number of buckets used to pre-aggregate per-task HLL sketches before the final merge.
PROFILE_SLICES = 256


def rule_failures(receipts: DataFrame) -> DataFrame:
    """Return failed and checked row counts for each rule. A row can fail several rules.

    Rows are pre-aggregated by sale line, since duplicate detection needs that grouping anyway.
    """
    transaction_date = col("transactiondate")
    calendar_mismatch = (
        (col("year") != year(transaction_date))
        | (col("monthno") != month(transaction_date))
        | (col("dayofmonthno") != dayofmonth(transaction_date))
        | (col("weekno") != weekofyear(transaction_date))
    )
    lines = receipts.groupBy(*SALE).agg(
        count("*").alias("rows"), count_if(calendar_mismatch).alias("off_calendar")
    )

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("rows"))

    required_keys = ["transactionno", "transactiondate", "salesoutletno", "productno"]
    failures = {
        "missing_key": row_count_if(~not_null(*required_keys)),
        "missing_measure": row_count_if(
            ~not_null("quantity", "unitprice", "saleamount")
        ),
        "bad_time": row_count_if(clock_hour("transactiontime").isNull()),
        "non_positive_quantity": row_count_if(col("quantity") <= 0),
        "amount_mismatch": row_count_if(
            col("saleamount") != col("quantity") * col("unitprice")
        ),
        "calendar_mismatch": col("off_calendar"),
        "repeated_line": col("rows") - 1,
    }
    totals = [
        sum_or_zero(failed_rows).alias(rule) for rule, failed_rows in failures.items()
    ]
    return (
        lines.agg(sum_or_zero("rows").alias("checked_rows"), *totals)
        .unpivot("checked_rows", list(failures), "rule_name", "failed_rows")
        .select("rule_name", "failed_rows", "checked_rows")
    )


def column_profile(receipts: DataFrame) -> DataFrame:
    """Return row, null, placeholder and approximate distinct counts for each file column.

    Dimension attributes repeat with their key, so they are pre-aggregated into distinct rows and
    the sketches process each version once. Every column is still read only once.
    """
    attribute_groups = [dimension.attributes for dimension in DIMENSIONS]
    partial_profiles = [
        _profile_slices(receipts.withColumn("count", lit(1)), SALE),
        *[
            _profile_slices(receipts.groupBy(*group).count(), group)
            for group in attribute_groups
        ],
    ]
    counts = [
        F.sum(name).alias(name)
        for name in ("row_count", "null_count", "placeholder_count")
    ]
    approx_distinct = hll_sketch_estimate(hll_union_agg("sketch")).alias(
        "distinct_values"
    )
    profile = (
        union_all(partial_profiles).groupBy("column_name").agg(*counts, approx_distinct)
    )
    # Left join from the column names so every column gets a row even if the feed is empty.
    column_names = receipts.sparkSession.tvf.explode(lit(list(RECEIPTS.file_columns)))
    return (
        column_names.toDF("column_name").join(profile, "column_name", "left").fillna(0)
    )


def _profile_slices(counts_df: DataFrame, columns: Columns) -> DataFrame:
    """Compute counts and a sketch per column and bucket, so no single task merges all sketches."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    def profile_column(name: str) -> Column:
        value = col(name)
        is_placeholder = value == PLACEHOLDER if columns[name] == STRING else lit(False)
        # Hash first so the sketch supports all types and counts empty strings, which it would skip.
        hashed = when(value.isNotNull(), xxhash64(value))
        return struct(
            lit(name).alias("column_name"),
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(is_placeholder).alias("placeholder_count"),
            distinct_sketch(hashed).alias("sketch"),
        )

    buckets = counts_df.groupBy(spark_partition_id() % PROFILE_SLICES)
    return buckets.agg(array(*map(profile_column, columns)).alias("all")).select(
        inline("all")
    )
