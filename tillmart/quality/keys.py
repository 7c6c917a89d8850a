"""Data quality checks for orphan keys and duplicate dimension keys that cause join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    grouping,
    lit,
    struct,
    when,
)

from tillmart.functions.missing import not_null
from tillmart.functions.times import month_from_label, month_start
from tillmart.operators.rows import union_all
from tillmart.schema import (
    DATE,
    DIMENSIONS,
    INVENTORY,
    OUTLET,
    PASTRY_KEY,
    TARGETS,
    Dimension,
)
from tillmart.star.dimensions import versions
from tillmart.star.facts import sale_lines
from tillmart.star.model import StarSchema, weight_by_copies

_KEY_COLUMNS = ["key_name", "key_value"]


def key_conflicts(receipts: DataFrame) -> DataFrame:
    """Return version count, changed columns and sale line count per multi-version dimension key."""
    conflicts_df = union_all(
        _find_dimension_conflicts(receipts, dimension) for dimension in DIMENSIONS
    )
    line_counts_df = _count_rows_per_key(
        sale_lines(receipts), *[dimension.key for dimension in DIMENSIONS]
    )
    return conflicts_df.join(line_counts_df, _KEY_COLUMNS).select(
        "dimension",
        col("key_value").alias("natural_key"),
        "versions",
        "changed_columns",
        col("row_count").alias("line_count"),
    )


def fact_inflation(receipts: DataFrame) -> DataFrame:
    """Compare line counts and revenue per outlet and month before and after fact join fan-out."""
    lines = StarSchema.from_receipts(receipts).lines
    by_outlet_month = lines.groupBy(
        col(OUTLET.id).alias(OUTLET.key), month_start(DATE.id)
    )
    return by_outlet_month.agg(
        count("*").alias("line_count"),
        F.sum("copies").alias("fact_rows"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum(weight_by_copies("revenue")).cast("double").alias("fact_revenue"),
        (F.sum("copies") / count("*")).alias("rows_per_line"),
    )


def orphan_keys(
    receipts: DataFrame, targets: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Count distinct rows per inventory or target key that is null or absent from the receipts."""
    distinct_inventory_df = inventory.select(*INVENTORY.file_columns).distinct()
    distinct_targets_df = targets.select(*TARGETS.file_columns).distinct()
    distinct_targets_df = distinct_targets_df.withColumn(
        "monthname", month_from_label("monthyear")
    )
    key_counts_by_feed = {
        INVENTORY.name: _count_rows_per_key(distinct_inventory_df, *PASTRY_KEY),
        TARGETS.name: _count_rows_per_key(
            distinct_targets_df, "salesoutletno", "monthname"
        ),
    }
    return (
        union_all(
            df.withColumn("table_name", lit(name))
            for name, df in key_counts_by_feed.items()
        )
        .join(
            _count_rows_per_key(receipts, *PASTRY_KEY, "monthname"),
            _KEY_COLUMNS,
            "left_anti",
        )
        .select("table_name", *_KEY_COLUMNS, "row_count")
    )


def _find_dimension_conflicts(receipts: DataFrame, dimension: Dimension) -> DataFrame:
    # Wrap each attribute in a struct so that min and max do not ignore nulls.
    changed_columns = [
        when(F.min(struct(name)) != F.max(struct(name)), name)
        for name in sorted(dimension.attributes)
    ]
    return (
        versions(receipts, dimension)
        .filter(not_null(dimension.key))
        .groupBy(col(dimension.key).cast("string").alias("key_value"))
        .agg(
            count("*").alias("versions"),
            concat_ws(",", *changed_columns).alias("changed_columns"),
        )
        .filter(col("versions") > 1)
        .withColumns({"dimension": lit(dimension.name), "key_name": lit(dimension.key)})
    )


def _count_rows_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows per value of each key column in one pass, then cast the values to strings."""
    key_name = coalesce(*[when(grouping(key) == 0, key) for key in keys])
    key_value = coalesce(*[col(key).cast("string") for key in keys])
    return (
        df.groupingSets([[key] for key in keys], *keys)
        .agg(key_name.alias("key_name"), count("*").alias("row_count"))
        .select("key_name", key_value.alias("key_value"), "row_count")
    )
