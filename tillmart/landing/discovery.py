"""Schema discovery and column profiling for uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
    size,
    when,
)

from tillmart.functions.csv_text import split_record, unescape
from tillmart.functions.missing import not_null
from tillmart.functions.numbers import sum_or_zero
from tillmart.sources.sizes import ensure_min_parallelism

_NUMBER_PATTERN = r"\A-?[0-9]{1,18}(\.[0-9]++)?\z"

# Join key from fields to header columns: same file, field count and position.
_FIELD_POSITION_KEY = ["uploadno", "objectkey", "width", "position"]
_COUNT_COLUMNS = ["value_count", "integer_count", "number_count"]


def discover_columns(lines: DataFrame) -> DataFrame:
    """Count files, non-empty values, integers and numbers, and infer a type for each column.

    Results are grouped by object key and header name. Schema drift appears as a column found in
    few files, and a corrupt numeric column as slightly more values than numbers. Fields are
    aggregated by file and position before joining to headers, so file size does not skew the join.
    """
    field = col("field")
    is_number = col("is_number")
    headers = _explode_fields(lines.filter(col("lineno") == 1))
    # The comparison short-circuits the regex for fields that start with a letter.
    looks_numeric = (field < "A") & field.rlike(_NUMBER_PATTERN)
    field_counts = (
        _explode_fields(ensure_min_parallelism(lines.filter(col("lineno") > 1)))
        .filter(field != "")
        .withColumn("is_number", looks_numeric)
        .groupBy(*_FIELD_POSITION_KEY)
        .agg(
            count("*"), count_if(is_number & ~field.contains(".")), count_if(is_number)
        )
        .toDF(*_FIELD_POSITION_KEY, *_COUNT_COLUMNS)
    )
    value_count, integer_count, number_count = map(col, _COUNT_COLUMNS)
    inferred_type = (
        when((value_count == 0) | (value_count > number_count), "string")
        .when(value_count == integer_count, "bigint")
        .otherwise("double")
    )
    totals = [sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS]
    return (
        headers.join(field_counts, _FIELD_POSITION_KEY, "left")
        .groupBy("objectkey", unescape(field).alias("column_name"))
        .agg(count_distinct("uploadno").alias("files"), *totals)
        .withColumn("inferred_type", inferred_type)
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode each well-formed line into one row per field."""
    # With a non-outer explode or a nullable width, Spark would infer filters that reparse lines.
    width = coalesce(size("fields"), lit(0)).alias("width")
    fields = posexplode_outer("fields").alias("position", "field")
    records = lines.withColumn("fields", split_record("linetext")).select("*", width)
    return records.select("uploadno", "objectkey", "width", fields).filter(
        not_null("field")
    )
