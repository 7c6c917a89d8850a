"""Validate uploaded lines, loading valid ones into the clean zone and quarantining the rest.

Lines are validated independently, so an invalid record never affects other records or fails the
job. The rejection reason is the first of these that applies:

``unknown_file``  the object key does not match any feed
``header``        line 1 of the file is missing or does not exactly match the feed's header
``fields``        the line has malformed quoting or the wrong number of fields
``type``          a field is invalid for its data type; ``bad_column`` names the first such field
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, get, lit, size, when

from tillmart.functions.csv_text import (
    is_valid_field,
    passes_fast_validation,
    split_record,
    cast_field,
)
from tillmart.operators.joins import lookup_join
from tillmart.schema import FEEDS, LONG, OBJECT_KEYS, STRING, Columns, Feed
from tillmart.sources import absorbed_uploads
from tillmart.sources.scratch import materialize, scratch_scope
from tillmart.sources.sizes import ensure_min_parallelism
from tillmart.sources.tables import Table
from tillmart.warehouse import Warehouse, with_trading_date

QUARANTINE_COLUMNS: Columns = {
    "uploadno": LONG,
    "lineno": LONG,
    "objectkey": STRING,
    "reason": STRING,
    "bad_column": STRING,
    "linetext": STRING,
}

_FILE_KEY = ["uploadno", "objectkey"]


def get_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of rejected lines with their raw text, position and rejection reason."""
    return warehouse.table("quarantine", "landing_lines", QUARANTINE_COLUMNS)


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> Table:
    """Append invalid lines to the quarantine table, skipping those already quarantined."""
    # Filter via explode: Spark would push down a regular filter and reparse for each field.
    exploded_reason = explode(when(col("reason").isNotNull(), array("reason")))
    rejected_lines = _validate_lines(lines, FEEDS).withColumn("reason", exploded_reason)
    return get_quarantine_table(warehouse).append_new(rejected_lines, _filter_new_lines)


def ingest_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    feed: Feed,
    upload_date: dt.date | None = None,
) -> Table:
    """Append a feed's valid lines to its clean table and quarantine its invalid lines.

    Stored rows keep their ``lineno``, which makes reruns idempotent. If ``lines`` has no
    ``uploaddate`` column, it is set to ``upload_date``, which defaults to today.
    """
    if "uploaddate" not in lines.columns:
        lines = lines.withColumn("uploaddate", lit(upload_date or dt.date.today()))
    table = warehouse.clean(feed).with_columns(lineno=LONG)
    is_rejected = col("reason").isNotNull()
    with scratch_scope(warehouse.spark):
        parsed = materialize(_parse_lines(lines, feed), "parsed")
        get_quarantine_table(warehouse).append_new(
            parsed.filter(is_rejected), _filter_new_lines
        )
        valid_lines = with_trading_date(
            parsed.filter(~is_rejected & (col("lineno") > 1)), feed
        )
        return table.append_new(
            absorbed_uploads.exclude_absorbed(table, valid_lines), _filter_new_lines
        )


def ingest_all_feeds(warehouse: Warehouse, lines: DataFrame) -> None:
    """Run ``ingest_lines`` for all three feeds and quarantine lines from unknown files."""
    for feed in FEEDS:
        ingest_lines(warehouse, lines, feed)
    quarantine_lines(warehouse, lines.filter(~col("objectkey").isin(*OBJECT_KEYS)))


def _filter_new_lines(lines: DataFrame, existing_lines: DataFrame) -> DataFrame:
    return lines.join(existing_lines, ["uploadno", "lineno"], "left_anti")


def _parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's valid lines into typed columns, keeping the raw text of rejected lines."""
    validated = _validate_lines(
        lines.filter(col("objectkey") == feed.object_key), [feed]
    )
    is_rejected = col("reason").isNotNull()
    content_columns = {
        "fields": when(~is_rejected & (col("lineno") > 1), split_record("linetext")),
        "linetext": when(is_rejected, col("linetext")),
    }
    values = [
        cast_field(get("fields", position), dtype).alias(name)
        for position, (name, dtype) in enumerate(feed.file_columns.items())
    ]
    return validated.withColumns(content_columns).select(
        *QUARANTINE_COLUMNS, "uploaddate", *values
    )


def _validate_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add the ``bad_column`` and ``reason`` columns. ``reason`` is null for valid lines."""

    def per_feed(rule: Callable[[Feed], Column | str | int]) -> Column:
        return coalesce(
            *[when(col("objectkey") == f.object_key, rule(f)) for f in feeds]
        )

    expected_header = per_feed(lambda feed: feed.header)
    valid_files = lines.filter(
        (col("lineno") == 1) & (col("linetext") == expected_header)
    )
    valid_files = valid_files.select(*_FILE_KEY, lit(True).alias("has_header"))
    passes_fast_path = per_feed(
        lambda feed: passes_fast_validation("linetext", feed.file_columns.values())
    )
    field_count_matches = size("fields").eqNullSafe(
        per_feed(lambda feed: len(feed.file_columns))
    )
    reason = (
        when(expected_header.isNull(), "unknown_file")
        .when(col("has_header").isNull(), "header")
        .when(col("doubtful") & ~field_count_matches, "fields")
        .when(col("bad_column").isNotNull(), "type")
    )
    return (
        lookup_join(
            ensure_min_parallelism(lines), valid_files, _FILE_KEY, key_source=lines
        )
        .withColumn(
            "doubtful", col("has_header") & (col("lineno") > 1) & ~passes_fast_path
        )
        .withColumn("fields", when(col("doubtful"), split_record("linetext")))
        .withColumn(
            "bad_column", when(field_count_matches, per_feed(_first_invalid_column))
        )
        .withColumn("reason", reason)
        .select(*lines.columns, "reason", "bad_column")
    )


def _first_invalid_column(feed: Feed) -> Column:
    return coalesce(
        *[
            when(~is_valid_field(get("fields", position), dtype), name)
            for position, (name, dtype) in enumerate(feed.file_columns.items())
            if dtype != STRING
        ]
    )
