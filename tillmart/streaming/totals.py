"""Running sales totals. Each batch aggregates its new lines and upserts only affected totals."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillmart.analytics.targets import TARGET_KEY, get_latest_goals
from tillmart.functions.keys import key_bucket
from tillmart.functions.missing import is_given, not_null
from tillmart.functions.times import clock_hour, month_label, month_start
from tillmart.schema import (
    DATE_TYPE,
    INT,
    LONG,
    MONEY,
    MONEY_TOTAL,
    RECEIPTS,
    SALE,
    STRING,
)
from tillmart.sources.keyed_tables import KeyedTable
from tillmart.sources.scratch import materialize
from tillmart.sources.tables import Table
from tillmart.star.lines import find_new_lines
from tillmart.streaming.batches import MicroBatch, for_each_batch, prune_columns
from tillmart.warehouse import Warehouse

_OUTLET_DAY_COLUMNS = {"salesoutletno": LONG, "transactiondate": DATE_TYPE}
_MONTH_OUTLET_KEY = ["month_start", "salesoutletno"]
_SALES_COLUMNS = {"line_count": LONG, "units": LONG, "revenue": MONEY_TOTAL}
_BATCH_TAG_COLUMNS = {"batch_tag": STRING}

# Maps each measure to its SQL aggregate and the function that merges two partial aggregates.
_AGGREGATIONS = {
    "line_count": ("count(*)", operator.add),
    "units": ("coalesce(sum(quantity), 0)", operator.add),
    "revenue": ("coalesce(sum(saleamount), 0)", operator.add),
    "spend": ("coalesce(sum(saleamount), 0)", operator.add),
    "first_day": ("min(transactiondate)", least),
    "last_day": ("max(transactiondate)", greatest),
}

# Deduplication key columns for each stream, in addition to the sale columns.
LINE_ATTRIBUTES = {
    "hourly_sales": [],
    "card_totals": ["loyaltycardnumber"],
    "target_progress": [],
}


def hourly_sales_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of line count, units and revenue per outlet, day and hour."""
    keys = _OUTLET_DAY_COLUMNS | {"hour_of_day": INT}
    return KeyedTable(
        warehouse.daily_table(
            "live", "hourly_sales", keys | _SALES_COLUMNS | _BATCH_TAG_COLUMNS
        ),
        keys,
    )


def daily_sales_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of sales per outlet and day, partitioned by month for target progress."""
    keys = _OUTLET_DAY_COLUMNS | {"month_start": DATE_TYPE}
    table = warehouse.table(
        "live",
        "daily_sales",
        keys | _SALES_COLUMNS | _BATCH_TAG_COLUMNS,
        *_MONTH_OUTLET_KEY,
    )
    return KeyedTable(table, keys)


def card_totals_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of purchase totals and first and last purchase dates per loyalty card."""
    keys = {"bucket": INT, "loyalty_card_number": STRING}
    purchase_columns = {"line_count": LONG, "units": LONG, "spend": MONEY_TOTAL}
    columns = (
        keys
        | purchase_columns
        | {"first_day": DATE_TYPE, "last_day": DATE_TYPE}
        | _BATCH_TAG_COLUMNS
    )
    return KeyedTable(warehouse.table("live", "card_totals", columns, *keys), keys)


def target_progress_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of revenue to date, total goal and date reached per outlet and month."""
    progress_columns = {"revenue": MONEY_TOTAL, "goal": MONEY, "reached_on": DATE_TYPE}
    columns = {"salesoutletno": LONG, "month_start": DATE_TYPE, **progress_columns}
    table = warehouse.table("live", "target_progress", columns, *_MONTH_OUTLET_KEY)
    return KeyedTable(table, _MONTH_OUTLET_KEY)


def seen_lines_table(warehouse: Warehouse, stream_name: str) -> Table:
    """Return the table of distinct lines that a stream has already processed."""
    attributes = {name: RECEIPTS.columns[name] for name in LINE_ATTRIBUTES[stream_name]}
    return warehouse.daily_table("live", f"{stream_name}_lines", SALE | attributes)


def keep_hourly_sales(
    warehouse: Warehouse, receipts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly sales. Late lines update their hour; lines with no hour are skipped."""
    hour = clock_hour("transactiontime")

    def update_totals(lines: DataFrame, batch: MicroBatch) -> None:
        _upsert_totals(
            hourly_sales_table(warehouse), lines.withColumn("hour_of_day", hour), batch
        )

    has_complete_key = hour.isNotNull() & not_null(*_OUTLET_DAY_COLUMNS)
    return _start_deduplicated_stream(
        receipts, has_complete_key, update_totals, warehouse, "hourly_sales", every
    )


def keep_card_totals(
    warehouse: Warehouse, receipts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals per loyalty card, using the card recorded on each line."""
    card_column = "loyaltycardnumber"

    def update_totals(lines: DataFrame, batch: MicroBatch) -> None:
        keyed_lines = lines.withColumns(
            {"loyalty_card_number": col(card_column), "bucket": key_bucket(card_column)}
        )
        _upsert_totals(card_totals_table(warehouse), keyed_lines, batch)

    return _start_deduplicated_stream(
        receipts, is_given(card_column), update_totals, warehouse, "card_totals", every
    )


def keep_target_progress(
    warehouse: Warehouse,
    receipts: DataFrame,
    targets: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Track progress towards the static ``targets``.

    A late line or refund can change the date on which a goal was reached, so daily sales are also
    stored and used to recompute each outlet and month affected by a batch.
    """
    daily_table = daily_sales_table(warehouse)
    goals = materialize(
        get_latest_goals(targets).select(*TARGET_KEY, "totalgoal"), "goals"
    )

    def update_totals(lines: DataFrame, batch: MicroBatch) -> None:
        lines = lines.withColumn("month_start", month_start())
        _upsert_totals(daily_table, lines, batch)
        affected_keys = lines.select(*_MONTH_OUTLET_KEY).distinct()
        daily_sales = daily_table.near(affected_keys).join(
            affected_keys, _MONTH_OUTLET_KEY
        )
        target_progress_table(warehouse).merge(
            _compute_target_progress(daily_sales, goals)
        )

    return _start_deduplicated_stream(
        receipts,
        not_null(*_OUTLET_DAY_COLUMNS),
        update_totals,
        warehouse,
        "target_progress",
        every,
    )


def _start_deduplicated_stream(
    receipts: DataFrame,
    condition: Column,
    update_totals: Callable[[DataFrame, MicroBatch], None],
    warehouse: Warehouse,
    stream_name: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``update_totals`` with each batch's previously unseen lines that match ``condition``.

    Lines are marked as seen only after the update, so an interruption in between cannot lose them.
    """
    seen_table = seen_lines_table(warehouse, stream_name)
    attributes = LINE_ATTRIBUTES[stream_name]

    def process_batch(batch: MicroBatch) -> None:
        new_lines = materialize(
            find_new_lines(seen_table, batch.rows.filter(condition), *attributes),
            "new-lines",
        )
        update_totals(new_lines, batch)
        seen_table.append(new_lines)

    return for_each_batch(
        prune_columns(receipts, *SALE, *attributes),
        process_batch,
        warehouse,
        stream_name,
        every,
    )


def _upsert_totals(table: KeyedTable, lines: DataFrame, batch: MicroBatch) -> None:
    """Merge lines into a table's totals, skipping rows tagged by an earlier attempt of the batch."""
    aggregations = {
        name: _AGGREGATIONS[name] for name in table.values if name in _AGGREGATIONS
    }
    tag = lit(batch.tag).alias("batch_tag")

    def merge_totals(old: Column, new: Column) -> Column:
        merged_totals = [
            combine(old[name], new[name]).alias(name)
            for name, (_, combine) in aggregations.items()
        ]
        already_applied = old["batch_tag"] == batch.tag
        return (
            when(old.isNull(), new)
            .when(already_applied, old)
            .otherwise(struct(*merged_totals, tag))
        )

    agg_exprs = [
        expr(sql_expr).alias(name) for name, (sql_expr, _) in aggregations.items()
    ]
    table.merge(lines.groupBy(*table.keys).agg(*agg_exprs, tag), merge_totals)


def _compute_target_progress(daily_sales: DataFrame, goals: DataFrame) -> DataFrame:
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy(*_MONTH_OUTLET_KEY).orderBy("transactiondate")
    )
    reached_date = when(col("so_far") >= col("totalgoal"), col("transactiondate"))
    return (
        daily_sales.withColumn("monthyear", month_label("month_start"))
        .join(goals, TARGET_KEY, "left")
        .withColumn("so_far", cumulative_revenue)
        .groupBy(*_MONTH_OUTLET_KEY)
        .agg(
            F.sum("revenue").alias("revenue"),
            F.max("totalgoal").alias("goal"),
            F.min(reached_date).alias("reached_on"),
        )
    )
