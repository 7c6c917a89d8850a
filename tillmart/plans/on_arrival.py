"""Event-driven pipeline: ingest complete deliveries, then rebuild the star schema and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_date, when

from tillmart.landing.deliveries import get_first_arrivals
from tillmart.landing.ingest import ingest_all_feeds, get_quarantine_table
from tillmart.operators.joins import lookup_join, null_safe_anti_join
from tillmart.operators.rows import union_all
from tillmart.plans.conform import load_dimensions, load_facts
from tillmart.plans.registration import register_tables
from tillmart.plans.run import publish_all
from tillmart.schema import FEEDS, LONG, STRING, UPLOAD_LOG, Feed
from tillmart.sources import files
from tillmart.sources.keyed_tables import KeyedTable
from tillmart.sources.scratch import materialize, scratch_scope
from tillmart.streaming.batches import for_each_batch
from tillmart.warehouse import Warehouse

RELEASED, HELD = "released", "held"

_FILE_KEY = ["uploadno", "objectkey"]


def upload_status_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table that tracks each uploaded file's load status and delivery, if known."""
    columns = {
        "uploadno": LONG,
        "objectkey": STRING,
        "deliveryno": LONG,
        "status": STRING,
    }
    return KeyedTable(
        warehouse.table("live", "upload_status", columns, sort_by="uploadno"), _FILE_KEY
    )


def run_on_arrival(
    warehouse: Warehouse,
    notifications: DataFrame,
    lines: DataFrame,
    run_date: dt.date | None = None,
    latest_only: bool = False,
) -> bool:
    """Consume the ``notifications`` stream and ingest complete deliveries from ``lines``.

    If any files are ingested, the dimensions, facts and reports are rebuilt. Return whether a
    rebuild ran. Every step is idempotent and a rebuild marker is written before ingestion, so the
    next run completes any interrupted work. ``latest_only`` is passed to ``load_dimensions``.
    """
    spark = warehouse.spark
    marker_path = f"{warehouse.root}/_runs/rebuild_due"
    with scratch_scope(spark):
        changes_df = _detect_status_changes(
            warehouse, _ingest_notifications(warehouse, notifications), lines
        )
        released_files_df = changes_df.filter(col("status") == RELEASED).select(
            *_FILE_KEY, "uploaddate"
        )
        if not released_files_df.isEmpty():
            files.write_text(spark, marker_path, "files were released")
            released_lines_df = lookup_join(
                lines.drop("uploaddate"), released_files_df, _FILE_KEY, "inner"
            )
            ingest_all_feeds(
                warehouse, materialize(released_lines_df, "released-lines")
            )
        if not (changes_df.isEmpty() and upload_status_table(warehouse).exists()):
            upload_status_table(warehouse).merge(changes_df)
    if not files.read_text(spark, marker_path):
        return False
    load_dimensions(warehouse, latest_only)
    load_facts(warehouse)
    register_tables(warehouse)
    publish_all(warehouse, run_date or dt.date.today())
    files.write_text(spark, marker_path, "")
    return True


def upload_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each file's status, with ``loaded_rows`` and ``rejected_lines`` counted from storage."""

    def read_loaded_file_keys(feed: Feed) -> DataFrame:
        ingested_df = (
            warehouse.clean(feed)
            .with_columns(lineno=LONG)
            .read()
            .dropna(subset="lineno")
        )
        return ingested_df.select("uploadno", lit(feed.object_key).alias("objectkey"))

    outcomes_df = upload_status_table(warehouse).read()
    quarantine = get_quarantine_table(warehouse)
    sources_by_metric = {
        "loaded_rows": [
            read_loaded_file_keys(feed)
            for feed in FEEDS
            if warehouse.clean(feed).exists()
        ],
        "rejected_lines": (
            [quarantine.read().select(_FILE_KEY)] if quarantine.exists() else []
        ),
    }
    for metric, source_dfs in sources_by_metric.items():
        df = union_all([outcomes_df.select(_FILE_KEY).limit(0), *source_dfs])
        outcomes_df = outcomes_df.join(
            df.groupBy(_FILE_KEY).agg(count("*").alias(metric)), _FILE_KEY, "left"
        )
    return outcomes_df.fillna(0, list(sources_by_metric))


def _ingest_notifications(warehouse: Warehouse, stream: DataFrame) -> DataFrame:
    """Append the available notifications and return all those stored so far.

    A replayed batch may add duplicates, which is acceptable because producers also send them.
    """
    table = warehouse.table("live", "notices", UPLOAD_LOG)
    if not table.is_started():
        table.append(warehouse.spark.createDataFrame([], stream.schema))
    query = for_each_batch(
        stream, lambda batch: table.append(batch.rows), warehouse, "notices", None
    )
    query.awaitTermination()
    return table.read_so_far()


def _detect_status_changes(
    warehouse: Warehouse, notifications: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return files with a new or changed delivery or status, with their first notification date."""
    first_notification = F.min(
        struct(to_date("uploadedat").alias("uploaddate"), "deliveryno")
    )
    uploads_df = (
        notifications.groupBy("uploadno")
        .agg(first_notification.alias("first"))
        .select("uploadno", "first.*")
    )
    status_df = lines.select(_FILE_KEY).distinct().join(uploads_df, "uploadno", "left")
    status_df = lookup_join(
        status_df, get_first_arrivals(notifications).drop("arrivals"), ["deliveryno"]
    )
    status_df = status_df.withColumn(
        "status", when(col("ready"), RELEASED).otherwise(HELD)
    )
    status_table = upload_status_table(warehouse)
    if status_table.exists():
        status_df = null_safe_anti_join(
            status_df, status_table.read(), list(status_table.columns)
        )
    return materialize(status_df, "status-changes")
