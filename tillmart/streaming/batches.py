"""Micro-batch processing with checkpointing and replay detection."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmart.sources import files
from tillmart.sources.scratch import scratch_scope
from tillmart.streaming.arrivals import INSPECTION_COLUMN, quarantine_invalid_records
from tillmart.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """The rows and metadata of one micro-batch.

    An interrupted batch is replayed with the same ``tag``. Tags are unique across batches and
    streams, so they identify the rows that an earlier attempt already wrote.
    """

    rows: DataFrame
    number: int
    tag: str
    is_replay: bool


def prune_columns(stream: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and any inspection column. Pruning inside a batch is not pushed down."""
    return stream.select(
        [name for name in stream.columns if name in (*columns, INSPECTION_COLUMN)]
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    warehouse: Warehouse,
    stream_name: str,
    every: str | None,
) -> StreamingQuery:
    """Start ``stream``, resuming from the checkpoint for ``stream_name``.

    Invalid CSV records are quarantined before each batch is passed to ``process_batch``.
    """
    spark = warehouse.spark
    checkpoint_path = warehouse.stream_folder(stream_name)
    marker_path = f"{checkpoint_path}/last_started_batch"

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = files.read_text(spark, marker_path)
        is_replay = tag.startswith(f"{batch_id}-")
        if not is_replay:
            tag = f"{batch_id}-{uuid.uuid4().hex}"
            files.write_text(spark, marker_path, tag)
        with scratch_scope(spark):
            if INSPECTION_COLUMN in batch_df.columns:
                batch_df = quarantine_invalid_records(warehouse, batch_df)
            process_batch(MicroBatch(batch_df, batch_id, tag, is_replay))

    writer = stream.writeStream.foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=checkpoint_path)
