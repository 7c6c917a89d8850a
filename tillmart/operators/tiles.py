"""Exact quantile scores without a window over the whole table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, spark_partition_id, when

from tillmart.schema import MONEY_TOTAL
from tillmart.sources.scratch import materialize


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_tiles: int
) -> DataFrame:
    """Add the score ``1 + floor(num_tiles * num_smaller / n)`` for each measure.

    ``num_smaller`` is how many of the ``n`` rows have a strictly smaller value, so ties get the
    same score. Measures must be non-null numbers with at most two decimal places. Only the quantile
    boundaries are collected; rows are then scored without a shuffle. ``df`` is read twice.
    """
    boundaries = (
        _quantile_boundaries(_build_histogram(df, measures), num_tiles)
        .orderBy("tile")
        .collect()
    )
    scores = dict.fromkeys(measures, lit(1))
    for name, tile, lower_bound in boundaries:
        scores[name] = when(measures[name] >= lower_bound, tile).otherwise(scores[name])
    return df.withColumns(scores)


def _build_histogram(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Build range-partitioned value counts, materialized to keep the partition IDs stable."""
    values = df.select(
        [value.cast(MONEY_TOTAL).alias(name) for name, value in measures.items()]
    )
    grouped = values.unpivot([], list(measures), "measure", "value").groupBy(
        "measure", "value"
    )
    partitioned = grouped.count().repartitionByRange("measure", "value")
    return materialize(
        partitioned.withColumn("range", spark_partition_id()), "histogram"
    )


def _quantile_boundaries(histogram: DataFrame, num_tiles: int) -> DataFrame:
    """Find each tile's lower bound using a prefix sum across, then within, range partitions."""
    measure_window = Window.partitionBy("measure")
    offsets = (
        histogram.groupBy("measure", "range")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "offset", F.sum("size").over(measure_window.orderBy("range")) - col("size")
        )
        .withColumn("n", F.sum("size").over(measure_window))
    )
    running_count = F.sum("count").over(
        Window.partitionBy("measure", "range").orderBy("value")
    )
    num_smaller = col("offset") + running_count - col("count")
    tile = 1 + call_function("div", num_smaller * num_tiles, col("n"))
    scored = histogram.join(offsets, ["measure", "range"]).withColumn(
        "tile", tile.cast("int")
    )
    return scored.groupBy("measure", "tile").agg(F.min("value"))
