"""Size estimates for choosing between small-table and large-table query plans."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tillmart.sources.scratch import materialize


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the source files, without running a job.

    It assumes that filters and aggregations remove no rows, so it tends to overestimate.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def materialize_for_size_stats(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` for accurate size stats, unless it is broadcastable or a plain scan."""
    is_plain_scan = (
        df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    return df if is_plain_scan or is_broadcastable(df) else materialize(df, prefix)


def compute_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return a partition count that uses all cores and caps tasks at about ``rows_per_task`` rows.

    Adaptive query execution sizes partitions by compressed bytes, a poor proxy for memory usage.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its files are too small for one split per core.

    Use this before expensive per-row work: a few megabytes of Parquet can hold a million rows.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * min_split_bytes
        else df
    )
