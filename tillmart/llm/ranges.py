"""Global ordering and prefix sums using range partitioning to avoid a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from tillmart.llm.columns import array_literal
from tillmart.sources.scratch import materialize

# The low bits of ``monotonically_increasing_id``, which hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def range_partition_and_sort(
    df: DataFrame, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Sort ``df`` globally, allowing rows with equal sort keys to span several partitions."""
    sort_keys = [*sort_keys, "_origin"]
    with_origin = df.withColumn("_origin", spark_partition_id())
    return (
        with_origin.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_origin")
    )


def materialize_range_partitions(
    df: DataFrame, sort_keys: Sequence[Column | str], label: str
) -> DataFrame:
    """Sort ``df`` and add ``range_no`` (partition id) and ``place`` (0-based index within it).

    The result is materialized because Spark resamples the range boundaries for every job.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    position_cols = {"range_no": spark_partition_id(), "place": row_index}
    return materialize(
        range_partition_and_sort(df, sort_keys).withColumns(position_cols), label
    )


def sum_preceding_ranges(ranges: DataFrame, agg_expr: Column) -> Column:
    """Return the sum of ``agg_expr`` over all ranges preceding each row's ``range_no``.

    Collects one value per range to the driver, so at most one per shuffle partition.
    """
    totals = dict(ranges.groupBy("range_no").agg(agg_expr).collect())
    prefix_sums = accumulate(
        (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
    )
    return array_literal(list(prefix_sums), "long")[col("range_no")]
