"""Count item co-occurrences without enumerating the pairs in each group.

If ``X`` is the binary group-by-item matrix, the counts are the Gram matrix ``X'X``. Each task
computes the product for its own groups and emits one partial count per observed pair. Items are
hashed into panels (column blocks) of roughly fixed size, so the matrices stay small regardless of
item cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillmart.sources.scratch import materialize

ITEMS_PER_PANEL = 256

# Limit on how many sets larger than a panel can be counted outside the matrix multiplication.
MAX_OVERSIZED_SETS = 64


def weighted_sets(df: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """Return each distinct per-group set of ``items``, with its group count as ``weight``.

    Set size is bounded by item cardinality, regardless of the group's row count. The result is
    materialized, and is far smaller than ``df`` when most groups are small.
    """
    itemsets = df.groupBy(group_col).agg(
        sort_array(collect_set(item_col)).alias("items")
    )
    return materialize(
        itemsets.groupBy("items").agg(count("*").alias("weight")), "sets"
    )


def frequent_pairs(
    itemsets: DataFrame, min_support: int, items_per_panel: int = ITEMS_PER_PANEL
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_support`` groups.

    ``itemsets`` is the output of ``weighted_sets``, with bigint items. ``together`` is the pair's
    support count; ``groups_a`` and ``groups_b`` are the support counts of the individual items.
    """
    is_oversized = _is_oversized(itemsets, min_support, items_per_panel)
    oversized = when(
        is_oversized, struct(xxhash64("items").alias("id"), "weight")
    ).alias("giant")
    exploded = itemsets.select("*", oversized).select(
        "weight", "giant", explode("items").alias("item")
    )
    item_stats = exploded.groupBy("item").agg(
        F.sum("weight").alias("groups"), collect_list("giant").alias("giants")
    )
    item_stats = materialize(item_stats, "items")
    num_panels = max(1, math.ceil(item_stats.count() / items_per_panel))
    pairs = _partial_gram_matrices(
        _build_panel_rows(itemsets.where(~is_oversized), num_panels)
    )
    pairs = pairs.groupBy("item_a", "item_b").agg(F.sum("together").alias("together"))
    for side in "ab":
        side_stats = item_stats.toDF(*[f"{name}_{side}" for name in item_stats.columns])
        pairs = pairs.join(side_stats, f"item_{side}")
    shared_oversized = array_intersect("giants_a", "giants_b")
    support = aggregate(
        shared_oversized, col("together"), lambda acc, x: acc + x["weight"]
    )
    counts = pairs.select(
        "item_a", "item_b", support.alias("together"), "groups_a", "groups_b"
    )
    return counts.where(col("together") >= min_support)


def _is_oversized(
    itemsets: DataFrame, min_support: int, items_per_panel: int
) -> Column:
    """Flag oversized sets, provided they are too few to make any pair frequent by themselves.

    Their weights then only need to be added to the pairs found in other sets.
    """
    is_oversized = size("items") > items_per_panel
    num_groups = itemsets.where(is_oversized).agg(F.sum("weight")).first()[0] or 0
    return (
        is_oversized
        if num_groups < min(min_support, MAX_OVERSIZED_SETS)
        else lit(False)
    )


def _build_panel_rows(itemsets: DataFrame, num_panels: int) -> DataFrame:
    """Explode each set into one row per panel pair, sorted by panel pair within each partition."""

    def panel_id(item: Column) -> Column:
        return pmod(xxhash64(item), lit(num_panels))

    def items_in_panel(panel_col: str) -> Column:
        return F.filter("items", lambda item: panel_id(item) == col(panel_col))

    return (
        itemsets.where(size("items") > 1)
        .withColumn("panels", array_distinct(transform("items", panel_id)))
        .withColumn("panel_x", explode("panels"))
        .withColumn(
            "panel_y", explode(F.filter("panels", lambda p: p >= col("panel_x")))
        )
        .withColumns(
            {"items_x": items_in_panel("panel_x"), "items_y": items_in_panel("panel_y")}
        )
        .drop("items", "panels")
        .sortWithinPartitions("panel_x", "panel_y")
    )


def _partial_gram_matrices(panel_rows: DataFrame) -> DataFrame:
    """Compute ``X'X`` per partition. Helpers are closures so they are serialized with the job."""

    def multi_hot_encode(itemsets: pa.ListArray) -> pd.DataFrame:
        items, columns = np.unique(itemsets.flatten().to_numpy(), return_inverse=True)
        matrix = np.zeros((len(itemsets), len(items)))
        matrix[
            np.repeat(np.arange(len(itemsets)), itemsets.value_lengths().to_numpy()),
            columns,
        ] = 1
        return pd.DataFrame(matrix, columns=items)

    def multiply_panels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pd.DataFrame]]:
        for batch in batches:
            panels = np.column_stack(
                [batch["panel_x"].to_numpy(), batch["panel_y"].to_numpy()]
            )
            offsets = [
                0,
                *(np.flatnonzero(np.diff(panels, axis=0).any(axis=1)) + 1),
                len(batch),
            ]
            for start, end in zip(offsets, offsets[1:]):
                chunk = batch[start:end]
                weighted = (
                    multi_hot_encode(chunk["items_x"]).T * chunk["weight"].to_numpy()
                )
                yield tuple(panels[start]), weighted @ multi_hot_encode(
                    chunk["items_y"]
                )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (panel_x, panel_y), products in groupby(
            multiply_panels(batches), key=lambda kv: kv[0]
        ):
            _, total = next(products)
            for _, product in products:
                total = total.add(product, fill_value=0)
            x, y = np.meshgrid(total.index, total.columns, indexing="ij")
            counts = total.to_numpy()
            mask = (counts > 0) & ((x < y) | (panel_x != panel_y))
            pairs = {"item_a": np.minimum(x, y)[mask], "item_b": np.maximum(x, y)[mask]}
            yield pa.record_batch(pairs | {"together": counts[mask].astype(np.int64)})

    return panel_rows.mapInArrow(count_pairs, "item_a long, item_b long, together long")
