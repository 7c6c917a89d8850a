"""Fact tables: deduplicated feed rows, with surrogate keys in place of natural keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, greatest, lit, when, xxhash64

from tillmart.functions.keys import composite_key, surrogate_key
from tillmart.functions.times import month_from_label, year_from_label
from tillmart.operators.joins import HotKeys, lookup_join
from tillmart.operators.rows import expand_blocks, distribute_blocks, union_all
from tillmart.schema import (
    DATE,
    DIMENSIONS,
    GOALS,
    INVENTORY,
    OUTLET,
    PRODUCT,
    RECEIPTS,
    SALE,
    STAR_NAMES,
    STAR_TABLES,
    TARGETS,
    Dimension,
)
from tillmart.sources.scratch import materialize
from tillmart.sources.sizes import compute_num_partitions
from tillmart.star.dimensions import Dimensions

# Number of feed rows that one task holds in memory during deduplication.
LINES_PER_TASK = 400_000

_NATURAL_KEY_BY_ID = {dimension.id: dimension.key for dimension in DIMENSIONS} | {
    "month_id": "monthname",
    "transaction_id": "transactionno",
}


class _LinkedRows(NamedTuple):
    """Rows with their ``copies`` count, and the cardinality exceptions used to compute it."""

    rows: DataFrame
    exceptions: DataFrame

    def blocks(self) -> DataFrame:
        """Apply ``distribute_blocks``, collecting one count per dimension to bound the fan-out."""
        max_matches = self.exceptions.groupBy("key").agg(F.max("matches")).collect()
        max_copies = math.prod(max(match_count, 1) for _, match_count in max_matches)
        return distribute_blocks(self.rows, "copies", max_copies)


def sale_lines(receipts: DataFrame, *attributes: str) -> DataFrame:
    """Select the sale columns and ``attributes`` from the receipts and deduplicate them."""
    return receipts.select(*SALE, *attributes).distinct()


def sale_lines_by_outlet(receipts: DataFrame) -> DataFrame:
    """Return ``sale_lines`` partitioned by outlet, splitting outlets that exceed half a partition.

    Most staff and customers appear at a single outlet, so this layout compresses well and lets
    partial aggregation compute most of each shift or customer total before the shuffle.
    """
    return _deduplicate_by_outlet(receipts.select(*SALE))


def build_receipt_id_columns() -> dict[str, Column]:
    """Build a sale line's six surrogate keys by hashing its natural keys, so no join is needed."""
    return _build_id_columns(SALE)


def with_receipt_ids(lines: DataFrame) -> DataFrame:
    """Add the receipt fact's surrogate keys to sale lines and cast ``transactionno`` to string."""
    cast_cols = {"transactionno": col("transactionno").cast("string")}
    return lines.withColumns(build_receipt_id_columns() | cast_cols)


def build_receipt_fact(
    receipts: DataFrame,
    dimensions: Dimensions,
    extract_lines: Callable[[DataFrame], DataFrame] = sale_lines,
) -> DataFrame:
    """Build one fact row per distinct sale line and combination of matching dimension rows."""
    key_dfs = [_select_natural_keys(dimensions, dimension) for dimension in DIMENSIONS]
    blocks_df = _link(extract_lines(receipts), receipts, key_dfs).blocks()
    return expand_blocks(with_receipt_ids(blocks_df)).select(
        *STAR_TABLES[RECEIPTS.name]
    )


def build_target_fact(targets: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build one fact row per distinct target, with no fan-out over dates or outlet versions."""
    df = _with_ids(_link_targets(targets, dimensions).rows)
    df = df.withColumn("sales_target_id", surrogate_key("salestargetno"))
    return df.select(*STAR_TABLES[TARGETS.name])


def daily_target_fact(targets: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build one fact row per distinct target, outlet version and date row with its month name."""
    df = _explode_numbered_copies(
        _link_targets(targets, dimensions).blocks(), "salestargetno"
    )
    df = df.withColumn("sales_target_id", surrogate_key("salestargetno"))
    return df.select(*STAR_TABLES[TARGETS.name])


def inventory_fact(inventory: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build one fact row per distinct pastry count and its matching outlet, product and date rows.

    Rows are clustered by outlet and date, so adjacent rows share their long ids and compress well
    in files and shuffles.
    """
    df = _deduplicate_by_outlet(inventory.select(*INVENTORY.file_columns))
    df = df.withColumn("inventoryno", composite_key(*INVENTORY.file_columns))
    key_dfs = [
        _select_natural_keys(dimensions, dimension)
        for dimension in (OUTLET, PRODUCT, DATE)
    ]
    blocks_df = _link(df, inventory, key_dfs).blocks()
    sorted_df = blocks_df.sortWithinPartitions(OUTLET.key, DATE.key, PRODUCT.key)
    df = _explode_numbered_copies(sorted_df, "inventoryno")
    df = df.withColumn("inventory_id", surrogate_key("inventoryno"))
    return df.select(*STAR_TABLES[INVENTORY.name])


def _deduplicate_by_outlet(df: DataFrame) -> DataFrame:
    """Repartition by outlet and deduplicate, splitting skewed outlets that exceed half a partition.

    Rows are shuffled before deduplication: duplicates are rare, so map-side aggregation would hold
    a task's entire input in memory and spill on large files.
    """
    row_count = df.count()
    outlet_hash = xxhash64(OUTLET.key)
    num_partitions = compute_num_partitions(df.sparkSession, row_count, LINES_PER_TASK)
    skewed_df = (
        df.groupBy(outlet_hash)
        .count()
        .filter(col("count") * 2 * num_partitions > row_count)
    )
    is_skewed = outlet_hash.isin([hash_value for hash_value, _ in skewed_df.collect()])
    partition_key = when(is_skewed, xxhash64(*df.columns)).otherwise(outlet_hash)
    return (
        df.withColumn("place", partition_key)
        .repartition(num_partitions, "place")
        .distinct()
        .drop("place")
    )


def _link_targets(targets: DataFrame, dimensions: Dimensions) -> _LinkedRows:
    targets = targets.select(
        *TARGETS.file_columns, month_from_label("monthyear").alias("monthname")
    )
    target_key = composite_key("salesoutletno", *GOALS, "monthyear")
    df = targets.distinct().withColumns(
        {"year": year_from_label("monthyear"), "salestargetno": target_key}
    )
    key_dfs = [
        _select_natural_keys(dimensions, OUTLET),
        dimensions[DATE].select("monthname"),
    ]
    return _link(df, targets, key_dfs)


def _select_natural_keys(dimensions: Dimensions, dimension: Dimension) -> DataFrame:
    """Select the natural key of every dimension row, using the feed's column name and type."""
    key = dimension.key
    return dimensions[dimension].select(
        col(STAR_NAMES.get(key, key)).cast(SALE[key]).alias(key)
    )


def _link(df: DataFrame, feed: DataFrame, key_dfs: list[DataFrame]) -> _LinkedRows:
    """Add a ``copies`` column with the fan-out that left joins to the dimensions would produce.

    Unmatched keys are set to null. Nearly all keys match exactly one row and need no lookup, so
    only the cardinality exceptions are joined, which are far more often small enough to broadcast.
    """
    df = df.withColumn("copies", lit(1).cast("long"))
    join_keys = [key_df.columns[0] for key_df in key_dfs]
    exceptions_df = _find_cardinality_exceptions(feed, dict(zip(join_keys, key_dfs)))
    hot_keys = HotKeys(feed, *[[key] for key in join_keys])
    for key in join_keys:
        typed_key = col("value").try_cast(feed.schema[key].dataType).alias(key)
        lookup_df = exceptions_df.filter(col("key") == key).select(typed_key, "matches")
        match_count = coalesce("matches", lit(1))
        updated_cols = {
            key: when(match_count > 0, col(key)),
            "copies": col("copies") * greatest(match_count, lit(1)),
        }
        df = (
            lookup_join(df, lookup_df, [key], key_source=hot_keys)
            .withColumns(updated_cols)
            .drop("matches")
        )
    return _LinkedRows(df, exceptions_df)


def _find_cardinality_exceptions(
    feed: DataFrame, known: Mapping[str, DataFrame]
) -> DataFrame:
    """Find each ``key`` and ``value`` whose ``matches`` count is not 1, scanning the feed once."""

    def unpivot_keys(df: DataFrame, keys: list[str], match_count: int) -> DataFrame:
        string_keys_df = df.select([col(key).cast("string") for key in keys])
        return string_keys_df.unpivot([], keys, "key", "value").withColumn(
            "matches", lit(match_count)
        )

    unpivoted_dfs = [
        unpivot_keys(feed, list(known), 0),
        *[unpivot_keys(known[key], [key], 1) for key in known],
    ]
    total_matches = F.sum("matches").alias("matches")
    counts_df = (
        union_all(unpivoted_dfs).dropna().groupBy("key", "value").agg(total_matches)
    )
    return materialize(counts_df.filter(col("matches") != 1), "exceptional-keys")


def _build_id_columns(keys: Collection[str]) -> dict[str, Column]:
    return {
        name: surrogate_key(key)
        for name, key in _NATURAL_KEY_BY_ID.items()
        if key in keys
    }


def _with_ids(df: DataFrame) -> DataFrame:
    return df.withColumns(_build_id_columns(df.columns))


def _explode_numbered_copies(blocks_df: DataFrame, label: str) -> DataFrame:
    """Explode blocks into one row per copy, appending the copy number to keep ``label`` unique."""
    exploded_df = expand_blocks(_with_ids(blocks_df))
    return exploded_df.withColumn(
        label, concat(label, lit("#"), col("copy_no").cast("string"))
    )
