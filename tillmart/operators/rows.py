"""Row-level operators: selection per key, replication, multiset difference and union."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, struct

from tillmart.operators.compact_rows import TextColumnPacker
from tillmart.session import shuffle_partitions

# Maximum number of copies of a row generated from a single block.
COPIES_PER_BLOCK = 4096

# Rows with at most this many copies are replicated without a shuffle.
COPIES_IN_PLACE = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the greatest tuple of ``order_cols`` for each key, with nulls sorting lowest.

    Unlike a window function, this benefits from partial aggregation before the shuffle.
    """
    max_df = df.groupBy(*keys).agg(F.max(struct(*order_cols)).alias("greatest"))
    return max_df.select(*keys, "greatest.*")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` (at least 1) times, numbering copies from 1 in ``copy_no``."""
    return expand_blocks(distribute_blocks(df, count_col))


def distribute_blocks(
    df: DataFrame, count_col: str, max_copies: int | None = None
) -> DataFrame:
    """Split each row's copies into blocks and repartition the blocks of heavily repeated rows.

    This keeps a row with millions of copies from building a huge array or causing a straggler.
    Transformations between this and ``expand_blocks`` run once per block, not once per copy.
    ``df`` is computed twice, unless the upper bound ``max_copies`` is at most ``COPIES_IN_PLACE``.
    """
    if max_copies is not None and max_copies <= COPIES_IN_PLACE:
        single_block = {"first_copy": lit(1), "last_copy": col(count_col)}
        return df.withColumns(single_block).drop(count_col)
    block_starts = sequence(lit(1), col(count_col), lit(COPIES_PER_BLOCK))
    blocks = df.withColumn("first_copy", explode(block_starts))
    last_copy = least(col("first_copy") + (COPIES_PER_BLOCK - 1), col(count_col))
    is_small = col(count_col) <= COPIES_IN_PLACE
    shuffled = blocks.filter(~is_small).repartition(
        shuffle_partitions(df.sparkSession), *blocks.columns
    )
    return (
        blocks.filter(is_small)
        .union(shuffled)
        .withColumn("last_copy", last_copy)
        .drop(count_col)
    )


def expand_blocks(blocks: DataFrame) -> DataFrame:
    """Explode the blocks from ``distribute_blocks`` into one row per copy."""
    copy_no = explode(sequence("first_copy", "last_copy"))
    return blocks.withColumn("copy_no", copy_no).drop("first_copy", "last_copy")


def missing_copies(wanted: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the multiset difference of ``wanted`` minus ``existing``.

    Equivalent to ``exceptAll``, but a row's copies can be generated by several tasks. Rows are
    shuffled before aggregating: duplicates are rare, so partial aggregation would make each scan
    task buffer its entire input.
    """
    columns = wanted.columns
    deltas = wanted.withColumn("_missing", lit(1)).unionByName(
        existing.select(*columns, lit(-1).alias("_missing"))
    )
    packer = TextColumnPacker(deltas)
    deltas = packer.join(deltas)
    keys = deltas.drop("_missing").columns
    net_counts = (
        deltas.repartition(*keys)
        .groupBy(*keys)
        .agg(F.sum("_missing").alias("_missing"))
    )
    missing_df = repeat_rows(net_counts.filter(col("_missing") > 0), "_missing")
    return packer.split(missing_df).select(*columns)
