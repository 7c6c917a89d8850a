"""Market basket analysis. A basket is a receipt's set of products with a positive quantity."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, size

from tillmart.functions.missing import not_null
from tillmart.operators.cooccurrence import frequent_pairs, weighted_sets
from tillmart.operators.itemsets import frequent_sets

MIN_BASKETS = 3
MIN_SUPPORT = Fraction(1, 2000)


def compute_pair_affinity(
    receipts: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` baskets."""
    baskets_df, total_baskets = _count_baskets(receipts)
    pair_count = col("together")
    count_a = col("groups_a")
    count_b = col("groups_b")
    return frequent_pairs(baskets_df, min_baskets).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        pair_count.alias("baskets"),
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (
            pair_count.cast("double")
            * total_baskets
            / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def find_frequent_itemsets(
    receipts: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_share: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Find itemsets of any size with at least ``min_baskets`` baskets and ``min_share`` support."""
    baskets_df, total_baskets = _count_baskets(receipts)
    return frequent_sets(
        baskets_df, max(min_baskets, math.ceil(total_baskets * min_share))
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("products"),
        size("items").alias("set_size"),
        col("groups").alias("baskets"),
        (col("groups") / total_baskets).alias("support"),
    )


def _count_baskets(receipts: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct baskets weighted by frequency, and the total basket count."""
    keys = ["transactionno", "productno"]
    baskets_df = weighted_sets(
        receipts.filter(not_null(*keys) & (col("quantity") > 0)), *keys
    )
    return baskets_df, baskets_df.agg(F.sum("weight")).first()[0] or 0
