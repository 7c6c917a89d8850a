"""Level-wise mining of frequent itemsets of any size.

Each search row holds a frequent prefix (``stem``) and a suffix (``rest``): the larger items in a
group that could still extend the prefix. The suffix is pruned to items that are frequent both with
the prefix's last item and with its parent prefix, so a group's subsets are never enumerated.
Identical rows are merged into one weighted row at every level, and all counting uses standard
aggregations, which can spill to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    size,
    sort_array,
)

from tillmart.operators.cooccurrence import frequent_pairs
from tillmart.operators.joins import lookup_join
from tillmart.operators.rows import union_all
from tillmart.sources.scratch import materialize


def frequent_sets(itemsets: DataFrame, min_support: int) -> DataFrame:
    """Mine ``weighted_sets`` output for sorted ``items`` in at least ``min_support`` ``groups``."""
    pairs = frequent_pairs(itemsets, min_support).groupBy(col("item_a").alias("item"))
    pair_lookup = materialize(
        pairs.agg(collect_list("item_b").alias("allowed")), "partners"
    )
    frontier = itemsets.select(F.slice("items", 1, 0), "items", "weight").toDF(
        "stem", "rest", "weight"
    )
    levels = [_frequent_extensions(frontier, min_support)]
    while not (extensions := _group_extensions_by_prefix(levels[-1])).isEmpty():
        pruned = _prune_candidates(frontier, extensions, "stem", at_least=2)
        extended = _prune_candidates(
            pruned.withColumn("item", explode("rest")), pair_lookup, "item", 1
        )
        grouped = extended.groupBy(
            array_append("stem", col("item")).alias("stem"), "rest"
        )
        frontier = materialize(grouped.agg(F.sum("weight").alias("weight")), "search")
        levels.append(_frequent_extensions(frontier, min_support))
    return union_all(levels).select(
        array_append("stem", col("item")).alias("items"), "groups"
    )


def _frequent_extensions(frontier: DataFrame, min_support: int) -> DataFrame:
    extensions = frontier.withColumn("item", explode("rest")).groupBy("stem", "item")
    counts = extensions.agg(F.sum("weight").alias("groups"))
    return materialize(counts.filter(col("groups") >= min_support), "frequent-sets")


def _group_extensions_by_prefix(extensions: DataFrame) -> DataFrame:
    """Collect the frequent extensions per prefix, requiring at least two to form a larger set."""
    allowed = extensions.groupBy("stem").agg(collect_list("item").alias("allowed"))
    return allowed.filter(size("allowed") > 1)


def _prune_candidates(
    frontier: DataFrame, allowed: DataFrame, key: str, at_least: int
) -> DataFrame:
    suffix = sort_array(array_intersect("allowed", "rest"))
    pruned = (
        lookup_join(frontier, allowed, [key], "inner")
        .withColumn("rest", suffix)
        .drop("allowed")
    )
    return pruned.filter(size("rest") >= at_least)
