"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path length, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillmart.operators.joins import lookup_join
from tillmart.sources.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, ``root``.

    Root nodes and isolated nodes have no row in the result.
    """
    src, dst = edges.columns
    directed = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    graph = _materialize_distinct_edges(directed)
    while not _is_star_forest(graph):
        graph = _materialize_distinct_edges(
            _small_star(_materialize_distinct_edges(_large_star(graph)))
        )
    return graph


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("node") != col("root")).distinct(), "links")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    src = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(src.alias("node"), col("smallest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "member")
    unconverged = bool_or(col("end") == "node") & (count("*") > 1)
    return (
        endpoints.groupBy("member")
        .agg(unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
