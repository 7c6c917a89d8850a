"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

Index shards and query blocks are both bounded in size. Each shard returns its local top k, and the
results are merged per query. Nothing is broadcast or collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillmart.llm import batches
from tillmart.llm.hnsw import NO_NODE, HnswGraph
from tillmart.session import shuffle_partitions
from tillmart.sources.scratch import materialize

INDEX_SCHEMA = """
    dims int, shard int, page int, degree int, layer_sizes array<long>, neighbours array<int>,
    vectors array<double>, id_offsets array<long>, ids array<long>
"""

# Parquet buffers thousands of rows, so a shard's arrays are split into rows of about this size.
_PAGE_BYTES = 8192


@dataclass(frozen=True)
class HnswSettings:
    """HNSW build and search parameters.

    ``degree`` is the number of edges per node in each layer. The beam widths set how many
    candidates a search keeps.
    """

    degree: int = 24
    build_beam: int = 64
    search_beam: int = 192
    shard_rows: int = 16384
    block_rows: int = 8192


def build_index(
    vectors: DataFrame, settings: HnswSettings = HnswSettings()
) -> DataFrame:
    """Build a sharded index of (``vec_id``, ``embedding``) rows, stored as paged flat arrays.

    Skips rows whose id is null or whose vector is null, empty, all zeros, or has a null or
    non-finite component. Rows are deduplicated. Identical vectors are distributed across shards by
    id and share one node within a shard. Empty input produces an empty index.
    """

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        dims, shard = (scalar.as_py() for scalar in key)
        ids = table["vec_id"].to_numpy()
        unique_vectors, node_idx = np.unique(
            _to_matrix(table, dims), axis=0, return_inverse=True
        )
        order = np.random.default_rng(shard).permutation(len(unique_vectors))
        node_idx = np.argsort(order)[node_idx.ravel()]
        graph = HnswGraph.build(
            unique_vectors[order], settings.degree, settings.build_beam
        )
        arrays = {
            "layer_sizes": graph.layer_sizes,
            "neighbours": graph.neighbours,
            "vectors": graph.vectors.ravel(),
            "id_offsets": batches.counts_to_offsets(np.bincount(node_idx)),
            "ids": ids[np.lexsort([ids, node_idx])],
        }
        return _to_index_pages(arrays, dims, shard, graph.degree)

    batches.distribute_library(vectors.sparkSession)
    num_shards = _get_num_partitions(vectors, settings.shard_rows)
    sharded_vectors = _filter_valid_vectors(vectors).withColumn(
        "shard", _hash_partition_id(num_shards)
    )
    num_tasks = min(num_shards, shuffle_partitions(vectors.sparkSession))
    shards = sharded_vectors.repartitionById(num_tasks, "shard").groupBy(
        "dims", "shard"
    )
    return materialize(shards.applyInArrow(build_shard, INDEX_SCHEMA), "vector-index")


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: HnswSettings = HnswSettings(),
    skip_own_id: bool = False,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours for each (``vec_id``, ``embedding``) query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact distance in double
    precision. Ties go to the smaller id. Invalid queries are skipped as in ``build_index``, and a
    query is compared only with vectors of the same dimension. Queries with the same id are ranked
    together.
    """

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = np.empty(0, np.int64)
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        if len(shard) and len(block):
            query_ids, ids, scores = _search_shard(
                shard, block, k, settings, skip_own_id
            )
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})

    def group_by_shard_block(df: DataFrame):
        keys = ["dims", "shard", "block"]
        return df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)

    batches.distribute_library(index.sparkSession)
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    num_blocks = _get_num_partitions(queries, settings.block_rows)
    shard_queries = (
        _filter_valid_vectors(queries)
        .withColumn("block", _hash_partition_id(num_blocks))
        .withColumn("shard", _explode_partition_ids(num_shards))
    )
    cogrouped = group_by_shard_block(
        index.withColumn("block", _explode_partition_ids(num_blocks))
    ).cogroup(group_by_shard_block(shard_queries))
    candidates = cogrouped.applyInArrow(
        search_group, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    valid_vectors = (
        vectors.filter(is_valid)
        .select(col("vec_id").cast("long"), "embedding")
        .distinct()
    )
    return valid_vectors.withColumn("dims", size("embedding"))


def _get_num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, -(-df.count() // rows_per_partition))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_matrix(table: pa.Table, dims: int) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(-1, dims)


def _to_index_pages(
    arrays: dict[str, np.ndarray], dims: int, shard: int, degree: int
) -> pa.Table:
    num_pages = 1 + sum(array.nbytes for array in arrays.values()) // _PAGE_BYTES
    metadata = {
        "dims": dims,
        "shard": shard,
        "page": np.arange(num_pages),
        "degree": degree,
    }
    columns = {
        name: np.full(num_pages, value, np.int32) for name, value in metadata.items()
    }
    for name, array in arrays.items():
        columns[name] = batches.to_list_array(
            array, np.arange(num_pages + 1) * len(array) // num_pages
        )
    return pa.table(columns)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, settings: HnswSettings, skip_own_id: bool
):
    """Return a shard's top ``k`` matches per query. Only a node's smallest ids can qualify."""
    shard = shard.sort_by("page")

    def read_array(name: str) -> np.ndarray:
        return shard[name].combine_chunks().flatten().to_numpy()

    dims = shard["dims"][0].as_py()
    degree = shard["degree"][0].as_py()
    vectors = read_array("vectors").reshape(-1, dims)
    id_offsets = read_array("id_offsets")
    graph = HnswGraph(
        vectors, read_array("layer_sizes"), read_array("neighbours"), degree
    )
    nodes, sq_distances = graph.search(
        _to_matrix(block, dims), max(settings.search_beam, k + 1)
    )
    query_idx, beam_idx = np.nonzero(nodes != NO_NODE)
    nodes = nodes[query_idx, beam_idx]
    counts = np.minimum(np.diff(id_offsets)[nodes], k + 1)
    ids = read_array("ids")[batches.run_indices(id_offsets[nodes], counts)]
    scores = np.repeat(np.sqrt(sq_distances[query_idx, beam_idx]), counts)
    query_idx = np.repeat(query_idx, counts)
    query_ids = block["vec_id"].to_numpy()[query_idx]
    order = np.lexsort([ids, scores, query_idx])
    if skip_own_id:
        order = order[ids[order] != query_ids[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_ids[top_k], ids[top_k], scores[top_k]
