"""Near-duplicate detection using SimHash, a byte-position inverted index and a count filter.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. Each
distinct fingerprint is indexed by its (position, byte) pairs. Within a posting list, pairs that
match in at least ``8 - d`` byte positions become candidates, and their exact Hamming distance is
then verified.

Each position has only 256 posting lists, far too long for pairwise comparison on a sizeable corpus.
Each list is therefore intersected with the lists of later positions, repeatedly while it remains
too long. No pair is missed, because every pair shares the list for its first matching positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillmart.llm import batches
from tillmart.llm.words import iter_chunk_bounds
from tillmart.operators.components import component_roots
from tillmart.operators.joins import lookup_join
from tillmart.operators.rows import union_all
from tillmart.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
MAX_POSTING_LIST_SIZE = 256

_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_POSTING_LIST_KEY = ["mask", "bytes"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the 64-bit SimHash of a text, or 0 if it has no words.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Words are
    split on ASCII whitespace and A-Z is lower-cased. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """
    shingles = map(
        b" ".join, chain.from_iterable(_iter_shingle_chunks(text, shingle_words))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _iter_shingle_chunks(
    text: bytes, width: int
) -> Iterator[Iterable[tuple[bytes, ...]]]:
    """Yield the shingles ending in each chunk of a text, to avoid holding all words in memory."""
    words, is_short = [], True
    for start, end in iter_chunk_bounds(text, 0, len(text)):
        words = (
            words[max(0, len(words) - width + 1) :] + text[start:end].lower().split()
        )
        is_short &= len(words) < width
        yield zip(*[islice(words, offset, None) for offset in range(width)])
    if words and is_short:
        yield [tuple(words)]


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id`` and the ``fingerprint`` of its ``text`` as a signed long."""

    def fingerprint_batches(batch_iter: batches.Batches) -> batches.Batches:
        for batch in batches.slice_text_batches(batch_iter):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            values = pa.array(
                [fingerprint(text, shingle_words) for text in texts], pa.int64()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": values})

    return batches.map_batches(
        batches.select_id_and_text(docs),
        fingerprint_batches,
        "doc_id long, fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each (``doc_id``, ``text``) row.

    ``component_id`` is the smallest id in the connected component formed by linking fingerprints
    within ``max_distance`` bits. Null, empty and blank texts have fingerprint 0 and are matched
    normally. Duplicate rows are preserved. Rows with a null id still link others, but never supply
    the component id. Empty input gives empty output.
    """
    doc_fingerprints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    return group_fingerprints(doc_fingerprints, max_distance)


def group_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Compute ``near_duplicate_groups`` from materialized (``doc_id``, ``fingerprint``) rows.

    Fingerprints are deduplicated first, so exact duplicates add no search cost. ``max_list_size``
    trades pairwise comparisons against shuffles and does not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be between 0 and {_FINGERPRINT_BYTES - 1}")
    df = df.select("doc_id", "fingerprint")
    node_aggs = [F.min("doc_id").alias("first_id"), count("*").alias("copies")]
    nodes = materialize(
        df.groupBy("fingerprint").agg(*node_aggs), "distinct-fingerprints"
    )
    posting_lists = _build_posting_lists(
        nodes.select("fingerprint"), max_distance, max_list_size
    )
    roots = component_roots(
        _build_edges(posting_lists, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = nodes.join(roots, "fingerprint", "left")
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    group_aggs = [
        F.min("first_id").alias("component_id"),
        F.sum("copies").alias("size"),
    ]
    groups = (
        members.groupBy("root").agg(*group_aggs).filter(col("size") > 1).drop("size")
    )
    component_lookup = lookup_join(members, groups, ["root"], "inner").select(
        "fingerprint", "component_id"
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return lookup_join(df, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, with all its columns.

    Rows that share an id count as one document. If it is kept, only the row that sorts first when
    cast to a string is returned. Rows with a null id cannot be distinguished, so all are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance).dropna(
        subset="doc_id"
    )
    is_representative = bool_or(col("doc_id") == col("component_id")).alias("leads")
    id_stats = groups.groupBy("doc_id").agg(is_representative, count("*").alias("rows"))
    duplicate_ids = materialize(
        id_stats.filter(~col("leads") | (col("rows") > 1)), "duplicates"
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    unaffected = lookup_join(
        rows, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated = lookup_join(
        rows, duplicate_ids.filter("leads").select("doc_id"), ["doc_id"], "left_semi"
    )
    deduplicated = repeated.groupBy("doc_id").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unaffected.unionByName(deduplicated).select("row.*")


def _build_posting_lists(
    distinct_fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Build short posting lists (``members``) so that every close pair shares at least one list."""
    postings = distinct_fingerprints.withColumns(
        {"mask": lit(0).cast("long"), "position": lit(-1)}
    )
    last_positions = list(range(max_distance, _FINGERPRINT_BYTES))
    final_postings = []
    if len(last_positions) > 1:
        postings = _extend_posting_keys(postings, last_positions.pop(0))
    for last_position in last_positions:
        postings = _extend_posting_keys(postings, last_position)
        list_sizes = postings.groupBy(*_POSTING_LIST_KEY).count()
        oversized_lists = materialize(
            list_sizes.filter(col("count") > max_list_size), "long-lists"
        )
        with_sizes = lookup_join(postings, oversized_lists, _POSTING_LIST_KEY)
        within_limit = with_sizes.filter(col("count").isNull())
        final_postings.append(
            within_limit.select(*_POSTING_LIST_KEY, "fingerprint", lit(0).alias("tile"))
        )
        if oversized_lists.isEmpty():
            break
        postings = materialize(with_sizes.filter(col("count").isNotNull()), "postings")
    else:
        final_postings.append(
            postings.select(
                *_POSTING_LIST_KEY,
                "fingerprint",
                _split_into_tiles(max_list_size).alias("tile"),
            )
        )
    grouped = (
        union_all(final_postings)
        .repartition(*_POSTING_LIST_KEY, "tile")
        .groupBy(*_POSTING_LIST_KEY, "tile")
    )
    posting_lists = grouped.agg(collect_list("fingerprint").alias("members"))
    return posting_lists.filter(size("members") > 1).select("members")


def _extend_posting_keys(postings: DataFrame, last_position: int) -> DataFrame:
    """Extend each posting key with every byte position at which a close pair could next match."""
    next_position = explode(sequence(col("position") + 1, lit(last_position)))
    extended = postings.select("fingerprint", "mask", next_position.alias("position"))
    extended = extended.withColumn("mask", expr("mask | shiftleft(255L, 8 * position)"))
    return extended.withColumn("bytes", col("fingerprint").bitwiseAND(col("mask")))


def _split_into_tiles(max_list_size: int) -> Column:
    """Hash a list whose key cannot be extended into buckets, with one tile per pair of buckets."""
    num_buckets = ceil(col("count") / max_list_size)
    bucket = pmod(xxhash64("fingerprint"), num_buckets)
    other_buckets = array_remove(sequence(lit(0), num_buckets - 1), bucket)
    return explode(
        transform(
            other_buckets,
            lambda n: least(bucket, n) * num_buckets + greatest(bucket, n),
        )
    )


def _build_edges(posting_lists: DataFrame, max_distance: int) -> DataFrame:
    """Build a spanning forest of the close pairs in each batch (at most one edge per posting)."""

    def emit_edges(batch_iter: batches.Batches) -> batches.Batches:
        for batch in batch_iter:
            values = batch["members"].flatten().to_numpy().view(np.uint64)
            list_sizes = batch["members"].value_lengths().to_numpy()
            distinct, nodes = np.unique(values.view(np.int64), return_inverse=True)
            parents = np.arange(len(distinct))
            for left, right in _find_close_pairs(values, list_sizes, max_distance):
                _union_components(parents, nodes[left], nodes[right])
            non_roots = np.flatnonzero(parents != np.arange(len(parents)))
            roots = _find_roots(parents, non_roots)
            yield pa.record_batch(
                {"one": distinct[non_roots], "other": distinct[roots]}
            )

    return batches.map_batches(posting_lists, emit_edges, "one long, other long")


def _find_close_pairs(values: np.ndarray, list_sizes: np.ndarray, max_distance: int):
    """Yield the indices of pairs that pass the count filter and the Hamming distance check.

    Each iteration compares the pairs at one offset (1, 2, ...), vectorized across all lists.
    """
    list_ends = np.repeat(np.cumsum(list_sizes), list_sizes)
    left = np.arange(len(values))
    for offset in range(1, list_sizes.max(initial=0)):
        left = left[left + offset < list_ends[left]]
        diff_bits = values[left] ^ values[left + offset]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        yield matches, matches + offset


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != parents[parents[nodes]]).any():
        parents[nodes] = parents[parents[nodes]]
    return parents[nodes]


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
