"""Bulk-synchronous best-fit packing of documents into training sequences.

Each step range-sorts the pending pieces together with the gaps (unused sequence capacity) by
descending size. Assignment then reduces to bracket matching: a gap opens a bracket and a piece
closes one, so each piece is matched to the smallest gap that fits it and is not already assigned to
an earlier piece. Brackets match within their nesting level, which is derived from the row's rank,
so all levels are processed in parallel. Gaps then shrink by the size of their assigned pieces, and
the process repeats until all pieces are placed.

Group sizes stay bounded even when piece lengths are skewed: a level has at most two rows per size,
and a sequence at most one piece per token. Only counts per size and range partition are collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillmart.llm import batches
from tillmart.llm.columns import create_broadcast_table
from tillmart.llm.ranges import materialize_range_partitions
from tillmart.llm.tokens import Vocabulary
from tillmart.operators.joins import lookup_join
from tillmart.operators.rows import union_all
from tillmart.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

# Row types in the working table. For equal sizes, gaps sort before pieces.
_GAP, _WAITING, _PLACED = 0, 1, 2


def cut_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize ``text``, splitting only the documents that exceed ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` as little-endian
    32-bit integers. A null or empty text yields one piece containing only ``end_id``. Every row is
    treated as a document, including duplicates and rows with a null ``doc_id``.
    """

    def tokenize_and_split(record_batches: batches.Batches) -> batches.Batches:
        for batch in batches.slice_text_batches(record_batches):
            ids, offsets = vocabulary.encode(batch["text"], end_id)
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = batches.run_indices(np.zeros_like(piece_counts), piece_counts)
            bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(bounds),
                    "ids": batches.to_binary_array(ids, bounds),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return batches.map_batches(
        batches.select_id_and_text(docs), tokenize_and_split, schema
    )


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack pieces by ``length``, assigning a ``sequence_id`` and an ``offset``, contiguous from 0.

    Other columns are carried through every step, so drop the token ids first and let
    ``assemble_sequences`` join them back. Existing ``sequence_id`` and ``offset`` columns are
    overwritten. Ties in length are broken by the other columns, and duplicate rows are placed
    separately. Pieces whose length is null or not between 1 and ``capacity`` get nulls. Empty input
    returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    null_long = lit(None).cast("long")
    state = pieces.select(
        when(col("length").between(1, capacity), _WAITING)
        .otherwise(_PLACED)
        .alias("kind"),
        col("length").cast("long").alias("size"),
        struct("*").alias("item"),
        null_long.alias("sequence_id"),
        null_long.alias("offset"),
    )
    state = materialize(state, "pieces")
    placements = []
    num_sequences = 0
    while True:
        partitioned = materialize_range_partitions(
            state, [desc("size"), "kind", "sequence_id", "item"], "packing"
        )
        placements.append(partitioned.filter(col("kind") == _PLACED))
        active = partitioned.filter(col("kind") != _PLACED)
        step = _plan_step(active, capacity)
        if step is None:
            return union_all(placements).select("item.*", "sequence_id", "offset")
        state = _place_pieces(
            _match_pieces_to_gaps(
                _build_brackets(active, step, num_sequences, capacity)
            ),
            capacity,
        )
        num_sequences += step.new_sequences


def assemble_sequences(placements: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and piece ``lengths`` in order.

    ``placements`` comes from ``pack_best_fit`` and ``pieces`` from ``cut_pieces``. The join is
    null-safe and uses all shared columns. If texts can share a ``doc_id``, add a digest to both.
    """
    join_key = struct(
        *[name for name in pieces.columns if name in placements.columns]
    ).alias("key")
    tokens = pieces.select(join_key, "ids").dropDuplicates(["key"])
    joined = lookup_join(
        placements.select(join_key, "sequence_id", "offset", "length"), tokens, ["key"]
    )
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = (
        joined.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.length").alias("lengths")
    )


@dataclass(frozen=True)
class _PackingStep:
    """Plan for one packing step.

    ``runs`` holds the base nesting level of each run of rows with the same range, size and kind.
    """

    longest: int
    new_sequences: int
    runs: list[tuple[int, ...]]


def _plan_step(active: DataFrame, capacity: int) -> _PackingStep | None:
    """Plan the next step by accumulating nesting levels across range partitions.

    A gap opens one bracket per piece it is guaranteed to fit, and at least one. Returns ``None``
    if no pieces are pending.
    """
    summary = active.groupBy("range_no", "size", "kind").agg(
        F.min("place"), F.count("*")
    )
    runs = sorted(
        summary.collect(), key=lambda run: (run.range_no, -run.size, run.kind)
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for _, size, kind, _, count in runs:
        counts[kind, size] += count
    if not counts[_WAITING].any():
        return None
    max_length = int(np.flatnonzero(counts[_WAITING])[-1])
    # Open sequences only for the longer pieces, since the rest may fit in the remaining gaps.
    long_piece_counts = counts[_WAITING] * (np.arange(capacity + 1) > max_length // 2)
    new_sequences = _min_new_sequences(long_piece_counts, counts[_GAP], capacity)
    level = new_sequences * (capacity // max_length)
    run_levels = []
    for range_no, size, kind, first_position, count in runs:
        level_delta = max(1, size // max_length) if kind == _GAP else -1
        run_levels.append(
            (range_no, size, kind, level_delta, level - level_delta * first_position)
        )
        level += level_delta * count
    return _PackingStep(max_length, new_sequences, run_levels)


def _min_new_sequences(
    piece_counts: np.ndarray, gap_counts: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on the number of new sequences, so none is opened unnecessarily.

    Pieces of a given size or larger need enough token capacity and enough slots in gaps of at least
    that size.
    """
    sizes, lower_bound = np.arange(capacity + 1), 0
    for size in np.flatnonzero(piece_counts):
        token_deficit = (piece_counts[size:] - gap_counts[size:]) @ sizes[size:]
        slot_deficit = piece_counts[size:].sum() - gap_counts[size:] @ (
            sizes[size:] // size
        )
        lower_bound = max(
            lower_bound,
            -(-token_deficit // capacity),
            -(-slot_deficit // (capacity // size)),
        )
    return int(lower_bound)


def _build_brackets(
    active: DataFrame, step: _PackingStep, next_sequence_id: int, capacity: int
) -> DataFrame:
    """Return one row per bracket with its nesting ``level``. New sequences are the largest gaps."""
    spark = active.sparkSession
    slots_per_sequence = capacity // step.longest
    runs = create_broadcast_table(
        spark, step.runs, "range_no", "size", "kind", "rise", "base"
    )
    new_gaps = spark.range(step.new_sequences).select(
        lit(_GAP).alias("kind"),
        lit(capacity).alias("size"),
        (col("id") + next_sequence_id).alias("sequence_id"),
        col("id").alias("place"),
        lit(slots_per_sequence).alias("rise"),
        lit(0).alias("base"),
    )
    brackets = active.join(runs, ["range_no", "size", "kind"])
    brackets = brackets.unionByName(new_gaps, allowMissingColumns=True)
    is_gap = col("kind") == _GAP
    slots = when(is_gap, sequence(lit(1), "rise")).otherwise(array(lit(0)))
    level = col("base") + col("rise") * col("place") + col("slot")
    brackets = brackets.withColumn("slot", explode(slots))
    return brackets.select(
        "kind", "size", "item", "sequence_id", "slot", level.alias("level")
    )


def _match_pieces_to_gaps(brackets: DataFrame) -> DataFrame:
    """Match each piece to the preceding gap, if any. Gaps and pieces alternate within a level."""
    gap = struct("sequence_id", col("size").alias("room"))
    level_window = Window.partitionBy("level").orderBy(desc("size"), "kind")
    matched_gap = when(col("kind") == _GAP, gap).otherwise(lag(gap).over(level_window))
    matches = brackets.withColumn("gap", matched_gap).filter(col("slot") <= 1)
    return matches.select("kind", "size", "item", "level", "gap.*")


def _place_pieces(matches: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets to the pieces matched to each gap.

    Unmatched pieces stay pending, each in its own window partition.
    """
    is_gap = col("kind") == _GAP
    is_unmatched = col("sequence_id").isNull()
    sequence_window = Window.partitionBy(
        "sequence_id", when(is_unmatched, col("level"))
    )
    running_window = sequence_window.orderBy(desc("kind"), desc("level"))
    used_tokens = F.sum(when(is_gap, 0).otherwise(col("size"))).over(running_window)
    state = matches.withColumn("room", col("room") - used_tokens).select(
        when(is_gap | is_unmatched, col("kind")).otherwise(_PLACED).alias("kind"),
        when(is_gap, col("room")).otherwise(col("size")).alias("size"),
        "item",
        "sequence_id",
        when(~is_gap, capacity - col("room") - col("size")).alias("offset"),
    )
    return state.filter(~is_gap | col("size").between(1, capacity - 1))
