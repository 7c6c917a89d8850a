"""Detect benchmark text in training documents with spaced-seed hashing (Ma, Tromp and Li, 2002).

A seed hashes the tokens at the 1s of a mask and ignores those at its 0s, so it tolerates word
substitutions. Document seeds are joined to benchmark item seeds. Each hit gives a candidate
alignment between an item and a document, which is then verified token by token.

A Bloom filter of the benchmark's seeds prefilters the corpus during the scan, so only candidate
documents are shuffled. The filter's size is capped; saturating it affects speed, not correctness.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillmart.llm import batches
from tillmart.llm.words import CachedWordEncoder, to_ragged_array
from tillmart.operators.joins import lookup_join
from tillmart.sources.scratch import materialize

# A run of letters or digits, or one character of a script that is written without spaces.
_TOKEN_PATTERN = regex.compile(
    r"(?V1)[[\p{L}\p{M}\p{N}]--[\p{Han}\p{Hiragana}\p{Katakana}]]+|[\p{L}\p{N}]"
)

MAX_FILTER_WORDS = 1 << 22
_MIN_FILTER_WORDS = 1 << 17
_FILTER_BITS_PER_SEED = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEEDS_SCHEMA = "tokens array<long>, seeds array<struct<seed: long, at: long>>"


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for deciding whether two texts overlap.

    Texts overlap if ``window`` aligned tokens have at most one substitution per ``one_in`` tokens.
    For shorter items, the window is the whole item. Items under ``min_tokens`` are too common to
    indicate contamination and never match. The default masks detect every overlap that the default
    rule allows.
    """

    masks: tuple[str, ...] = ("11111", "111011", "11010011")
    window: int = 16
    one_in: int = 5
    min_tokens: int = 8


def overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find overlaps between documents (``doc_id``, ``text``) and items (``item_id``, ``text``).

    Returns one row per verified alignment: ``doc_id``, ``item_id``, ``start_token`` and
    ``end_token`` in the document (end exclusive), ``matched_tokens`` in that span, and
    ``item_tokens``. Case, punctuation and whitespace are ignored. Null and empty texts never match.
    Duplicate rows count once, null ids are preserved, and the result is empty if either input is.
    """
    texts_df = benchmark.select(col("item_id").alias("doc_id"), "text")
    has_min_tokens = size("tokens") >= rule.min_tokens
    items_df = materialize(
        _extract_seeds(texts_df, rule, None).filter(has_min_tokens), "benchmark-seeds"
    )
    candidates_df = materialize(
        _extract_seeds(docs, rule, _build_bloom_filter(items_df)), "suspect-documents"
    )
    item_seeds_df = items_df.select("key", inline("seeds")).toDF(
        "item", "seed", "item_at"
    )
    hits_df = lookup_join(
        candidates_df.select("key", inline("seeds")), item_seeds_df, ["seed"], "inner"
    )
    shifts_df = hits_df.select(
        "key", "item", (col("at") - col("item_at")).alias("shift")
    ).distinct()
    aligned_df = _align_tokens(
        materialize(shifts_df, "alignments"), candidates_df, items_df
    )
    schema = """doc_id long, item_id long, start_token long, end_token long, matched_tokens long,
        item_tokens long"""
    return batches.map_batches(
        aligned_df,
        lambda record_batches: (
            _verify_alignments(batch, rule) for batch in record_batches
        ),
        schema,
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Flag the documents that overlap the benchmark.

    For each input row, returns ``doc_id``, ``contaminated``, the number of overlapping items
    (``n_items``) and the maximum ``matched_tokens``. Rows with the same id, including null, get the
    same result. Each distinct row of ``benchmark`` counts as one item. See also ``overlaps``.
    """
    texts_df = _deduplicate_benchmark(benchmark)
    max_matched = F.max("matched_tokens").alias("matched_tokens")
    pairs_df = (
        overlaps(docs, texts_df, rule)
        .groupBy(_null_safe_id_key(), "item_id")
        .agg(max_matched)
    )
    weighted_df = lookup_join(
        materialize(pairs_df, "overlaps"), texts_df.drop("text"), ["item_id"]
    )
    stats_df = weighted_df.groupBy("id").agg(
        F.sum("copies").alias("n_items"), max_matched
    )
    flagged_df = lookup_join(docs.select(_null_safe_id_key()), stats_df, ["id"])
    is_contaminated = col("n_items").isNotNull().alias("contaminated")
    count_columns = ["n_items", "matched_tokens"]
    return flagged_df.select("id.doc_id", is_contaminated, *count_columns).fillna(
        0, count_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` would flag, preserving all columns."""
    overlaps_df = overlaps(docs, _deduplicate_benchmark(benchmark), rule)
    contaminated_ids_df = materialize(
        overlaps_df.select(_null_safe_id_key()).distinct(), "leaks"
    )
    keyed_df = docs.select(_null_safe_id_key(), struct("*").alias("row"))
    return lookup_join(keyed_df, contaminated_ids_df, ["id"], "left_anti").select(
        "row.*"
    )


def _deduplicate_benchmark(benchmark: DataFrame) -> DataFrame:
    """Return one row per distinct text, keyed by its hash, with its item count in ``copies``.

    This avoids joining every duplicate of a text to each document that contains it.
    """
    item_count = count_distinct(struct("item_id")).alias("copies")
    return (
        benchmark.groupBy("text")
        .agg(item_count)
        .withColumn("item_id", xxhash64("text"))
    )


def _null_safe_id_key() -> Column:
    """Wrap ``doc_id`` in a struct to get a null-safe join key."""
    return struct(col("doc_id").cast("long").alias("doc_id")).alias("id")


@lru_cache(maxsize=1)
def _make_token_hasher() -> CachedWordEncoder:
    def hash_tokens(word: str) -> list[int]:
        tokens = _TOKEN_PATTERN.findall(normalize("NFKC", word).lower())
        return [xxh64_intdigest(token.encode()) for token in tokens]

    return CachedWordEncoder(
        lambda words: to_ragged_array([hash_tokens(word) for word in words], "u8")
    )


def _extract_seeds(
    texts_df: DataFrame, rule: OverlapRule, bloom: np.ndarray | None
) -> DataFrame:
    """Return each text's token hashes and the seeds that pass ``bloom``; drop texts with none."""
    bloom_broadcast = texts_df.sparkSession.sparkContext.broadcast(bloom)

    def extract_batch_seeds(record_batches: batches.Batches) -> batches.Batches:
        for batch in batches.slice_text_batches(record_batches):
            tokens, offsets = _make_token_hasher()(batch["text"])
            seeds_per_mask = [
                _hash_seeds(tokens, offsets, mask, bloom_broadcast.value)
                for mask in rule.masks
            ]
            text_idx, hashes, positions = (
                np.concatenate(column) for column in zip(*seeds_per_mask)
            )
            order = np.argsort(text_idx, kind="stable")
            counts = np.bincount(text_idx[order], minlength=len(batch))
            seeds = pa.StructArray.from_arrays(
                [hashes[order], positions[order]], ["seed", "at"]
            )
            columns = {
                "doc_id": batch["doc_id"],
                "tokens": batches.to_list_array(tokens.view(np.int64), offsets),
                "seeds": batches.to_list_array(
                    seeds, batches.counts_to_offsets(counts)
                ),
            }
            yield pa.record_batch(columns).filter(counts > 0)

    seeds_df = batches.map_batches(
        batches.select_id_and_text(texts_df),
        extract_batch_seeds,
        f"doc_id long, {_SEEDS_SCHEMA}",
    )
    key = struct(col("doc_id").alias("id"), xxhash64("tokens").alias("digest"))
    return seeds_df.select(key.alias("key"), "tokens", "seeds")


def _hash_seeds(
    tokens: np.ndarray, offsets: np.ndarray, mask: str, bloom: np.ndarray | None
):
    """Return each seed's text index, hash and token position within that text, for one mask."""
    n_windows = max(0, len(tokens) - len(mask) + 1)
    hashes = np.full(n_windows, int(mask, 2), np.uint64)
    for mask_offset in (i for i, bit in enumerate(mask) if bit == "1"):
        hashes *= _HASH_MULTIPLIER
        hashes ^= tokens[mask_offset : mask_offset + n_windows]
    positions = (
        np.arange(n_windows) if bloom is None else _probe_bloom_filter(hashes, bloom)
    )
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + len(mask) <= offsets[text_idx + 1]
    return (
        text_idx[in_bounds],
        hashes[positions[in_bounds]].view(np.int64),
        (positions - offsets[text_idx])[in_bounds],
    )


def _build_bloom_filter(items_df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the seeds, with at most ``MAX_FILTER_WORDS`` 64-bit words.

    A seed's upper 32 bits select the word, and its lower 32 bits select the bits to set.
    """
    seeds_df = items_df.select(explode("seeds.seed").alias("seed"))
    n_words = min(
        max(4 << seeds_df.count().bit_length(), _MIN_FILTER_WORDS), MAX_FILTER_WORDS
    )
    bit_exprs = [
        f"shiftleft(1L, int(seed >> {6 * i} & 63))"
        for i in range(_FILTER_BITS_PER_SEED)
    ]
    word_idx = shiftrightunsigned("seed", 32).bitwiseAND(n_words - 1).alias("word")
    nonzero_words = (
        seeds_df.groupBy(word_idx)
        .agg(bit_or(expr(" | ".join(bit_exprs))).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    words = bloom[(hashes >> 32).view(np.int64) & (len(bloom) - 1)]
    hit_idx = np.flatnonzero(words != 0)
    for i in range(_FILTER_BITS_PER_SEED):
        hit_idx = hit_idx[words[hit_idx] >> (hashes[hit_idx] >> 6 * i & 63) & 1 == 1]
    return hit_idx


def _align_tokens(
    shifts_df: DataFrame, candidates_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Return the aligned document and item token slices for each ``shift``."""

    def select_tokens(df: DataFrame, key_alias: str, tokens_alias: str) -> DataFrame:
        return df.select(
            col("key").alias(key_alias), col("tokens").alias(tokens_alias)
        ).distinct()

    joined_df = lookup_join(
        shifts_df, select_tokens(items_df, "item", "wanted"), ["item"], "inner"
    )
    # With a large benchmark most candidates are false positives, so avoid shuffling their tokens.
    matched_df = lookup_join(
        candidates_df.drop("seeds"),
        shifts_df.select("key").distinct(),
        ["key"],
        "left_semi",
    )
    joined_df = lookup_join(
        joined_df,
        select_tokens(matched_df, "key", "tokens"),
        ["key"],
        "inner",
        shifts_df,
    )
    start = greatest("shift", lit(0))
    length = least(size("tokens"), col("shift") + size("wanted")) - start
    return joined_df.select(
        col("key.id").alias("doc_id"),
        col("item.id").alias("item_id"),
        start.alias("start"),
        size("wanted").cast("long").alias("item_tokens"),
        F.slice("tokens", start + 1, length).alias("found"),
        F.slice("wanted", start - col("shift") + 1, length).alias("wanted"),
    )


def _verify_alignments(batch: pa.RecordBatch, rule: OverlapRule) -> pa.RecordBatch:
    """Slide a window over each alignment and return the span of the windows that meet ``rule``."""
    lengths = batch["found"].value_lengths().to_numpy()
    item_tokens = batch["item_tokens"]
    offsets = batches.counts_to_offsets(lengths)
    is_match = (
        batch["found"].flatten().to_numpy() == batch["wanted"].flatten().to_numpy()
    )
    matches = np.flatnonzero(is_match)
    row_idx = np.searchsorted(offsets, matches, "right") - 1
    window = np.minimum(item_tokens.to_numpy(), rule.window)[row_idx]
    window_ends = np.searchsorted(
        matches, np.minimum(matches + window, offsets[row_idx + 1])
    )
    valid_windows = np.flatnonzero(
        window_ends - np.arange(len(matches)) >= window - window // rule.one_in
    )
    rows, first_idx, counts = np.unique(
        row_idx[valid_windows], return_index=True, return_counts=True
    )
    start = valid_windows[first_idx]
    end = window_ends[valid_windows[first_idx + counts - 1]]
    shift = batch["start"].to_numpy()[rows] - offsets[rows]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "item_id": batch["item_id"].take(rows),
            "start_token": matches[start] + shift,
            "end_token": matches[end - 1] + 1 + shift,
            "matched_tokens": end - start,
            "item_tokens": item_tokens.take(rows),
        }
    )
