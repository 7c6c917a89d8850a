"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar vector. A trigram is encoded by rotating each letter's vector
by its position and multiplying the three (binding). A text or language is encoded by summing its
trigram vectors (bundling). The prediction is the language whose prototype has the highest cosine
similarity to the text's vector.

Trigrams are weighted by the square root of their count, so repeated words and heavily duplicated
documents do not dominate. Weights are rounded to integers, so sums do not depend on partitioning.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from tillmart.llm import batches
from tillmart.sources.sizes import ensure_min_parallelism

UNDETERMINED = "und"
DIMENSIONS = 4096
MAX_LANGUAGES = 2048

# A trigram is three code points packed into one integer. Non-letters are treated as spaces.
_PLACES, _CODE_BITS, _SPACE = 3, 21, ord(" ")
_CHARS_AT_ONCE = 1 << 18
_TEXT_BATCH_SIZE = 128
_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with sorted ``languages`` and one row of ``prototypes`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each row's full ``text``.

        Returns ``doc_id``, ``lang_pred`` and ``score``, the cosine similarity clipped at 0. Ties go
        to the first language. Null texts and texts without letters get ``und`` with score 0, as do
        all texts if the model has no languages. Duplicate rows are preserved, and empty input
        returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batches(record_batches: batches.Batches) -> batches.Batches:
            for batch in batches.slice_text_batches(record_batches):
                for start in range(0, len(batch), _TEXT_BATCH_SIZE):
                    chunk = batch.slice(start, _TEXT_BATCH_SIZE)
                    langs, scores = broadcast_model.value.closest(
                        chunk["text"].to_pylist()
                    )
                    columns = {
                        "doc_id": chunk["doc_id"],
                        "lang_pred": langs,
                        "score": scores,
                    }
                    yield pa.record_batch(columns)

        schema = "doc_id long, lang_pred string, score double"
        return batches.map_batches(
            batches.select_id_and_text(docs), predict_batches, schema
        )

    def closest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the closest language and its score for each text in a small batch."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        trigrams, counts = zip(*map(trigram_counts, texts))
        sizes = np.array([len(text_trigrams) for text_trigrams in trigrams])
        row_idx = np.repeat(np.arange(len(texts)), sizes)
        shape = len(texts), self.prototypes.shape[1]
        profiles = bundle_trigrams(
            row_idx, np.concatenate(trigrams), np.concatenate(counts), shape
        )
        norms = np.outer(
            *(np.linalg.norm(matrix, axis=1) for matrix in (profiles, self.prototypes))
        )
        cosines = profiles @ self.prototypes.T / np.maximum(norms, 1)
        langs = np.where(
            sizes > 0, np.array(self.languages)[cosines.argmax(1)], UNDETERMINED
        )
        return langs, cosines.max(1).clip(0, 1)


def fit_language_model(docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Fit one prototype vector per ``lang`` from the trigrams of each document's full ``text``.

    Rows with a null language or no letters are ignored; duplicate rows count each time. To bound
    the model size, raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """

    def group_by_language(batch: pa.RecordBatch):
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))

    def count_batch_trigrams(record_batches: batches.Batches) -> batches.Batches:
        for batch in batches.slice_text_batches(record_batches):
            for lang, lang_rows in group_by_language(batch):
                trigrams, counts = trigram_counts(
                    " ".join(lang_rows["text"].to_pylist())
                )
                langs = pa.repeat(lang, len(counts))
                yield pa.record_batch(
                    {"lang": langs, "trigram": trigrams, "count": counts}
                )

    def bundle_batches(record_batches: batches.Batches) -> batches.Batches:
        for lang, lang_rows in (
            group for batch in record_batches for group in group_by_language(batch)
        ):
            trigrams = lang_rows["trigram"].to_numpy()
            counts = lang_rows["count"].to_numpy()
            (values,) = bundle_trigrams(
                np.zeros(len(lang_rows), int), trigrams, counts, (1, dimensions)
            )
            langs = pa.repeat(lang, dimensions)
            yield pa.record_batch(
                {"lang": langs, "axis": np.arange(dimensions), "value": values}
            )

    labeled_docs = docs.select(
        col("lang").cast("string"), batches.sanitize_text()
    ).dropna(subset="lang")
    schema = "lang string, trigram long, count long"
    counts = batches.map_batches(
        ensure_min_parallelism(labeled_docs), count_batch_trigrams, schema
    )
    counts = counts.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))
    partial_sums = batches.map_batches(
        counts.sortWithinPartitions("lang"),
        bundle_batches,
        "lang string, axis long, value double",
    )
    sums = partial_sums.groupBy("lang", "axis").agg(F.sum("value").alias("value"))
    vector = sort_array(collect_list(struct("axis", "value")))["value"]
    lang_vectors = (
        sums.groupBy("lang").agg(vector).orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_vectors) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    prototypes = np.array([values for _, values in lang_vectors]).reshape(
        len(lang_vectors), dimensions
    )
    return LanguageModel(tuple(lang for lang, _ in lang_vectors), prototypes)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams of a text's lowercased, space-padded words, with counts."""
    padded = f" {text} "
    starts = range(0, max(len(text), 1), _CHARS_AT_ONCE)
    chunk_counts = [
        _count_trigrams(padded[start : start + _CHARS_AT_ONCE + _PLACES - 1])
        for start in starts
    ]
    return batches.merge_counts(chunk_counts)


def _count_trigrams(chars: str) -> tuple[np.ndarray, np.ndarray]:
    codes = _build_lowercase_table()[np.frombuffer(chars.encode("utf-32-le"), "<u4")]
    trigrams = codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:]
    return np.unique(trigrams[codes[1:-1] != _SPACE], return_counts=True)


def bundle_trigrams(
    row_idx: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    shape: tuple[int, int],
):
    """Return a matrix whose row ``n`` is the weighted sum of trigram vectors with ``row_idx == n``."""
    unique_trigrams, col_idx = np.unique(trigrams, return_inverse=True)
    sqrt_counts = np.rint(np.sqrt(counts))
    float32_is_exact = sqrt_counts.max(initial=0) * _TRIGRAM_BATCH_SIZE < 1 << 24
    dtype = np.float32 if float32_is_exact else np.float64
    negative_sums = np.zeros(shape)
    for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
        batch = unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE]
        indices = np.flatnonzero((col_idx >= start) & (col_idx < start + len(batch)))
        weights = np.zeros((shape[0], len(batch)), dtype)
        weights[row_idx[indices], col_idx[indices] - start] = sqrt_counts[indices]
        negative_sums += weights @ _encode_trigrams(batch, shape[1]).astype(dtype)
    return np.bincount(row_idx, sqrt_counts, shape[0])[:, None] - 2 * negative_sums


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit vectors, with 1 for a negative sign so that multiplication is XOR."""
    encoded = 0
    for position in range(_PLACES):
        codes = trigrams >> position * _CODE_BITS & (1 << _CODE_BITS) - 1
        letters, letter_idx = np.unique(codes, return_inverse=True)
        rotated = [letter_bits(code, position, dimensions) for code in letters.tolist()]
        encoded ^= np.array(rotated)[letter_idx]
    return np.unpackbits(encoded, axis=1, count=dimensions)


@lru_cache(maxsize=1 << 15)
def letter_bits(code: int, rotation: int, dimensions: int) -> np.ndarray:
    """Return a letter's rotated vector as packed bits. Hashing makes it identical across tasks."""
    bits = np.frombuffer(shake_128(str(code).encode()).digest(dimensions), np.uint8) & 1
    return np.packbits(np.roll(bits, rotation))


@lru_cache(maxsize=1)
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and non-letters to a space."""
    codes = np.full(sys.maxunicode + 1, _SPACE, np.int64)
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(len(codes), dtype="<u4").view("<U1"))
    )
    codes[letters] = [ord(chr(code).lower()[0]) for code in letters.tolist()]
    return codes
