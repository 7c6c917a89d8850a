"""Quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    rint,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, NumericType, StructField, StructType

from tillmart.llm import batches
from tillmart.llm.factorisation import FactorisationMachine, SparseRows
from tillmart.llm.words import split_words, iter_text_chunks
from tillmart.sources.sizes import ensure_min_parallelism

# Documents scoring below this threshold are rejected.
THRESHOLD = 0.3

# Byte classes whose relative frequencies are used as features. All other bytes form an extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:'\"()-",
    "!?",
    "|",
    "#$%&*+/<=>@[\\]^_`{}~",
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        sum(n for n, chars in enumerate(_BYTE_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ],
    np.uint8,
)
# Byte class frequencies, six word-level statistics, and a constant bias term.
_NUM_STATISTICS = len(_BYTE_CLASSES) + 1 + 6 + 1
_STATISTIC_SCALE = 4


@dataclass(frozen=True)
class QualitySettings:
    """Feature and training settings for the quality classifier.

    ``metadata`` lists extra feature columns. Numeric columns are binned by magnitude, and all
    others are treated as categorical.

    Training uses at most ``sample_rows`` labelled documents, sampled by id hash. The sample is
    truncated further if it has more than ``sample_entries`` feature entries in total.
    """

    metadata: tuple[str, ...] = ()
    buckets: int = 1 << 16
    rank: int = 8
    steps: int = 1200
    sample_rows: int = 10_000
    sample_entries: int = 8_000_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends only on the settings (about 2 MB by default)."""

    settings: QualitySettings
    machine: FactorisationMachine

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns and a ``score`` from 0 to 1 for each row's full ``text``.

        Null text is scored as empty text, and null metadata is treated as its own category.
        Identical rows get identical scores. Empty input gives empty output. Large inputs are not
        shuffled.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)
        num_buckets = self.settings.buckets

        def score_batches(batch_iter: batches.Batches) -> batches.Batches:
            for batch in batches.slice_text_batches(batch_iter):
                scores = broadcast_model.value.probabilities(
                    _extract_features(batch, num_buckets)
                )
                yield pa.record_batch({"kept": batch["kept"], "score": scores})

        inputs = docs.select(
            struct(*keep).alias("kept"), *_input_columns(docs, self.settings)
        )
        schema = StructType([inputs.schema["kept"], StructField("score", DoubleType())])
        scores = batches.map_batches(
            ensure_min_parallelism(inputs), score_batches, schema
        )
        return scores.select(
            *[col("kept")[c].alias(c) for c in keep if c != "score"], "score"
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a classifier on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Null ids and null labels are ignored, conflicting labels are averaged, and documents are
    deduplicated by id. Without training data every score is 0.5, so no document is rejected.
    """
    num_features = _NUM_STATISTICS + settings.buckets

    def featurize_batches(batch_iter: batches.Batches) -> batches.Batches:
        for batch in batches.slice_text_batches(batch_iter):
            sparse = _extract_features(batch, settings.buckets)
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "label": batch["label"],
                    "features": batches.to_list_array(sparse.features, sparse.offsets),
                    "values": batches.to_list_array(sparse.values, sparse.offsets),
                }
            )

    def fit_partition(batch_iter: batches.Batches) -> batches.Batches:
        if sample := _take_training_rows(batch_iter, settings.sample_entries):
            model = FactorisationMachine.fit(
                *sample, num_features, settings.rank, settings.steps
            )
            stacked = np.vstack([model.weights, model.factors])
            yield pa.record_batch({"table": [stacked.tobytes()]})

    schema = "draw long, label double, features array<int>, values array<float>"
    sample = batches.map_batches(
        _sample_labelled_documents(docs, labels, settings), featurize_batches, schema
    )
    single_partition = sample.repartition(1).sortWithinPartitions("draw")
    result = batches.map_batches(
        single_partition, fit_partition, "table binary"
    ).collect()
    params = np.zeros((1 + settings.rank, num_features), np.float32)
    if result:
        params = np.frombuffer(result[0].table, np.float32).reshape(params.shape)
    return QualityModel(settings, FactorisationMachine(params[0], params[1:]))


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(avg(col("quality").cast("double")).alias("label"))
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    hash_ordered = matched_labels.withColumn("draw", xxhash64("doc_id")).orderBy("draw")
    sampled_labels = hash_ordered.limit(settings.sample_rows)
    inputs = docs.select(
        "doc_id", struct(*_input_columns(docs, settings)).alias("inputs")
    )
    sample = inputs.join(broadcast(sampled_labels), "doc_id").groupBy("draw", "label")
    return sample.agg(F.min("inputs").alias("inputs")).select(
        "draw", "label", "inputs.*"
    )


def _take_training_rows(
    batch_iter: batches.Batches, entry_budget: int
) -> tuple[SparseRows, np.ndarray] | None:
    """Take the leading rows and their labels until ``entry_budget`` feature entries are reached."""
    selected = []
    for batch in batch_iter:
        batch_offsets = batches.counts_to_offsets(
            batch["features"].value_lengths().to_numpy()
        )
        if entry_budget > 0:
            selected.append(
                batch.slice(0, np.searchsorted(batch_offsets, entry_budget))
            )
        entry_budget -= batch_offsets[-1]
    if not selected:
        return None
    sample = pa.concat_batches(selected)
    features = sample["features"]
    values = sample["values"]
    offsets = batches.counts_to_offsets(features.value_lengths().to_numpy())
    sparse = SparseRows(
        offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
    )
    return sparse, sample["label"].to_numpy()


def _input_columns(docs: DataFrame, settings: QualitySettings) -> list[Column]:
    def hash_to_bucket(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = rint(asinh(value))
        return pmod(F.hash(lit(name), value), lit(settings.buckets))

    metadata = array(*map(hash_to_bucket, settings.metadata)).cast("array<int>")
    return [batches.sanitize_text(), metadata.alias("metadata")]


def _extract_features(batch: pa.RecordBatch, num_buckets: int) -> SparseRows:
    """Build a sparse row per text from its statistics, metadata and sqrt term frequencies."""
    keys, counts, adjacent_repeats = _count_hashed_words(batch["text"], num_buckets)
    text_indices, word_buckets = np.divmod(keys, num_buckets)
    word_counts = np.bincount(text_indices, counts, len(batch))
    term_freqs = counts / word_counts[text_indices]

    statistics = _compute_text_statistics(
        batch["text"], word_counts, adjacent_repeats, text_indices, term_freqs
    )
    metadata = batch["metadata"].flatten().to_numpy().reshape(len(batch), -1)
    fixed_features = np.hstack(
        [np.indices(statistics.shape)[1], metadata + _NUM_STATISTICS]
    )
    fixed_values = np.hstack([statistics, np.ones(metadata.shape)])
    word_offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
    insert_at = np.repeat(word_offsets[:-1], fixed_features.shape[1])
    return SparseRows(
        word_offsets + np.arange(len(word_offsets)) * fixed_features.shape[1],
        np.insert(
            word_buckets + _NUM_STATISTICS, insert_at, fixed_features.ravel()
        ).astype(np.int32),
        np.insert(np.sqrt(term_freqs), insert_at, fixed_values.ravel()).astype(
            np.float32
        ),
    )


def _count_hashed_words(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct word keys, their counts, and the number of adjacent repeats per text.

    Each key is ``text_index * num_buckets + word_bucket``.
    """
    chunk_counts = []
    adjacent_repeats = np.zeros(len(texts), np.int64)
    last_key = [-1]
    for distinct_words, word_ids, offsets in map(split_words, iter_text_chunks(texts)):
        lowercased = (
            pc.utf8_lower(distinct_words)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        word_buckets = (
            np.fromiter(map(crc32, lowercased), np.int64, len(lowercased)) % num_buckets
        )
        keys = (
            np.repeat(np.arange(len(texts)) * num_buckets, np.diff(offsets))
            + word_buckets[word_ids]
        )
        prev_keys, last_key = np.split(np.append(last_key, keys), [-1])
        adjacent_repeats += np.bincount(
            keys[keys == prev_keys] // num_buckets, minlength=len(texts)
        )
        chunk_counts.append(np.unique(keys, return_counts=True))
    return *batches.merge_counts(chunk_counts), adjacent_repeats


def _count_byte_classes(texts: pa.Array) -> np.ndarray:
    """Count the bytes of each class in each text."""
    return np.array(
        [
            np.bincount(
                _BYTE_CLASS_LOOKUP,
                np.bincount(np.frombuffer(text, np.uint8), minlength=256),
            )
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    )


def _compute_text_statistics(
    texts: pa.Array,
    word_counts: np.ndarray,
    adjacent_repeats: np.ndarray,
    text_indices: np.ndarray,
    term_freqs: np.ndarray,
) -> np.ndarray:
    """Compute byte composition, length and repetition features, scaled to similar magnitudes."""
    class_counts = sum(map(_count_byte_classes, iter_text_chunks(texts)))
    num_bytes = class_counts.sum(axis=1)
    safe_word_counts = np.maximum(word_counts, 1)
    repeat_ratio = (
        1 - np.bincount(text_indices, minlength=len(texts)).clip(1) / safe_word_counts
    )
    concentration = np.bincount(
        text_indices,
        term_freqs * (term_freqs - 1 / safe_word_counts[text_indices]),
        len(texts),
    )
    statistics = [
        np.sqrt(class_counts / np.maximum(num_bytes, 1)[:, None]),
        np.log1p(word_counts) / 10,
        1 / np.sqrt(1 + word_counts),
        np.log1p(num_bytes / safe_word_counts) / 4,
        repeat_ratio,
        np.sqrt(adjacent_repeats / safe_word_counts),
        np.sqrt(concentration),
        np.ones(len(texts)) / 2,
    ]
    return _STATISTIC_SCALE * np.column_stack(statistics)
