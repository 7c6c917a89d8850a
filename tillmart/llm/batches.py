"""Utilities for running vectorised code over a DataFrame's Arrow batches in bounded slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tillmart.sources import files
from tillmart.sources.scratch import new_persistent_path
from tillmart.sources.sizes import ensure_min_parallelism

Batches = Iterator[pa.RecordBatch]

# Target bytes of text per slice. Intermediate arrays are tens of times larger.
SLICE_BYTES = 2 << 20

_ARCHIVE_NAME = "tillmart.zip"
_distribution_lock = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors, unless it was submitted with the application."""
    with _distribution_lock:
        if any(
            path.endswith(f"/{_ARCHIVE_NAME}") for path in spark.sparkContext.listFiles
        ):
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_persistent_path(spark, 'library')}/{_ARCHIVE_NAME}"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library importable on the executors first."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, with enough partitions for costly per-row work."""
    return ensure_min_parallelism(
        docs.select(col("doc_id").cast("long"), sanitize_text())
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about ``limit`` bytes of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_indices(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)`` of all runs."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def merge_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more (sorted distinct values, counts) pairs, summing the counts per value."""
    if len(partial_counts) == 1:
        return partial_counts[0]
    values, counts = map(np.concatenate, zip(*partial_counts))
    unique_values, inverse = np.unique(values, return_inverse=True)
    return unique_values, np.bincount(inverse, counts).astype(np.int64)


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` and return each run's raw bytes in an Arrow binary array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
