"""Helpers for corpus tables, each stored as ``<table>.parquet`` in the corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table such as ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out fold, the 20% excluded from model training."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
