"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillmart.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillmart-"))
    return sc.getCheckpointDir()


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory that outlives any ``scratch_scope``."""
    return f"{_get_checkpoint_dir(spark)}/tillmart/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique checkpoint path, inside the current ``scratch_scope`` if there is one."""
    scope_dir = _scope.get()
    return (
        f"{scope_dir}/{prefix}-{uuid.uuid4().hex}"
        if scope_dir
        else new_persistent_path(spark, prefix)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch tables in a temporary directory that is deleted on success.

    Use this for jobs that write all their results before the block exits. Scratch tables created
    outside a scope are kept, because a DataFrame returned to a caller may still read them.
    """
    with files.working_folder(
        spark, f"{_get_checkpoint_dir(spark)}/tillmart"
    ) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, prefix: str, bulky: bool = False) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    ``bulky`` selects the stronger Zstandard compression, which pays off for full feed records
    and other wide rows.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, compression="zstd" if bulky else None)
    return spark.read.schema(df.schema).parquet(path)
