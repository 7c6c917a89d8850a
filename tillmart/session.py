"""Spark session setup and concurrent submission of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Enough concurrency to use the cores left idle while a job waits on straggler tasks.
CONCURRENT_JOBS = 8

# Performance and memory tuning only; no setting affects job results.
STARTUP_SETTINGS = {
    "spark.app.name": "tillmart",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only when neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    # The JVM does not JIT-compile larger methods, and codegen for all 57 receipt columns exceeds this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Partition discovery in the clean zone would otherwise launch one task per date.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session unchanged, or create one with library defaults and ``settings``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = SparkSession.builder.config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    ).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def clone_session(parent: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``parent`` plus ``overrides``, isolated from other jobs."""
    spark = parent.newSession()
    for key, value in parent.conf.getAll.items():
        if parent.conf.isModifiable(key):
            spark.conf.set(key, value)
    for key, value in overrides.items():
        spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for all items concurrently and return each item's result.

    All jobs finish before any failure is raised, so a retry never races with an in-flight write.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
