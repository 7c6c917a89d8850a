"""Deterministic keys derived only from row values, so reruns and task retries reproduce them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    md5,
    pmod,
    xxhash64,
)

# Stored tables depend on these values. They do not limit parallelism: a bucket has many files.
KEY_BUCKETS = 32
SERIAL_BUCKETS = 1024
SERIALS_PER_BLOCK = 65536


def surrogate_key(natural_key: str) -> Column:
    """Return the hex MD5 of a key's decimal or ``yyyy-MM-dd`` string, or null for a null key."""
    return md5(col(natural_key).cast("string"))


def composite_key(*columns: str) -> Column:
    """Build a string key unique to the values of ``columns``, such as ``(8)-(April)``.

    Null is encoded as a dash. Only the last column may contain free text.
    """
    parts = [concat(lit("("), col(name).cast("string"), lit(")")) for name in columns]
    return concat(*[coalesce(part, lit("-")) for part in parts])


def key_bucket(key_col: str) -> Column:
    """Return a stable hash bucket for partitioning a table that has no date column."""
    return pmod(xxhash64(key_col), lit(KEY_BUCKETS)).cast("int")


def serial_bucket(serial_col: str) -> Column:
    """Bucket consecutive numbers together so that the newest rows touch few partitions."""
    block = call_function("div", col(serial_col), lit(SERIALS_PER_BLOCK))
    return pmod(block, lit(SERIAL_BUCKETS)).cast("int")
