"""Skew-tolerant joins between a large table and a lookup table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillmart.session import shuffle_partitions
from tillmart.sources.sizes import is_broadcastable, materialize_for_size_stats

SALT = "_salt"

# Salt buckets (slices) are smaller than an average partition, as several may hash to the same one.
SLICES_PER_TASK = 4


class HotKeys:
    """Detects and salts keys too frequent for one salt bucket, for one or more sets of columns.

    All key sets are profiled lazily in a single pass. A key set cannot have more hot keys than
    there are buckets, so the data collected to the driver does not grow with the table.
    """

    def __init__(self, df: DataFrame, *key_sets: Sequence[str]) -> None:
        self._rows = df
        self._key_sets = [list(keys) for keys in key_sets]
        self._found: list | None = None
        self._measuring = Lock()

    def salted(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a ``SALT`` column that distributes each hot key's rows across its buckets."""
        hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
        # Hashing the partition ID also spreads duplicate rows. Salts are stable on task retry.
        row_hash = xxhash64(spark_partition_id(), *hashable_cols)
        num_buckets = self._slices(keys)
        salt = when(num_buckets > 1, pmod(row_hash, num_buckets)).otherwise(0)
        return df.withColumn(SALT, salt.cast("int"))

    def repeated(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row of ``lookup_df`` once per possible ``SALT`` value of its key."""
        return lookup_df.withColumn(
            SALT, explode(sequence(lit(0), self._slices(keys) - 1))
        )

    def _slices(self, keys: Sequence[str]) -> Column:
        with self._measuring:
            if self._found is None:
                self._found = self._measure()
        hot_hashes = defaultdict(list)
        for key_set_index, hot_hash, num_buckets in self._found:
            if self._key_sets[key_set_index] == list(keys):
                hot_hashes[num_buckets].append(hot_hash)
        key_hash = xxhash64(*keys)
        return coalesce(
            *[when(key_hash.isin(hashes), n) for n, hashes in hot_hashes.items()],
            lit(1),
        )

    def _measure(self) -> list:
        """Collect hot keys, rounding bucket counts to powers of two to limit lookups per row."""
        key_hashes = array(*[xxhash64(*keys) for keys in self._key_sets])
        exploded = self._rows.select(posexplode(key_hashes).alias("key_set", "digest"))
        counts = exploded.groupBy("key_set", "digest").count()
        total_buckets = (
            shuffle_partitions(self._rows.sparkSession)
            * SLICES_PER_TASK
            * len(self._key_sets)
        )
        required_buckets = (
            col("count") * total_buckets / counts.agg(F.sum("count")).scalar()
        )
        hot_keys = counts.withColumn("need", required_buckets).filter(col("need") > 1.5)
        num_buckets = F.pow(lit(2), F.round(log2("need"))).cast("int")
        return hot_keys.select("key_set", "digest", num_buckets).collect()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Perform a skew-tolerant inner, left, semi or anti ``df.join(lookup_df, keys, how)``.

    The lookup is broadcast if its size, estimated or measured after materializing it, is within
    Spark's broadcast threshold. Otherwise both sides are shuffled, and each hot key is salted in
    proportion to its frequency. Frequencies are measured on ``key_source``: pass the raw table if
    ``df`` is expensive to compute twice, or a ``HotKeys`` instance shared by several joins.
    """
    keys = list(keys)
    lookup_df = materialize_for_size_stats(lookup_df, "lookup")
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    source = df if key_source is None else key_source
    hot_keys = source if isinstance(source, HotKeys) else HotKeys(source, keys)
    return (
        hot_keys.salted(df, keys)
        .join(hot_keys.repeated(lookup_df, keys), [*keys, SALT], how)
        .drop(SALT)
    )


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` are not in ``existing_df``, using null-safe equality."""
    conditions = [col(f"new.{key}").eqNullSafe(col(f"seen.{key}")) for key in keys]
    return df.alias("new").join(
        existing_df.select(*keys).alias("seen"), conditions, "left_anti"
    )
