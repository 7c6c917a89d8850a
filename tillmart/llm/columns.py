"""Column expressions for literals, let bindings and prefix scans over arrays."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    concat,
    element_at,
    flatten,
    from_json,
    greatest,
    inline,
    lit,
    sequence,
    size,
    split,
    transform,
)

# Appending to an array copies it, so long arrays are scanned in chunks of this length.
_CHUNK_SIZE = 256


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal of one or more numbers, avoiding ``F.lit``'s per-element JVM calls."""
    return split(lit(" ".join(map(str, values))), " ").cast(f"array<{element_type}>")


def create_broadcast_table(
    spark: SparkSession, rows: Sequence[Sequence[int]], *column_names: str
) -> DataFrame:
    """Create an integer DataFrame with a broadcast hint. The caller must ensure it is small."""
    fields = ", ".join(f"{name}: long" for name in column_names)
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    structs = from_json(lit(rows_json), f"array<struct<{fields}>>")
    return broadcast(spark.range(1, numPartitions=1).select(inline(structs)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return ``[0, merge(0, v1), merge(merge(0, v1), v2), ...]`` for an integer array.

    ``merge`` must be associative.
    """

    def accumulate(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, x: concat(acc, array(merge(element_at(acc, -1), x))),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _CHUNK_SIZE))

    def scan_chunks(chunks: Column) -> Column:
        def scan_from_prefixes(prefixes: Column) -> Column:
            return transform(
                chunks,
                lambda chunk, i: F.slice(
                    accumulate(chunk, prefixes[i]), 2, _CHUNK_SIZE
                ),
            )

        chunk_totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), lambda acc, x: merge(acc, x))
        )
        return flatten(let(accumulate(chunk_totals, lit(0)), scan_from_prefixes))

    return concat(array(lit(0)), let(let(values, split_into_chunks), scan_chunks))
