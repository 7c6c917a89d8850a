"""Dictionary encoding of repetitive column groups to reduce shuffle size.

Every receipt line carries its full product attributes. A shuffle compresses only a few dozen lines
at a time, and few products repeat within such a block, so compression misses the redundancy.

Codes are indexes into a small array. A join would lose the sort order of the rows, and on top of a
CSV feed's validation checks, Spark's filter inference would not finish.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    octet_length,
    struct,
    when,
)

from tillmart.sources.scratch import materialize
from tillmart.sources.sizes import is_broadcastable

# Rows sampled to build the dictionary. Affects the compression ratio, never the result.
SAMPLE_ROWS = 20_000

# Size limits for the dictionary, which is sent to every task.
MAX_COMBINATIONS = 1024
MAX_ENTRY_BYTES = 8192

_NUMBER, _VALUES = "_common_number", "_own_values"


class DictionaryEncoder:
    """Encodes the most frequent combinations of ``columns`` in ``df`` as integer codes.

    Encoding is lossless: rows with any other combination keep their values inline. Small tables
    are not encoded, and neither are floating-point columns, where -0.0 compares equal to 0.0.
    """

    def __init__(self, df: DataFrame, columns: Iterable[str]) -> None:
        dtypes = dict(df.dtypes)
        encodable_cols = [
            name for name in columns if dtypes[name] not in ("float", "double")
        ]
        self._names = (
            encodable_cols if encodable_cols and not is_broadcastable(df) else []
        )
        self._common = self._commonest(df) if self._names else None

    def number(self, df: DataFrame) -> DataFrame:
        """Encode the column group as a code column and a fallback column of inline values."""
        if not self._names:
            return df
        packed_df = df.withColumn(_VALUES, struct(*self._names)).drop(*self._names)
        code = array_position(self._common.scalar(), col(_VALUES)).cast("int")
        fallback = when(col(_NUMBER) == 0, col(_VALUES))
        return packed_df.withColumn(_NUMBER, code).withColumn(_VALUES, fallback)

    def spell_out(self, df: DataFrame) -> DataFrame:
        """Decode the column group, placing its columns after the other columns."""
        if not self._names:
            return df
        values = coalesce(_VALUES, get(self._common.scalar(), col(_NUMBER) - 1))
        return (
            df.withColumn(_VALUES, values)
            .select("*", f"{_VALUES}.*")
            .drop(_NUMBER, _VALUES)
        )

    def _commonest(self, df: DataFrame) -> DataFrame:
        """Build the dictionary as an array in a single row, materialized to keep codes stable."""
        sample = (
            df.select(struct(*self._names).alias(_VALUES))
            .coalesce(1)
            .limit(SAMPLE_ROWS)
        )
        eligible = sample.filter(
            octet_length(col(_VALUES).cast("string")) <= MAX_ENTRY_BYTES
        )
        entries = (
            eligible.groupBy(_VALUES)
            .count()
            .orderBy(desc("count"))
            .limit(MAX_COMBINATIONS)
        )
        return materialize(
            entries.agg(collect_list(_VALUES).alias(_VALUES)), "common-values"
        )
