"""Pack the string columns of wide rows to reduce their size before a shuffle or sort.

Each string value adds an offset, a length and padding to a row, all of which compress poorly. A
receipt has over thirty string columns, and concatenating them halves its shuffle size.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    is_valid_utf8,
    lit,
    transform,
    when,
)

# With fewer string columns than this, packing saves too little and is skipped.
MIN_TEXT_COLUMNS = 8

_SEPARATOR, _NULL = "\x1f", "\x1e"
_JOINED = "_joined_texts"
_LISTED = "_listed_texts"


class TextColumnPacker:
    """Packs and unpacks the string columns of ``df``, except those in ``keep``.

    Packing is lossless: a row containing the separator, the null marker or invalid UTF-8 falls
    back to an array. Packed rows are equal if and only if the original rows are equal.
    """

    def __init__(self, df: DataFrame, keep: Collection[str] = ()) -> None:
        text_cols = [
            name for name, dtype in df.dtypes if dtype == "string" and name not in keep
        ]
        self._names = text_cols if len(text_cols) >= MIN_TEXT_COLUMNS else []

    def join(self, df: DataFrame) -> DataFrame:
        """Pack the string columns into a delimited string column and a fallback array column."""
        if not self._names:
            return df
        packed = concat_ws(
            _SEPARATOR, *[coalesce(name, lit(_NULL)) for name in self._names]
        )
        text = col(_JOINED)
        is_safe = (
            is_valid_utf8(text) & ~text.contains(_SEPARATOR) & ~text.contains(_NULL)
        )
        exprs = {
            _JOINED: when(is_safe, packed),
            _LISTED: when(~is_safe, array(*self._names)),
        }
        concatenated_df = df.withColumn(_JOINED, concat_ws(" ", *self._names))
        return concatenated_df.withColumns(exprs).drop(*self._names)

    def split(self, df: DataFrame) -> DataFrame:
        """Unpack the string columns, placing them after the other columns."""
        if not self._names:
            return df
        # The identity lambda disables whole-stage codegen for this step, as the generated method
        # would be too large for the JVM to compile. It runs only for rows that use the fallback.
        fallback = transform(_LISTED, lambda text: text)

        def extract_field(index: int) -> Column:
            field = get(_JOINED, index)
            return when(field.isNull(), get(fallback, index)).when(
                field != _NULL, field
            )

        exprs = {name: extract_field(index) for index, name in enumerate(self._names)}
        split_df = df.withColumn(_JOINED, F.split(_JOINED, _SEPARATOR))
        return split_df.withColumns(exprs).drop(_JOINED, _LISTED)
