"""Strict parsing of single-line RFC 4180 records.

Spark's CSV reader tolerates malformed quoting and accepts numbers such as ``1e3``. Such input
must be rejected, so these expressions validate and split the raw text directly. The patterns
never backtrack, which keeps their cost linear in the line length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_extract_all, replace, when
from pyspark.sql.types import DataType

from tillmart.schema import DATE_TYPE, DOUBLE, INT, LONG, MONEY, PLACEHOLDER, STRING

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = rf',"?+((?<="){_QUOTED_TEXT_PATTERN}|[^,]*+)'

# Required text format for each data type.
_TYPE_PATTERNS = {
    INT: r"-?[0-9]++",
    LONG: r"-?[0-9]++",
    MONEY: r"-?[0-9]++(\.[0-9]{1,2})?",
    DOUBLE: r"-?[0-9]++(\.[0-9]++)?",
    DATE_TYPE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Formats that need no range check: short numbers, and valid dates other than February 29.
_FAST_PATH_TYPE_PATTERNS = {
    INT: r"-?[0-9]{1,9}+",
    LONG: r"-?[0-9]{1,18}+",
    MONEY: r"-?[0-9]{1,16}+(?:\.[0-9]{1,2}+)?+",
    DOUBLE: r"-?[0-9]{1,18}+(?:\.[0-9]++)?+",
    DATE_TYPE: (
        r"(?!0000)[0-9]{4}-(?!02-29|02-3|(?:0[469]|11)-31)"
        r"(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
    ),
}


def passes_fast_validation(line_col: str, data_types: Iterable[DataType]) -> Column:
    """Return true only if a line's fields are guaranteed to be valid for ``data_types``.

    A single regex accepts nearly all lines, so only the rest need per-field validation.
    """
    patterns = [
        (
            _FIELD_PATTERN
            if dtype == STRING
            else f"(?:{_FAST_PATH_TYPE_PATTERNS[dtype]}|{PLACEHOLDER})?+"
        )
        for dtype in data_types
    ]
    return col(line_col).rlike(rf"\A{','.join(patterns)}\z")


def split_record(line_col: str) -> Column:
    """Split a line into fields without their outer quotes; return null for malformed quoting."""
    fields = regexp_extract_all(
        concat(lit(","), line_col), lit(_FIELD_CONTENT_PATTERN), 1
    )
    return when(col(line_col).rlike(_RECORD_PATTERN), fields)


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``split_record``."""
    return replace(field, lit('""'), lit('"'))


def is_valid_field(field: Column, dtype: DataType) -> Column:
    """Check whether a field is missing or is a well-formed, in-range number or date."""
    value = field.try_cast(dtype)
    in_range = F.abs(value) < math.inf if dtype == DOUBLE else value.isNotNull()
    matches_format = field.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z")
    return when(matches_format, in_range).otherwise(field.isin("", PLACEHOLDER))


def cast_field(field: Column, dtype: DataType) -> Column:
    """Cast a valid field. Empty fields become null, as do placeholders in non-string fields."""
    if dtype == STRING:
        return when(field != "", unescape(field))
    return when(~field.isin("", PLACEHOLDER), field.try_cast(dtype))
