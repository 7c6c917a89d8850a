"""Predicates for missing values, which arrive as null or as the point-of-sale placeholder."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillmart.schema import PLACEHOLDER


def not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def is_given(text: str) -> Column:
    """Check that a string column is neither null nor the placeholder."""
    return not_null(text) & (col(text) != PLACEHOLDER)
