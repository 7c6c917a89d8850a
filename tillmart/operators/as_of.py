"""As-of (point-in-time) join: look up the value in effect on a given date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct

from tillmart.functions.missing import not_null
from tillmart.operators.joins import lookup_join


def as_of_join(
    df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest change for its key on or before its ``date_col``.

    ``changes_df`` must be unique by key and date. Unmatched rows get nulls. The window runs only
    over each key's distinct dates, so its size is bounded by the date range even for skewed keys.
    ``key_source`` is a DataFrame that is cheaper to compute and covers all keys and dates in ``df``.
    """
    join_keys = [*keys, date_col]
    key_source = df if key_source is None else key_source
    value_cols = [name for name in changes_df.columns if name not in join_keys]
    timeline_df = (
        changes_df.select(*join_keys, struct(*value_cols).alias("change"))
        .unionByName(key_source.select(*join_keys).distinct(), allowMissingColumns=True)
        .filter(not_null(*join_keys))
    )
    is_probe = col("change").isNull()
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline_df.withColumn(
        "in_force", last("change", ignorenulls=True).over(window)
    )
    lookup_df = filled_df.filter(is_probe).select(*join_keys, "in_force.*")
    return lookup_join(df, lookup_df, join_keys, key_source=key_source)
