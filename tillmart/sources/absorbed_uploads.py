"""Track absorbed uploads: those whose rows have been rewritten in a clean table.

A load detects a retry by finding its rows in the table. Compaction and erasure merge or modify
rows, so they first log the row count per upload and date to keep loads idempotent. The log is
stored inside the table's folder, is ignored by readers and is deleted when the table is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillmart.operators.joins import lookup_join
from tillmart.schema import DATE_TYPE, LONG, UPLOAD, to_struct
from tillmart.sources.scratch import materialize
from tillmart.sources.tables import Table

_UPLOAD_DATE_COLUMNS = UPLOAD | {"date": DATE_TYPE}


def record(table: Table, df: DataFrame) -> None:
    """Log row counts per upload and date before a rewrite.

    ``df`` must contain all stored rows for the dates being rewritten.
    """
    _absorbed_uploads_table(table).append(_count_rows_per_upload_date(df))


def exclude_absorbed(table: Table, df: DataFrame) -> DataFrame:
    """Drop each (upload, date) group for which the table has absorbed at least as many rows."""
    log_table = _absorbed_uploads_table(table)
    if not log_table.exists():
        return df
    absorbed_counts = (
        log_table.read().groupBy("_part").agg(F.max("size").alias("absorbed"))
    )
    absorbed_keys = (
        _count_rows_per_upload_date(df)
        .join(absorbed_counts, "_part")
        .filter(col("size") <= col("absorbed"))
    )
    absorbed_keys = materialize(absorbed_keys.select("_part"), "absorbed")
    return lookup_join(
        df.select("*", _part()), absorbed_keys, ["_part"], "left_anti"
    ).drop("_part")


def _absorbed_uploads_table(table: Table) -> Table:
    columns = {"_part": to_struct(_UPLOAD_DATE_COLUMNS), "size": LONG}
    return Table(table.spark, f"{table.path}/_absorbed/uploads", columns)


def _part() -> Column:
    return struct(*_UPLOAD_DATE_COLUMNS).alias("_part")


def _count_rows_per_upload_date(df: DataFrame) -> DataFrame:
    return df.groupBy(_part()).agg(count("*").alias("size"))
