"""Incremental deduplication of sale lines against an existing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tillmart.operators.joins import null_safe_anti_join
from tillmart.schema import SALE
from tillmart.sources.sizes import is_broadcastable, materialize_for_size_stats
from tillmart.sources.tables import Table
from tillmart.star.facts import sale_lines

_OUTLET_DAY_KEY = ["salesoutletno", "transactiondate"]


def find_new_lines(table: Table, receipts: DataFrame, *attributes: str) -> DataFrame:
    """Return the distinct sale lines, with ``attributes``, missing from a date-partitioned table.

    Duplicates share an outlet and date, so only the receipts' date partitions are read. If their
    (outlet, date) pairs are broadcastable, a semi join filters existing lines before the shuffle.
    """
    incoming_df = sale_lines(receipts, *attributes)
    if not table.is_started():
        return incoming_df
    outlet_days_df = materialize_for_size_stats(
        receipts.select(*_OUTLET_DAY_KEY).distinct(), "outlet-days"
    )
    existing_df = table.near(outlet_days_df)
    if is_broadcastable(outlet_days_df):
        outlet_day_hash = xxhash64(*_OUTLET_DAY_KEY)
        hashes_df = broadcast(
            outlet_days_df.select(outlet_day_hash.alias("outlet_day"))
        )
        existing_df = existing_df.join(
            hashes_df, outlet_day_hash == col("outlet_day"), "left_semi"
        )
    return null_safe_anti_join(incoming_df, existing_df, [*SALE, *attributes])
