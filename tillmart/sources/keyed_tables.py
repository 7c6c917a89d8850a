"""Merge-on-read tables with one current row per key, where upserts write only changed rows."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct

from tillmart.schema import LONG, to_struct
from tillmart.sources.scratch import materialize, scratch_scope
from tillmart.sources.tables import Table


class KeyedTable:
    """A table that appends each update as its key's next ``revision``; the highest is current.

    External readers must also select the latest revision, or read right after ``compact``. Keys
    must be non-null and include the partition and sort columns. All other columns are ``values``.
    """

    def __init__(self, table: Table, keys: Collection[str]) -> None:
        self.columns = table.columns
        self.keys = list(keys)
        self.values = {
            name: dtype for name, dtype in table.columns.items() if name not in keys
        }
        self.revisions = table.with_columns(revision=LONG)

    def exists(self) -> bool:
        """Return whether at least one write to the table has been committed."""
        return self.revisions.exists()

    def read(self) -> DataFrame:
        """Read the latest row for each key. Filters on keys are pushed down to the scan."""
        return self._latest(self.revisions.read()).drop("revision")

    def near(self, df: DataFrame) -> DataFrame:
        """Read the latest rows, pruning the scan by the partition and sort values in ``df``."""
        return self._latest(self.revisions.near(df))

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[Column, Column], Column] | None = None,
    ) -> KeyedTable:
        """Upsert ``updates_df``, setting values to ``combine(old, new)``, or ``new`` by default.

        The arguments and result are structs of the ``values`` columns; ``old`` is null for a new
        key. Keys must be unique in ``updates_df``. An interrupted merge can be partially applied,
        so ``combine`` must be idempotent: reapplying the same ``new`` must not change the row.
        """
        old = col("old")
        new = col("new")
        value_schema = to_struct(self.values)
        value_struct = struct(*self.values).cast(value_schema)
        with scratch_scope(updates_df.sparkSession):
            staged_df = updates_df.select(*self.keys, value_struct.alias("new"))
            if self.revisions.is_started():
                staged_df = materialize(staged_df, "increment")
                existing_df = self._latest(
                    self.revisions.near(staged_df).join(
                        staged_df, self.keys, "left_semi"
                    )
                )
                existing_df = existing_df.select(
                    *self.keys, "revision", value_struct.alias("old")
                )
                staged_df = staged_df.join(existing_df, self.keys, "left")
            else:
                staged_df = staged_df.withColumns(
                    {"old": lit(None).cast(value_schema), "revision": lit(None)}
                )
            next_revision = coalesce(col("revision").cast(LONG) + 1, lit(0)).alias(
                "revision"
            )
            merged_df = (
                staged_df.withColumn("new", combine(old, new).cast(value_schema))
                if combine
                else staged_df
            )
            changed_df = merged_df.filter(~new.eqNullSafe(old))
            self.revisions.append(changed_df.select(*self.keys, "new.*", next_revision))
        return self

    def compact(self) -> KeyedTable:
        """Drop outdated revisions and merge small files, rewriting only the affected partitions."""
        table = self.revisions

        def collapse_revisions(df: DataFrame) -> DataFrame:
            return table.gathered(
                self._latest(df).withColumn("revision", lit(0).cast(LONG))
            )

        revised_partitions = table.touched_by(table.read().filter(col("revision") > 0))
        table.rewrite(revised_partitions | table.fragmented(), collapse_revisions)
        return self

    def _latest(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("revision"))
        )
        return df.withColumn("_age", row_num).filter(col("_age") == 1).drop("_age")
