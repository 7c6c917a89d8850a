"""Directory layout under the warehouse root.

::

    clean/<feed>                           all ingested rows, partitioned by trading date
    conform/<table>                        the star schema
    reports<dd-MM-yyyy>/<report>/<sheet>   published reports
    current/<table>                        tables maintained by incremental loads
    live/<table>                           tables maintained by streaming jobs
    summaries/<table>                      tables derived for dashboards
    quarantine/<table>                     rejected input
    _runs, _streams, _catalog              metadata and checkpoints
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmart.schema import DATE_TYPE, INVENTORY, RECEIPTS, STAR_TABLES, Columns, Feed
from tillmart.session import run_concurrently
from tillmart.sources import catalog
from tillmart.sources.scratch import new_scratch_path
from tillmart.sources.tables import Table


def with_trading_date(df: DataFrame, feed: Feed) -> DataFrame:
    """Derive the clean zone's ``date`` column: renamed for receipts, copied for inventory."""
    if feed is RECEIPTS:
        return df.withColumnRenamed("transactiondate", "date")
    if feed is INVENTORY:
        return df.withColumn("date", col("transactiondate"))
    return df


def _get_clean_zone_columns(feed: Feed) -> Columns:
    if feed is RECEIPTS:
        renames = {"transactiondate": "date"}
        return {
            renames.get(name, name): data_type
            for name, data_type in feed.columns.items()
        }
    if feed is INVENTORY:
        return feed.columns | {"date": DATE_TYPE}
    return feed.columns


@dataclass(frozen=True)
class Warehouse:
    """Access to the tables under ``root``. Catalog databases are named ``<name>_<zone>``."""

    spark: SparkSession
    root: str
    name: str = "tillmart"

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(f"{self.name!r} cannot be part of a database name")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse in the shared checkpoint folder."""
        root = new_scratch_path(spark, "warehouse")
        return cls(spark, root, f"tillmart_{root[-12:]}")

    def table(
        self,
        zone: str,
        name: str,
        columns: Columns,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> Table:
        """Return a handle to table ``name`` in ``zone``. The table need not exist yet."""
        return Table(
            self.spark, f"{self.root}/{zone}/{name}", columns, partition_by, sort_by
        )

    def daily_table(self, zone: str, name: str, columns: Columns) -> Table:
        """Return a table partitioned by date and sorted by outlet.

        With this layout, an outlet's upload affects only a small part of a few partitions.
        """
        return self.table(zone, name, columns, "transactiondate", "salesoutletno")

    def clean(self, feed: Feed) -> Table:
        """Return a feed's table in the clean zone."""
        columns = _get_clean_zone_columns(feed)
        return self.table(
            "clean", feed.name, columns, "date" if "date" in columns else None
        )

    def feed(self, feed: Feed) -> DataFrame:
        """Read a feed's clean table, restoring the source column names that jobs expect."""
        df = self.clean(feed).read()
        if feed is RECEIPTS:
            return df.withColumnRenamed("date", "transactiondate")
        return df.drop("date")

    def conform(self, name: str) -> Table:
        """Return one of the eight star schema tables."""
        return self.table("conform", name, STAR_TABLES[name])

    def report_folder(self, report: str, run_date: dt.date) -> str:
        """Return the folder containing a report's sheets for ``run_date``."""
        return f"{self.root}/reports{run_date:%d-%m-%Y}/{report}"

    def stream_folder(self, stream_name: str) -> str:
        """Return the folder for a stream's checkpoint and state."""
        return f"{self.root}/_streams/{stream_name}"

    def catalog_name(self, zone: str, table_name: str) -> str:
        """Return the qualified SQL name of a registered table."""
        return f"{self.name}_{zone}.{table_name}"

    def register(self, zone: str, tables: Mapping[str, Table]) -> None:
        """Register stored tables in the catalog so they can be queried by name."""
        catalog.ensure_database(
            self.spark, f"{self.name}_{zone}", f"{self.root}/_catalog/{zone}"
        )
        run_concurrently(
            self.spark,
            lambda name: catalog.register(tables[name], self.catalog_name(zone, name)),
            tables,
        )
