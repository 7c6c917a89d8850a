"""Register stored tables in the session catalog so they can be queried by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillmart.sources import files
from tillmart.sources.tables import Table


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def ensure_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create the database at ``folder`` if it does not already exist in the catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} {_location_clause(spark, folder)}")


def register(table: Table, name: str) -> None:
    """Register a folder as an external table, or refresh its catalog entry.

    New partitions and new files become visible. Only catalog metadata changes, never data.
    """
    spark = table.spark
    if spark.catalog.tableExists(name) and not _catalog_entry_matches(name, table):
        _drop_if_unmanaged(spark, name)
    columns_ddl = ", ".join(
        f"`{col}` {data_type.simpleString()}"
        for col, data_type in table.columns.items()
    )
    partition_clause = (
        f"PARTITIONED BY (`{table.partition_by}`)" if table.partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet "
        f"{partition_clause} {_location_clause(spark, table.path)}"
    )
    if table.partition_by:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def _drop_if_unmanaged(spark: SparkSession, name: str) -> None:
    """Drop an external table or view. Raise for a managed table, as dropping it deletes data."""
    if not spark.catalog.tableExists(name):
        return
    object_type = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
        spark.catalog.getTable(name).tableType
    )
    if object_type is None:
        raise ValueError(f"{name} is taken by a table that owns its data")
    spark.sql(f"DROP {object_type} {name}")


def _catalog_entry_matches(name: str, table: Table) -> bool:
    """Return whether the catalog entry ``name`` matches the table's location and schema."""
    spark = table.spark
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    location = {row.col_name: row.data_type for row in details}.get("Location", "")
    columns = {field.name: field.dataType for field in spark.table(name).schema}
    return (
        bool(location)
        and files.qualify_path(spark, location) == files.qualify_path(spark, table.path)
        and columns == table.columns
    )
