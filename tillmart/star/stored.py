"""Read and write the star schema in the conform zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillmart.schema import DIMENSIONS, RECEIPTS, Dimension
from tillmart.session import run_concurrently
from tillmart.sources.tables import Table
from tillmart.star import facts
from tillmart.star.dimensions import Dimensions, build_dimension
from tillmart.warehouse import Warehouse


def read_dimensions(warehouse: Warehouse) -> Dimensions:
    """Read the five dimension tables."""
    return {
        dimension: warehouse.conform(dimension.name).read() for dimension in DIMENSIONS
    }


def write_dimensions(
    warehouse: Warehouse, receipts: DataFrame, latest_only: bool = False
) -> dict[str, Table]:
    """Overwrite the five dimensions. Each reads only its own columns, costing one scan in total."""

    def write_dimension(dimension: Dimension) -> Table:
        dimension_df = build_dimension(receipts, dimension, latest_only)
        return warehouse.conform(dimension.name).replace(dimension_df)

    tables = run_concurrently(warehouse.spark, write_dimension, DIMENSIONS)
    return {dimension.name: table for dimension, table in tables.items()}


def store_receipt_fact(warehouse: Warehouse, receipts: DataFrame) -> Table:
    """Overwrite the receipt fact, joining ``receipts`` to the stored dimensions."""
    fact = facts.build_receipt_fact(
        receipts, read_dimensions(warehouse), facts.sale_lines_by_outlet
    )
    return warehouse.conform(RECEIPTS.name).replace(fact)
