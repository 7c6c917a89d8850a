"""Reporting model over the receipt fact and its dimensions.

Joining the fact to a dimension duplicates each line once per version of its key, on top of the
duplicates already in the fact. With a few versions per key, this fan-out turns thousands of
lines into billions of rows. Joins here multiply ``copies`` instead, and ``aggregate_measures``
uses it as a weight, which gives the same totals with only one row per line.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    unhex,
)

from tillmart.functions.times import day_part
from tillmart.operators.joins import HotKeys, lookup_join
from tillmart.schema import DIMENSIONS, RECEIPTS, Dimension
from tillmart.session import run_concurrently
from tillmart.sources.scratch import materialize
from tillmart.sources.sizes import materialize_for_size_stats
from tillmart.star.dimensions import Dimensions, build_dimension
from tillmart.star.facts import sale_lines
from tillmart.star.stored import read_dimensions
from tillmart.warehouse import Warehouse

# Additive measures: line count, count of lines with a receipt number, quantity and sale amount.
MEASURES = ("lines", "numbered_lines", "units", "revenue")


def weight_by_copies(measure: str) -> Column:
    """Return the measure multiplied by the row's ``copies`` weight."""
    return col(measure) * col("copies")


def aggregate_measures(
    lines: DataFrame, *keys: Column | str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum the weighted measures per group. The result can be joined and aggregated again."""
    agg_exprs = [
        F.sum(weight_by_copies(measure)).alias(measure) for measure in measures
    ]
    return lines.groupBy(*keys).agg(*agg_exprs, lit(1).alias("copies"))


@dataclass(frozen=True)
class StarSchema:
    """Receipt lines with dimension ids, ``day_time``, ``copies`` and the additive measures.

    ``hot_ids`` is shared by all joins from the lines, so hot keys are detected only once.
    """

    lines: DataFrame
    dimensions: Dimensions
    hot_ids: HotKeys

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> StarSchema:
        """Load from the conform zone, converting hex ids to binary to halve their size."""
        fact = _with_binary_ids(warehouse.conform(RECEIPTS.name).read())
        stored_dimensions = read_dimensions(warehouse)
        dimensions = {
            dimension: _with_binary_ids(df)
            for dimension, df in stored_dimensions.items()
        }
        return cls(_with_measures(fact), dimensions, _build_hot_keys(fact))

    @classmethod
    def from_receipts(
        cls, receipts: DataFrame, latest_only: bool = False
    ) -> StarSchema:
        """Build directly from the receipts feed, using natural keys as ids to avoid hashing."""

        def materialize_dimension(dimension: Dimension) -> DataFrame:
            dimension_df = build_dimension(
                receipts, dimension, latest_only, make_id=col
            )
            return materialize_for_size_stats(dimension_df, dimension.name)

        key_to_id = {dimension.key: dimension.id for dimension in DIMENSIONS}
        sales = sale_lines(receipts).withColumnsRenamed(key_to_id)
        dimensions = run_concurrently(
            receipts.sparkSession, materialize_dimension, DIMENSIONS
        )
        star = cls(
            _with_measures(sales),
            dimensions,
            _build_hot_keys(receipts.withColumnsRenamed(key_to_id)),
        )
        return dataclasses.replace(
            star, lines=star.per_version(star.lines, *DIMENSIONS)
        )

    def attach(
        self,
        lines: DataFrame,
        dimension: Dimension,
        *attributes: Column | str,
        how: str = "left",
    ) -> DataFrame:
        """Join dimension attributes, collapsing versions with identical values into one row."""
        match_counts = self._matches(dimension, *attributes)
        return _multiply_copies_by_matches(
            lookup_join(lines, match_counts, [dimension.id], how, self.hot_ids)
        )

    def describe(
        self,
        totals: DataFrame,
        dimension: Dimension,
        *attributes: Column | str,
        how: str = "left",
    ) -> DataFrame:
        """Join like ``attach``, but for pre-aggregated rows, which have no hot keys to salt."""
        return _multiply_copies_by_matches(
            totals.join(self._matches(dimension, *attributes), dimension.id, how)
        )

    def attach_to_totals(
        self,
        lines: DataFrame,
        dimension: Dimension,
        attribute: Column | str,
        *extra_keys: str,
    ) -> DataFrame:
        """Aggregate lines by dimension id and ``extra_keys``, then left-join the dimension."""
        return self.describe(
            aggregate_measures(lines, dimension.id, *extra_keys), dimension, attribute
        )

    def per_version(self, lines: DataFrame, *dimensions: Dimension) -> DataFrame:
        """Multiply ``copies`` by each key's version count. Single-version keys need no lookup."""
        for dimension in dimensions:
            multi_version_keys = self._matches(dimension).filter(col("matches") > 1)
            lines = _multiply_copies_by_matches(
                lookup_join(
                    lines, multi_version_keys, [dimension.id], key_source=self.hot_ids
                )
            )
        return lines

    def summarised(self, *keys: str) -> StarSchema:
        """Return a star schema with lines aggregated and materialized for reuse across reports."""
        summary = materialize(aggregate_measures(self.lines, *keys), "summary")
        return StarSchema(summary, self.dimensions, _build_hot_keys(summary))

    def coarsened(self, dimension: Dimension, attribute: str) -> StarSchema:
        """Coarsen the ids of a small dimension for reports that use at most ``attribute`` from it.

        Keys with the same version count for each value share one id, so they aggregate together.
        """
        versions = sort_array(collect_list(struct(attribute, "matches"))).alias(
            "versions"
        )
        versions_by_id = (
            self._matches(dimension, attribute).groupBy(dimension.id).agg(versions)
        )
        shared_id = F.min(dimension.id).over(Window.partitionBy("versions"))
        id_mapping = versions_by_id.select(dimension.id, shared_id.alias("shared_id"))
        lines = lookup_join(
            self.lines, id_mapping, [dimension.id], key_source=self.hot_ids
        )
        lines = lines.drop(dimension.id).withColumnRenamed("shared_id", dimension.id)
        return dataclasses.replace(self, lines=lines)

    def grouped(
        self, dimension: Dimension, attributes: Sequence[str], *extra_keys: str
    ) -> StarSchema:
        """Materialize a star schema for reports that join ``dimension`` once for ``attributes``.

        The join is precomputed, and the dimension is reduced to one row per combination of values.
        """
        totals = self.describe(
            aggregate_measures(self.lines, dimension.id, *extra_keys),
            dimension,
            *attributes,
        )
        lines = totals.withColumn(dimension.id, struct(*attributes))
        star = dataclasses.replace(self, lines=lines).summarised(
            dimension.id, *extra_keys
        )
        groups = star.lines.select(dimension.id, f"{dimension.id}.*").distinct()
        return dataclasses.replace(
            star, dimensions={**self.dimensions, dimension: groups}
        )

    def _matches(self, dimension: Dimension, *attributes: Column | str) -> DataFrame:
        dimension_df = self.dimensions[dimension].filter(col(dimension.id).isNotNull())
        return dimension_df.groupBy(dimension.id, *attributes).agg(
            count("*").alias("matches")
        )


def _with_binary_ids(df: DataFrame) -> DataFrame:
    id_columns = [
        dimension.id for dimension in DIMENSIONS if dimension.id in df.columns
    ]
    return df.withColumns({name: unhex(name) for name in id_columns})


def _build_hot_keys(df: DataFrame) -> HotKeys:
    return HotKeys(
        df, *[[dimension.id] for dimension in DIMENSIONS if dimension.id in df.columns]
    )


def _with_measures(fact: DataFrame) -> DataFrame:
    return fact.select(
        *[dimension.id for dimension in DIMENSIONS],
        day_part("transactiontime").alias("day_time"),
        lit(1).alias("copies"),
        lit(1).alias("lines"),
        col("transactionno").isNotNull().cast("int").alias("numbered_lines"),
        col("quantity").alias("units"),
        col("saleamount").alias("revenue"),
    )


def _multiply_copies_by_matches(joined_df: DataFrame) -> DataFrame:
    copies = col("copies") * coalesce("matches", lit(1))
    return joined_df.withColumn("copies", copies).drop("matches")
