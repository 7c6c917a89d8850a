"""Forecast daily pastry demand as an outlet-product level times an outlet-weekday factor.

Most outlet-product pairs sell about one unit a day, so raw means are noisy. Each estimate is
therefore shrunk towards a broader prior, which is also the fallback for pairs with no history.
Fitting is a single aggregation of the inventory counts, with no separate model or task per pair.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, weekday

from tillmart.analytics.pastry import get_latest_counts
from tillmart.functions.missing import not_null
from tillmart.operators.joins import lookup_join
from tillmart.schema import PASTRY_KEY
from tillmart.sources.scratch import materialize

# Weight of the product mean in an outlet-product level, in days of observed sales.
LEVEL_PRIOR_DAYS = 3

# A weekday factor stays near 1 until the outlet has sold well over this many units on that weekday.
WEEKDAY_PRIOR_UNITS = 100

_OUTLET_PRODUCT_KEY = ["salesoutletno", "productno"]
_OUTLET_WEEKDAY_KEY = ["salesoutletno", "weekday"]


@dataclass(frozen=True)
class DemandModel:
    """The fitted chain-wide daily mean, and product, outlet-product and outlet-weekday tables."""

    chain_mean: float
    products: DataFrame
    shelves: DataFrame
    weekdays: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame) -> DemandModel:
        """Fit the model. Expects one non-null ``soldquantity`` per outlet, product and day."""
        weekday_sales = counts.groupBy(*_OUTLET_PRODUCT_KEY, _weekday()).agg(
            F.sum(col("soldquantity").cast("double")).alias("sold"),
            count("*").alias("days"),
        )
        weekday_sales = materialize(weekday_sales, "demand")
        sold, days = F.sum("sold"), F.sum("days")
        window = Window.partitionBy(*_OUTLET_PRODUCT_KEY)
        expected = weekday_sales.withColumn(
            "expected", col("days") * sold.over(window) / days.over(window)
        )
        factor = (sold + WEEKDAY_PRIOR_UNITS) / (
            F.abs(F.sum("expected")) + WEEKDAY_PRIOR_UNITS
        )
        return cls(
            chain_mean=weekday_sales.agg(sold / days).first()[0] or 0.0,
            products=weekday_sales.groupBy("productno").agg(
                (sold / days).alias("product_mean")
            ),
            shelves=weekday_sales.groupBy(*_OUTLET_PRODUCT_KEY).agg(
                sold.alias("sold"), days.alias("days")
            ),
            weekdays=expected.groupBy(*_OUTLET_WEEKDAY_KEY).agg(
                F.round(factor, 6).alias("factor")
            ),
        )

    def predict(self, input_df: DataFrame) -> DataFrame:
        """Add a non-negative ``forecast`` column to rows keyed by outlet, product and day."""
        keys = df = input_df.withColumn("weekday", _weekday())
        df = lookup_join(df, self.products, ["productno"], key_source=keys)
        df = lookup_join(df, self.shelves, _OUTLET_PRODUCT_KEY, key_source=keys)
        df = lookup_join(df, self.weekdays, _OUTLET_WEEKDAY_KEY, key_source=keys)
        df = df.fillna(
            {"product_mean": self.chain_mean, "sold": 0, "days": 0, "factor": 1}
        )
        prior_sold = col("product_mean") * LEVEL_PRIOR_DAYS
        level = (col("sold") + prior_sold) / (col("days") + LEVEL_PRIOR_DAYS)
        forecast = greatest(level, lit(0.0)) * greatest("factor", lit(0.0))
        return df.select(*input_df.columns, forecast.alias("forecast"))


def backtest_demand(inventory: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on counts before ``cutoff`` and return forecasts and actuals from that date on."""
    counts = get_latest_counts(inventory).select(*PASTRY_KEY, "soldquantity")
    counts = counts.filter(not_null("soldquantity"))
    is_before_cutoff = col("transactiondate") < cutoff
    holdout_df = counts.filter(~is_before_cutoff).withColumnRenamed(
        "soldquantity", "actual"
    )
    return DemandModel.fit(counts.filter(is_before_cutoff)).predict(holdout_df)


def _weekday() -> Column:
    return weekday("transactiondate").alias("weekday")
