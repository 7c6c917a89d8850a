"""Queries that train and apply the models using the feeds in a history folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillmart import history
from tillmart.models import churn, demand, recommendations, segments

DEMAND_CUTOFF = dt.date(2024, 3, 4)
CUSTOMER_CUTOFF = dt.date(2024, 1, 1)


def pastry_demand_forecast(
    spark: SparkSession, folder: str, cutoff: dt.date = DEMAND_CUTOFF
) -> DataFrame:
    """Return forecast and actual pastry sales for each inventory count on or after the cutoff."""
    return demand.backtest_demand(history.inventory(spark, folder), cutoff)


def taste_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into five segments by the mix of product categories they buy."""
    return segments.taste_segments(history.receipts(spark, folder))


def churn_scores(
    spark: SparkSession, folder: str, cutoff: dt.date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Return each customer's churn probability and label for the quarter starting at the cutoff."""
    return churn.churn_scores(history.receipts(spark, folder), cutoff)


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: dt.date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Recommend five products per customer that they had not purchased before the cutoff."""
    return recommendations.recommend_products(history.receipts(spark, folder), cutoff)
