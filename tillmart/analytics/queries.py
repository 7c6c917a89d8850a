"""Analytics queries over the feeds in a history folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart import history
from tillmart.analytics import (
    baskets,
    customers,
    estimates,
    outlets,
    pastry,
    prices,
    targets,
)
from tillmart.plans.summaries import store_summary
from tillmart.warehouse import Warehouse


def outlet_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily receipts and revenue per outlet with the past week and the prior year."""
    return outlets.compute_daily_kpis(history.receipts(spark, folder))


def monthly_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard rollup of monthly sales by outlet and product hierarchy."""
    receipts = history.receipts(spark, folder)
    return store_summary(Warehouse.scratch(spark), receipts, "monthly_sales").read()


def top_products_by_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by margin per outlet and month."""
    return outlets.get_top_products_by_margin(history.receipts(spark, folder))


def price_change_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compare product sales before and after price changes and promotions, relative to the menu."""
    return prices.compute_price_change_effects(history.receipts(spark, folder))


def weekly_staff_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue per receipt and the share of extras per staff member and week."""
    return outlets.build_weekly_staff_scorecard(history.receipts(spark, folder))


def target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each outlet's monthly revenue with its latest goals."""
    receipts = history.receipts(spark, folder)
    return targets.compute_target_attainment(history.targets(spark, folder), receipts)


def pastry_waste_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly pastry waste cost per outlet and product at daily wholesale prices."""
    return pastry.waste_cost(
        history.inventory(spark, folder), history.receipts(spark, folder)
    )


def pastry_count_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find outlet days where pastry sales in the inventory counts do not match the receipts."""
    receipts = history.receipts(spark, folder)
    return pastry.find_count_mismatches(history.inventory(spark, folder), receipts)


def pastry_sellout_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of days on which an outlet sold out of a pastry."""
    return pastry.find_sellout_streaks(history.inventory(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score loyalty members from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(history.receipts(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers who return in each month after their first purchase."""
    return customers.compute_cohort_retention(history.receipts(spark, folder))


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve customer numbers into identities by shared emails and loyalty cards."""
    return customers.resolve_identities(history.receipts(spark, folder))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confidence and lift for pairs of products bought together."""
    return baskets.compute_pair_affinity(history.receipts(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of any size among products on the same receipt."""
    return baskets.find_frequent_itemsets(history.receipts(spark, folder))


def distinct_customer_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per outlet and month, with rollups, from stored sketches."""
    receipts = history.receipts(spark, folder)
    sketches = store_summary(Warehouse.scratch(spark), receipts, "customer_sketches")
    return estimates.distinct_customers(sketches.read())


def receipt_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of receipt value, per outlet and chain-wide."""
    return estimates.estimate_receipt_value_quantiles(history.receipts(spark, folder))
