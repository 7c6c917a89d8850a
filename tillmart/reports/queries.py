"""Individual report sheets, computed directly from the receipts in a history folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart import history
from tillmart.functions.people import CORRECTED_AGE_GROUPS
from tillmart.reports import customers, employees, sales
from tillmart.schema import CUSTOMER
from tillmart.star.dimensions import versions
from tillmart.star.model import StarSchema


def _load_star(spark: SparkSession, folder: str) -> StarSchema:
    return StarSchema.from_receipts(history.receipts(spark, folder))


def _load_age_totals(spark: SparkSession, folder: str) -> DataFrame:
    return customers.age_totals(_load_star(spark, folder))


def _load_shift_totals(spark: SparkSession, folder: str) -> DataFrame:
    return employees.shift_totals(_load_star(spark, folder))


def lines_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Count receipt lines by customer age in the year of sale."""
    return customers.lines_by_age(_load_age_totals(spark, folder))


def lines_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Count receipt lines by age group."""
    return customers.lines_by_age_group(_load_age_totals(spark, folder))


def purchases_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units and receipt lines by age group."""
    return customers.purchases_by_age_group(_load_age_totals(spark, folder))


def purchases_by_true_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units and receipt lines by corrected age group, separating 51-60 from over 60."""
    return customers.purchases_by_age_group(
        _load_age_totals(spark, folder), CORRECTED_AGE_GROUPS
    )


def registered_customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count receipt lines for registered customers and overall."""
    return customers.registered_customer_lines(_load_star(spark, folder))


def card_holder_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count loyalty card holders and registered customers in the customer dimension."""
    return customers.card_holder_counts(
        versions(history.receipts(spark, folder), CUSTOMER)
    )


def lines_by_card(spark: SparkSession, folder: str) -> DataFrame:
    """Count receipt lines by loyalty card, highest count first."""
    return customers.lines_by_card(_load_star(spark, folder))


def units_by_card(spark: SparkSession, folder: str) -> DataFrame:
    """Sum units by loyalty card, highest total first."""
    return customers.units_by_card(_load_star(spark, folder))


def purchases_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units and receipt lines by gender."""
    return customers.purchases_by_gender(_load_star(spark, folder))


def promoted_purchases_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units and receipt lines for promoted products by gender."""
    return customers.promoted_purchases_by_gender(_load_star(spark, folder))


def purchases_by_gender_and_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units and receipt lines by gender and product category."""
    return customers.purchases_by_gender_and_category(_load_star(spark, folder))


def purchases_by_age_group_and_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units and receipt lines by age group and product category."""
    return customers.purchases_by_age_group_and_category(_load_star(spark, folder))


def sales_by_weekday_and_time(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate lines, units and revenue by product category, weekday and daypart."""
    return sales.sales_by_weekday_and_time(_load_star(spark, folder))


def true_sales_by_weekday_and_time(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by category, weekday and daypart without join fan-out.

    Only the latest version of each dimension key is used, so each line counts once.
    """
    star = StarSchema.from_receipts(history.receipts(spark, folder), latest_only=True)
    return sales.sales_by_weekday_and_time(star)


def rolling_lines_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily lines by product category, with a rolling sum over its last seven sale dates."""
    return sales.rolling_lines_by_category(_load_star(spark, folder))


def rolling_lines_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily lines by product group, with a rolling sum over its last seven sale dates."""
    return sales.rolling_lines_by_group(_load_star(spark, folder))


def rolling_lines_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily lines by product type, with a rolling sum over its last seven sale dates."""
    return sales.rolling_lines_by_type(_load_star(spark, folder))


def rolling_lines_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily lines by product name, with a rolling sum over its last seven sale dates."""
    return sales.rolling_lines_by_product(_load_star(spark, folder))


def units_by_serving_size(spark: SparkSession, folder: str) -> DataFrame:
    """Sum units by product category and serving size, highest total first."""
    return sales.units_by_serving_size(_load_star(spark, folder))


def non_coffee_units_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sum units by daypart for each non-coffee category."""
    return sales.non_coffee_units_by_time(_load_star(spark, folder))


def non_coffee_daily_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each non-coffee category's share of daily non-coffee units."""
    return sales.non_coffee_daily_shares(_load_star(spark, folder))


def daily_list_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Sum list price minus wholesale price by date and product name."""
    return sales.daily_list_margins(_load_star(spark, folder))


def running_revenue_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running revenue per receipt line over each employee's last seven shifts."""
    return employees.running_revenue_per_line(_load_shift_totals(spark, folder))


def running_share_of_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running share of non-hot-drink lines over each employee's last seven shifts."""
    return employees.running_share_of_extras(_load_shift_totals(spark, folder))
