"""Customer report: purchases by demographics, registration status and loyalty card.

The customer dimension grows with the chain, and receipt lines are heavily skewed towards the
walk-in account. Every sheet therefore pre-aggregates by customer before joining the dimension.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    when,
)

from tillmart.functions.missing import is_given
from tillmart.functions.numbers import sum_or_zero
from tillmart.functions.people import PUBLISHED_AGE_GROUPS, age_group
from tillmart.schema import CUSTOMER, DATE, PLACEHOLDER, PRODUCT
from tillmart.sources.scratch import materialize
from tillmart.star.model import StarSchema, aggregate_measures, weight_by_copies

# A customer is registered if any of these columns is populated.
REGISTRATION_COLUMNS = (
    "customerfirstname",
    "customersurname",
    "loyaltycardnumber",
    "customeremail",
)


def sheets(star: StarSchema) -> dict[str, DataFrame]:
    """Return the ten sheets by name, using two fact table scans: per group and per customer."""
    rolled_up = star.coarsened(DATE, "year").coarsened(PRODUCT, "productcategory")
    per_group = rolled_up.grouped(
        CUSTOMER, ["gender", "birthyear"], DATE.id, PRODUCT.id
    )
    totals_by_age = materialize(age_totals(per_group), "ages")
    per_customer = star.summarised(CUSTOMER.id)
    return {
        "customer_age": lines_by_age(totals_by_age),
        "customer_age_groups": lines_by_age_group(totals_by_age),
        "trans_with_registered_clients": registered_customer_lines(per_customer),
        "loyalty_card_holders": card_holder_counts(star.dimensions[CUSTOMER]),
        "transactions_loyalty_card": lines_by_card(per_customer),
        "products_loyalty_card": units_by_card(per_customer),
        "prod_trans_gender": purchases_by_gender(per_group),
        "query_prod_trans_age_groups": purchases_by_age_group(totals_by_age),
        "prod_trans_gender_cat": purchases_by_gender_and_category(per_group),
        "prod_trans_age_g_cat": purchases_by_age_group_and_category(per_group),
    }


def age_totals(star: StarSchema) -> DataFrame:
    """Aggregate measures by customer ``age`` in the year of sale, as input to the age sheets."""
    lines = star.attach(star.lines, DATE, "year")
    return aggregate_measures(
        star.attach_to_totals(lines, CUSTOMER, "birthyear", "year"), _age().alias("age")
    )


def lines_by_age(totals_by_age: DataFrame) -> DataFrame:
    """Count lines by age, highest count first.

    Implausible ages are retained, and unknown ages are grouped under null.
    """
    return (
        aggregate_measures(totals_by_age, col("age").try_cast("int").alias("age"))
        .select(col("lines").alias("no_of_customers"), "age")
        .orderBy(desc("no_of_customers"))
    )


def lines_by_age_group(totals_by_age: DataFrame) -> DataFrame:
    """Count lines by age group, highest count first."""
    counts = purchases_by_age_group(totals_by_age).select(
        "no_of_customers", "age_groups"
    )
    return counts.orderBy(desc("no_of_customers"))


def purchases_by_age_group(
    totals_by_age: DataFrame, age_groups: Mapping[str, int] = PUBLISHED_AGE_GROUPS
) -> DataFrame:
    """Aggregate all lines, units and lines with a receipt number by age group."""
    totals = aggregate_measures(
        totals_by_age, age_group(col("age"), age_groups).alias("age_groups")
    )
    return totals.select(
        col("lines").alias("no_of_customers"), "age_groups", *_purchase_measures()
    )


def registered_customer_lines(star: StarSchema) -> DataFrame:
    """Return one row counting registered customers' lines and all lines with a receipt number."""
    is_registered = greatest(*map(is_given, REGISTRATION_COLUMNS)).alias("registered")
    registered_lines = when(col("registered"), weight_by_copies("lines"))
    return star.attach_to_totals(star.lines, CUSTOMER, is_registered).agg(
        sum_or_zero(registered_lines).alias(
            "no_of_transactions_with_registered_customers"
        ),
        sum_or_zero(weight_by_copies("numbered_lines")).alias(
            "total_no_of_transactions"
        ),
    )


def card_holder_counts(customer_dimension: DataFrame) -> DataFrame:
    """Return one row counting loyalty card holders and registered customers.

    Both count customer versions. Card holders have any card value other than the placeholder,
    including null; registered customers have a non-null customer number.
    """
    has_card = ~col("loyaltycardnumber").eqNullSafe(PLACEHOLDER)
    return customer_dimension.agg(
        count_if(has_card).alias("no_of_loyalty_card_holders"),
        count("customerno").alias("no_of_registered_customers"),
    )


def lines_by_card(star: StarSchema) -> DataFrame:
    """Count lines with a receipt number by loyalty card, highest count first."""
    return _rank_cards(star, "numbered_lines", "no_of_transactions")


def units_by_card(star: StarSchema) -> DataFrame:
    """Sum units by loyalty card, highest total first."""
    return _rank_cards(star, "units", "no_of_products")


def purchases_by_gender(star: StarSchema) -> DataFrame:
    """Aggregate units and lines with a receipt number by gender."""
    return _aggregate_by_gender(star, star.lines)


def promoted_purchases_by_gender(star: StarSchema) -> DataFrame:
    """Return ``purchases_by_gender`` restricted to products that have a promoted version."""
    lines = star.attach(star.lines, PRODUCT, "ispromoitem", how="inner")
    return _aggregate_by_gender(star, lines.filter(col("ispromoitem") == "Y"))


def purchases_by_gender_and_category(star: StarSchema) -> DataFrame:
    """Aggregate units and lines with a receipt number by product category and gender."""
    return _aggregate_by_gender(
        star, _with_category(star, star.lines), "product_category"
    )


def purchases_by_age_group_and_category(star: StarSchema) -> DataFrame:
    """Aggregate units and lines with a receipt number by age group and product category."""
    lines = _with_category(star, star.attach(star.lines, DATE, "year"))
    lines = star.attach_to_totals(
        lines, CUSTOMER, "birthyear", "year", "product_category"
    )
    totals = aggregate_measures(
        lines, age_group(_age()).alias("age_groups"), "product_category"
    )
    return totals.select("age_groups", *_purchase_measures(), "product_category")


def _with_category(star: StarSchema, lines: DataFrame) -> DataFrame:
    return star.attach(lines, PRODUCT, col("productcategory").alias("product_category"))


def _aggregate_by_gender(
    star: StarSchema, lines: DataFrame, *group_keys: str
) -> DataFrame:
    totals = aggregate_measures(
        star.attach_to_totals(lines, CUSTOMER, "gender", *group_keys),
        *group_keys,
        "gender",
    )
    return totals.select(*_purchase_measures(), *group_keys, "gender")


def _rank_cards(star: StarSchema, measure: str, output_column: str) -> DataFrame:
    """Aggregate ``measure`` by loyalty card, highest total first.

    Most cards tie on a small count, so the card number is a tiebreaker to avoid a skewed sort.
    """
    lines = star.attach_to_totals(star.lines, CUSTOMER, "loyaltycardnumber")
    return (
        aggregate_measures(lines, "loyaltycardnumber")
        .select(measure, "loyaltycardnumber")
        .toDF(output_column, "loyalty_card_number")
        .orderBy(desc_nulls_last(output_column), "loyalty_card_number")
    )


def _age() -> Column:
    return col("year").cast("long") - col("birthyear")


def _purchase_measures() -> list[Column]:
    return [
        col("units").alias("no_of_products"),
        col("numbered_lines").alias("no_of_transactions"),
    ]
