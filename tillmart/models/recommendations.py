"""Recommend products that each customer has not yet purchased.

A product's score is its share of all first purchases times the customer's affinity for its
category: the smoothed lift of that category in their purchases relative to all customers.

Within a category, products rank the same for every customer, and all categories a customer has not
bought from share the same, lowest affinity. A customer's top recommendations are therefore among
the most popular products in their own categories or overall. Joining just those candidates by rank
is exact and costs a few rows per purchased product, avoiding a customer-product cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
)

from tillmart.functions.missing import not_null
from tillmart.operators.joins import lookup_join
from tillmart.sources.scratch import materialize

# Weight of the population prior in a category affinity, as a pseudo-count of purchased products.
PRIOR_PRODUCTS = 8

# Key of the overall popularity ranking. Category ranking keys are prefixed to avoid collisions.
_OVERALL_RANKING = "menu"


def recommend_products(
    receipts: DataFrame, cutoff: dt.date, top_k: int = 5
) -> DataFrame:
    """Return the ``top_k`` unpurchased products for each customer who bought before ``cutoff``."""
    purchased, products = _summarize_purchase_history(receipts, cutoff)
    category_counts = purchased.groupBy("customerno", "chart").agg(
        count("*").alias("tried")
    )
    category_counts = category_counts.withColumn(
        "all_tried", F.sum("tried").over(Window.partitionBy("customerno"))
    )
    category_counts = materialize(category_counts, "tastes")
    max_rank = (category_counts.agg(F.max("all_tried")).first()[0] or 0) + top_k

    candidate_ranks = _candidate_ranks(category_counts, top_k)
    candidates = lookup_join(
        candidate_ranks,
        _rank_by_popularity(products, max_rank),
        ["chart", "position"],
        "inner",
    )
    affinity = (col("tried") / col("chart_share") + PRIOR_PRODUCTS) / (
        col("all_tried") + PRIOR_PRODUCTS
    )
    score_window = Window.partitionBy("customerno").orderBy(desc("score"), "productno")
    return (
        candidates.groupBy("customerno", "productno")
        .agg(F.max(col("share") * affinity).alias("score"))
        .join(purchased, ["customerno", "productno"], "left_anti")
        .select(
            "customerno",
            row_number().over(score_window).alias("place"),
            "productno",
            "score",
        )
        .filter(col("place") <= top_k)
    )


def _summarize_purchase_history(
    receipts: DataFrame, cutoff: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct customer-product pairs and the buyer count per product.

    Both include ``chart``, the ranking key of the product's most frequent category.
    """
    purchases = receipts.filter(
        (col("quantity") > 0) & (col("transactiondate") < cutoff)
    )
    purchases = purchases.filter(not_null("customerno", "productno"))
    customer_products = materialize(
        purchases.select("customerno", "productno").distinct(), "tried"
    )
    most_frequent_category = F.max(struct("count", "productcategory"))[
        "productcategory"
    ]
    category_counts = purchases.groupBy("productno", "productcategory").count()
    ranking_keys = category_counts.groupBy("productno").agg(
        concat_ws(" ", lit("category"), most_frequent_category).alias("chart")
    )
    buyer_counts = customer_products.groupBy("productno").agg(
        count("*").alias("buyers")
    )
    products = materialize(ranking_keys.join(buyer_counts, "productno"), "products")
    return (
        lookup_join(customer_products, products.drop("buyers"), ["productno"]),
        products,
    )


def _rank_by_popularity(products: DataFrame, max_rank: int) -> DataFrame:
    """Rank products by buyer count within each category and overall, up to ``max_rank``."""
    total = products.agg(F.sum("buyers")).first()[0] or 1
    ranking_entries = products.withColumn(
        "chart", explode(array("chart", lit(_OVERALL_RANKING)))
    )
    shares = ranking_entries.groupBy("chart").agg(
        (F.sum("buyers") / total).alias("chart_share")
    )
    popularity_window = Window.partitionBy("chart").orderBy(desc("buyers"), "productno")
    return (
        ranking_entries.withColumn("position", row_number().over(popularity_window))
        .filter(col("position") <= max_rank)
        .withColumn("share", col("buyers") / total)
        .join(shares, "chart")
    )


def _candidate_ranks(category_counts: DataFrame, top_k: int) -> DataFrame:
    """Generate enough ranks per customer and ranking to cover ``top_k`` unpurchased products."""

    def explode_ranks(count_col: str) -> Column:
        return explode(sequence(lit(1), col(count_col).cast("int") + top_k))

    overall = category_counts.select("customerno", "all_tried").distinct()
    overall = overall.withColumns({"chart": lit(_OVERALL_RANKING), "tried": lit(0)})
    category_ranks = category_counts.withColumn("position", explode_ranks("tried"))
    return category_ranks.unionByName(
        overall.withColumn("position", explode_ranks("all_tried"))
    )
