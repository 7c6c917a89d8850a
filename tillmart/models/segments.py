"""Customer segmentation using k-means on each customer's product category shares."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, count, count_if, lit, struct

from tillmart.functions.missing import not_null
from tillmart.sources.scratch import materialize
from tillmart.star.facts import sale_lines

# Categories with their own share column. All other sale lines count towards ``other_share``.
TASTE_CATEGORIES = {
    "coffee_share": "Coffee",
    "tea_share": "Tea",
    "chocolate_share": "Drinking Chocolate",
    "beans_share": "Coffee beans",
}
SHARES = (*TASTE_CATEGORIES, "other_share")


def taste_segments(receipts: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Return each customer's line count, category shares and nearest-centroid ``segment``.

    The segments (at most ``k``) are numbered from 0 in descending order of coffee share.
    """
    shares_df = materialize(_compute_category_shares(receipts), "tastes")
    return shares_df.withColumn(
        "segment", _nearest_centroid(_fit_centroids(shares_df, k, seed))
    )


def _compute_category_shares(receipts: DataFrame) -> DataFrame:
    total = count("*")
    counts = [
        count_if(col("productcategory") == name) for name in TASTE_CATEGORIES.values()
    ]
    shares = [
        (n / total).alias(name)
        for name, n in zip(SHARES, [*counts, total - sum(counts)])
    ]
    sales_df = sale_lines(receipts, "productcategory").filter(not_null("customerno"))
    return sales_df.groupBy("customerno").agg(total.alias("line_count"), *shares)


def _fit_centroids(shares_df: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit k-means, merging identical share vectors into weighted points to shrink the input."""
    weighted_df = shares_df.groupBy(*SHARES).count()
    sample = [list(row) for row in weighted_df.select(*SHARES).take(k + 1)]
    if len(sample) <= k:
        return sorted(sample, reverse=True) or [[0.0] * len(SHARES)]
    features_df = weighted_df.select(
        array_to_vector(array(*SHARES)).alias("features"), "count"
    )
    model = KMeans(k=k, weightCol="count", maxIter=100, tol=1e-3, seed=seed).fit(
        features_df
    )
    return sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), reverse=True
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum((col(share) - value) ** 2 for share, value in zip(SHARES, centroid))

    candidates = [
        struct(
            squared_distance(centroid).alias("distance"), lit(segment).alias("segment")
        )
        for segment, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))["segment"]
