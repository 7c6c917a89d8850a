"""Tests for model performance against baselines on holdout data and for post-cutoff data leakage."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import counts, query_duckdb, receipts, collect_rows
from tillmart import history
from tillmart.analytics.pastry import get_latest_counts
from tillmart.models import churn, demand, queries, recommendations, segments
from tillmart.models.queries import CUSTOMER_CUTOFF, DEMAND_CUTOFF
from tillmart.schema import PASTRY_KEY, SALE

OUTLET_PRODUCT_KEY = ["salesoutletno", "productno"]
CUSTOMER_PRODUCT_KEY = ["customerno", "productno"]


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def read_purchases(folder, cutoff_operator):
    sql = f"""
        SELECT customerno, productno, productcategory FROM sales_receipt
        WHERE quantity > 0 AND customerno IS NOT NULL AND productno IS NOT NULL
            AND transactiondate {cutoff_operator} '{CUSTOMER_CUTOFF}'
    """
    return query_duckdb(folder, sql).to_pandas()


@pytest.mark.parametrize(
    "query",
    [
        queries.pastry_demand_forecast,
        queries.taste_segments,
        queries.churn_scores,
        queries.product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_history, query):
    assert query(spark, empty_history).collect() == []


def test_demand_forecast_error_is_comparable_to_outlet_product_mean_baseline(
    spark, medium_history
):
    latest_counts = get_latest_counts(
        history.inventory(spark, medium_history)
    ).toPandas()
    latest_counts = latest_counts.dropna(subset="soldquantity")
    training = latest_counts[latest_counts.transactiondate < DEMAND_CUTOFF]
    result = queries.pastry_demand_forecast(spark, medium_history).toPandas()
    means = result.join(
        training.groupby(OUTLET_PRODUCT_KEY).soldquantity.mean(), on=OUTLET_PRODUCT_KEY
    ).soldquantity
    baseline = means.fillna(training.soldquantity.mean())

    assert len(result) == len(latest_counts) - len(training) >= 300
    squared_errors = [
        ((result.actual - forecast) ** 2).sum()
        for forecast in (result.forecast, baseline)
    ]
    assert squared_errors[0] <= 1.05 * squared_errors[1]


def test_demand_model_learns_outlet_weekly_seasonality(spark):
    dates = pd.date_range("2023-01-02", "2024-03-10").date
    daily_sales = [
        {"transactiondate": d, "soldquantity": 40 if d.weekday() == 5 else 10}
        for d in dates
    ]
    result = demand.backtest_demand(counts(spark, *daily_sales), DEMAND_CUTOFF)
    for actual, forecast in collect_rows(result, "actual", "forecast"):
        assert forecast == pytest.approx(actual, rel=0.1)


def test_demand_forecasts_are_valid_and_ignore_post_cutoff_sales(spark, odd_history):
    def collect_forecasts(df):
        result = collect_rows(
            demand.backtest_demand(df, DEMAND_CUTOFF), *PASTRY_KEY, "forecast"
        )
        return {row[:3]: row[3] for row in result}

    df = history.inventory(spark, odd_history)
    is_holdout = (col("transactiondate") >= DEMAND_CUTOFF).cast("int")
    original = collect_forecasts(df)
    untrained = collect_forecasts(df.where(is_holdout == 1))
    perturbed = collect_forecasts(
        df.withColumn("soldquantity", col("soldquantity") + 50 * is_holdout)
    )
    assert perturbed == pytest.approx(original)
    assert original and all(0 <= value < math.inf for value in original.values())
    assert untrained == dict.fromkeys(original, 0.0)


@pytest.mark.parametrize("history_name", ["medium_history", "odd_history"])
def test_segments_assign_customers_to_nearest_centroid(spark, request, history_name):
    folder = request.getfixturevalue(history_name)
    result = (
        queries.taste_segments(spark, folder)
        .toPandas()
        .set_index("customerno")
        .sort_index()
    )
    sql = f"SELECT DISTINCT {', '.join(SALE)}, productcategory FROM sales_receipt"
    categories_by_customer = (
        query_duckdb(folder, sql).to_pandas().groupby("customerno").productcategory
    )
    shares = result[list(segments.SHARES)]

    assert result.line_count.to_dict() == categories_by_customer.size().to_dict()
    for share_col, category in segments.TASTE_CATEGORIES.items():
        assert np.allclose(
            shares[share_col],
            [(names == category).mean() for _, names in categories_by_customer],
        )
    assert np.allclose(shares.sum(axis=1), 1)

    centroids = shares.groupby(result.segment).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert result.groupby(list(segments.SHARES)).segment.nunique().max() == 1


def test_distinct_feature_vectors_get_own_segments_when_fewer_than_k(spark):
    df = receipts(
        spark, {"productcategory": "Coffee"}, {"customerno": 2}, {"customerno": 3}
    )
    assignments = collect_rows(segments.taste_segments(df), "customerno", "segment")
    assert dict(assignments) == {1: 0, 2: 1, 3: 1}


def test_churn_auc_is_comparable_to_recency_baseline(spark, medium_history):
    result = queries.churn_scores(spark, medium_history).toPandas()
    assert min(result.churned.sum(), (~result.churned).sum()) >= 100
    baseline_auc = area_under_roc(result.days_absent, result.churned)
    assert area_under_roc(result.churn_score, result.churned) >= baseline_auc - 0.05


@pytest.mark.parametrize("history_name", ["medium_history", "odd_history"])
def test_churn_features_and_labels_are_exact_and_scores_have_no_leakage(
    spark, request, history_name
):
    folder = request.getfixturevalue(history_name)
    sql = f"""
        SELECT customerno, count(DISTINCT ago) FILTER (ago > 0) AS visits,
            min(ago) FILTER (ago > 0), count(*) FILTER (ago <= 0 AND ago > -91) = 0
        FROM (SELECT *, DATE '{CUSTOMER_CUTOFF}' - transactiondate AS ago FROM sales_receipt)
        WHERE customerno IS NOT NULL GROUP BY customerno HAVING visits > 0
    """
    result = collect_rows(queries.churn_scores(spark, folder))
    expected = [tuple(row.values()) for row in query_duckdb(folder, sql).to_pylist()]
    assert sorted(row[:4] for row in result) == sorted(expected)

    pre_cutoff_df = history.receipts(spark, folder).where(
        col("transactiondate") < CUSTOMER_CUTOFF
    )
    pre_cutoff_scores = dict(
        collect_rows(
            churn.churn_scores(pre_cutoff_df, CUSTOMER_CUTOFF),
            "customerno",
            "churn_score",
        )
    )
    assert {row[0]: row[4] for row in result} == pytest.approx(pre_cutoff_scores)
    assert all(0 <= score <= 1 for score in pre_cutoff_scores.values())


def test_recommendation_hit_rate_is_at_least_three_times_random_baseline(
    spark, medium_history
):
    train_products = (
        read_purchases(medium_history, "<").groupby("customerno").productno.agg(set)
    )
    holdout_products = (
        read_purchases(medium_history, ">=").groupby("customerno").productno.agg(set)
    )
    catalog = set().union(*train_products)
    random_hits = sum(
        min(5, len(catalog - seen))
        * len(holdout_products.get(customer, set()) & catalog - seen)
        / len(catalog - seen)
        for customer, seen in train_products.items()
        if seen != catalog
    )
    recommended = collect_rows(
        queries.product_recommendations(spark, medium_history), *CUSTOMER_PRODUCT_KEY
    )
    hits = sum(
        product in holdout_products.get(customer, ())
        for customer, product in recommended
    )
    assert random_hits >= 30 and hits >= 3 * random_hits


@pytest.mark.parametrize("history_name", ["small_history", "odd_history"])
def test_candidate_pruning_matches_full_catalog_scoring(spark, request, history_name):
    folder = request.getfixturevalue(history_name)
    purchases = read_purchases(folder, "<").fillna({"productcategory": ""})
    category_counts = (
        purchases.groupby(["productno", "productcategory"]).size().reset_index(name="n")
    )
    category_counts = category_counts.sort_values(["n", "productcategory"])
    product_category = category_counts.groupby("productno").productcategory.last()
    interactions = purchases[CUSTOMER_PRODUCT_KEY].drop_duplicates()
    buyer_counts = interactions.groupby("productno").size()
    category_share = buyer_counts.groupby(product_category).transform("sum") / len(
        interactions
    )
    prior = recommendations.PRIOR_PRODUCTS

    expected = []
    for customer, seen in interactions.groupby("customerno").productno:
        seen_in_category = product_category.map(
            product_category[seen].value_counts()
        ).fillna(0)
        scores = (
            buyer_counts
            / len(interactions)
            * ((seen_in_category / category_share + prior) / (len(seen) + prior))
        )
        top_products = sorted(
            scores.drop(seen).items(), key=lambda item: (-item[1], item[0])
        )[:5]
        expected += [
            (customer, rank, *scored_product)
            for rank, scored_product in enumerate(top_products, 1)
        ]

    assert (
        sorted(collect_rows(queries.product_recommendations(spark, folder))) == expected
    )
