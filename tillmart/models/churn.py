"""Predict each customer's churn probability.

Churn labels are only available a quarter later. The model is therefore trained on features as of a
quarter before the cutoff, with labels observed up to the cutoff, and then applied as of the cutoff.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    exp,
    lit,
    log1p,
    when,
)

from tillmart.functions.missing import not_null
from tillmart.sources.scratch import materialize

log = logging.getLogger(__name__)

QUARTER_DAYS = 91


def churn_scores(
    receipts: DataFrame, cutoff: dt.date, horizon_days: int = QUARTER_DAYS
) -> DataFrame:
    """Score each customer seen before ``cutoff`` from 0 to 1 using logistic regression.

    ``churned`` is true if the customer had no visits in the ``horizon_days`` starting at the cutoff.
    It is included for evaluation only and does not affect the scores.
    """
    visits = receipts.select("customerno", col("transactiondate").alias("day"))
    visits = materialize(
        visits.filter(not_null("customerno", "day")).distinct(), "visits"
    )
    training_df = _build_customer_snapshot(
        visits, cutoff - dt.timedelta(horizon_days), horizon_days
    )
    score = _fit_churn_model(training_df, horizon_days).alias("churn_score")
    scoring_df = _build_customer_snapshot(visits, cutoff, horizon_days)
    return scoring_df.select(
        "customerno", "visit_days", "days_absent", "churned", score
    )


def _build_customer_snapshot(
    visits: DataFrame, as_of: dt.date, horizon_days: int
) -> DataFrame:
    """Compute each customer's visit features before ``as_of`` and churn label over the horizon."""
    days_ago = date_diff(lit(as_of), "day")
    days_since_visit = when(days_ago > 0, days_ago)
    snapshot = visits.groupBy("customerno").agg(
        count(days_since_visit).alias("visit_days"),
        count_if(days_since_visit <= horizon_days).alias("recent_visit_days"),
        F.min(days_since_visit).alias("days_absent"),
        F.max(days_since_visit).alias("days_known"),
        (~bool_or(days_ago.between(1 - horizon_days, 0))).alias("churned"),
    )
    return snapshot.filter(col("visit_days") > 0)


def _feature_columns() -> list[Column]:
    missed_visits = col("days_absent") * col("visit_days") / col("days_known")
    raw_features = ["days_absent", "visit_days", "recent_visit_days", missed_visits]
    return [log1p(feature) for feature in raw_features]


def _fit_churn_model(training_df: DataFrame, horizon_days: int) -> Column:
    """Fit the model and return it as a column expression.

    Fall back to scoring by ``days_absent`` alone if the training data lacks either class.
    """
    features = _feature_columns()
    features_df = training_df.select(array(*features).alias("features"), "churned")
    # Collapse customers with identical features and labels into one weighted example.
    examples = materialize(
        features_df.groupBy("features", "churned").count(), "examples"
    )
    if examples.select("churned").distinct().count() < 2:
        log.warning(
            "the training quarter lacks stayers or leavers; scoring by days absent alone"
        )
        return col("days_absent") / (col("days_absent") + horizon_days)
    vector = array_to_vector(col("features"))
    labeled_df = examples.withColumns(
        {"features": vector, "label": col("churned").cast("int")}
    )
    model = LogisticRegression(weightCol="count", regParam=0.02, tol=1e-4).fit(
        labeled_df
    )
    # Round for reproducible scores: the coefficients' last digits vary with task completion order.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    terms = [feature * weight for feature, weight in zip(features, weights)]
    return 1 / (1 + exp(-sum(terms, lit(intercept))))
