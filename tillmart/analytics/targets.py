"""Attainment of the outlets' monthly revenue goals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillmart.functions.numbers import ratio
from tillmart.functions.times import is_month_label, month_label, month_start
from tillmart.schema import GOALS
from tillmart.star.facts import sale_lines

# Maps each group-level goal to its product group. The total goal covers all sale lines.
GOAL_GROUPS = {
    "beans": "Beans",
    "beverage": "Beverage",
    "food": "Food",
    "merchendise": "Merchandise",
}

TARGET_KEY = ["salesoutletno", "monthyear"]


def get_latest_goals(targets: DataFrame) -> DataFrame:
    """Return the five goals from the latest upload for each outlet and valid month label.

    If that upload contains duplicates, the highest value of each goal is used.
    """
    valid_targets = targets.filter(
        col("salesoutletno").isNotNull() & is_month_label("monthyear")
    )
    latest = [
        F.max(struct("uploaddate", "uploadno", goal))[goal].alias(goal)
        for goal in GOALS
    ]
    return valid_targets.groupBy(*TARGET_KEY).agg(*latest)


def compute_target_attainment(targets: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the latest goal, actual revenue and attainment ratio per outlet, month and goal."""
    amount = col("saleamount")
    group_totals = [
        F.sum(when(col("productgroup") == group, amount)).alias(goal)
        for goal, group in GOAL_GROUPS.items()
    ]
    actuals = (
        sale_lines(receipts, "productgroup")
        .groupBy("salesoutletno", month_start())
        .agg(*group_totals, F.sum(amount).alias("totalgoal"))
        .withColumn("monthyear", month_label("month_start"))
        .unpivot(TARGET_KEY, list(GOALS), "goal_name", "actual")
    )
    goals = get_latest_goals(targets).unpivot(
        TARGET_KEY, list(GOALS), "goal_name", "goal"
    )
    actual = coalesce("actual", lit(0))
    return goals.join(actuals, [*TARGET_KEY, "goal_name"], "left").withColumns(
        {
            "goal": col("goal").cast("double"),
            "actual": actual.cast("double"),
            "attainment": ratio(actual, col("goal")),
        }
    )
