"""Tests for physical plan properties that results on small inputs would not reveal."""

import re

import pytest

from tests.support import receipts, settings
from tillmart import history
from tillmart.analytics import queries as analytics
from tillmart.landing import queries as landing
from tillmart.plans.clean_zone import first_uploads, store_feed
from tillmart.plans.increments import merge_receipt_lines
from tillmart.quality import queries as quality
from tillmart.reports import queries as reports
from tillmart.reports import sales
from tillmart.schema import RECEIPTS, SALE
from tillmart.star import stored
from tillmart.star.lines import find_new_lines
from tillmart.star.model import StarSchema


def get_formatted_plan(df):
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def get_scan_columns(plan):
    """Return the set of columns read by each scan."""
    return [
        set(re.findall(r"(\w+):", read_schema))
        for read_schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def get_shuffle_columns(df):
    """Return the set of input columns for each shuffle."""
    with settings(df.sparkSession, {"spark.sql.debug.maxToStringFields": "200"}):
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", get_formatted_plan(df)
        )
    return [
        set(re.findall(r"(\w+)#", shuffle_input)) for shuffle_input in shuffle_inputs
    ]


@pytest.fixture(params=["small tables", "large tables"])
def either_plan(request):
    if request.param == "large tables":
        request.getfixturevalue("nothing_is_small")


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "query",
    [
        reports.rolling_lines_by_product,
        reports.running_share_of_extras,
        reports.non_coffee_daily_shares,
        reports.purchases_by_age_group_and_category,
        analytics.outlet_daily_kpis,
        analytics.pastry_waste_cost,
        analytics.cohort_retention,
        analytics.rfm_scores,
        quality.orphan_keys,
        quality.receipt_gaps,
        landing.discovered_columns,
    ],
)
def test_plan_has_no_single_partition_python_udf_or_cross_join(
    spark, small_history, query
):
    plan = get_formatted_plan(query(spark, small_history))
    assert not re.search("SinglePartition|EvalPython|CartesianProduct|NestedLoop", plan)


@pytest.mark.usefixtures("either_plan")
def test_outlet_kpis_use_column_pruning_and_predicate_pushdown(spark, small_history):
    plan = get_formatted_plan(analytics.outlet_daily_kpis(spark, small_history))
    assert get_scan_columns(plan) == [set(SALE)]
    assert "IsNotNull(salesoutletno)" in plan


@pytest.mark.usefixtures("either_plan")
def test_ranking_applies_partial_limit_before_shuffle(spark, small_history):
    plan = get_formatted_plan(analytics.top_products_by_margin(spark, small_history))
    assert "row_number(), 5, Partial" in plan


def test_column_discovery_splits_each_line_once(spark, small_history):
    assert (
        get_formatted_plan(landing.discovered_columns(spark, small_history)).count(
            "extract_all"
        )
        == 2
    )


def test_sheet_reads_only_required_columns(spark, warehouse):
    stored.write_dimensions(warehouse, receipts(spark, {}))
    stored.store_receipt_fact(warehouse, receipts(spark, {}))
    plan = get_formatted_plan(
        sales.rolling_lines_by_group(StarSchema.from_warehouse(warehouse))
    )
    assert get_scan_columns(plan) == [
        {"date_id", "product_id"},
        {"date_id", "date"},
        {"product_id", "productgroup"},
    ]


def test_transaction_date_filter_prunes_clean_zone_partitions(spark, warehouse):
    store_feed(warehouse, RECEIPTS, receipts(spark, {}))
    plan = get_formatted_plan(
        warehouse.feed(RECEIPTS).filter("transactiondate >= '2024-03-01'")
    )
    assert re.search(r"PartitionFilters: .*date#\d+ >= 2024-03-01", plan)


def test_merge_scans_only_sale_columns_for_affected_dates_and_outlets(spark, warehouse):
    table = merge_receipt_lines(warehouse, receipts(spark, {}), 1)
    plan = get_formatted_plan(
        find_new_lines(table, receipts(spark, {"transactiondate": "2024-03-05"}))
    )
    assert get_scan_columns(plan) == [set(SALE) - {"transactiondate"}]
    assert re.search(
        r"PartitionFilters: .*transactiondate#\d+ as string\) = 2024-03-05", plan
    )
    assert "EqualTo(salesoutletno,1)" in plan


def test_compaction_shuffles_full_rows_once_without_sort_aggregate(spark, warehouse):
    stored_df = store_feed(warehouse, RECEIPTS, receipts(spark, {})).read()
    plan = get_formatted_plan(first_uploads(stored_df))
    assert "SortAggregate" not in plan
    assert len(re.findall(r"\) Exchange\nInput \[\d\d\]", plan)) == 1
