"""Tests that approximate aggregates stay within their stated error bounds."""

import math
from collections import defaultdict

import pytest

from tests.support import assert_same_rows, query_duckdb, collect_rows
from tillmart import history
from tillmart.analytics import estimates, queries
from tillmart.quality.queries import receipt_column_profile
from tillmart.schema import RECEIPTS, SALE


@pytest.fixture(
    scope="module", params=["medium_history", "odd_history", "empty_history"]
)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(folder):
    return query_duckdb(folder, "FROM sales_receipt").to_pylist()


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_customer_estimates_are_within_tolerance_at_every_grain(
    spark, folder, rows
):
    customers_by_group = defaultdict(set)
    for row in rows:
        customer = row["customerno"]
        outlet = row["salesoutletno"]
        date = row["transactiondate"]
        if None not in (customer, outlet, date):
            month = date.replace(day=1)
            customers_by_group["outlet_month", outlet, month].add(customer)
            customers_by_group["outlet", outlet, None].add(customer)
            customers_by_group["month", None, month].add(customer)
            customers_by_group["all", None, None].add(customer)
    result = collect_rows(queries.distinct_customer_estimates(spark, folder))
    assert (
        len(result) == len(customers_by_group)
        and {row[:3] for row in result} == customers_by_group.keys()
    )
    assert all(is_close(row[3], len(customers_by_group[row[:3]])) for row in result)


def test_overlapping_sketches_count_each_customer_once(spark, odd_history):
    receipts_df = history.receipts(spark, odd_history)
    all_sketches = estimates.customer_sketches(receipts_df)
    subset_sketches = estimates.customer_sketches(receipts_df.filter("uploadno > 3"))
    assert_same_rows(
        *map(
            estimates.distinct_customers,
            (all_sketches.union(subset_sketches), all_sketches),
        )
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder, rows):
    receipt_totals = defaultdict(int)
    for line in {tuple(row[name] for name in SALE): row for row in rows}.values():
        receipt_key = line["salesoutletno"], line["transactionno"]
        if None not in (*receipt_key, line["saleamount"]):
            receipt_totals[receipt_key] += line["saleamount"]
    totals_by_outlet = defaultdict(list)
    for (outlet, _), total in sorted(receipt_totals.items(), key=lambda item: item[1]):
        totals_by_outlet[outlet].append(float(total))
        totals_by_outlet[None].append(float(total))

    result = collect_rows(queries.receipt_value_quantiles(spark, folder))
    assert {row[:2] for row in result} == {
        (key, len(values)) for key, values in totals_by_outlet.items()
    }
    for outlet, n, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            tolerance = 0.002 * n + 1
            min_rank = max(1, math.ceil(q * n - tolerance))
            max_rank = math.floor(q * n + tolerance)
            assert value in totals_by_outlet[outlet][min_rank - 1 : max_rank]


def test_column_profile_has_exact_counts_and_approximate_cardinality(
    spark, folder, rows
):
    profile = collect_rows(receipt_column_profile(spark, folder))
    assert sorted(row[0] for row in profile) == sorted(RECEIPTS.file_columns)
    for name, *exact_counts, approx_distinct in profile:
        values = [row[name] for row in rows]
        exact_distinct = len(set(values) - {None})
        assert exact_counts == [len(values), values.count(None), values.count("NULL")]
        assert is_close(approx_distinct, exact_distinct) and bool(
            approx_distinct
        ) == bool(exact_distinct)
