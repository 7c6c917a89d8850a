"""Tests for the grain of dimension and fact tables, using hand-computed expected values."""

from hashlib import md5

import pytest

from tests.support import (
    assert_same_rows,
    to_multiset,
    counts,
    day,
    row_on_day,
    receipts,
    collect_rows,
    track_rows_read,
    targets,
)
from tillmart.plans import audit, conform
from tillmart.plans.clean_zone import store_feed
from tillmart.schema import (
    CUSTOMER,
    DIMENSIONS,
    INVENTORY,
    RECEIPTS,
    STAR_TABLES,
    TARGETS,
)
from tillmart.star import facts, stored
from tillmart.star.dimensions import build_dimension, product_history
from tillmart.star.model import StarSchema


def digest(text):
    return md5(text.encode()).hexdigest()


def build_all_dimensions(df):
    return {dimension: build_dimension(df, dimension) for dimension in DIMENSIONS}


def test_dimension_has_one_row_per_version(spark):
    df = receipts(
        spark,
        {"birthyear": "1990", "gender": "F"},
        {"birthyear": " 1990", "gender": "F"},
        {"birthyear": "NULL", "gender": "NULL"},
        {"birthyear": None, "gender": None},
        {"customerno": None},
    )
    assert to_multiset(
        build_dimension(df, CUSTOMER).select("customer_id", "birthyear", "gender")
    ) == {
        (digest("1"), 1990, "F"): 1,
        (digest("1"), None, "NULL"): 1,
        (digest("1"), None, None): 1,
        (None, None, None): 1,
    }


def test_receipt_fact_fans_out_per_dimension_version_combination(spark):
    df = receipts(
        spark,
        {"transactionno": 7, "gender": "F", "ispromoitem": "Y"},
        {"transactionno": 7, "gender": "N", "ispromoitem": "N"},
        {"transactionno": 8, "gender": "F", "ispromoitem": "N", "customerno": None},
        {"transactionno": 9, "gender": "M", "productno": None, "customerno": None},
    )
    fact_df = facts.build_receipt_fact(df, build_all_dimensions(df))
    assert to_multiset(fact_df.select("transactionno", "customer_id", "date_id")) == {
        ("7", digest("1"), digest("2024-01-01")): 4,
        ("8", None, digest("2024-01-01")): 2,
        ("9", None, digest("2024-01-01")): 1,
    }


def test_key_missing_from_stale_dimension_gets_null_id(spark):
    stale_dimensions = build_all_dimensions(receipts(spark, {}))
    fact_df = facts.build_receipt_fact(
        receipts(spark, {"staffno": 2}), stale_dimensions
    )
    assert collect_rows(fact_df, "staff_id", "product_id") == [(None, digest("1"))]


def test_targets_join_on_month_name_across_years(spark):
    date_rows = [
        {"transactiondate": date} for date in ("2023-04-01", "2023-04-02", "2024-04-01")
    ]
    dimensions = build_all_dimensions(receipts(spark, *date_rows, monthname="April"))
    months = ["April 2023", "April 2023", "Apr-23"]
    targets_df = targets(spark, *[{"monthyear": month} for month in months])

    columns = ["monthyear", "month_id", "year"]
    matched = ("April 2023", digest("April"), "2023")
    unmatched = ("Apr-23", None, None)
    daily_df = facts.daily_target_fact(targets_df, dimensions)
    assert to_multiset(daily_df.select(columns)) == {matched: 3, unmatched: 1}
    assert len(set(collect_rows(daily_df, "sales_target_id"))) == 4
    assert to_multiset(
        facts.build_target_fact(targets_df, dimensions).select(columns)
    ) == {matched: 1, unmatched: 1}


def test_fact_surrogate_keys_are_independent_of_partitioning(spark):
    dimensions = build_all_dimensions(
        receipts(spark, {"productname": "Bun"}, {"productname": "Roll"})
    )
    df = counts(spark, *[{"waste": waste} for waste in (None, 1, 1, 2)])
    fact_df = facts.inventory_fact(df.coalesce(1), dimensions)
    assert_same_rows(fact_df, facts.inventory_fact(df.repartition(5), dimensions))
    keys = collect_rows(fact_df, "inventoryno", "inventory_id")
    assert len(set(keys)) == 6 and all(digest(number) == id_ for number, id_ in keys)


def test_reverted_price_creates_new_version(spark):
    sales = [(1, "2.00"), (3, "2.00"), (5, "2.00"), (5, "2.50"), (9, "2.00")]
    rows = [
        {"transactiondate": f"2024-01-0{n}", "currentretailprice": price}
        for n, price in sales
    ]
    versions_df = product_history(receipts(spark, *rows))
    columns = ["version_no", "currentretailprice", "valid_from", "valid_to"]
    assert sorted(collect_rows(versions_df, *columns)) == [
        (1, 2.0, day("2024-01-01"), day("2024-01-05")),
        (2, 2.5, day("2024-01-05"), day("2024-01-09")),
        (3, 2.0, day("2024-01-09"), None),
    ]


@pytest.mark.parametrize("versions", [2, 6, 7])
def test_stored_fact_preserves_full_fan_out(spark, warehouse, versions):
    version_rows = [
        {"volume": n, "weekno": n, "storesquarefeet": n} for n in range(versions)
    ]
    receipts_df = receipts(spark, *version_rows)
    feeds = {RECEIPTS: receipts_df, TARGETS: targets(spark), INVENTORY: counts(spark)}
    for feed, df in feeds.items():
        store_feed(warehouse, feed, df)
    conform.load_dimensions(warehouse)

    fact_df = spark.read.parquet(conform.load_facts(warehouse)[RECEIPTS.name].path)

    assert (
        fact_df.columns == list(STAR_TABLES[RECEIPTS.name])
        and len(fact_df.columns) == 11
    )
    audit_counts = dict(
        collect_rows(audit.fact_totals(warehouse), "table_name", "row_count")
    )
    assert fact_df.count() == audit_counts[RECEIPTS.name] == versions**4


def test_latest_only_dimensions_prevent_fan_out(spark, warehouse):
    latest_row = {"transactiondate": "2024-02-01", "gender": "F"}
    df = receipts(spark, latest_row, {"gender": "N", "uploaddate": "2024-03-04"})
    tables = stored.write_dimensions(warehouse, df, latest_only=True)
    assert collect_rows(tables[CUSTOMER.name].read(), "gender") == [("F",)]
    assert stored.store_receipt_fact(warehouse, df).read().count() == 2


def test_reports_read_one_file_per_outlet_with_binary_ids(spark, warehouse):
    outlets = range(4 * spark.sparkContext.defaultParallelism)
    df = receipts(spark, *[{"salesoutletno": n} for n in outlets] * 5)
    stored.write_dimensions(warehouse, df)
    fact_df = stored.store_receipt_fact(warehouse, df).read()
    assert list(
        to_multiset(fact_df.select("salesoutlet_id", "_metadata.file_name")).values()
    ) == [5 for _ in outlets]
    ids_df = StarSchema.from_warehouse(warehouse).lines.select("salesoutlet_id")
    assert to_multiset(ids_df) == {(bytes.fromhex(digest(str(n))),): 5 for n in outlets}


@pytest.mark.parametrize("outlet", [1, None])
def test_skewed_outlet_is_split_across_partitions_and_deduplicated(spark, outlet):
    df = receipts(spark, *[{}] * 400, salesoutletno=outlet)
    lines_df = facts.sale_lines_by_outlet(df.union(df))
    assert_same_rows(lines_df, facts.sale_lines(df))
    partition_sizes = to_multiset(lines_df.selectExpr("spark_partition_id()")).values()
    assert max(partition_sizes) <= 3 * 400 / spark.sparkContext.defaultParallelism


def test_sale_lines_are_computed_once_when_fan_out_is_low(spark):
    df = receipts(spark, {"volume": 1}, {"volume": 2}, {"productno": 2})
    lines_df, rows_read = track_rows_read(facts.sale_lines(df))
    fact_df = facts.build_receipt_fact(df, build_all_dimensions(df), lambda _: lines_df)
    assert to_multiset(fact_df.select("transactionno")) == {
        ("0",): 2,
        ("1",): 2,
        ("2",): 1,
    }
    assert rows_read() == 3


def test_inventory_fact_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(facts, "LINES_PER_TASK", 50)
    df = counts(
        spark, *[row_on_day(d, salesoutletno=n) for d in (1, 2) for n in range(500)]
    )
    fact_df = facts.inventory_fact(df, build_all_dimensions(receipts(spark, {})))
    partition_sizes = to_multiset(fact_df.selectExpr("spark_partition_id()")).values()
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= 2 * 50


def test_inventory_fact_is_clustered_by_outlet_and_sorted_by_date(spark, warehouse):
    outlets = range(4 * spark.sparkContext.defaultParallelism)
    rows = [row_on_day(d, salesoutletno=n) for d in (3, 1, 2) for n in outlets]
    fact_df = facts.inventory_fact(
        counts(spark, *rows), build_all_dimensions(receipts(spark, *rows))
    )
    stored_df = warehouse.conform(INVENTORY.name).replace(fact_df).read()
    actual = collect_rows(stored_df, "salesoutlet_id", "date_id")
    assert sorted(
        actual[start : start + 3] for start in range(0, len(actual), 3)
    ) == sorted(
        [(digest(str(n)), digest(f"2024-01-0{d}")) for d in (1, 2, 3)] for n in outlets
    )


@pytest.mark.parametrize("outlet", [1, None])
def test_inventory_fact_deduplicates_counts_for_skewed_outlet(spark, outlet):
    percentages = [0.0, -0.0, float("nan"), -float("nan"), None, None]
    rows = [
        {"waste": n, "wastepercentage": pct} for n in range(20) for pct in percentages
    ]
    df = counts(spark, *rows, salesoutletno=outlet)
    fact_df = facts.inventory_fact(df, build_all_dimensions(receipts(spark, {})))
    assert to_multiset(fact_df.select("waste")) == {(n,): 3 for n in range(20)}
