"""Tests that merges and upserts produce the same table regardless of how uploads are batched."""

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    counts,
    list_data_files,
    receipts,
    count_rows_in_files,
    collect_rows,
)
from tillmart import history
from tillmart.plans import increments
from tillmart.schema import INVENTORY, RECEIPTS
from tillmart.warehouse import Warehouse

LOAD_METADATA_COLUMNS = ["load_no", *increments.LOAD_AUDIT_COLUMNS]


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (increments.merge_receipt_lines, RECEIPTS),
        (increments.upsert_customers, RECEIPTS),
        (increments.upsert_pastry_counts, INVENTORY),
    ],
)
def test_out_of_order_incremental_loads_match_full_load(
    spark, warehouse, tmp_path, odd_history, job, feed
):
    df = history.feed(spark, odd_history, feed)
    for load_no, uploads in enumerate([(7, 8, 9), (1, 4, 5), (2, 3, 6, 10)]):
        batch_df = df.filter(col("uploadno").isin(*uploads))
        incremental_result = job(warehouse, batch_df, load_no).read().toArrow()

    retried_df = job(warehouse, batch_df, load_no).read()
    assert_same_rows(retried_df, incremental_result)
    full_load_df = job(Warehouse(spark, str(tmp_path / "other")), df, 1).read()
    assert_same_rows(
        retried_df.drop(*LOAD_METADATA_COLUMNS),
        full_load_df.drop(*LOAD_METADATA_COLUMNS),
    )


def test_merge_does_not_rewrite_existing_files(spark, warehouse):
    table = increments.merge_receipt_lines(
        warehouse, receipts(spark, {"customerno": None}), 1
    )
    before = list_data_files(table.path)
    increments.merge_receipt_lines(
        warehouse, receipts(spark, {"customerno": None}, {}), 2
    )
    assert before.items() < list_data_files(table.path).items()
    fact_df = increments.current_receipt_fact(warehouse)
    assert sorted(collect_rows(fact_df, "transactionno", "load_no")) == [
        ("0", 1),
        ("1", 2),
    ]


def test_late_arriving_row_does_not_overwrite_newer_customer_record(spark, warehouse):
    existing_rows = [{"customerno": n} for n in (1, 2, 3, 4)]
    increments.upsert_customers(
        warehouse, receipts(spark, *existing_rows, gender="F"), 1
    )
    increment_df = receipts(
        spark,
        {"customerno": 1, "transactiondate": "2023-12-01", "gender": "N"},
        {"customerno": 2, "transactiondate": "2024-02-01", "gender": None},
        {"customerno": 3, "transactiondate": "2024-02-01", "gender": "F"},
        {"customerno": 5, "transactiondate": None, "gender": "M"},
        uploaddate="2024-02-05",
    )
    current_df = increments.upsert_customers(warehouse, increment_df, 2).read()
    assert sorted(
        collect_rows(current_df, "customerno", "gender", increments.upsert_action(2))
    ) == [
        ("1", "F", "unchanged"),
        ("2", None, "updated"),
        ("3", "F", "unchanged"),
        ("4", "F", "unchanged"),
        ("5", "M", "inserted"),
    ]


def test_counts_with_null_keys_are_quarantined_once(spark, warehouse):
    df = counts(
        spark, {}, {"productno": None}, {"productno": None}, {"transactiondate": None}
    )
    for _ in range(2):
        assert increments.upsert_pastry_counts(warehouse, df, 1).read().count() == 1
        assert increments.keyless_counts_table(warehouse).read().count() == 3


@pytest.mark.parametrize(
    ("job", "make", "key"),
    [
        (increments.upsert_customers, receipts, "customerno"),
        (increments.upsert_pastry_counts, counts, "productno"),
    ],
)
def test_upsert_writes_only_changed_rows(spark, warehouse, job, make, key):
    path = job(
        warehouse, make(spark, *[{key: n} for n in range(600)]), 1
    ).revisions.path
    before = list_data_files(path)
    upload_df = make(spark, {key: 3}, {key: 700}, {key: 4, "uploadno": 0}, uploadno=2)
    for _ in range(2):
        table = job(warehouse, upload_df, 2)

    after = list_data_files(path)
    assert (
        before.items() < after.items()
        and count_rows_in_files(path, after.keys() - before) == 2
    )
    snapshot = table.read().toArrow()
    assert_same_rows(table.compact().read(), snapshot)
    assert count_rows_in_files(path, list_data_files(path)) == len(snapshot) == 601
