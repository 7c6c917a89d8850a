"""Tests for erasing the personal details (PII) of lapsed customers."""

from pathlib import Path

import pytest

from tests.support import (
    to_multiset,
    list_data_files,
    day,
    row_on_day,
    receipts,
    collect_rows,
)
from tests.test_query_plans import get_shuffle_columns
from tillmart.cli import main
from tillmart.plans.clean_zone import refresh_feed, store_feed
from tillmart.plans.erasure import erase_lapsed_customers
from tillmart.plans.increments import upsert_customers
from tillmart.schema import CUSTOMER, RECEIPTS
from tillmart.sources.tables import Table

# Synthetic personal details.
PERSONAL_DETAILS = {
    "customeremail": "kim@example.com",
    "dateofbirth": "1990-05-06",
    "gender": "N",
}
KEPT = ("kim@example.com", day("1990-05-06"), "N", None)
ERASED = ("NULL", None, "N", "NULL")
SALES = [
    (row_on_day(1, customerno=1), KEPT),
    (row_on_day(10, customerno=1, quantity=0), KEPT),
    ({"customerno": 1, "transactiondate": None}, KEPT),
    (row_on_day(9, customerno=2), ERASED),
    (row_on_day(9, customerno=None), ERASED),
    (row_on_day(10, customerno=None), KEPT),
    ({"customerno": 3, "transactiondate": None}, ERASED),
]


@pytest.fixture
def rows(spark, warehouse):
    receipts_df = receipts(spark, *[sale for sale, _ in SALES], **PERSONAL_DETAILS)
    store_feed(warehouse, RECEIPTS, receipts_df)
    return receipts_df


def read_personal_details(warehouse):
    return collect_rows(
        warehouse.feed(RECEIPTS).orderBy("transactionno"),
        *PERSONAL_DETAILS,
        "customersurname"
    )


def test_erasure_only_changes_lapsed_customers_and_their_partitions(warehouse, rows):
    path = warehouse.clean(RECEIPTS).path
    before = list_data_files(path)
    main(["erase", warehouse.root, "--absent-since", "2024-01-10"])

    assert read_personal_details(warehouse) == [expected for _, expected in SALES]
    after = list_data_files(path)
    unchanged_partitions = {
        Path(name).parent.name for name, _ in before.items() & after.items()
    }
    assert unchanged_partitions == {"date=2024-01-01", "date=2024-01-10"}
    erased_df = warehouse.conform(CUSTOMER.name).read().filter("customeremail = 'NULL'")
    assert to_multiset(erased_df.select("customerno")) == {
        ("2",): 1,
        ("3",): 1,
        (None,): 1,
    }
    assert not warehouse.clean(RECEIPTS).leftovers()

    erase_lapsed_customers(warehouse, day("2024-01-10"))
    refresh_feed(warehouse, RECEIPTS, rows)
    assert list_data_files(path) == after


def test_erasure_removes_pii_from_all_lapsed_customer_revisions(spark, warehouse, rows):
    first_visit_df = receipts(
        spark, row_on_day(2, customerno=2, customeremail="old@example.com")
    )
    upsert_customers(warehouse, first_visit_df, 1)
    customers = upsert_customers(warehouse, rows, 2)
    main(["erase", warehouse.root, "--absent-since", "2024-01-10", "--latest-only"])

    expected = {("1", *KEPT): 1, ("2", *ERASED): 1, ("3", *ERASED): 1}
    for table in (customers.revisions, warehouse.conform(CUSTOMER.name)):
        stored_df = spark.read.parquet(table.path)
        assert (
            to_multiset(
                stored_df.select("customerno", *PERSONAL_DETAILS, "customersurname")
            )
            == expected
        )


def test_interrupted_erasure_loses_no_data_and_logs_leftover_copy(
    warehouse, rows, monkeypatch, caplog
):
    def interrupt_on_overwrite(table, df, mode, original=Table._write, **options):
        if mode == "overwrite":
            raise KeyboardInterrupt
        return original(table, df, mode, **options)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Table, "_write", interrupt_on_overwrite)
        erase_lapsed_customers(warehouse, day("2024-01-10"))
    erase_lapsed_customers(warehouse, day("2024-01-10"))
    assert read_personal_details(warehouse) == [expected for _, expected in SALES]
    assert "a stopped job left rows" in caplog.text


def test_large_customer_join_does_not_shuffle_wide_columns(
    spark, warehouse, nothing_is_small, monkeypatch
):
    def spy_on_rewrite(table, partitions, change, original=Table.rewrite):
        shuffles.extend(get_shuffle_columns(change(table.read())))
        return original(table, partitions, change)

    shuffles = []
    sales_df = receipts(
        spark,
        row_on_day(1, customerno=2),
        row_on_day(1),
        row_on_day(10),
        **PERSONAL_DETAILS
    )
    table = store_feed(warehouse, RECEIPTS, sales_df)
    monkeypatch.setattr(Table, "rewrite", spy_on_rewrite)
    erase_lapsed_customers(warehouse, day("2024-01-10"))
    assert shuffles and not any("productdescription" in columns for columns in shuffles)
    emails_df = table.read().select("customerno", "customeremail")
    assert to_multiset(emails_df) == {
        (2, "NULL"): 1,
        (1, PERSONAL_DETAILS["customeremail"]): 2,
    }
