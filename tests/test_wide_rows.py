"""Tests that wide rows are encoded compactly and losslessly in files and shuffles."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unhex, when

from tests.support import assert_same_rows, receipts, collect_rows
from tests.test_query_plans import get_shuffle_columns
from tillmart.operators.common_values import (
    MAX_ENTRY_BYTES,
    MAX_COMBINATIONS,
    DictionaryEncoder,
)
from tillmart.plans.clean_zone import store_feed
from tillmart.schema import RECEIPTS
from tillmart.sources import csv_files
from tillmart.warehouse import with_trading_date


def test_string_columns_are_packed_into_one_shuffle_column(spark, warehouse):
    df = with_trading_date(receipts(spark, {}), RECEIPTS)
    (shuffle_columns,) = get_shuffle_columns(warehouse.clean(RECEIPTS).gathered(df))
    assert len(shuffle_columns) < len(df.columns) / 2


def test_edge_case_strings_round_trip(spark, warehouse):
    # Synthetic values with control characters and invalid UTF-8.
    values = [None, "", " ", "NULL", "é", "\n", "\x1e", "\x1f", "a\x1f\x1e\x1f"]
    df = receipts(
        spark, *[{"gender": a, "quartername": b} for a in values for b in values]
    )
    invalid_utf8 = when(col("transactionno") == 1, unhex(lit("C3")).cast("string"))
    stored_df = store_feed(
        warehouse, RECEIPTS, df.withColumn("storecity", invalid_utf8)
    ).read()
    assert_same_rows(stored_df.drop("storecity"), df.drop("storecity"))
    assert collect_rows(stored_df.dropna(subset="storecity"), F.hex("storecity")) == [
        ("C3",)
    ]


@pytest.mark.parametrize("text", ["strong ", "strong\n"])
def test_compressed_export_is_small_and_round_trips(spark, tmp_path, text):
    df = receipts(spark, *[{}] * 200, productdescription=text * 100).coalesce(1)
    layout = csv_files.write_feed(df, str(tmp_path), RECEIPTS, compressed=True)
    assert sum(path.stat().st_size for path in tmp_path.rglob("part-*")) < 14_000
    assert_same_rows(csv_files.read_feed(spark, str(tmp_path), RECEIPTS, layout), df)


def test_frequent_products_are_dictionary_encoded(spark, nothing_is_small):
    products = [{"productno": n, "productdescription": f"Roast {n}"} for n in range(5)]
    df = receipts(spark, *products * 3)
    encoder = DictionaryEncoder(df, RECEIPTS.repetitive)
    encoded_df = encoder.number(df)
    assert "Roast" not in str(encoded_df.collect())
    assert_same_rows(encoder.spell_out(encoded_df).select(df.columns), df)


def test_products_missing_from_dictionary_round_trip(
    spark, warehouse, nothing_is_small
):
    # Synthetic values with control characters and an oversized string.
    names = [None, "", "NULL", "tea", "Tea", "Tea ", "\x1f", "x" * MAX_ENTRY_BYTES]
    similar_products = [
        {"productno": n, "productname": name} for n in (None, 0) for name in names
    ]
    rare_products = [{"productno": n, "volume": n} for n in range(2 * MAX_COMBINATIONS)]
    for df in (receipts(spark, *similar_products * 2, *rare_products), receipts(spark)):
        assert_same_rows(store_feed(warehouse, RECEIPTS, df).read(), df)


def test_large_csv_feed_round_trips(spark, warehouse, tmp_path, nothing_is_small):
    df = receipts(
        spark, *[{"productname": name} for name in (None, "", "NULL", "Tea")] * 2
    )
    layout = csv_files.write_feed(df, str(tmp_path), RECEIPTS, compressed=True)
    parsed_df = csv_files.read_feed(spark, str(tmp_path), RECEIPTS, layout)
    assert_same_rows(store_feed(warehouse, RECEIPTS, parsed_df).read(), df)
