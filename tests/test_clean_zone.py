"""Tests for refreshing and compacting the clean zone."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    EXPORT_LAYOUT,
    assert_same_rows,
    counts,
    list_data_files,
    day,
    receipts,
    collect_rows,
    targets,
)
from tillmart import history
from tillmart.plans.clean_zone import (
    compact_feed,
    first_uploads,
    load_clean_zone,
    refresh_feed,
    store_feed,
)
from tillmart.schema import FEEDS, INVENTORY, RECEIPTS, TARGETS
from tillmart.sources import csv_files


def count_files_by_partition(files):
    return Counter(Path(name).parent.name for name in files)


def test_refresh_is_append_only_and_idempotent(spark, warehouse):
    initial_df = receipts(
        spark, {"transactiondate": "2024-01-01"}, {"transactiondate": "2024-01-02"}
    )
    late_row = {"transactiondate": "2024-01-01"}
    new_row = {"transactiondate": None}
    increment_df = receipts(
        spark, late_row, late_row, new_row, transactionno=5, uploaddate="2024-02-05"
    )
    table = store_feed(warehouse, RECEIPTS, initial_df)
    before = list_data_files(table.path)

    after = list_data_files(refresh_feed(warehouse, RECEIPTS, increment_df).path)
    assert before.items() <= after.items()
    changed_partitions = set(count_files_by_partition(after.keys() - before))
    assert changed_partitions == {"date=2024-01-01", "date=__HIVE_DEFAULT_PARTITION__"}

    assert (
        list_data_files(refresh_feed(warehouse, RECEIPTS, increment_df).path) == after
    )
    assert_same_rows(warehouse.feed(RECEIPTS), initial_df.union(increment_df))


def test_refresh_retry_appends_missing_duplicates_after_partial_write(spark, warehouse):
    increment_df = receipts(
        spark, {}, {}, {}, {"transactiondate": None}, transactionno=5
    )
    store_feed(warehouse, RECEIPTS, receipts(spark, {}, transactionno=5))
    refresh_feed(warehouse, RECEIPTS, increment_df)
    assert_same_rows(warehouse.feed(RECEIPTS), increment_df)


def test_load_with_keep_history_appends_deliveries(
    spark, warehouse, odd_history, tmp_path
):
    is_early = col("uploaddate") < day("2024-03-01")
    for week, upload_filter in {"first": is_early, "second": ~is_early}.items():
        for feed in FEEDS:
            df = history.feed(spark, odd_history, feed).filter(upload_filter)
            csv_files.write_feed(df, str(tmp_path / week), feed)
    for week in ("first", "second", "first"):
        load_clean_zone(
            warehouse, str(tmp_path / week), keep_history=True, layout=EXPORT_LAYOUT
        )
    for feed in FEEDS:
        assert_same_rows(warehouse.feed(feed), history.feed(spark, odd_history, feed))


def test_compaction_keeps_earliest_upload_of_each_row(spark, warehouse):
    uploads = [(9, "2024-01-08"), (7, "2024-01-08"), (1, "2024-01-15")]
    for uploadno, uploaddate in uploads:
        rows = [{}, {"gender": "NULL"}, {"transactiondate": None}]
        upload_df = receipts(
            spark, *rows, transactionno=1, uploadno=uploadno, uploaddate=uploaddate
        )
        table = refresh_feed(warehouse, RECEIPTS, upload_df)
    assert set(count_files_by_partition(list_data_files(table.path)).values()) == {3}

    compacted = compact_feed(warehouse, RECEIPTS).read().toArrow()
    files = list_data_files(table.path)
    assert (
        collect_rows(table.read(), "uploadno", "uploaddate")
        == [(7, day("2024-01-08"))] * 3
    )
    assert set(count_files_by_partition(files).values()) == {1}

    refresh_feed(
        warehouse,
        RECEIPTS,
        receipts(spark, {}, transactionno=1, uploaddate="2024-03-04"),
    )
    assert_same_rows(compact_feed(warehouse, RECEIPTS).read(), compacted)
    assert set(
        count_files_by_partition(files.keys() - list_data_files(table.path))
    ) == {"date=2024-01-01"}


def test_compaction_can_be_limited_to_date_range(spark, warehouse):
    rows = [{"transactiondate": f"2024-01-0{n}"} for n in (1, 2, 3)] + [
        {"transactiondate": None}
    ]
    table = store_feed(warehouse, RECEIPTS, receipts(spark, *rows * 2, transactionno=1))
    before = list_data_files(table.path)
    compact_feed(warehouse, RECEIPTS, day("2024-01-02"), day("2024-01-02"))
    assert set(
        count_files_by_partition(before.keys() - list_data_files(table.path))
    ) == {"date=2024-01-02"}
    assert table.read().count() == 7


def test_refresh_retry_after_compaction_is_noop(spark, warehouse):
    increment_df = receipts(
        spark, {}, {}, {"uploadno": 2}, {"transactiondate": None}, transactionno=5
    )
    refresh_feed(warehouse, RECEIPTS, increment_df)
    files = list_data_files(compact_feed(warehouse, RECEIPTS).path)
    table = refresh_feed(warehouse, RECEIPTS, increment_df)
    assert table.read().count() == 2 and list_data_files(table.path) == files

    store_feed(warehouse, RECEIPTS, receipts(spark))
    assert refresh_feed(warehouse, RECEIPTS, increment_df).read().count() == 4


def test_refresh_completes_partial_upload_after_compaction(spark, warehouse):
    upload_df = receipts(spark, {}, {}, {})
    refresh_feed(warehouse, RECEIPTS, upload_df.filter("transactionno = 0"))
    compact_feed(warehouse, RECEIPTS)
    refresh_feed(warehouse, RECEIPTS, upload_df)
    assert_same_rows(warehouse.feed(RECEIPTS), upload_df)


def test_compaction_orders_extreme_upload_values_and_splits_large_partition(
    spark, warehouse
):
    earliest_uploads = [
        (-(2**63), "1969-12-31"),
        (2**63 - 1, "1900-01-01"),
        (-1, "9999-12-30"),
    ] * 20
    rows = [
        {"uploadno": uploadno, "uploaddate": date}
        for uploadno, date in earliest_uploads
    ]
    duplicates_df = receipts(
        spark, *[{}] * 60, uploadno=-(2**63), uploaddate="9999-12-31"
    )
    table = store_feed(warehouse, RECEIPTS, receipts(spark, *rows).union(duplicates_df))
    deduplicated_df = first_uploads(table.read(), rows_per_file=10)
    expected = [
        (n, uploadno, day(date)) for n, (uploadno, date) in enumerate(earliest_uploads)
    ]
    assert (
        sorted(collect_rows(deduplicated_df, "transactionno", "uploadno", "uploaddate"))
        == expected
    )
    assert len(set(collect_rows(deduplicated_df, spark_partition_id()))) > 2


@pytest.fixture
def delivery(spark, tmp_path):
    large_receipts_df = receipts(
        spark, *[{}] * 2000, productdescription="strong " * 500
    )
    feeds = {
        RECEIPTS: large_receipts_df,
        TARGETS: targets(spark, {}),
        INVENTORY: counts(spark, {}),
    }
    for feed, df in feeds.items():
        csv_files.write_feed(
            df.drop("uploadno", "uploaddate"), str(tmp_path / "input"), feed
        )
    return tmp_path / "input"


def test_load_reads_input_files_once(spark, warehouse, delivery):
    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    input_bytes = sum(path.stat().st_size for path in delivery.rglob("part-*"))
    for keep_history in (False, False, True):
        before = get_bytes_read()
        load_clean_zone(warehouse, str(delivery), keep_history)
        assert input_bytes <= get_bytes_read() - before < 1.5 * input_bytes


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_malformed_file_leaves_all_tables_unchanged(warehouse, delivery, feed):
    load_clean_zone(warehouse, str(delivery))
    before = list_data_files(warehouse.root)
    # Synthetic record that deliberately fails to parse.
    record = "lots" + "," * (len(feed.file_columns) - 1)
    (delivery / feed.object_key / "late.csv").write_text(f"{feed.header}\n{record}")
    with pytest.raises(Exception, match="is not a bigint: lots"):
        load_clean_zone(warehouse, str(delivery))
    assert list_data_files(warehouse.root) == before
    assert [warehouse.feed(stored_feed).count() for stored_feed in FEEDS] == [
        2000,
        1,
        1,
    ]


def test_compaction_uses_one_task_per_date_at_file_row_limit(spark, warehouse):
    rows = [{"transactiondate": f"2024-01-{n:02}"} for n in range(1, 21)]
    table = store_feed(warehouse, RECEIPTS, receipts(spark, *rows * 2))
    partition_ids = collect_rows(
        first_uploads(table.read(), rows_per_file=2), spark_partition_id()
    )
    assert list(Counter(partition_ids).values()) == [2] * 20


def test_compaction_avoids_concatenated_key_collisions(spark, warehouse):
    # Synthetic names containing control characters.
    names = [
        ("a\x1fb", "c"),
        ("a", "b\x1fc"),
        ("\x1e", ""),
        (None, ""),
        ("", None),
        ("", ""),
    ]
    df = receipts(
        spark,
        *[{"stafffirstname": first, "stafflastname": last} for first, last in names],
        transactionno=1,
    )
    store_feed(warehouse, RECEIPTS, df.union(df))
    assert_same_rows(compact_feed(warehouse, RECEIPTS).read(), df)


def test_compressed_delivery_is_loaded_unchanged(
    spark, warehouse, odd_history, tmp_path
):
    feeds = {feed: history.feed(spark, odd_history, feed) for feed in FEEDS}
    for feed, df in feeds.items():
        csv_files.write_feed(df, str(tmp_path / "input"), feed, compressed=True)
    load_clean_zone(warehouse, str(tmp_path / "input"), layout=EXPORT_LAYOUT)
    for feed, df in feeds.items():
        assert_same_rows(warehouse.feed(feed), df)
