"""Tests that streaming matches batch results across micro-batch splits and mid-batch failures."""

import itertools
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    to_multiset,
    list_data_files,
    query_duckdb,
    row_on_day,
    receipts,
    count_rows_in_files,
    collect_rows,
)
from tillmart import history
from tillmart.definitions import get_sql_definition
from tillmart.operators.common_values import DictionaryEncoder
from tillmart.plans.clean_zone import store_feed
from tillmart.plans.increments import current_receipt_fact
from tillmart.plans.queries import merged_receipt_lines
from tillmart.plans.upkeep import compact_current_tables
from tillmart.schema import OBJECT_KEYS, RECEIPTS, SALE, TARGETS, UPLOAD_LOG
from tillmart.sources import csv_files
from tillmart.sources.keyed_tables import KeyedTable
from tillmart.sources.tables import Table
from tillmart.streaming import arrivals, loads, signals, totals
from tillmart.streaming.batches import MicroBatch

VALID_TIMES = {
    f"{hour:02}:{minute:02}:{second:02}": hour
    for hour, minute, second in itertools.product(range(24), range(60), range(60))
}


@pytest.fixture
def play(spark, warehouse, odd_history, tmp_path, monkeypatch):
    """Stream a table to a job in three files, failing the second batch after a given table method."""

    def inject_failure(method):
        def call_then_fail(*args):
            method(*args)
            raise OSError("stopped before the batch was committed")

        return call_then_fail

    def run(job, stop_after, table_name=RECEIPTS.name, columns=RECEIPTS.columns):
        rows = pq.read_table(f"{odd_history}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def run_stream():
            stream = arrivals.read_parquet_stream(
                spark, str(input_dir), columns, files_per_batch=1
            )
            job(warehouse, stream).awaitTermination()

        for part in range(3):
            pq.write_table(rows[part::3], input_dir / f"{part}.parquet")
            if part == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    table_cls = Table if hasattr(Table, stop_after) else KeyedTable
                    patch.setattr(
                        table_cls,
                        stop_after,
                        inject_failure(getattr(table_cls, stop_after)),
                    )
                    run_stream()
            else:
                run_stream()
        files_before = list_data_files(warehouse.root)
        run_stream()
        assert list_data_files(warehouse.root) == files_before

    return run


def group_sale_lines(data_dir, key_fn, *attributes):
    """Group distinct sale lines by ``key_fn(line)``, skipping keys that contain None."""
    groups = defaultdict(list)
    sql = f"SELECT DISTINCT {', '.join([*SALE, *attributes])} FROM sales_receipt"
    for line in query_duckdb(data_dir, sql).to_pylist():
        if None not in key_fn(line):
            groups[key_fn(line)].append(line)
    return groups.items()


def total(lines, column):
    return sum(line[column] or 0 for line in lines)


def sums(lines):
    return len(lines), total(lines, "quantity"), total(lines, "saleamount")


def test_ingest_writes_each_row_exactly_once(spark, warehouse, odd_history, play):
    play(loads.ingest_feed, stop_after="append")
    assert_same_rows(warehouse.feed(RECEIPTS), history.receipts(spark, odd_history))


def test_replayed_batch_appends_only_missing_duplicates(spark, warehouse):
    for num_copies, batch_id, is_replay in [(2, 0, False), (1, 1, False), (3, 1, True)]:
        df = receipts(spark, *[{}] * num_copies, transactionno=1)
        loads.append_batch(
            warehouse, RECEIPTS, MicroBatch(df, batch_id, f"tag-{batch_id}", is_replay)
        )
    assert warehouse.feed(RECEIPTS).count() == 5


def test_csv_stream_appends_to_batch_loaded_table(spark, warehouse, tmp_path):
    existing_df = receipts(spark, {})
    incoming_df = receipts(spark, {"gender": ""}, {"gender": "NULL"})
    store_feed(warehouse, RECEIPTS, existing_df)
    layout = csv_files.write_feed(incoming_df, str(tmp_path / "inbox"), RECEIPTS)
    stream = arrivals.read_csv_stream(
        spark, str(tmp_path / "inbox"), RECEIPTS, layout=layout
    )
    loads.ingest_feed(warehouse, stream).awaitTermination()
    assert_same_rows(warehouse.feed(RECEIPTS), existing_df.union(incoming_df))


@pytest.mark.parametrize("multiline", [True, False])
def test_malformed_csv_does_not_block_stream(
    spark, warehouse, tmp_path, monkeypatch, multiline
):
    def run_stream():
        layout = csv_files.CsvLayout(multiline)
        stream = arrivals.read_csv_stream(spark, str(input_dir), TARGETS, layout=layout)
        loads.ingest_feed(warehouse, stream, feed=TARGETS).awaitTermination()

    def append_then_fail(*args, original_append=loads.append_batch):
        original_append(*args)
        raise OSError("stopped before the batch was committed")

    # Synthetic, deliberately malformed input files.
    (input_dir := tmp_path / "inbox").mkdir()
    records = [
        '1,"May\n2024",1,1,1,1,4',
        "2,June,lots,1,1,1,4",
        "3,July",
        "4,August,1,1,1,1,4",
    ]
    (input_dir / "mixed.csv").write_text("\n".join([TARGETS.header, *records]))
    (input_dir / "renamed.csv").write_text(
        TARGETS.header.replace("beans", "tea") + "\n5,May,1,1,1,1,4"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(loads, "append_batch", append_then_fail)
        run_stream()
    (input_dir / "later.csv").write_text(
        f"\ufeff{TARGETS.header.title()}\r\n6,May,1,1,1,1,4\r\n"
    )
    run_stream()

    stored_rows = sorted(
        collect_rows(warehouse.feed(TARGETS), "salesoutletno", "monthyear")
    )
    assert stored_rows == [(1, "May\n2024")] * multiline + [(4, "August"), (6, "May")]
    rejected_df = arrivals.rejected_records_table(warehouse).read()
    reasons = Counter(reason[:12] for (reason,) in collect_rows(rejected_df, "reason"))
    assert reasons == {
        "wrong header": 2,
        "beans is not": 1,
        "a record has": 1 if multiline else 3,
    }
    assert ("2,June,lots,1,1,1,4",) in collect_rows(rejected_df, "record")


def test_receipt_fact_loads_each_line_exactly_once(warehouse, odd_history, play):
    play(loads.keep_receipt_fact, stop_after="append")
    expected = query_duckdb(
        odd_history, get_sql_definition(merged_receipt_lines)
    ).drop_columns("load_no")
    assert_same_rows(current_receipt_fact(warehouse).drop("load_no"), expected)


@pytest.mark.parametrize("stop_after", ["touched_by", "near", "_write", "merge"])
def test_hourly_sales_include_late_arriving_lines(
    warehouse, odd_history, play, stop_after
):
    def get_hour_key(line):
        hour = VALID_TIMES.get(line["transactiontime"])
        return line["salesoutletno"], line["transactiondate"], hour

    play(totals.keep_hourly_sales, stop_after)
    expected = Counter(
        (*key, *sums(lines))
        for key, lines in group_sale_lines(odd_history, get_hour_key)
    )
    assert (
        to_multiset(totals.hourly_sales_table(warehouse).read().drop("batch_tag"))
        == expected
    )


def test_card_totals_deduplicate_across_batches(warehouse, odd_history, play):
    play(totals.keep_card_totals, stop_after="merge")
    column, expected = "loyaltycardnumber", Counter()
    for (card,), lines in group_sale_lines(
        odd_history, lambda line: (line[column],), column
    ):
        dates = sorted(filter(None, [line["transactiondate"] for line in lines])) or [
            None
        ]
        if card != "NULL":
            expected[(card, *sums(lines), dates[0], dates[-1])] = 1
    assert (
        to_multiset(
            totals.card_totals_table(warehouse).read().drop("bucket", "batch_tag")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "table_of"),
    [
        (totals.keep_hourly_sales, totals.hourly_sales_table),
        (totals.keep_card_totals, totals.card_totals_table),
    ],
)
def test_incremental_upload_writes_only_affected_totals(
    spark, warehouse, tmp_path, job, table_of
):
    def ingest_upload(name, sales):
        df = receipts(
            spark, *sales, transactiontime="08:00:00", transactionno=len(sales)
        )
        df.write.parquet(str(tmp_path / "inbox" / name))
        stream = arrivals.read_parquet_stream(
            spark, str(tmp_path / "inbox"), RECEIPTS.columns
        )
        job(warehouse, stream).awaitTermination()

    live_dir = f"{warehouse.root}/live"
    table = table_of(warehouse)
    sales = [
        row_on_day(1 + n % 5, salesoutletno=n, loyaltycardnumber=str(n))
        for n in range(600)
    ]
    ingest_upload("history", sales)
    files_before = list_data_files(live_dir)
    ingest_upload("upload", sales[:2])

    files_after = list_data_files(live_dir)
    assert files_before.items() < files_after.items()
    assert count_rows_in_files(live_dir, files_after.keys() - files_before) == 2 + 2
    assert to_multiset(table.read().select("line_count")) == {(1,): 598, (2,): 2}

    before_compaction = table.read().toArrow()
    compact_current_tables(warehouse)
    assert_same_rows(table.read(), before_compaction)
    assert count_rows_in_files(live_dir, list_data_files(live_dir)) == 600 + 602
    assert set(
        Counter(Path(name).parent for name in list_data_files(live_dir)).values()
    ) == {1}


def test_target_progress_records_first_date_goal_is_met(
    spark, warehouse, odd_history, play
):
    def get_month_key(line):
        return line["salesoutletno"], (
            date := line["transactiondate"]
        ) and date.replace(day=1)

    targets_df = history.targets(spark, odd_history)
    play(partial(totals.keep_target_progress, targets=targets_df), stop_after="merge")

    oldest_first_sql = (
        "FROM sales_target ORDER BY uploaddate, uploadno, totalgoal NULLS FIRST"
    )
    target_rows = query_duckdb(odd_history, oldest_first_sql).to_pylist()
    goals = {
        (row["salesoutletno"], row["monthyear"]): row["totalgoal"]
        for row in target_rows
    }
    expected = Counter()
    for (outlet, month_start), lines in group_sale_lines(odd_history, get_month_key):
        goal = goals.get((outlet, f"{month_start:%B %Y}"))
        running_totals = {
            date: total(
                [line for line in lines if line["transactiondate"] <= date],
                "saleamount",
            )
            for date in {line["transactiondate"] for line in lines}
        }
        dates_met = [
            date
            for date, revenue in running_totals.items()
            if goal is not None and revenue >= goal
        ]
        expected[
            outlet, month_start, sums(lines)[2], goal, min(dates_met, default=None)
        ] = 1
    assert any(row[4] for row in expected)
    assert to_multiset(totals.target_progress_table(warehouse).read()) == expected


def test_emits_one_signal_per_complete_delivery(warehouse, odd_history, play):
    play(signals.signal_deliveries, "upsert", "upload_log", UPLOAD_LOG)
    earliest_uploads = defaultdict(dict)
    for event in query_duckdb(
        odd_history, "FROM upload_log ORDER BY uploadedat DESC"
    ).to_pylist():
        if event["objectkey"] in OBJECT_KEYS:
            earliest_uploads[event["deliveryno"]][event["objectkey"]] = event[
                "uploadedat"
            ]
    expected = Counter()
    for delivery, upload_times in earliest_uploads.items():
        if len(upload_times) == 3:
            first, _, last = sorted(upload_times.values())
            expected[delivery, first, last, int((last - first).total_seconds())] = 1
    assert 0 < len(expected) < len(earliest_uploads)
    assert (
        to_multiset(signals.start_signals_table(warehouse).read().drop("bucket"))
        == expected
    )


def test_compressed_files_are_ingested_exactly_once(spark, warehouse, tmp_path):
    df = receipts(spark, {"gender": ""}, {"gender": "NULL"}, {})
    input_dir = str(tmp_path / "inbox")
    layout = csv_files.write_feed(df, input_dir, RECEIPTS, compressed=True)
    assert {path.suffix for path in Path(input_dir).rglob("part-*")} == {".gz"}
    for _ in range(2):
        stream = arrivals.read_csv_stream(spark, input_dir, RECEIPTS, layout=layout)
        loads.ingest_feed(warehouse, stream).awaitTermination()
    assert_same_rows(warehouse.feed(RECEIPTS), df)


def test_csv_batch_is_staged_with_zstd_and_products_are_dictionary_encoded(
    spark, warehouse, tmp_path, monkeypatch, nothing_is_small
):
    codecs, encoded_rows = set(), []

    def encode_spy(encoder, df, original_encode=DictionaryEncoder.number):
        footers = [pq.read_metadata(path) for path in df.inputFiles()]
        codecs.update(
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        )
        encoded_rows.extend(original_encode(encoder, df).collect())
        return original_encode(encoder, df)

    monkeypatch.setattr(DictionaryEncoder, "number", encode_spy)
    incoming_df = receipts(spark, {}, {}, productdescription="Dark roast")
    layout = csv_files.write_feed(incoming_df, str(tmp_path / "inbox"), RECEIPTS)
    stream = arrivals.read_csv_stream(
        spark, str(tmp_path / "inbox"), RECEIPTS, layout=layout
    )
    loads.ingest_feed(warehouse, stream).awaitTermination()

    assert codecs == {"ZSTD"}
    assert len(encoded_rows) == 2 and "Dark roast" not in str(encoded_rows)
    assert_same_rows(warehouse.feed(RECEIPTS), incoming_df)
