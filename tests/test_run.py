"""Tests for full pipeline runs: stage order, run log, retries and resuming after interruption."""

from pathlib import Path

import pytest

from tests.support import (
    EXPORT_LAYOUT,
    assert_same_rows,
    list_data_files,
    day,
    query_duckdb,
    collect_rows,
)
from tillmart import history
from tillmart.definitions import get_sql_definition
from tillmart.plans import audit, conform, queries, run
from tillmart.plans.run import LoadOptions, run_warehouse
from tillmart.plans.run_log import latest_run
from tillmart.schema import FEEDS, RECEIPTS, TARGETS
from tillmart.sources import csv_files

LOAD_JOBS = ["load_clean_zone", "load_dimensions", "load_facts"]
PUBLISH_JOBS = ["publish_report"] * 3


class FakeJobs:
    """Test double for the stage jobs that records calls and fails a configured number of times."""

    def __init__(self, monkeypatch):
        self.calls, self.failures, self.waits = [], {}, []
        monkeypatch.setattr(run, "sleep", self.waits.append)
        for name in {*LOAD_JOBS, *PUBLISH_JOBS}:
            monkeypatch.setattr(run, name, lambda *_, name=name: self.call(name))

    def call(self, name):
        self.calls.append(name)
        if self.calls.count(name) <= self.failures.get(name, 0):
            raise OSError(f"{name} lost its disk")
        return {}


@pytest.fixture
def jobs(monkeypatch):
    return FakeJobs(monkeypatch)


@pytest.fixture
def delivery(tmp_path):
    for feed in FEEDS:
        path = tmp_path / "input" / feed.object_key
        path.parent.mkdir(parents=True)
        path.write_text(feed.header)
    return str(tmp_path / "input")


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, warehouse, odd_history, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "input")
    for feed in FEEDS:
        csv_files.write_feed(history.feed(spark, odd_history, feed), input_dir, feed)

    def write_partial_file_and_interrupt(*_):
        table_dir = Path(warehouse.conform(RECEIPTS.name).path)
        table_dir.mkdir(parents=True)
        (table_dir / "part-0.parquet").write_text("a torn file, made up for the test")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(conform, "store_receipt_fact", write_partial_file_and_interrupt)
        run_warehouse(
            warehouse, input_dir, day("2024-04-02"), LoadOptions(layout=EXPORT_LAYOUT)
        )
    interrupted_run = latest_run(warehouse)
    assert not interrupted_run.completed and warehouse.conform(TARGETS.name).exists()
    outputs = interrupted_run.outputs["clean"] | interrupted_run.outputs["dimensions"]
    completed_dirs = [
        Path(warehouse.root, output_dir) for output_dir in outputs.values()
    ]
    files_before = [list_data_files(output_dir) for output_dir in completed_dirs]

    record = run_warehouse(
        warehouse, input_dir, options=LoadOptions(layout=EXPORT_LAYOUT)
    )

    assert record == latest_run(warehouse) and record.completed
    assert [
        list_data_files(output_dir) for output_dir in completed_dirs
    ] == files_before
    stages = collect_rows(
        audit.stage_counts(warehouse, record), "stage", "finished_in_run", "outputs"
    )
    assert set(stages) == {
        ("clean", 1, 3),
        ("dimensions", 1, 5),
        ("facts", 2, 3),
        ("reports", 2, 21),
    }
    assert (
        record.outputs["reports"]["netto_sales"]
        == "reports02-04-2024/sales/netto_sales"
    )
    expected_totals = query_duckdb(
        odd_history, get_sql_definition(queries.loaded_fact_totals)
    )
    assert_same_rows(audit.fact_totals(warehouse), expected_totals)
    assert (
        spark.table("tillmart_conform.sales_receipt").count()
        == expected_totals["row_count"][0].as_py()
    )


@pytest.mark.parametrize("empty_folder", [False, True])
def test_missing_feed_fails_before_any_write(warehouse, delivery, empty_folder):
    path = Path(delivery, TARGETS.object_key)
    path.rename(path.with_suffix(".csv.tmp"))
    if empty_folder:
        path.mkdir()
    with pytest.raises(FileNotFoundError, match=TARGETS.object_key):
        run_warehouse(warehouse, delivery)
    assert not Path(warehouse.root).exists()


def test_empty_feeds_produce_empty_outputs(warehouse, delivery):
    counts_df = audit.output_counts(warehouse, run_warehouse(warehouse, delivery))
    assert sorted(count for (count,) in collect_rows(counts_df, "row_count")) == [
        0
    ] * 30 + [1, 1]


def test_run_after_completed_run_reruns_all_stages(warehouse, delivery, jobs):
    run_warehouse(warehouse, delivery)
    record = run_warehouse(warehouse, delivery)
    assert jobs.calls == [*LOAD_JOBS, *PUBLISH_JOBS] * 2
    assert set(record.finished_in.values()) == {2}


def test_failed_load_is_retried_twice_with_backoff(warehouse, delivery, jobs):
    jobs.failures["load_dimensions"] = 2
    assert run_warehouse(warehouse, delivery).completed
    assert jobs.waits == [10, 20]


def test_run_fails_when_retries_are_exhausted(warehouse, delivery, jobs):
    jobs.failures["load_dimensions"] = 3
    with pytest.raises(OSError, match="lost its disk"):
        run_warehouse(warehouse, delivery)
    assert jobs.calls == ["load_clean_zone", *["load_dimensions"] * 3]
    assert latest_run(warehouse).finished_in == {"clean": 1}


def test_run_completes_only_after_all_reports_are_published(warehouse, delivery, jobs):
    jobs.failures["publish_report"] = 1
    with pytest.raises(OSError, match="lost its disk"):
        run_warehouse(warehouse, delivery)
    assert not latest_run(warehouse).completed
    assert run_warehouse(warehouse, delivery).completed
    assert jobs.calls == [*LOAD_JOBS, *PUBLISH_JOBS * 2]


def test_failed_run_is_not_resumed_when_input_changes(warehouse, delivery, jobs):
    jobs.failures["load_facts"] = 3
    with pytest.raises(OSError, match="lost its disk"):
        run_warehouse(warehouse, delivery)
    Path(delivery, TARGETS.object_key).write_text(
        f"{TARGETS.header}\n8,May 2024,1,1,1,1,4"
    )
    assert set(run_warehouse(warehouse, delivery).finished_in.values()) == {2}


def test_truncated_run_record_is_ignored(warehouse, delivery, jobs):
    record = run_warehouse(warehouse, delivery)
    Path(warehouse.root, "_runs", "00000006.json").touch()
    assert latest_run(warehouse) == record
    assert run_warehouse(warehouse, delivery).run_no == 2
