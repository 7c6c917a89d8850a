"""Tests for the CLI job and query commands."""

import os
import shutil
from pathlib import Path

import pytest

from tests.support import counts, receipts, collect_rows, targets
from tillmart.cli import main
from tillmart.landing.ingest import get_quarantine_table
from tillmart.plans import increments
from tillmart.schema import INVENTORY, RECEIPTS, TARGETS, UPLOAD
from tillmart.sources import csv_files
from tillmart.streaming import signals, totals


@pytest.fixture
def delivery(spark, tmp_path):
    """Write CSV files as an outlet sends them, without upload metadata columns."""
    sale = {"transactionno": 1, "transactiontime": "08:00:00", "saleamount": "2.50"}
    feeds = {
        RECEIPTS: receipts(spark, sale, sale),
        TARGETS: targets(spark, {"monthyear": "January 2024", "totalgoal": "2.00"}),
        INVENTORY: counts(spark, {}),
    }
    for feed, df in feeds.items():
        csv_files.write_feed(
            df.drop(*UPLOAD).coalesce(1), str(tmp_path / "input"), feed
        )
    return str(tmp_path / "input")


def test_status_reports_completed_run(warehouse, delivery, capsys):
    main(["run", delivery, warehouse.root, "--run-date", "2024-04-02"])
    main(["status", warehouse.root])
    stdout = capsys.readouterr().out
    assert "run 1 is complete" in stdout and stdout.count("reports02-04-2024/") == 21


def test_each_job_runs_standalone(spark, warehouse, delivery, tmp_path):
    root = warehouse.root
    script = tmp_path / "question.sql"
    script.write_text(
        "-- name: takings\nSELECT sum(saleamount) AS total FROM sales_receipt"
    )
    for command in (
        ["clean", delivery, root],
        ["compact", root],
        ["dimensions", root],
        ["facts", root],
        ["register", root, "--name", "alone"],
        ["publish", root, "--report", "employees", "--run-date", "2024-04-02"],
        ["summaries", root],
        ["merge", root, "--load-no", "1"],
        ["stream", "targets", csv_files.feed_path(delivery, RECEIPTS), root],
        ["sql", root, str(script), str(tmp_path / "answers")],
        ["query", "outlet_daily_kpis", root, "--save", str(tmp_path / "kpis")],
    ):
        main(command)

    assert spark.table("alone_clean.sales_receipt").count() == 1
    assert [path.name for path in Path(root, "reports02-04-2024").iterdir()] == [
        "employees"
    ]
    assert spark.read.parquet(f"{root}/current/customer").count() == 1
    assert spark.read.parquet(f"{root}/summaries/monthly_sales").count() == 4
    assert collect_rows(
        totals.target_progress_table(warehouse).read(), "revenue", "goal"
    ) == [(2.5, 2)]
    assert collect_rows(spark.read.parquet(str(tmp_path / "answers/takings"))) == [
        (2.5,)
    ]
    assert collect_rows(spark.read.parquet(str(tmp_path / "kpis")), "revenue") == [
        (2.5,)
    ]


def test_watch_emits_start_signals_for_ready_deliveries(
    warehouse, odd_history, tmp_path, capsys
):
    inbox = tmp_path / "notices"
    inbox.mkdir()
    shutil.copy(Path(odd_history, "upload_log.parquet"), inbox)
    main(["watch", str(inbox), warehouse.root])
    main(["ready", warehouse.root, "--since", "2024-01-01"])
    ready_count = capsys.readouterr().out.count("is ready since 2024")
    assert signals.start_signals_table(warehouse).read().count() == ready_count > 0


def test_land_is_idempotent(warehouse, tmp_path):
    # Synthetic upload with one unparseable goal, plus an unrecognized file in the same directory.
    upload_path = tmp_path / "inbox" / "outlet-8" / TARGETS.object_key
    upload_path.parent.mkdir(parents=True)
    upload_path.write_text(
        f"{TARGETS.header}\n8,May 2024,1,1,1,1,4\n8,June 2024,lots,1,1,1,4\n"
    )
    upload_path.with_name("notes.txt").write_text("sent late")
    for _ in range(2):
        main(["land", str(tmp_path / "inbox"), warehouse.root])

    assert collect_rows(warehouse.feed(TARGETS), "monthyear") == [("May 2024",)]
    quarantined = collect_rows(
        get_quarantine_table(warehouse).read(), "lineno", "reason", "bad_column"
    )
    assert sorted(quarantined) == [(1, "unknown_file", None), (3, "type", "beans")]


@pytest.mark.parametrize("seconds_later", [0.25, 60, 7 * 86_400])
def test_correction_supersedes_earlier_inventory_count(
    warehouse, tmp_path, seconds_later
):
    for outlet in range(20):
        for folder, stock, delay in [
            ("counted", 10, 0),
            ("corrected", 5, seconds_later),
        ]:
            upload_path = (
                tmp_path / "inbox" / f"{folder}-{outlet}" / INVENTORY.object_key
            )
            upload_path.parent.mkdir(parents=True)
            upload_path.write_text(
                f"{INVENTORY.header}\n{outlet},1,{stock},1,1,1,2024-01-01\n"
            )
            os.utime(upload_path, (1_704_700_800.5 + delay,) * 2)
    for _ in range(2):
        main(["land", str(tmp_path / "inbox"), warehouse.root])

    assert warehouse.feed(INVENTORY).count() == 40
    current_table = increments.upsert_pastry_counts(
        warehouse, warehouse.feed(INVENTORY), 1
    )
    assert collect_rows(current_table.read(), "stoctquantity") == [(5,)] * 20


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["facts"], "no complete table"),
        (["status"], "no run is recorded"),
        (["run", "/no/such/folder"], "lacks sales-reciept"),
        (["query", "best_biscuits"], "no query named"),
    ],
)
def test_missing_input_exits_with_error_message(warehouse, command, message):
    with pytest.raises(SystemExit, match=message):
        main([*command, warehouse.root])


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    assert "rfm_scores " in capsys.readouterr().out
