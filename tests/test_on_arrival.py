"""Tests for runs triggered by upload notifications."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    list_data_files,
    frame,
    collect_rows,
    targets,
)
from tillmart.cli import main
from tillmart.plans import on_arrival
from tillmart.plans.clean_zone import store_feed
from tillmart.schema import INVENTORY, LANDING_LINES, RECEIPTS, TARGETS, UPLOAD_LOG

# Synthetic uploads keyed by upload number. Upload 2 has one malformed line.
TARGET_LINE = "8,May 2024,1,1,1,1,4"
UPLOADS = {
    1: (RECEIPTS, ["7,08:00:00,2024-04-01" + "," * 52] * 2),
    2: (TARGETS, [TARGET_LINE, "8,June 2024,lots,1,1,1,4"]),
    3: (INVENTORY, []),
    4: (TARGETS, [TARGET_LINE]),
    5: (TARGETS, [TARGET_LINE]),
}


def test_files_are_loaded_once_and_only_when_their_delivery_is_complete(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    def run_arrival(**batches):
        for name, delivery_by_upload in batches.items():
            notifications = [
                {
                    "uploadno": upload_no,
                    "deliveryno": delivery_no,
                    "objectkey": UPLOADS[upload_no][0].object_key,
                }
                | {"uploadedat": dt.datetime(2024, 4, 8, 12, tzinfo=dt.timezone.utc)}
                for upload_no, delivery_no in delivery_by_upload.items()
            ]
            pq.write_table(
                make_arrow_table(UPLOAD_LOG, notifications),
                notifications_dir / f"{name}.parquet",
            )
        options = ["--run-date", "2024-04-09", "--latest-only"]
        main(["arrive", str(notifications_dir), lines_path, warehouse.root, *options])
        outcomes_df = on_arrival.upload_outcomes(warehouse).orderBy("uploadno")
        return collect_rows(
            outcomes_df, "deliveryno", "status", "loaded_rows", "rejected_lines"
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    notifications_dir = tmp_path / "notices"
    lines_path = str(tmp_path / "lines")
    notifications_dir.mkdir()
    landing_rows = [
        {
            "uploadno": upload_no,
            "objectkey": feed.object_key,
            "lineno": lineno,
            "linetext": text,
        }
        for upload_no, (feed, records) in UPLOADS.items()
        for lineno, text in enumerate([feed.header, *records], 1)
    ]
    frame(spark, LANDING_LINES, landing_rows).write.parquet(lines_path)
    store_feed(warehouse, TARGETS, targets(spark, {}, uploadno=2))

    held_outcomes = [
        (delivery_no, "held", 0, 0) for delivery_no in (10, 10, None, 11, None)
    ]
    assert run_arrival(first={1: 10, 2: 10, 4: 11}) == held_outcomes
    assert not Path(warehouse.root, "conform").exists()

    for patch_target, step in [
        (on_arrival.KeyedTable, "merge"),
        (on_arrival, "load_dimensions"),
    ]:
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(patch_target, step, raise_interrupt)
            run_arrival(**{step: {3: 10, 1: 10}})
    released_outcomes = [
        (10, "released", *counts) for counts in [(2, 0), (1, 1), (0, 0)]
    ]
    assert run_arrival() == [*released_outcomes, *held_outcomes[3:]]
    assert warehouse.feed(TARGETS).count() == 2
    assert (
        warehouse.conform("staff").read().isEmpty()
    ), "a null key has no latest version"
    assert len(list(Path(warehouse.root, "reports09-04-2024").glob("*/*"))) == 21

    files_before = list_data_files(warehouse.root)
    run_arrival()
    assert list_data_files(warehouse.root) == files_before
    assert capsys.readouterr().out.count("the reports are published") == 1
