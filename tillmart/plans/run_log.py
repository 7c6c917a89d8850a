"""Durable, append-only log of pipeline runs and their completed stages.

Each change writes a full state snapshot to a new numbered JSON file under ``_runs``. Files are
never overwritten, so a crash leaves at worst an empty file, which is skipped on read.
"""

from __future__ import annotations

import dataclasses
import json
from dataclasses import dataclass, field

from tillmart.sources import files
from tillmart.warehouse import Warehouse


@dataclass
class RunRecord:
    """The state of a run, including completed stages inherited from an interrupted run.

    ``inputs`` is a fingerprint of the input files and load options. ``finished_in`` maps each stage
    to the number of the run that completed it, and ``outputs`` to its output paths by table name.
    """

    run_no: int
    run_date: str
    inputs: str
    finished_in: dict[str, int] = field(default_factory=dict)
    outputs: dict[str, dict[str, str]] = field(default_factory=dict)
    completed: bool = False


def latest_run(warehouse: Warehouse) -> RunRecord | None:
    """Return the latest run record, or ``None`` if no run has been logged."""
    for name in reversed(_list_log_entries(warehouse)):
        text = files.read_text(warehouse.spark, f"{_run_log_folder(warehouse)}/{name}")
        if text:
            return RunRecord(**json.loads(text))
    return None


def save_run(warehouse: Warehouse, run: RunRecord) -> None:
    """Append the run's current state to the log."""
    path = (
        f"{_run_log_folder(warehouse)}/{len(_list_log_entries(warehouse)) + 1:08}.json"
    )
    files.write_text(
        warehouse.spark, path, json.dumps(dataclasses.asdict(run), indent=2)
    )


def _run_log_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_runs"


def _list_log_entries(warehouse: Warehouse) -> list[str]:
    names = files.list_entry_names(warehouse.spark, _run_log_folder(warehouse))
    return [name for name in names if name.endswith(".json")]
