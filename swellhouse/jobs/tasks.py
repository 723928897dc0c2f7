"""Task status tracking for daily runs."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

import pyarrow as pa

from swellhouse.runs import get_run_window
from swellhouse.storage.files import Folder
from swellhouse.storage.warehouse import StoredTable, Warehouse

logger = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"


@dataclass(frozen=True)
class TaskResult:
    """The result of a task. `crash` is set if the failure was caused by an exception rather than bad data."""

    status: str
    detail: str
    crash: Exception | None = None

    def __str__(self) -> str:
        return f"{self.status} ({self.detail})"


def attempt(task: Callable[..., TaskResult], *arguments: object) -> TaskResult:
    """Run a task, converting any exception to a failed result so that other tasks can continue."""
    try:
        return task(*arguments)
    except Exception as error:
        logger.exception("A task of the daily run crashed")
        return TaskResult(FAILED, f"{type(error).__name__}: {error}", error)


def _started_runs_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/progress/runs_begun")


def record_run_start(warehouse: Warehouse, run_date: date) -> None:
    started_runs = _started_runs_folder(warehouse)
    if not started_runs.has(run_date.isoformat()):
        started_runs.create(run_date.isoformat(), "")


def is_superseded(warehouse: Warehouse, run_date: date) -> bool:
    """Return whether a later run has started. Even if unfinished, it may have written rows to the warehouse."""
    return any(
        name > run_date.isoformat() for name in _started_runs_folder(warehouse).files()
    )


def task_log_table(warehouse: Warehouse) -> StoredTable:
    """Return the table holding the latest result per run and task."""
    return warehouse.table("reports/tasks", ["run_date", "task"])


def record_results(
    warehouse: Warehouse, run_date: date, results: Mapping[str, TaskResult]
) -> None:
    run_window = get_run_window(run_date)._asdict()
    rows = [
        {
            "run_date": run_date,
            "task": name,
            "status": result.status,
            "detail": result.detail,
            **run_window,
        }
        for name, result in results.items()
    ]
    task_log_table(warehouse).merge(
        warehouse.spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
    )
