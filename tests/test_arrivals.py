"""Tests for incremental loads and corrupt file quarantine. All response bodies and pages are synthetic."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swellhouse.__main__ import main
from swellhouse.failures import watching_failures
from swellhouse.jobs import arrivals, responses
from swellhouse.sources.feeds import MARINE_HISTORY
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import (
    API_RESPONSES,
    BUOY_READINGS,
    SURF_SPOTS,
    TIDE_LEVELS,
    WEATHER_HOURS,
)
from swellhouse.storage.warehouse import StoredTable
from tests.files import list_commit_files, truncate_file
from tests.rows import at, append_file, response, collect_tuples


def rain(amount, *hours):
    return {
        "hourly": {
            "time": [at(hour).isoformat() for hour in hours],
            "rain": [amount] * len(hours),
        }
    }


def archive(*hours):
    arrays = dict.fromkeys(MARINE_HISTORY.variables, [1] * len(hours))
    return {"hourly": {"time": [at(hour).isoformat() for hour in hours], **arrays}}


def heat(**scores):
    athletes = "".join(
        f"""<div class="hot-heat-athlete" data-athlete-id="{name}"><b class="hot-heat-athlete__name--full">{name}</b>
        <b class="hot-heat-athlete__score">{score}</b></div>"""
        for name, score in scores.items()
    )
    return f'<div class="post-event-watch-heat-grid__heat" data-heat-number="1">{athletes}</div>'


def make_reading(row_id, minute, value):
    return {"id": row_id, "time_text": f"2025-03-30T00:{minute:02}", "value": value}


def test_corrupt_files_are_quarantined_across_scans_and_retried(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(arrivals, "FILES_PER_SCAN", 3)
    files = [
        append_file(tmp_path, TIDE_LEVELS, [{"id": row_id}]) for row_id in range(7)
    ]
    valid_bytes = files[1].read_bytes()
    # Corrupt two files: one loses its Parquet footer, the other keeps it but has invalid pages.
    files[1].write_bytes(valid_bytes[: len(valid_bytes) // 2])
    files[5].write_bytes(valid_bytes[:4] + b"\xff" * 60 + valid_bytes[64:])

    def load():
        batch = arrivals.read_new_rows(
            TIDE_LEVELS, RawTables(spark, tmp_path), warehouse, "levels"
        )
        with watching_failures() as failures, batch as df:
            return df and [row_id for (row_id,) in collect_tuples(df, "id")], len(
                failures
            )

    assert load() == ([0, 2, 3, 4, 6], 1)
    quarantined = collect_tuples(
        warehouse.table("quarantine/levels_files").read(), "file_path", "reason"
    )
    assert [Path(path).name for path, reason in quarantined if reason] == [
        "1.parquet",
        "5.parquet",
    ]
    commits_before = list_commit_files(warehouse)
    assert (load(), list_commit_files(warehouse)) == ((None, 1), commits_before)
    for path in (files[1], files[5]):
        path.write_bytes(valid_bytes)
    assert (load(), load()) == (([1, 1], 0), (None, 0))


def test_truncated_log_file_fails_job_after_loading_valid_files(
    spark, tmp_path, warehouse
):
    append_file(tmp_path, API_RESPONSES, [response("weather", rain(1, 1))])
    append_file(tmp_path, WEATHER_HOURS, [{"observation_time": at(0)}])
    truncate_file(
        append_file(tmp_path, WEATHER_HOURS, [{"id": 2, "observation_time": at(2)}])
    )
    with pytest.raises(SystemExit, match="1 files could not be read"):
        main(["ingest_weather", str(tmp_path), "--warehouse-dir", warehouse.root])
    assert collect_tuples(
        warehouse.table("raw/weather_hours").read(), "observation_time"
    ) == [(at(0),), (at(1),)]


def test_files_are_validated_only_when_batch_has_corrupt_file(
    spark, tmp_path, warehouse, monkeypatch
):
    attempts = []

    def process_batch(df):
        attempts.append(df)
        return df and [row_id for row_id, *_ in collect_tuples(df)]

    def load():
        attempts.clear()
        return arrivals.process_new_rows(
            process_batch, TIDE_LEVELS, RawTables(spark, tmp_path), warehouse, "levels"
        ), len(attempts)

    with monkeypatch.context() as patch:
        patch.setattr(arrivals, "_read_fault", None)
        for row_id in (1, 2):
            append_file(tmp_path, TIDE_LEVELS, [{"id": row_id}])
            assert load() == ([row_id], 1)
    truncate_file(append_file(tmp_path, TIDE_LEVELS, [{"id": 3}]))
    append_file(tmp_path, TIDE_LEVELS, [{"id": 4}])
    assert load() == ([4], 2)
    # The corrupt file is already quarantined, so it does not cause another failed attempt.
    append_file(tmp_path, TIDE_LEVELS, [{"id": 5}])
    assert load() == ([5], 1)


def test_rerun_after_crash_before_ledger_update_is_idempotent(
    spark, tmp_path, warehouse, monkeypatch
):
    append_file(tmp_path, WEATHER_HOURS, [])
    append_file(
        tmp_path,
        API_RESPONSES,
        [response("weather", rain(1, 0, 1)), response("weather", "")],
    )
    original_merge = StoredTable.merge

    def fail_on_ledger_merge(table, *args):
        if table.path.endswith("response_files"):
            raise OSError("stopped")
        original_merge(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoredTable, "merge", fail_on_ledger_merge)
        responses.ingest_weather(spark, tmp_path, warehouse.root)
    assert responses.ingest_weather(spark, tmp_path, warehouse.root).count() == 2
    assert collect_tuples(
        warehouse.table("reports/weather").read(), "responses", "rows_loaded"
    ) == [(2, 2)]
    assert [
        warehouse.table(name).version()
        for name in ("raw/weather_hours", "quarantine/weather")
    ] == [1, 1]
