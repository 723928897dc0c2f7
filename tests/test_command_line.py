from pathlib import Path
from urllib.parse import urlparse

import pytest

from swellhouse.__main__ import build_parser, main
from swellhouse.jobs import responses
from swellhouse.registry import discover_entry_points
from swellhouse.sources.feeds import FORECAST
from swellhouse.storage.scratch import materialize
from swellhouse.streaming.runner import Pace
from tests.rows import response, collect_tuples, write_tables


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_entry_points())


def test_job_writes_result_to_output_path(spark, tmp_path):
    data_dir = write_tables(tmp_path / "raw", surf_spots=[{}])
    output = str(tmp_path / "plan")
    main(["fetch_plan", data_dir, "--run-date", "2026-12-28", "--output", output])
    assert set(
        collect_tuples(
            spark.read.parquet(output), "string(start_date)", "string(end_date)"
        )
    ) == {("2026-12-28", "2027-01-04")}


def test_job_deletes_scratch_files_and_keeps_results(
    spark, tmp_path, warehouse, monkeypatch
):
    scratch_files = []

    def materialize_and_track_files(df):
        materialized_df = materialize(df)
        scratch_files.extend(
            Path(urlparse(file).path) for file in materialized_df.inputFiles()
        )
        return materialized_df

    monkeypatch.setattr(responses, "materialize", materialize_and_track_files)
    data_dir = write_tables(tmp_path / "raw", api_responses=[response("weather", "")])
    output = str(tmp_path / "out")
    main(
        [
            "response_quarantine",
            data_dir,
            "--warehouse-dir",
            warehouse.root,
            "--output",
            output,
        ]
    )
    assert scratch_files and not any(file.exists() for file in scratch_files)
    assert (
        spark.read.parquet(output).count()
        == warehouse.table("quarantine/daily_feeds").read().count()
        == 1
    )


def test_spot_failure_fails_job_after_loading_other_spots(spark, tmp_path):
    api_responses = [
        response("weather", "", spot_id=2),
        response("weather", {"hourly": {"time": ["2025-03-31T00:00"]}}),
    ]
    data_dir = write_tables(tmp_path / "raw", api_responses=api_responses)
    output = str(tmp_path / "loaded")
    with pytest.raises(SystemExit, match="1 of 2 spots failed"):
        main(["ingest_weather", data_dir, "--output", output])
    assert collect_tuples(spark.read.parquet(output), "spot_id") == [(1,)]


def test_forecast_only_failure_fails_run_after_publishing(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(FORECAST, "shape", "not a type")
    output = str(tmp_path / "published")
    with pytest.raises(SystemExit, match="forecast") as exc_info:
        main(
            [
                "daily_refresh",
                str(data_root / "sf0.001"),
                "--run-date",
                "2025-03-31",
                "--output",
                output,
            ]
        )
    assert str(exc_info.value).count("run of 2025-03-31") == 1
    assert not spark.read.parquet(output).isEmpty()


def test_run_date_is_required():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["daily_refresh", "raw"])


def test_streaming_job_accepts_trigger_interval():
    args = build_parser().parse_args(
        ["stream_feed_alerts", "raw", "--interval", "1 minute"]
    )
    assert args.pace == Pace(interval="1 minute")
