"""Tests that streams match the batch result regardless of arrival order, batch boundaries and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from swellhouse.failures import watching_failures
from swellhouse.sources.schemas import BUOY_READINGS
from swellhouse.storage.warehouse import StoredTable, Warehouse
from swellhouse.streaming import forecasts, monitoring
from swellhouse.streaming.runner import Pace
from tests.comparison import assert_same_rows, connect, run_reference_sql
from tests.files import truncate_file
from tests.rows import append_file, response, collect_tuples, write_tables

STREAMED_TABLES = {
    forecasts.stream_marine_upsert: ["api_responses"],
    forecasts.stream_conditions_join: ["weather_hours", "marine_hours"],
    forecasts.stream_tide_turns: ["tide_levels"],
    forecasts.stream_daily_fact: [
        "weather_hours",
        "marine_hours",
        "tide_levels",
        "daylight_days",
    ],
    monitoring.stream_buoy_hourly: ["buoy_readings"],
    monitoring.stream_buoy_uptime: ["buoy_readings"],
    monitoring.stream_feed_alerts: ["api_responses"],
}


class IncrementalDataFolder:
    """A copy of a data folder where the streamed tables arrive incrementally, in shuffled row order."""

    def __init__(self, source: Path, landing_dir: Path, streamed_tables: list[str]):
        shutil.copytree(
            source,
            landing_dir,
            ignore=shutil.ignore_patterns(
                *(f"{name}.parquet" for name in streamed_tables)
            ),
        )
        landing_dir.chmod(0o755)
        self.data_dir = str(landing_dir)
        self._tables = {
            landing_dir / f"{name}.parquet": pq.read_table(source / f"{name}.parquet")
            for name in streamed_tables
        }
        for path in self._tables:
            path.mkdir()

    def land(self, start_fraction: float, end_fraction: float) -> None:
        for path, table in self._tables.items():
            indices = np.random.default_rng(0).permutation(table.num_rows)
            batch_indices = indices[
                int(start_fraction * len(indices)) : int(end_fraction * len(indices))
            ]
            pq.write_table(
                table.take(batch_indices),
                path / f"{start_fraction}-{end_fraction}.parquet",
            )


@pytest.mark.parametrize("stream", STREAMED_TABLES, ids=lambda stream: stream.__name__)
def test_resumed_stream_matches_reference_sql(spark, data_root, tmp_path, stream):
    source = data_root / "sf0.01"
    landing = IncrementalDataFolder(
        source, tmp_path / "landing", STREAMED_TABLES[stream]
    )
    initial_fraction = 0.97 if stream is forecasts.stream_daily_fact else 0.3
    for start, end in [(0, initial_fraction), (0.2, 1)]:
        landing.land(start, end)
        result_df = stream(spark, landing.data_dir, str(tmp_path / "warehouse"))
    assert_same_rows(result_df, run_reference_sql(connect(source), stream.__name__))


@pytest.mark.parametrize(
    ("stream", "time"),
    [
        (forecasts.stream_tide_turns, "observation_time"),
        (monitoring.stream_buoy_uptime, "time_text"),
    ],
)
def test_late_arriving_data_backfills_gap_in_series(
    spark, data_root, tmp_path, stream, time
):
    source, (table_name,) = data_root / "sf0.001", STREAMED_TABLES[stream]
    landing = IncrementalDataFolder(source, tmp_path / "landing", [table_name])
    for is_late_sql in ("NOT TRUE", "TRUE"):
        batch = connect(source).sql(
            f"FROM {table_name} WHERE ({time}::VARCHAR LIKE '2025-03-30_1%') IS {is_late_sql}"
        )
        pq.write_table(
            batch.to_arrow_table(),
            f"{landing.data_dir}/{table_name}.parquet/{len(is_late_sql)}.parquet",
        )
        result_df = stream(spark, landing.data_dir, str(tmp_path / "warehouse"))
    assert_same_rows(result_df, run_reference_sql(connect(source), stream.__name__))


def test_partially_written_batch_completes_on_restart(
    spark, data_root, tmp_path, monkeypatch
):
    source = data_root / "sf0.001"
    warehouse_dir = str(tmp_path / "warehouse")
    landing = IncrementalDataFolder(source, tmp_path / "landing", ["buoy_readings"])
    assert monitoring.stream_buoy_hourly(
        spark, landing.data_dir, warehouse_dir
    ).isEmpty()
    landing.land(0, 0.6)
    landing.land(0.5, 1)
    original_merge = StoredTable.merge

    def fail_on_statistics(table, *args, **kwargs):
        if table.path.endswith("statistics"):
            raise OSError("stopped")
        original_merge(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "merge", fail_on_statistics)
        monitoring.stream_buoy_hourly(
            spark, landing.data_dir, warehouse_dir, Pace(files_per_batch=1)
        )
    result_df = monitoring.stream_buoy_hourly(
        spark, landing.data_dir, warehouse_dir, Pace(files_per_batch=1)
    )
    assert_same_rows(
        result_df, run_reference_sql(connect(source), "stream_buoy_hourly")
    )


def test_redelivered_invalid_response_is_quarantined_once(spark, tmp_path):
    source = Path(
        write_tables(
            tmp_path / "source",
            api_responses=[response("marine", "", response_id=4)] * 2,
        )
    )
    landing = IncrementalDataFolder(source, tmp_path / "landing", ["api_responses"])
    warehouse = Warehouse(spark)
    landing.land(0, 0.5)
    landing.land(0.5, 1)
    forecasts.stream_marine_upsert(
        spark, landing.data_dir, warehouse.root, Pace(files_per_batch=1)
    )
    assert collect_tuples(
        warehouse.table("quarantine/marine").read(), "response_id", "reason"
    ) == [(4, "NOT_JSON")]


def test_corrupt_file_is_quarantined_and_stream_continues(spark, tmp_path, warehouse):
    def append_reading(value):
        return append_file(
            tmp_path,
            BUOY_READINGS,
            [{"id": value, "time_text": "2025-03-30T00:00", "value": value}],
        )

    def run_stream():
        with watching_failures() as failures:
            statistics_df = monitoring.stream_buoy_hourly(
                spark, str(tmp_path), warehouse.root
            )
        return collect_tuples(statistics_df, "readings", "value_max"), len(failures)

    _, corrupt_file, _ = (append_reading(value) for value in (1, 9, 2))
    truncate_file(corrupt_file)
    assert run_stream() == ([(2, 2)], 1)
    quarantined_df = warehouse.table(
        "quarantine/streams/buoy_hourly/buoy_readings_files"
    ).read()
    assert [
        Path(path).name for (path,) in collect_tuples(quarantined_df, "file_path")
    ] == [corrupt_file.name]
    append_reading(9)
    assert run_stream() == ([(3, 9)], 0)
