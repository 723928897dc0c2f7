"""Test that jobs avoid recomputation and bound partition sizes to limit disk and memory use as tables grow."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, percentile_approx, spark_partition_id, udf

from swellhouse.jobs import responses
from swellhouse.learning import ratings
from swellhouse.operators.sizing import ROWS_PER_TASK_SETTING
from swellhouse.plans import buoys, catalog, conditions, replay, scoring
from swellhouse.quality import audits, checks
from swellhouse.sources import feeds, schemas
from swellhouse.sources.raw import RawTables
from swellhouse.storage.warehouse import PARTITION_COLUMN, StoredTable, unchanged
from swellhouse.streaming import monitoring
from swellhouse.streaming.runner import Pace, StreamJob
from tests.rows import at, make_df, make_raw_df, response, collect_tuples, write_tables
from tests.settings import configured


def _spy(monkeypatch, module, name):
    """Patch a single-argument function and return a list that records the argument of each call."""
    call_args, original = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda df: call_args.append(df) or original(df))
    return call_args


@pytest.fixture
def small_tasks(spark):
    """Set the task size to two rows, so that 100 rows require 50 tasks."""
    with configured(spark, {ROWS_PER_TASK_SETTING: "2"}):
        yield


def _rows_per_file(table):
    return [
        pq.read_metadata(file).num_rows
        for folder in table.live_folders()
        for file in Path(folder).glob("*.parquet")
    ]


def test_initial_upsert_is_written_by_deduplication_tasks(
    spark, warehouse, small_tasks
):
    table = warehouse.table("levels", ["station", "time"])
    versions = [
        (station, at(0), version) for station in range(50) for version in (1, 2)
    ]
    table.upsert(
        make_df(spark, "station INT, time TIMESTAMP_NTZ, version INT", versions),
        ["version"],
    )
    assert collect_tuples(table.read()) == versions[1::2]
    assert max(_rows_per_file(table)) <= 4


def _capture_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_checks_neither_shuffle_whole_models_nor_sort_failing_rows(
    spark, tmp_path, warehouse, monkeypatch, capsys
):
    models = catalog.Catalog(RawTables(spark, str(tmp_path)))
    plans = []
    original_replace = StoredTable.replace
    models["parent"], models["child"] = spark.range(10_000), spark.range(10_003)
    monkeypatch.setattr(
        StoredTable,
        "replace",
        lambda table, df: plans.append(_capture_plan(df, capsys))
        or original_replace(table, df),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        results_df = checks.run_checks(
            models, {"child": [checks.relationship("id", "parent")]}, warehouse, "trial"
        )
    assert collect_tuples(results_df, "check_kind", "violations") == [
        ("relationship", 3)
    ]
    failures_plan, totals_plan = plans
    assert "Exchange hashpartitioning" not in failures_plan
    assert "Sort" not in totals_plan


def test_deduplicated_logs_join_without_a_shuffle(spark, tmp_path, capsys):
    weather = [
        {"observation_time": at(0), "temperature_2m": temperature}
        for temperature in (1.0, 2.0)
    ]
    data_dir = write_tables(
        tmp_path,
        weather_hours=weather,
        marine_hours=[{"observation_time": at(0), "wave_height": 3.0}],
    )
    hours_df = conditions.join_forecast_hours(RawTables(spark, data_dir).deduplicated())
    assert "Exchange" not in _capture_plan(hours_df, capsys)
    assert collect_tuples(hours_df, "air_temperature_c", "wave_height_m") == [
        (2.0, 3.0)
    ]


@pytest.fixture
def busy_buoy(tmp_path, small_tasks):
    """Return a data directory with 100 readings from one platform on a single day."""
    readings = [
        {"time_text": at(i / 10).isoformat(), "value": float(i)} for i in range(1, 101)
    ]
    return write_tables(tmp_path / "data", buoy_readings=readings)


def test_rating_updates_do_not_broadcast(spark, monkeypatch, capsys):
    entries_df = make_df(
        spark,
        "heat INT, surfer_id STRING, heat_score DOUBLE",
        [(1, "a", 2.0), (1, "b", 1.0)],
    )
    materialized_dfs = _spy(monkeypatch, ratings, "materialize")
    assert collect_tuples(
        ratings.rate_surfers(entries_df, updates=2), "surfer_id", "points"
    ) == [("a", 1), ("b", 0)]
    assert [
        "Broadcast" in _capture_plan(update_df, capsys)
        for update_df in materialized_dfs[-2:]
    ] == [False, False]


def test_quantiles_use_single_sketch_when_group_fits_one_task(spark, tmp_path):
    values = [float(i * 37 % 1501) for i in range(1500)]
    readings = [
        {"time_text": at(hour).isoformat(), "value": value}
        for hour, value in enumerate(values)
    ]
    single_partition_df = make_df(spark, "value DOUBLE", zip(values)).coalesce(1)
    (expected,) = single_partition_df.agg(
        percentile_approx("value", [0.5, 0.9, 0.99], 1000)
    ).first()
    quantiles_df = buoys.buoy_quantiles(
        spark, write_tables(tmp_path, buoy_readings=readings)
    )
    assert collect_tuples(quantiles_df, "p50", "p90", "p99") == [tuple(expected)]


def _assert_repartitioned_before_sort(plan):
    """Assert that the buoy log scan is repartitioned before any sort, with at least one partition per two rows."""
    first_stage = plan[: plan.index("time_text")].rpartition("Exchange")[2]
    assert "Sort" not in first_stage
    assert int(re.search(r"(\d+)\), REPARTITION", first_stage)[1]) >= 50


def test_buoy_quantiles_repartition_before_sort(spark, busy_buoy, capsys):
    quantiles_df = buoys.buoy_quantiles(spark, busy_buoy)
    _assert_repartitioned_before_sort(_capture_plan(quantiles_df, capsys))
    assert collect_tuples(quantiles_df) == [(1, "VHM0", 100, 50, 90, 99)]


def test_grain_audit_repartitions_buoy_log_before_sort(spark, busy_buoy, capsys):
    violations_df = audits.grain_violations(spark, busy_buoy)
    _assert_repartitioned_before_sort(_capture_plan(violations_df, capsys))
    assert violations_df.isEmpty()


def test_large_batch_of_readings_is_aggregated_across_tasks(
    spark, tmp_path, warehouse, small_tasks
):
    readings = [
        {"id": n, "platform_id": str(n), "time_text": "2025-03-30T00:00", "value": 1.0}
        for n in range(50)
    ]
    data_dir = write_tables(tmp_path / "data", buoy_readings=2 * readings)
    assert collect_tuples(
        monitoring.stream_buoy_hourly(spark, data_dir, warehouse.root), "readings"
    ) == 50 * [(1,)]
    assert max(_rows_per_file(warehouse.table("streams/buoy_hourly/statistics"))) <= 4


def test_range_audit_repartitions_buoy_log_before_sort(spark, busy_buoy, capsys):
    violations_df = audits.buoy_range_violations(spark, busy_buoy)
    _assert_repartitioned_before_sort(_capture_plan(violations_df, capsys))
    assert violations_df.isEmpty()


def test_wide_buoy_reports_use_single_shuffle(spark, busy_buoy, capsys):
    reports_df = buoys.buoy_wave_conditions(spark, busy_buoy)
    plan = _capture_plan(reports_df, capsys)
    _assert_repartitioned_before_sort(plan)
    assert plan.count("Exchange") == 1
    assert collect_tuples(reports_df, "significant_wave_height_m") == [
        (height,) for height in range(1, 101)
    ]


def test_response_parsing_parallelism_scales_with_body_size(
    spark, warehouse, small_tasks
):
    # Synthetic provider response.
    api_response = response("weather", {"hourly": {"time": []}, "padding": 64 * "x"})
    partition_ids = set()

    def record_partition_ids(validated_df):
        partition_ids.update(validated_df.select(spark_partition_id()).collect())

    responses.load_responses(
        feeds.WEATHER,
        make_raw_df(spark, schemas.API_RESPONSES, 50 * [api_response]),
        warehouse,
        record_partition_ids,
    )
    assert len(partition_ids) >= 25


def test_bucket_count_scales_with_initial_load_and_persists_across_loads(
    spark, warehouse, small_tasks
):
    def upsert_hours(hours):
        responses.upsert_rows(
            schemas.WEATHER_HOURS,
            warehouse,
            make_raw_df(spark, schemas.WEATHER_HOURS, hours),
        )

    table = responses.raw_table(warehouse, schemas.WEATHER_HOURS)
    upsert_hours(
        {"spot_id": spot, "observation_time": at(0), "rain": 0.0} for spot in range(100)
    )
    assert len(_rows_per_file(table)) >= 25
    upsert_hours(
        [{"spot_id": 7, "observation_time": at(0), "rain": 1.0, "ingested_at": at(1)}]
    )
    assert collect_tuples(table.read(), "spot_id", "rain") == [
        (spot, float(spot == 7)) for spot in range(100)
    ]


def _get_scan_stages(plan, column):
    """Return the plan fragment between each Parquet scan of a column and its downstream shuffle."""
    scan_offsets = [
        scan.start()
        for scan in re.finditer(rf"FileScan parquet \[[^\]]*\b{column}#", plan)
    ]
    assert scan_offsets
    return [plan[:offset].rpartition("Exchange")[2] for offset in scan_offsets]


def test_replay_shuffles_hourly_logs_once_for_all_runs(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(replay, "materialize", unchanged, raising=False)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = _capture_plan(
            replay.published_forecast_replay(spark, write_tables(tmp_path)), capsys
        )
    assert [
        "Generate" in stage for stage in _get_scan_stages(plan, "observation_time")
    ] == 3 * [False]
    # After exploding to one row per run, only two shuffles remain: the scores, then the days.
    assert plan[: plan.index("Generate explode(sequence(")].count("Exchange") == 2


def test_partition_column_is_date_typed_and_directory_names_are_preserved(
    spark, warehouse
):
    table = warehouse.table("levels", ["station", "time"])
    df = make_df(
        spark,
        "station INT, time TIMESTAMP_NTZ, level INT",
        [(1, at(-1), 1), (1, at(0), 1)],
    )
    assert collect_tuples(table.arrange(df, 1), PARTITION_COLUMN) == [
        (at(-1).date(),),
        (at(0).date(),),
    ]
    table.upsert(df, ["level"])
    table.merge(table.arrange(make_df(spark, df.schema.toDDL(), [(1, at(0), 2)]), 1))
    assert {Path(folder).name for folder in table.live_folders()} == {
        "_part=2025-03-29",
        "_part=2025-03-30",
    }
    assert collect_tuples(table.read_matching(df.select(*table.key))) == [
        (1, at(-1), 1),
        (1, at(0), 2),
    ]


def test_grain_audit_repartitions_hourly_logs_before_aggregation(
    spark, tmp_path, small_tasks, capsys
):
    hours = [{"observation_time": at(hour % 99)} for hour in range(100)]
    violations_df = audits.grain_violations(
        spark, write_tables(tmp_path, weather_hours=hours, marine_hours=hours[1:])
    )
    for stage in _get_scan_stages(
        _capture_plan(violations_df, capsys), "observation_time"
    ):
        assert not re.search("Sort|Aggregate", stage)
        assert int(re.search(r"(\d+)\), REPARTITION", stage)[1]) >= 50
    assert collect_tuples(violations_df) == [("weather_hours", 1, at(0), 2)]


def test_filtered_hours_are_scored_without_shuffle_after_tide_window(
    spark, tmp_path, capsys
):
    raw = RawTables(spark, write_tables(tmp_path))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = _capture_plan(
            scoring.scored_hours(raw, expr("hour(observation_time) = 12"), at(0)),
            capsys,
        )
    assert "Exchange" not in plan[: plan.index("Window [lead(_next_movement")]


def test_multi_log_batch_is_decoded_once(spark, tmp_path, warehouse):
    hours = [{"observation_time": at(hour)} for hour in range(3)]
    data_dir = write_tables(
        tmp_path / "data", weather_hours=hours, marine_hours=hours[:2]
    )
    job = StreamJob("trial", spark, data_dir, warehouse.root, Pace())
    decode_count = spark.sparkContext.accumulator(0)
    tables = {
        log: job.table(log.name, log.key)
        for log in (schemas.WEATHER_HOURS, schemas.MARINE_HOURS)
    }

    def with_decode_counter(df):
        return df.withColumn(
            "spot_id", udf(lambda spot: decode_count.add(1) or spot, "long")("spot_id")
        )

    def upsert_batches(batches):
        for log, batch_df in batches.items():
            tables[log].upsert(batch_df, schemas.LOAD_ORDER)

    job.run_many(
        dict.fromkeys(tables, with_decode_counter),
        upsert_batches,
        tables[schemas.WEATHER_HOURS],
    )
    assert (
        [table.read().count() for table in tables.values()],
        decode_count.value,
    ) == ([3, 2], 5)
