"""End-to-end job tests covering published tables, auxiliary outputs and reruns."""

import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from swellhouse.jobs import daily, marts, responses
from swellhouse.jobs.incremental import incremental_fact_refresh
from swellhouse.jobs.tasks import task_log_table
from swellhouse.plans.calibration import historical_score_backtest
from swellhouse.plans.published import PublishedFacts
from swellhouse.sources.feeds import FORECAST, MARINE_HISTORY, WEATHER_HISTORY
from tests.comparison import (
    get_tables_after_load,
    assert_same_rows,
    connect,
    get_merged_logs,
    run_reference_sql,
)
from tests.rows import at, response, collect_tuples, write_tables


def test_daily_refresh_publishes_facts_from_merged_tables(spark, data_dir, warehouse):
    landed_responses = (
        connect(data_dir)
        .sql("FROM api_responses WHERE run_date = '2025-03-31'")
        .to_arrow_table()
    )
    merged_conn = connect(
        data_dir,
        get_tables_after_load(connect(data_dir, {"api_responses": landed_responses})),
    )
    merged_conn.execute("SET VARIABLE as_of = DATE '2025-03-31'")

    summary_df = daily.daily_refresh(spark, data_dir, warehouse.root)

    assert_same_rows(
        summary_df,
        run_reference_sql(merged_conn, "daily_fact").select(
            list(daily.DAY_SUMMARY_COLUMNS)
        ),
    )
    assert_same_rows(
        warehouse.table("marts/hourly_fact").read(),
        run_reference_sql(merged_conn, "hourly_fact"),
    )
    assert not warehouse.table("checks/daily_refresh/results").read().isEmpty()
    assert collect_tuples(
        task_log_table(warehouse).read().filter("task = 'build'"),
        "status",
        "first_date",
        "last_date",
    ) == [("SUCCESS", date(2025, 3, 31), date(2025, 4, 7))]


def test_blocked_run_publishes_after_successful_retry(
    spark, data_root, tmp_path, warehouse, monkeypatch
):
    valid_dir = data_root / "sf0.001"
    failing_dir = tmp_path / "broken"
    shutil.copytree(valid_dir, failing_dir, copy_function=shutil.copyfile)
    failing_tides_sql = """SELECT * REPLACE (if(feed = 'tides', 500, http_status) AS http_status,
        if(feed = 'tides', -response_id, response_id) AS response_id) FROM api_responses"""
    pq.write_table(
        connect(valid_dir).sql(failing_tides_sql).to_arrow_table(),
        failing_dir / "api_responses.parquet",
    )

    def get_task_statuses():
        return dict(collect_tuples(task_log_table(warehouse).read(), "task", "status"))

    assert daily.daily_refresh(spark, str(failing_dir), warehouse.root).isEmpty()
    assert (
        get_task_statuses().items()
        >= {"weather": "SUCCESS", "tides": "FAILED", "build": "SKIPPED"}.items()
    )
    assert not warehouse.table("marts/daily_fact").exists()

    monkeypatch.setattr(FORECAST, "shape", "not a type")
    assert not daily.daily_refresh(spark, str(valid_dir), warehouse.root).isEmpty()
    assert (
        get_task_statuses().items()
        >= {"tides": "SUCCESS", "forecast": "FAILED", "build": "SUCCESS"}.items()
    )


def test_incremental_refresh_matches_full_rebuild(spark, data_dir, warehouse):
    conn = connect(data_dir)
    merged_conn = connect(data_dir, get_merged_logs(conn))
    rebuilt_daily_fact = run_reference_sql(merged_conn, "daily_fact")
    conn.register("was", run_reference_sql(conn, "daily_fact"))
    conn.register("now", rebuilt_daily_fact)
    expected_changes = conn.sql(
        """SELECT spot_id, local_date,
            CASE WHEN was.spot_name IS NULL THEN 'INSERT' WHEN now.spot_name IS NULL THEN 'DELETE'
                ELSE 'UPDATE' END AS change_kind,
            was.surf_index_avg AS old_surf_index_avg, now.surf_index_avg AS new_surf_index_avg,
            was.surf_quality_band AS old_band, now.surf_quality_band AS new_band
        FROM was FULL JOIN now USING (spot_id, local_date)
        WHERE change_kind <> 'UPDATE' OR old_band <> new_band OR abs(old_surf_index_avg - new_surf_index_avg) > 1e-6
            OR was.scored_hours <> now.scored_hours OR was.best_hour <> now.best_hour"""
    ).to_arrow_table()

    assert_same_rows(
        incremental_fact_refresh(spark, data_dir, warehouse.root), expected_changes
    )
    assert incremental_fact_refresh(spark, data_dir, warehouse.root).isEmpty()
    hourly_df, daily_df = PublishedFacts(warehouse).read()
    assert_same_rows(daily_df, rebuilt_daily_fact)
    assert_same_rows(hourly_df, run_reference_sql(merged_conn, "hourly_fact"))


def test_late_arriving_log_rows_are_ingested_regardless_of_age(
    spark, tmp_path, warehouse
):
    initial_row = {"id": 9, "observation_time": at(0), "rain": 1, "ingested_at": at(50)}
    late_rows = [
        {"id": hour, "observation_time": at(hour), "rain": 2} for hour in (0, 1, 30)
    ]
    for log_rows in ([initial_row], [initial_row, *late_rows]):
        merged_df = responses.ingest_weather(
            spark,
            write_tables(tmp_path / "raw data", weather_hours=log_rows),
            warehouse.root,
        )
    assert collect_tuples(merged_df, "observation_time", "rain") == [
        (at(0), 1),
        (at(1), 2),
        (at(30), 2),
    ]


def test_responses_overwrite_log_rows_but_not_newer_responses(
    spark, tmp_path, warehouse
):
    def make_rain_body(amount, *hours):
        return {
            "hourly": {
                "time": [at(hour).isoformat() for hour in hours],
                "rain": [amount] * len(hours),
            }
        }

    log_rows = [
        {"observation_time": at(hour), "rain": 9, "ingested_at": at(999)}
        for hour in (0, 1, 2)
    ]
    newer = response(
        "weather", make_rain_body(None, 0), response_id=1, fetched_at=at(9)
    )
    late = response("weather", make_rain_body(2, 0, 1), response_id=2, fetched_at=at(8))
    failed = response("weather", None, response_id=3, spot_id=5, http_status=None)
    for run, landed_responses in enumerate([[newer, failed], [late, late, failed]]):
        data_dir = write_tables(
            tmp_path / str(run), weather_hours=log_rows, api_responses=landed_responses
        )
        merged_df = responses.ingest_weather(spark, data_dir, warehouse.root)
    assert collect_tuples(merged_df, "observation_time", "rain") == [
        (at(0), None),
        (at(1), 2),
        (at(2), 9),
    ]
    assert collect_tuples(
        warehouse.table("quarantine/weather").read(), "response_id", "reason"
    ) == [(3, "HTTP")]
    assert collect_tuples(
        warehouse.table("reports/weather").read(), "spot_id", "rows_loaded", "error"
    ) == [
        (1, 3, None),
        (5, 0, "the request timed out"),
    ]


def test_backfill_is_insert_only_and_historical_fact_includes_all_rows(
    spark, tmp_path, warehouse
):
    def make_archive_body(height, *hours):
        arrays = dict.fromkeys(
            MARINE_HISTORY.variables + WEATHER_HISTORY.variables, [height] * len(hours)
        )
        return {"hourly": {"time": [at(hour).isoformat() for hour in hours], **arrays}}

    for run, body in enumerate(
        [make_archive_body(None, -999, 0), make_archive_body(2, 0, 1)]
    ):
        feeds = ("marine_history", "weather_history")
        landed_responses = [
            response(feed, body, spot_id=spot_id)
            for feed in feeds
            for spot_id in (1, 404)
        ]
        spot_tables = {"surf_spots": [{"latitude": 7}], "spot_profiles": [{}]}
        data_dir = write_tables(
            tmp_path / str(run), api_responses=landed_responses, **spot_tables
        )
        history_df = responses.backfill_marine_history(spark, data_dir, warehouse.root)
        responses.backfill_weather_history(spark, data_dir, warehouse.root)
    assert collect_tuples(history_df, "latitude") == [(7,)] * 3
    fact_df = marts.historical_fact(spark, data_dir, warehouse.root)
    expected_heights = [(at(-999), None), (at(0), None), (at(1), 2)]
    assert (
        collect_tuples(history_df, "observation_time", "wave_height")
        == expected_heights
    )
    assert (
        collect_tuples(fact_df, "observation_time", "wave_height_m") == expected_heights
    )


def test_serving_hours_reuses_published_facts_and_sorts_rows(
    spark, data_root, tmp_path, warehouse
):
    def read_commits():
        return {
            path: json.loads(path.read_text())
            for path in Path(warehouse.root).glob("marts/*/_commits/*.json")
        }

    marts.serving_hours(spark, str(data_root / "sf0.001"), warehouse.root)
    commits_before = read_commits()
    serving_df = marts.serving_hours(
        spark, write_tables(tmp_path / "empty"), warehouse.root
    )
    rows = serving_df.collect()
    sort_keys = [(row.spot_name, row.observation_time, row.spot_id) for row in rows]
    assert sort_keys and sort_keys == sorted(sort_keys)
    assert read_commits() == commits_before


def test_backtest_matches_forecast_scoring_on_historical_data(spark, data_dir):
    source_conn = connect(data_dir)
    table_overrides = {}
    for table, backfill in [
        ("weather_hours", "backfill_weather_history"),
        ("marine_hours", "backfill_marine_history"),
    ]:
        source_conn.register(backfill, run_reference_sql(source_conn, backfill))
        table_overrides[table] = source_conn.sql(
            f"FROM {table} WHERE false UNION ALL BY NAME FROM {backfill}"
        ).to_arrow_table()
    history_conn = connect(data_dir, table_overrides)
    history_conn.register("swell", run_reference_sql(history_conn, "swell_scores"))
    history_conn.register("wind", run_reference_sql(history_conn, "wind_scores"))
    expected = history_conn.sql(
        """SELECT spot_id, count(*) AS history_hours, count(swell_index + wind_index) AS scored_hours,
            avg(swell_index + 0 * wind_index) AS swell_index_avg, avg(wind_index + 0 * swell_index) AS wind_index_avg,
            count(*) FILTER (round(swell_index, 9) >= 75 AND round(wind_index, 9) >= 70) AS prime_hours
        FROM swell NATURAL JOIN wind GROUP BY spot_id"""
    )
    assert_same_rows(
        historical_score_backtest(spark, data_dir), expected.to_arrow_table()
    )
