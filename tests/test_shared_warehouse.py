"""Tests that consecutive jobs on a shared warehouse never lose, overwrite or partially publish data."""

from datetime import date, timedelta
from unittest.mock import create_autospec

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from swellhouse.failures import watching_failures
from swellhouse.jobs import daily
from swellhouse.jobs.bootstrap import warehouse_bootstrap
from swellhouse.jobs.incremental import CONFIG_TABLES, incremental_fact_refresh
from swellhouse.jobs.responses import ingest_marine
from swellhouse.plans.published import PublishedFacts
from swellhouse.plans.replay import published_forecast_replay
from swellhouse.sources.schemas import MARINE_VARIABLES
from swellhouse.storage.warehouse import StoredTable, Warehouse
from tests.comparison import (
    CORE_LOADS,
    get_tables_after_load,
    assert_same_rows,
    connect,
    run_reference_sql,
)
from tests.rows import response, collect_tuples, write_tables


def expected_facts_as_of(connection, as_of):
    connection.execute(f"SET VARIABLE as_of = DATE '{as_of}'")
    return run_reference_sql(connection, "hourly_fact"), run_reference_sql(
        connection, "daily_fact"
    )


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def operated(spark, small_dir):
    """Run the daily job for three days and return the warehouse, the run summaries and the reported failures."""
    warehouse = Warehouse(spark)
    with watching_failures() as failures:
        runs = collect_tuples(
            daily.consecutive_daily_runs(spark, small_dir, warehouse.root)
        )
    return warehouse, runs, failures


def test_daily_runs_build_on_previous_state(small_dir, operated):
    _, runs, failures = operated
    tables, as_of, expected = {}, date(2025, 3, 30), []
    hourly_fact, daily_fact = expected_facts_as_of(connect(small_dir), as_of)
    for run_date in (date(2025, 3, 31) + timedelta(offset) for offset in range(3)):
        responses = (
            connect(small_dir)
            .sql(f"FROM api_responses WHERE run_date = '{run_date}'")
            .to_arrow_table()
        )
        connection = connect(small_dir, tables | {"api_responses": responses})
        report = run_reference_sql(connection, "ingestion_run_report").to_pandas()
        tables, build_allowed = (
            get_tables_after_load(connection),
            report.build_allowed.any(),
        )
        if build_allowed:
            as_of, (hourly_fact, daily_fact) = run_date, expected_facts_as_of(
                connect(small_dir, tables), run_date
            )
        status = "SUCCESS" if (report.status == "SUCCESS").sum() == 5 else "FAILED"
        row_counts = [
            table.num_rows for table in (*tables.values(), hourly_fact, daily_fact)
        ]
        expected.append(
            (
                run_date,
                status,
                build_allowed,
                as_of,
                *row_counts,
                pytest.approx(hourly_fact["surf_index"].to_numpy().mean()),
            )
        )
    assert runs == expected
    assert {status for _, status, *_ in runs} == {"SUCCESS", "FAILED"} and failures


def test_restart_skips_completed_runs(spark, small_dir, operated):
    warehouse, runs, _ = operated
    version = warehouse.table("raw/weather_hours").version()
    rerun_df = daily.consecutive_daily_runs(
        spark, small_dir, warehouse.root, last_run=runs[0][0]
    )
    assert (
        collect_tuples(rerun_df),
        warehouse.table("raw/weather_hours").version(),
    ) == (runs[:1], version)


def test_failed_run_is_retried_only_until_a_later_run_starts(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark)
    first_date = date(2025, 3, 31)
    second_date = date(2025, 4, 1)

    def run_with_marine_hours(num_hours: int, last_run: date) -> list[tuple]:
        times = [f"{second_date}T{hour:02}:00" for hour in range(num_hours)]
        hourly = {"time": times, **dict.fromkeys(MARINE_VARIABLES, [1.0] * num_hours)}
        body = {"latitude": 0.0, "longitude": 0.0, "elevation": 0.0, "hourly": hourly}
        landing_dir = write_tables(
            tmp_path, api_responses=[response("marine", body, run_date=second_date)]
        )
        runs_df = daily.consecutive_daily_runs(
            spark, landing_dir, warehouse.root, first_date, last_run
        )
        return collect_tuples(runs_df, "run_date", "run_status", "marine_rows")

    def raise_os_error(*_):
        raise OSError("stopped")

    assert run_with_marine_hours(1, first_date) == [(first_date, "FAILED", 0)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(daily, "record_results", raise_os_error)
        daily.daily_refresh(spark, str(tmp_path), warehouse.root, second_date)
    assert run_with_marine_hours(1, second_date) == [
        (first_date, "FAILED", 0),
        (second_date, "FAILED", 1),
    ]
    assert run_with_marine_hours(2, second_date) == [
        (first_date, "FAILED", 0),
        (second_date, "FAILED", 2),
    ]


def test_refresh_scores_rows_already_ingested_by_another_job(
    spark, small_dir, tmp_path
):
    warehouse = Warehouse(spark)
    connection = connect(small_dir)
    landing_dir = write_tables(tmp_path)

    def land_tables(*names: str) -> None:
        for name in names:
            pq.write_table(
                connection.sql(f"FROM {name}").to_arrow_table(),
                tmp_path / f"{name}.parquet",
            )

    land_tables("surf_spots", "spot_profiles", "direction_windows", "tide_stations")
    land_tables("weather_hours", "daylight_days", "tide_levels")
    assert incremental_fact_refresh(spark, landing_dir, warehouse.root).isEmpty()

    land_tables("marine_hours")
    ingest_marine(spark, landing_dir, warehouse.root)
    changes = collect_tuples(
        incremental_fact_refresh(spark, landing_dir, warehouse.root), "change_kind"
    )
    _, expected_daily = expected_facts_as_of(connection, date(2025, 3, 30))
    assert changes and changes == [("INSERT",)] * expected_daily.num_rows
    assert_same_rows(PublishedFacts(warehouse).read()[1], expected_daily)


def test_refresh_rescores_only_changed_spots(spark, small_dir, tmp_path, monkeypatch):
    warehouse = Warehouse(spark)
    connection = connect(small_dir)
    landing_dir = write_tables(tmp_path)

    def land_table(name: str, predicate: str = "true") -> None:
        pq.write_table(
            connection.sql(f"FROM {name} WHERE {predicate}").to_arrow_table(),
            tmp_path / f"{name}.parquet",
        )

    for name in (*CORE_LOADS, *(table.name for table in CONFIG_TABLES)):
        land_table(name)
    assert incremental_fact_refresh(spark, landing_dir, warehouse.root).isEmpty()

    deleted_spot_id, updated_spot_id, *_ = sorted(
        set(run_reference_sql(connection, "daily_fact")["spot_id"].to_pylist())
    )
    land_table("surf_spots", f"spot_id <> {deleted_spot_id}")
    land_table("direction_windows", f"spot_id <> {updated_spot_id}")
    update_spy = create_autospec(
        PublishedFacts.update, side_effect=PublishedFacts.update
    )
    monkeypatch.setattr(PublishedFacts, "update", update_spy)
    changes = set(
        collect_tuples(
            incremental_fact_refresh(spark, landing_dir, warehouse.root),
            "spot_id",
            "change_kind",
        )
    )
    assert changes == {(deleted_spot_id, "DELETE"), (updated_spot_id, "UPDATE")}
    assert collect_tuples(update_spy.call_args.args[1]) == [
        (deleted_spot_id,),
        (updated_spot_id,),
    ]
    assert_same_rows(
        PublishedFacts(warehouse).read()[1],
        run_reference_sql(connect(landing_dir), "daily_fact"),
    )


def test_publish_is_atomic_across_both_fact_tables(spark, operated, monkeypatch):
    hourly_df, _ = PublishedFacts(operated[0]).read()
    facts = PublishedFacts(Warehouse(spark))
    first_date = date(2025, 3, 31)
    original_replace = StoredTable.replace
    facts.publish(hourly_df, first_date)

    def fail_on_daily_fact(table, *args):
        if table.path.endswith("daily_fact"):
            raise OSError("stopped")
        return original_replace(table, *args)

    monkeypatch.setattr(StoredTable, "replace", fail_on_daily_fact)
    with pytest.raises(OSError):
        facts.publish(hourly_df.limit(1), date(2025, 4, 1))
    assert (facts.as_of(), facts.read()[0].count(), facts.can_update(first_date)) == (
        first_date,
        hourly_df.count(),
        False,
    )


def test_replay_matches_point_in_time_builds(spark, data_dir):
    snapshots = []
    for run_date in (date(2025, 3, 27) + timedelta(offset) for offset in range(4)):
        as_of_filter = f"ingested_at::DATE <= '{run_date}'"
        as_of_tables = {
            name: connect(data_dir).sql(f"FROM {name} WHERE {as_of_filter}")
            for name in CORE_LOADS
        }
        _, daily_fact = expected_facts_as_of(
            connect(
                data_dir,
                {name: rows.to_arrow_table() for name, rows in as_of_tables.items()},
            ),
            run_date,
        )
        snapshots.append(
            daily_fact.append_column(
                "run_date", pa.array([run_date] * daily_fact.num_rows, pa.date32())
            )
        )
    connection = connect(data_dir)
    connection.register("outlooks", pa.concat_tables(snapshots))
    expected = connection.sql(
        """SELECT run_date, spot_id, local_date, local_date - run_date AS lead_days, scored_hours, surf_index_avg,
            best_hour, surf_quality_band, lag(run_date) OVER runs AS previous_run_date,
            lag(surf_index_avg) OVER runs AS previous_surf_index_avg, lag(surf_quality_band) OVER runs AS previous_band
        FROM outlooks WINDOW runs AS (PARTITION BY spot_id, local_date ORDER BY run_date)"""
    ).to_arrow_table()
    assert expected["previous_run_date"].null_count < expected.num_rows
    assert_same_rows(
        published_forecast_replay(spark, data_dir, first_run=date(2025, 3, 27)),
        expected,
    )
