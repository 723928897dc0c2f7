"""Tests that the daily build and dashboard read only the data they need from a populated warehouse."""

import math
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import explode, expr

from swellhouse.jobs.daily import spot_day_page
from swellhouse.jobs.responses import upsert_rows
from swellhouse.plans.conditions import (
    join_forecast_hours,
    join_forecast_and_tide_hours,
)
from swellhouse.plans.facts import published_hours
from swellhouse.plans.published import PublishedFacts
from swellhouse.plans.replay import published_forecast_replay
from swellhouse.plans.tide_bounds import upcoming_tide_cycles
from swellhouse.session import run_concurrently
from swellhouse.sources import raw as raw_module
from swellhouse.sources import schemas
from swellhouse.sources.feeds import CORE_FEEDS
from swellhouse.sources.raw import RawTables
from swellhouse.storage.layout import LOOKUP_ROW_GROUP_ROWS
from swellhouse.storage.warehouse import Warehouse
from tests.comparison import assert_same_rows, connect, run_reference_sql
from tests.files import list_data_files
from tests.rows import at, make_df, make_raw_df, collect_tuples, write_tables
from tests.settings import configured

AS_OF = date(2025, 3, 30)

# Synthetic spot ID -> (first recent hour, days before the as-of date that also have historical data).
# Spot 1 has a tide turning point just before the horizon, spots 2 and 3 only much earlier, and spot 4 has none.
SERIES = {1: (-48, (365, 100, 30)), 2: (0, (365, 30)), 3: (0, (365,)), 4: (0, ())}


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    """Load a year of history into a warehouse and return (raw tables, warehouse)."""
    base_dir = tmp_path_factory.mktemp("filled")
    spot_hours = [
        (spot, hour)
        for spot, (first_hour, history_days) in SERIES.items()
        for hour in [
            *range(first_hour, 30),
            *(hour - 24 * days for days in history_days for hour in range(12)),
        ]
    ]
    daylight = {
        "first_light": at(0),
        "sunrise": at(1),
        "sunset": at(7),
        "last_light": at(8),
    }
    scoring = {name: float(i) for i, name in enumerate(schemas.SCORING_PARAMETERS, 1)}

    def make_observations(variables):
        return [
            {
                "spot_id": spot,
                "observation_time": at(hour),
                **dict.fromkeys(variables, 2),
            }
            for spot, hour in spot_hours
        ]

    data_dir = write_tables(
        base_dir / "raw",
        surf_spots=[{"spot_id": spot} for spot in SERIES],
        spot_profiles=[{"spot_id": spot, "scoring": scoring} for spot in SERIES],
        tide_stations=[
            {"spot_id": spot, "tide_station_id": f"net/{spot}"} for spot in SERIES
        ],
        daylight_days=[
            {"spot_id": spot, "observation_date": at(hour).date(), **daylight}
            for spot, hour in spot_hours
        ],
        weather_hours=make_observations(schemas.WEATHER_VARIABLES),
        marine_hours=make_observations(schemas.MARINE_VARIABLES),
        tide_levels=[
            {
                "tide_station_id": f"net/{spot}",
                "observation_time": at(time),
                "water_level_m": math.sin(time / 2),
            }
            for spot, hour in spot_hours
            for time in (hour - 1, hour)
        ],
    )
    warehouse = Warehouse(spark, str(base_dir / "the team's warehouse"))
    raw = RawTables(spark, data_dir, warehouse.root)
    run_concurrently(
        spark,
        *(
            partial(upsert_rows, table, warehouse, raw.landed(table))
            for table in CORE_FEEDS.values()
        ),
    )
    return raw, warehouse


def test_lookback_facts_match_full_history_scan(filled):
    raw, _ = filled
    expected = run_reference_sql(connect(raw.data_dir), "hourly_fact")
    assert set(expected["spot_id"].to_pylist()) == {1, 2, 3}
    assert_same_rows(published_hours(raw, AS_OF), expected)


def test_lookback_falls_back_to_join_above_filter_key_limit(spark, filled, monkeypatch):
    monkeypatch.setattr(raw_module, "MAX_KEYS_IN_FILTER", 0)
    data_dir = filled[0].data_dir
    assert_same_rows(
        upcoming_tide_cycles(spark, data_dir),
        run_reference_sql(connect(data_dir), "upcoming_tide_cycles"),
    )


@pytest.mark.parametrize("spots, days_needed", [([1], 3), ([1, 2], 90)])
def test_older_partitions_are_pruned_once_every_spot_has_a_turning_point(
    spark, filled, spots, days_needed
):
    raw, warehouse = filled
    cutoff_partition = f"_part={at(-24 * days_needed).date()}"
    backups = {
        path: path.read_bytes()
        for path in list_data_files(warehouse)
        if path.parent.name < cutoff_partition
    }
    assert len({path.parents[2] for path in backups}) == len(CORE_FEEDS)
    try:
        for path in backups:
            path.write_text(
                "deliberately corrupted for this test, so that any read of it fails"
            )
        hours_df = published_hours(
            raw.of_spots(make_df(spark, "spot_id LONG", zip(spots))), AS_OF
        )
        assert collect_tuples(hours_df.groupBy("spot_id").count()) == [
            (spot, 9) for spot in spots
        ]
    finally:
        for path, content in backups.items():
            path.write_bytes(content)


def test_bucketed_weather_marine_join_avoids_shuffle_after_upsert(
    spark, filled, capsys
):
    raw, warehouse = filled
    updates = [
        {"id": 10**6, "spot_id": 4, "observation_time": at(29), "wind_speed_10m": 77}
    ]
    upsert_rows(
        schemas.WEATHER_HOURS,
        warehouse,
        make_raw_df(spark, schemas.WEATHER_HOURS, updates),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        join_forecast_hours(raw).explain()
        plan = capsys.readouterr().out
        assert "Exchange" not in plan and plan.count("Bucketed: true") == 2
        join_forecast_and_tide_hours(raw).explain()
        plan_before_tide = capsys.readouterr().out.rpartition("Bucketed: true")[0]
        assert (
            plan_before_tide.count("SortMergeJoin") == 2
            and "Exchange" not in plan_before_tide
        )
    assert collect_tuples(
        join_forecast_hours(raw).filter("spot_id = 4"), "wind_speed_kmh"
    ) == [(2,)] * 29 + [(77,)]


def test_single_spot_page_skips_row_groups(spark, filled, warehouse):
    data_dir = filled[0].data_dir
    with configured(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        spot_day_df = spark.createDataFrame(
            run_reference_sql(connect(data_dir), "hourly_fact")
        ).filter("spot_id = 1")
    even_spots_df = spot_day_df.withColumn(
        "spot_id", explode(expr("sequence(0L, 20000L, 2L)"))
    )
    PublishedFacts(warehouse).publish(even_spots_df, AS_OF)

    def count_pages_and_scanned_rows(spot_id):
        with configured(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.exchange.reuse": "false",
            },
        ):
            pages_df = spot_day_page(spark, data_dir, warehouse.root, spot_id)
            rows = pages_df.collect()
            scans = pages_df._jdf.queryExecution().executedPlan().collectLeaves()
        return len(rows), max(
            scans.apply(i).metrics().apply("numOutputRows").value()
            for i in range(scans.size())
        )

    page_count, scanned_rows = count_pages_and_scanned_rows(10_000)
    assert (
        page_count == 1
        and scanned_rows <= LOOKUP_ROW_GROUP_ROWS < even_spots_df.count() / 4
    )
    # Min/max statistics cannot rule out an odd ID, but the Bloom filter does.
    assert count_pages_and_scanned_rows(10_001) == (0, 0)


def test_replay_finds_turning_points_long_before_run_dates(spark, filled):
    data_dir = filled[0].data_dir
    columns = [*schemas.SPOT_DAY_KEY, "scored_hours", "surf_index_avg", "best_hour"]
    expected = run_reference_sql(connect(data_dir), "daily_fact").select(columns)
    assert set(expected["spot_id"].to_pylist()) == {1, 2, 3}
    assert_same_rows(
        published_forecast_replay(spark, data_dir).select(*columns), expected
    )
