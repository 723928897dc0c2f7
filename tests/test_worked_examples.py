"""Tests for tides, daily facts, sessions and quality rules, using small inputs with hand-calculated results."""

from datetime import date

import pytest

from swellhouse.operators.frames import with_columns
from swellhouse.plans import buoys, conditions, forecasts, recommendations, tides
from swellhouse.plans.catalog import Catalog
from swellhouse.plans.indexes import quality_band
from swellhouse.plans.published import PublishedFacts
from swellhouse.quality import rules
from swellhouse.quality.checks import find_failing_rows
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import TIDE_STATIONS
from swellhouse.storage.warehouse import Warehouse
from tests.rows import at, make_df, make_raw_df, collect_tuples, write_tables

DAY = date(2025, 3, 30)

# Covers rates of exactly +0.01 and -0.01, a high tide before a gap, a low tide, and a station switch at hour 11.
OLD_LEVELS = {
    0: 0,
    1: 0.01,
    2: 0,
    3: 1,
    4: 2,
    6: 1.5,
    7: 1,
    8: 0,
    9: 0.5,
    10: 1,
    11: 1.5,
}
NEW_LEVELS = {10: 5, 11: 4, 12: 3}
WIND_DIRECTIONS = {0: 135, 1: 135.5, 2: 225, 3: 225.5, 4: 45, 5: 315}


@pytest.fixture(scope="module")
def coast(spark, tmp_path_factory):
    hourly_rows = [{"observation_time": at(hour)} for hour in range(13)]
    tide_rows = [
        {"observation_time": at(hour + 0.25), "water_level_m": level}
        for hour, level in OLD_LEVELS.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("coast"),
        surf_spots=[{}],
        spot_profiles=[{"break_orientation_deg": 270}],
        weather_hours=[
            row | {"wind_direction_10m": WIND_DIRECTIONS.get(i), "wind_speed_10m": 20}
            for i, row in enumerate(hourly_rows)
        ],
        marine_hours=hourly_rows,
        forecast_history=[
            {
                "observation_time": at(hour),
                "forecast_horizon_days": horizon_days,
                "wind_speed_10m": speed,
            }
            for hour, horizon_days, speed in [
                (0, 1, 99),
                (0, 1, 17),
                (0, 2, 26),
                (0, 3, None),
                (50, 1, 20),
            ]
        ],
        tide_stations=[
            {"valid_to": at(11), "is_active": False},
            {"tide_station_id": "new", "valid_from": at(11)},
        ],
        tide_levels=[
            {"observation_time": at(3.25), "water_level_m": 77},
            *tide_rows,
            {"observation_time": at(3.9), "water_level_m": 88},
            *(
                {
                    "tide_station_id": "new",
                    "observation_time": at(h),
                    "water_level_m": m,
                }
                for h, m in NEW_LEVELS.items()
            ),
        ],
        buoy_readings=[
            {"time_text": "2025-03-30T00:00", "value": 9},
            {"time_text": "2025-03-30T01:00+01:00", "value": 1.5, "value_qc": 4},
            {"time_text": "2025-03-30T00:00Z", "variable": "VTPK", "value": 12},
            {"time_text": "2025-03-30T00:00Z", "variable": "VPSP", "value": 30},
        ],
    )


def test_hourly_tide_uses_latest_version_of_earliest_sample(spark, coast):
    hourly_df = tides.tide_hourly(spark, coast).filter("tide_station_id = 'net/1'")
    assert (
        dict(collect_tuples(hourly_df, "hour(observation_time)", "water_level_m"))
        == OLD_LEVELS
    )


def test_tide_phase_is_unknown_after_gap_or_station_switch_and_stable_at_threshold(
    spark, coast
):
    phases = collect_tuples(
        tides.tide_rate_phase(spark, coast),
        "hour(observation_time)",
        "left(tide_phase, 1)",
    )
    assert phases == list(
        zip([0, 1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12], "USSRRUFFRRUF", strict=True)
    )


def test_turning_points_are_detected_across_gaps_and_bound_tide_position(spark, coast):
    turning_points = collect_tuples(
        conditions.tide_turning_points(spark, coast),
        "hour(turning_time)",
        "turning_level",
        "turning_kind",
    )
    assert turning_points == [(4, 2, "HIGH"), (8, 0, "LOW"), (10, 1, "HIGH")]
    positions_df = conditions.tide_cycle_position(spark, coast).filter(
        "tide_position IS NOT NULL"
    )
    assert dict(
        collect_tuples(positions_df, "hour(observation_time)", "tide_position")
    ) == {4: 1, 6: 0.75, 7: 0.5, 8: 0, 9: 0.5}


def test_wind_class_upper_bounds_are_inclusive_at_45_and_135_degrees(spark, coast):
    hourly_rows = collect_tuples(
        conditions.wind_shore_classes(spark, coast),
        "observation_time",
        "wind_condition",
    )
    wind_classes = [wind_class for _, wind_class in hourly_rows]
    assert wind_classes[:7] == [
        "OFFSHORE",
        "CROSS_SHORE",
        "CROSS_SHORE",
        "ONSHORE",
        "OFFSHORE",
        "CROSS_SHORE",
        "UNKNOWN",
    ]


def test_revision_is_earlier_forecast_minus_latest(spark, coast):
    columns = (
        "forecast_horizon_days",
        "wind_speed_revision_kmh",
        "wind_speed_absolute_revision_kmh",
    )
    assert collect_tuples(forecasts.forecast_evolution(spark, coast), *columns) == [
        (1, -3, 3),
        (2, 6, 6),
        (3, None, None),
    ]


def test_buoy_readings_are_grouped_by_normalized_timestamp(spark, coast):
    columns = (
        "observation_time",
        "significant_wave_height_m",
        "peak_wave_period_s",
        "variable_count",
    )
    assert collect_tuples(buoys.buoy_wave_conditions(spark, coast), *columns) == [
        (at(0), 1.5, 12, 3)
    ]


@pytest.fixture(scope="module")
def published(spark):
    """Publish one day of facts with tied best hours, tied best three-hour windows and a gap at hour 13."""
    surf_index_by_hour = {
        6: 60,
        7: 78.5,
        8: 50,
        9: 20,
        10: 50,
        11: 78.5,
        12: 60,
        14: 75,
    }
    constant_columns = (
        "swell_height_m",
        "swell_period_s",
        "wind_speed_kmh",
        "water_level_m",
        "sea_surface_temperature_c",
    )
    hourly_df = with_columns(
        make_df(
            spark,
            "observation_time TIMESTAMP_NTZ, surf_index DOUBLE",
            [(at(h), x) for h, x in surf_index_by_hour.items()],
        ),
        **dict.fromkeys(["swell_index", "wind_index", "tide_index"], "surf_index"),
        **dict.fromkeys([*constant_columns, "tide_position"], "1D"),
        spot_id="1L",
        spot_name="'Home Reef'",
        timezone="'Africa/Lagos'",
        local_date=f"DATE '{DAY}'",
        local_observation_time="observation_time + INTERVAL 1 HOUR",
        wave_height_m="hour(observation_time) / 10",
        tide_phase="'RISING'",
    )
    warehouse = Warehouse(spark)
    PublishedFacts(warehouse).publish(
        with_columns(hourly_df, surf_quality_band=quality_band()), DAY
    )
    return warehouse


def test_poor_or_missing_hour_ends_session_and_windows_do_not_span_gaps(
    spark, coast, published
):
    sessions_df = recommendations.surf_sessions(spark, coast, published.root)
    assert collect_tuples(
        sessions_df, "first_hour", "session_hours", "surf_index_max"
    ) == [(at(6), 3, 78.5), (at(10), 3, 78.5), (at(14), 1, 75)]
    best_window_df = recommendations.best_surf_window(spark, coast, published.root)
    assert collect_tuples(
        best_window_df, "window_start", "local_start", "surf_index_min"
    ) == [(at(6), at(7), 50)]


def test_every_rule_detects_an_injected_violation(spark, coast, published):
    catalog, (hourly_df, daily_df) = (
        Catalog(RawTables(spark, coast)),
        PublishedFacts(published).read(),
    )
    catalog["expected_hours"] = with_columns(
        daily_df, observation_time="TIMESTAMP_NTZ '2025-03-30 13:00'"
    )
    catalog["hours"] = with_columns(
        hourly_df,
        tide_position="CASE hour(observation_time) WHEN 6 THEN 1.01 WHEN 7 THEN NULL ELSE 0 END",
        surf_quality_band="nullif(surf_quality_band, 'POOR')",
    )
    catalog["days"] = with_columns(
        daily_df, good_hours="good_hours + 1", surf_index_avg="79D"
    )
    empty_period_station = {"spot_id": 2, "valid_from": at(1), "valid_to": at(1)}
    stations = [
        {"tide_station_id": "a"},
        {"tide_station_id": "b"},
        empty_period_station,
    ]
    catalog["stations"] = make_raw_df(spark, TIDE_STATIONS, stations)
    suite = {
        "hours": rules.HOURLY_RULES,
        "days": rules.DAILY_RULES,
        "stations": rules.REGISTRY_RULES,
    }
    violations = collect_tuples(
        find_failing_rows(catalog, suite), "model", "check_name"
    )
    assert violations == sorted(
        (model, check.name) for model, checks in suite.items() for check in checks
    )
