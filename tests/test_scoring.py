"""Test scores against hand-computed values, and the completeness check on a small one-week forecast dataset."""

import math
import random
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from swellhouse.functions.times import timestamp_literal
from swellhouse.operators.frames import with_columns
from swellhouse.plans import conditions, daylight, facts, indexes, scoring
from swellhouse.plans.directions import with_direction_scores
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import (
    DIRECTION_WINDOWS,
    SCORING_PARAMETERS,
    SPOT_PROFILES,
)
from tests.comparison import assert_same_rows, connect, run_reference_sql
from tests.rows import at, make_df, make_raw_df, collect_tuples, write_tables

PERIODS = (6, 11, 13, 15)
WINDS = (10, 18, 28, 35, 40)
TIDE_SCORES = (100, 90, 70, 50, 40)
HEIGHTS = (0.8, 1.2, 1.8, 2.2, 2.8)
SIZES = (0.8, 1.1, 1.6, 1.8, 2.5)
SCORING = dict(
    zip(
        SCORING_PARAMETERS,
        (*PERIODS, *WINDS, *HEIGHTS, *SIZES, *TIDE_SCORES),
        strict=True,
    )
)

EXPECTED_CURVES = {
    "wind_speed_index": {10: 100, 14: 90, 18: 80, 28: 40, 35: 10, 40: 0, 60: 0},
    "swell_height_index": {
        -1: 0,
        0.4: 15,
        0.8: 30,
        1.2: 65,
        1.5: 100,
        1.8: 65,
        2.0: 55,
        2.2: 45,
        2.8: 10,
        5.6: 5,
    },
    "swell_period_index": {
        0: 0,
        3: 15,
        6: 30,
        11: 65,
        12: 100,
        13: 65,
        15: 45,
        30: 22.5,
    },
    "size_index": {
        -1: 20,
        0.8: 20,
        0.95: 60,
        1.1: 100,
        1.6: 100,
        1.8: 60,
        2.5: 0,
        9: 0,
    },
    "tide_index": {0: 100, 0.125: 95, 0.25: 90, 0.5: 70, 1: 40},
}


def window(start, end, level="SECONDARY", direction_type="SWELL", spot_id=1):
    bounds = {"direction_min_deg": start, "direction_max_deg": end}
    return {
        "spot_id": spot_id,
        "direction_type": direction_type,
        "preference_level": level,
        **bounds,
    }


@pytest.mark.parametrize("index", EXPECTED_CURVES)
def test_index_curves_match_expected_values(spark, index):
    expected = EXPECTED_CURVES[index] | {None: None}
    measure_columns = (
        "wind_speed_kmh",
        "swell_height_m",
        "swell_period_s",
        "wave_height_m",
        "tide_position",
    )
    direction_columns = (
        "wind_direction_deg",
        "wind_direction_score",
        "swell_direction_deg",
        "swell_direction_score",
    )
    hours_df = make_df(
        spark, "spot_id LONG, x DOUBLE", [(1, value) for value in expected]
    )
    hours_df = with_columns(
        hours_df, **dict.fromkeys(measure_columns + direction_columns, "x")
    )
    hours_df = hours_df.join(
        make_raw_df(spark, SPOT_PROFILES, [{"scoring": SCORING}]), "spot_id"
    )
    scored_df = with_columns(
        hours_df, size_index=indexes.size_index(), tide_index=indexes.tide_index()
    )
    scored_df = indexes.with_swell_indexes(indexes.with_wind_indexes(scored_df))
    assert dict(collect_tuples(scored_df, "x", index)) == pytest.approx(expected)


def test_direction_scores_match_expected_values(spark):
    windows_df = make_raw_df(
        spark,
        DIRECTION_WINDOWS,
        [window(270, 315, "PRIMARY"), window(250, 270), window(315, 330)],
    )
    expected = {
        292.5: 100,
        652.5: 100,
        270: 65,
        315: 65,
        260: 55,
        322.5: 55,
        250: 45,
        240: 42.5,
        110: 10,
        None: None,
    }
    hours_df = make_df(
        spark,
        "spot_id LONG, swell_direction_deg DOUBLE, wind_direction_deg DOUBLE",
        [(1, d, d) for d in expected],
    )
    scored_df = with_direction_scores(hours_df, windows_df)
    assert dict(
        collect_tuples(scored_df, "swell_direction_deg", "swell_direction_score")
    ) == pytest.approx(expected)
    assert scored_df.filter("wind_direction_score IS NOT NULL").isEmpty()


def test_wind_is_penalised_only_when_speed_and_direction_both_score_low(spark):
    expected = {
        (35, 20): 9.6,
        (28, 40): 30,
        (28, None): 30,
        (35, 30): 16.5,
        (35, 50): 34,
        (10, 0): 40,
    }
    hours_df = make_df(
        spark, "wind_speed_kmh DOUBLE, wind_direction_score DOUBLE", expected
    )
    hours_df = with_columns(hours_df, spot_id="1L", wind_direction_deg="0D")
    scored_df = indexes.with_wind_indexes(
        hours_df.join(
            make_raw_df(spark, SPOT_PROFILES, [{"scoring": SCORING}]), "spot_id"
        )
    )
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(
            scored_df, "wind_speed_kmh", "wind_direction_score", "wind_index"
        )
    }
    assert actual == pytest.approx(expected)


def test_excellent_band_requires_every_component_to_meet_threshold(spark):
    components = [
        (None, 90, 90),
        (10, 10, 10),
        (30, 30, 30),
        (50 - 1e-12, 50, 50),
        (80, 60, 100),
        (90, 69, 100),
        (90, 70, 100),
    ]
    hours_df = make_df(
        spark, "swell_index DOUBLE, wind_index DOUBLE, tide_index DOUBLE", components
    )
    banded_df = with_columns(
        with_columns(hours_df, surf_index=indexes.surf_index()),
        band=indexes.quality_band(),
    )
    assert collect_tuples(banded_df, "round(surf_index, 6)", "band") == [
        (None, None),
        (10, "POOR"),
        (30, "FAIR"),
        (50, "GOOD"),
        (78, "VERY_GOOD"),
        (86.25, "VERY_GOOD"),
        (86.5, "EXCELLENT"),
    ]


@pytest.mark.parametrize(
    "query", [scoring.direction_scores, conditions.swell_alignment]
)
def test_scores_for_random_overlapping_windows_match_reference_sql(
    spark, tmp_path, query
):
    rng, spots = random.Random(5), range(1, 41)
    bounds = [None, *range(-60, 421, 60)]
    levels = ["PRIMARY", "secondary", *["SECONDARY"] * 9]
    hours = [
        {"spot_id": spot, "observation_time": at(hour)}
        for spot in spots
        for hour in range(40)
    ]
    data_dir = write_tables(
        tmp_path,
        surf_spots=[{"spot_id": spot} for spot in spots],
        spot_profiles=[{"spot_id": spot} for spot in spots],
        direction_windows=[
            window(
                rng.choice(bounds),
                rng.choice(bounds),
                rng.choice(levels),
                rng.choice(["SWELL", "WIND"]),
                spot,
            )
            for spot in spots
            for _ in range(2 * spot - 2)
        ],
        weather_hours=[
            hour | {"wind_direction_10m": rng.randrange(-24, 60) * 15} for hour in hours
        ],
        marine_hours=[
            hour | {"swell_wave_direction": rng.choice([None, *range(0, 400, 10)])}
            for hour in hours
        ],
    )
    assert_same_rows(
        query(spark, data_dir), run_reference_sql(connect(data_dir), query.__name__)
    )


def local_to_utc(day, hour, timezone):
    local_time = datetime(day.year, day.month, day.day, hour, tzinfo=ZoneInfo(timezone))
    return (local_time - local_time.utcoffset()).replace(tzinfo=None)


def test_dst_transition_days_have_23_or_25_hours(spark, tmp_path):
    days = {
        1: ("Europe/Madrid", date(2025, 3, 30)),
        2: ("Australia/Sydney", date(2025, 4, 6)),
    }
    days |= {
        3: ("Atlantic/Azores", date(2025, 3, 30)),
        4: ("Pacific/Fiji", date(2025, 4, 1)),
    }
    data_dir = write_tables(
        tmp_path,
        surf_spots=[
            {"spot_id": spot, "timezone": timezone}
            for spot, (timezone, _) in days.items()
        ],
        daylight_days=[
            {
                "spot_id": spot,
                "observation_date": day,
                "first_light": at(-999),
                "last_light": at(999),
            }
            for spot, (_, day) in days.items()
        ],
    )
    assert collect_tuples(
        daylight.expected_hours(spark, data_dir).groupBy("spot_id").count()
    ) == [(1, 23), (2, 25), (3, 23), (4, 24)]


def test_missing_or_invalid_daylight_hour_marks_day_incomplete(spark, tmp_path):
    timezones = {1: "UTC", 2: "Pacific/Fiji", 3: "Asia/Colombo"}
    dates = [date(2025, 3, 29) + timedelta(days) for days in range(5)]
    hours = [
        {"spot_id": spot, "observation_time": at(hour)}
        for spot in timezones
        for hour in range(-60, 120)
    ]
    wind_values = dict.fromkeys(
        ("wind_speed_10m", "wind_direction_10m", "wind_gusts_10m"), 9
    )
    marine_values = {
        f"{prefix}_{name}": 9
        for prefix in ("wave", "swell_wave")
        for name in ("height", "direction", "period")
    }
    daylight_events = {"first_light": 6, "sunrise": 7, "sunset": 17, "last_light": 18}
    missing_at_night = at(2)
    missing_at_noon = at(24 + 12)
    revised_to_null = at(48 + 12)
    data_dir = write_tables(
        tmp_path,
        surf_spots=[
            {"spot_id": spot, "timezone": timezone}
            for spot, timezone in timezones.items()
        ],
        spot_profiles=[{"spot_id": spot, "scoring": SCORING} for spot in timezones],
        weather_hours=[
            *(
                hour | wind_values
                for hour in hours
                if tuple(hour.values())
                not in [(1, missing_at_night), (1, missing_at_noon)]
            ),
            {
                "observation_time": revised_to_null,
                **wind_values,
                "wind_gusts_10m": None,
            },
        ],
        marine_hours=[
            hour | marine_values | {"sea_surface_temperature": 18} for hour in hours
        ],
        daylight_days=[
            {
                "spot_id": spot,
                "observation_date": day,
                **{
                    name: local_to_utc(day, hour, timezone)
                    for name, hour in daylight_events.items()
                },
            }
            for spot, timezone in timezones.items()
            for day in dates
        ],
        tide_stations=[
            {"spot_id": spot, "tide_station_id": timezone}
            for spot, timezone in timezones.items()
        ],
        tide_levels=[
            {
                "tide_station_id": timezone,
                "observation_time": at(hour),
                "water_level_m": math.sin(hour / 2),
            }
            for timezone in timezones.values()
            for hour in range(-60, 120)
        ],
    )
    days = facts.complete_days(spark, data_dir).toArrow()
    assert_same_rows(days, run_reference_sql(connect(data_dir), "complete_days"))
    complete_spot_days = sorted(
        (day["spot_id"], day["local_date"])
        for day in days.to_pylist()
        if day["is_complete"]
    )
    assert complete_spot_days == [
        (1, dates[1]),
        (1, dates[4]),
        (2, dates[2]),
        (2, dates[3]),
        (2, dates[4]),
    ]


def test_tide_position_uses_turning_points_far_outside_filtered_hours(spark, tmp_path):
    levels = {-900: 1, -899: 0, 0: 1, 900: 3, 901: 4, 902: 3}
    hours = [
        {"observation_time": at(hour), "water_level_m": level}
        for hour, level in levels.items()
    ]
    hourly_tables = dict.fromkeys(
        ["weather_hours", "marine_hours", "tide_levels"], hours
    )
    dimension_tables = {
        "surf_spots": [{}],
        "spot_profiles": [{"scoring": SCORING}],
        "tide_stations": [{}],
    }
    data_dir = write_tables(tmp_path, **dimension_tables, **hourly_tables)
    scored_df = scoring.scored_hours(
        RawTables(spark, data_dir), col("observation_time") == timestamp_literal(at(0))
    )
    assert collect_tuples(scored_df, "tide_position") == [(0.25,)]
