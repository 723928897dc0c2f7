"""Tests for API response validation and parsing. The malformed response bodies are synthetic."""

from datetime import date, datetime

import pytest

from swellhouse.sources import feeds
from swellhouse.sources.schemas import API_RESPONSES
from tests.rows import at, make_raw_df, response, collect_tuples

TIMES = ["2025-03-30T00:00", "2025-03-30T01:00"]


def hourly(time=TIMES, **arrays):
    return {"latitude": 1.5, "longitude": 2, "hourly": {"time": time, **arrays}}


def forecast(time=TIMES, **arrays):
    return hourly(
        time,
        **{name: [int(name[-1]), None, 99] for name in feeds.FORECAST.arrays} | arrays,
    )


def archive(time=TIMES, **arrays):
    return hourly(
        time, **dict.fromkeys(feeds.MARINE_HISTORY.variables, [1, 2]) | arrays
    )


def daylight(*days, **overrides):
    return {"tzid": "UTC", "lat": 1, "lng": 2, "days": list(days), **overrides}


def tides(*timeline, **overrides):
    return {"datum": "MSL", "units": "feet", "timeline": list(timeline), **overrides}


def judge(spark, feed, *responses):
    return feed.judge(make_raw_df(spark, API_RESPONSES, responses))


def parse_feed_rows(spark, feed, body, *columns):
    return collect_tuples(
        feed.rows(judge(spark, feed, response(feed.name, body))), *columns
    )


VALIDATION_CASES = {
    feeds.WEATHER: (
        [
            hourly(),
            hourly([]),
            hourly(rain=None, unknown=["x"]),
            hourly(rain=[1, None, 3]),
            {"hourly": {"time": TIMES}},
        ],
        [
            {},
            "null",
            [hourly()],
            hourly(None),
            hourly(rain=[1]),
            hourly(rain=[]),
            hourly(rain=[1, 2, "n/a"]),
            hourly(weather_code=[1, 2.5]),
            hourly([TIMES[0], None]),
            hourly([TIMES[0], "2025-02-30T00:00"]),
            hourly([TIMES[0], f"{TIMES[0]}+02:00"]),
            hourly() | {"elevation": "high"},
        ],
    ),
    feeds.FORECAST: (
        [forecast(), forecast([TIMES[0], f"{TIMES[0]}+02:00"])],
        [
            forecast() | {"latitude": None},
            forecast(cloud_cover_previous_day7=None),
            forecast(precipitation_previous_day3=[1]),
            forecast([TIMES[0], f"{TIMES[1]}+01:00"]),
        ],
    ),
    feeds.MARINE_HISTORY: (
        [
            archive(),
            archive(wave_height=[]),
            archive([TIMES[0], TIMES[0]]),
            archive([*TIMES, "never read"]),
        ],
        [
            archive(wave_period=None),
            archive([TIMES[0], "soon"]),
            archive([*TIMES, 7]),
            archive(None),
        ],
    ),
    feeds.DAYLIGHT: (
        [
            daylight(),
            daylight({"date": "2025-04-01", "sunrise": None, "utc_offset": None}),
        ],
        [
            daylight(days=None),
            daylight(tzid=None),
            daylight(tzid=5),
            daylight({}),
            daylight(None),
            daylight({"date": "2025-04-31"}),
            daylight({"date": "2025-04-01"}, {"date": "2025-04-01"}),
            daylight({"date": "2025-04-01", "dusk": "unknown"}),
            daylight({"date": "2025-04-01", "utc_offset": 60}),
            daylight({"date": "2025-04-01", "day_length": "n/a"}),
        ],
    ),
    feeds.TIDES: (
        [tides(), tides({"time": TIMES[0]})],
        [
            tides(datum=None),
            tides(units={}),
            tides(timeline=None),
            tides({"level": 1}),
            tides({"time": TIMES[0], "level": "n/a"}),
            tides({"time": TIMES[0]}, {"time": f"{TIMES[0]}:00.000Z"}),
        ],
    ),
    feeds.STATIONS: (
        [[], [{}], [{"id": "a", "datums_source": None, "source": None}]],
        [
            {"id": "a"},
            [None],
            [{"id": 7}],
            [{"source": "text"}],
            [{"license": {"commercial_use": "yes"}}],
        ],
    ),
}


@pytest.mark.parametrize("feed", VALIDATION_CASES, ids=lambda feed: feed.name)
def test_validation_accepts_or_rejects_entire_response(spark, feed):
    valid_bodies, invalid_bodies = VALIDATION_CASES[feed]
    validated_df = judge(
        spark,
        feed,
        *(response(feed.name, body) for body in valid_bodies + invalid_bodies),
    )
    reasons = [
        reason for _, reason in collect_tuples(validated_df, "response_id", "reason")
    ]
    assert reasons == [None] * len(valid_bodies) + ["INVALID"] * len(invalid_bodies)


def test_reports_first_matching_rejection_reason(spark):
    validated_df = judge(
        spark,
        feeds.TIDES,
        response("tides", tides(), http_status=503),
        response("tides", None, http_status=None),
        *(response("tides", body) for body in (None, "", "<html>", '{"datum": "MSL"')),
        response("tides", tides(), tide_station_id=None),
        response("weather", hourly()),
    )
    assert [
        row[1] for row in collect_tuples(validated_df, "response_id", "reason")
    ] == ["HTTP"] * 2 + ["NOT_JSON"] * 4 + ["INVALID"]


def test_hourly_parsing_ignores_utc_offsets_and_extra_values(spark):
    body = hourly(
        [f"{TIMES[0]}:00+09:00", TIMES[1]], rain=[0.5, None, 7], weather_code=[3, 61]
    )
    assert parse_feed_rows(
        spark,
        feeds.WEATHER,
        body,
        "observation_time",
        "rain",
        "weather_code",
        "showers",
        "elevation",
    ) == [
        (at(0), 0.5, 3, None, None),
        (at(1), None, 61, None, None),
    ]


def test_previous_forecasts_unpivot_to_seven_rows_per_hour(spark):
    body = forecast([f"{TIMES[0]}-03:00", TIMES[1]])
    assert parse_feed_rows(
        spark,
        feeds.FORECAST,
        body,
        "observation_time",
        "forecast_horizon_days",
        "wind_speed_10m",
    ) == [
        *((at(1), days, None) for days in range(1, 8)),
        *((at(3), days, days) for days in range(1, 8)),
    ]


def test_archive_parsing_truncates_to_shortest_array(spark):
    rows = parse_feed_rows(
        spark,
        feeds.MARINE_HISTORY,
        archive(wave_period=[9]),
        "observation_time",
        "wave_height",
        "wave_period",
    )
    assert rows == [(at(0), 1, 9)]


def test_daylight_times_are_converted_to_utc(spark):
    body = daylight(
        {
            "date": "2025-04-01",
            "utc_offset": "+12:00",
            "sunrise": "2025-04-01T06:10:00+12:00",
            "day_length": 9,
        }
    )
    assert parse_feed_rows(
        spark,
        feeds.DAYLIGHT,
        body,
        "observation_date",
        "utc_offset",
        "sunrise",
        "dusk",
        "day_length_seconds",
    ) == [(date(2025, 4, 1), "+12:00", datetime(2025, 3, 31, 18, 10), None, 9)]
