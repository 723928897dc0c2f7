"""Tests for loads and reports, using small synthetic inputs with hand-calculated results."""

import math

import pytest
from swellhouse.plans import buoys, calibration, coverage, forecasts, history
from swellhouse.sources.feeds import MARINE_HISTORY, WEATHER_HISTORY
from tests.rows import at, make_df, response, collect_tuples, write_tables


def make_reading(hour, value, **columns):
    return {"time_text": at(hour).isoformat(), "value": value, **columns}


def test_successful_request_stays_answered_after_later_failure(spark, tmp_path):
    responses = [
        response("weather", {"hourly": {"time": []}}),
        response("weather", None, http_status=500, fetched_at=at(1)),
        response("marine", None, http_status=None, fetched_at=at(2)),
        response("marine", "<html>", fetched_at=at(1)),
    ]
    unanswered_df = coverage.unanswered_requests(
        spark, write_tables(tmp_path, surf_spots=[{}], api_responses=responses)
    )
    filtered_df = unanswered_df.filter("feed IN ('weather', 'marine', 'daylight')")
    assert collect_tuples(
        filtered_df,
        "feed",
        "outcome",
        "responses",
        "last_response_id",
        "last_http_status",
    ) == [
        ("daylight", "NO_RESPONSE", 0, None, None),
        ("marine", "REJECTED", 2, 3, None),
    ]


def test_rank_correlation_uses_average_rank_for_ties(spark, tmp_path, monkeypatch):
    index_schema = (
        "surf_index DOUBLE, swell_index DOUBLE, wind_index DOUBLE, tide_index DOUBLE"
    )
    hourly_rows = [
        (1, at(0), 10, 30, 5, 1),
        (1, at(1), 20, 20, 5, 1),
        (1, at(2), 30, 10, 5, 2),
    ]
    scored_df = make_df(
        spark,
        f"spot_id LONG, observation_time TIMESTAMP_NTZ, {index_schema}",
        hourly_rows,
    )
    monkeypatch.setattr(calibration, "scored_hours", lambda _: scored_df)
    raw_ratings = [
        (1, 0, 2),
        (1, 1, 2),
        (2, 1, 6),
        (1, 2, 0),
        (1, 2, 9),
        (2, 2, 99),
        (1, 3, 5),
    ]
    ratings = [
        {"rater_id": rater, "observation_time": at(hour), "rating": rating}
        for rater, hour, rating in raw_ratings
    ]
    agreement_df = calibration.index_rating_agreement(
        spark, write_tables(tmp_path, session_ratings=ratings)
    )
    # Expected ranks: ratings 1.5, 1.5, 3, 4; surf index 1, 2.5, 2.5, 4; tide index 2, 2, 2, 4.
    assert collect_tuples(
        agreement_df, "component", "ratings", "raters", "rank_correlation"
    ) == [
        ("surf", 4, 2, pytest.approx(3.75 / 4.5)),
        ("swell", 4, 2, pytest.approx(-3.75 / 4.5)),
        ("tide", 4, 2, pytest.approx(3 / math.sqrt(4.5 * 3))),
        ("wind", 4, 2, None),
    ]


def test_spike_exceeds_twice_the_mean_of_previous_three_hours(spark, tmp_path):
    readings = [
        make_reading(hour, value)
        for hour, value in {0: 1, 1: 1, 2: 4, 3: 4, 4: 7, 9: 90}.items()
    ]
    spikes_df = buoys.buoy_spikes(spark, write_tables(tmp_path, buoy_readings=readings))
    assert collect_tuples(
        spikes_df, "observation_time", "baseline", "baseline_readings"
    ) == [(at(4), 3, 3)]


def test_swell_forecast_reverting_to_earlier_value_creates_new_version(spark, tmp_path):
    loads = [(1, 1), (2, 9), (2, 1), (3, None), (4, None), (5, 1)]
    marine_rows = [
        {
            "observation_time": at(24),
            "ingested_at": at(hour),
            "swell_wave_height": height,
        }
        for hour, height in loads
    ]
    versions_df = forecasts.swell_forecast_versions(
        spark, write_tables(tmp_path, marine_hours=marine_rows)
    )
    assert collect_tuples(
        versions_df, "version_number", "known_from", "known_to", "swell_wave_height"
    ) == [
        (1, at(1), at(3), 1),
        (2, at(3), at(5), None),
        (3, at(5), None, 1),
    ]


def test_wave_errors_include_superseded_forecasts_grouped_by_lead_days(spark, tmp_path):
    loads = [(0, 5), (0.5, 1), (24, 4), (25, 9)]
    marine_rows = [
        {"observation_time": at(24), "ingested_at": at(hour), "wave_height": height}
        for hour, height in loads
    ]
    errors_df = buoys.wave_forecast_errors(
        spark,
        write_tables(
            tmp_path, marine_hours=marine_rows, buoy_readings=[make_reading(24, 2)]
        ),
    )
    assert collect_tuples(errors_df) == [
        (1, 0, 2, 0.5, 1.5, pytest.approx(math.sqrt(2.5))),
        (1, 1, 1, 3, 3, 3),
    ]


def test_consecutive_missing_hours_are_grouped_per_feed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        surf_spots=[{}],
        daylight_days=[
            {
                "observation_date": at(0).date(),
                "first_light": at(5.5),
                "last_light": at(10),
            }
        ],
        weather_hours=[{"observation_time": at(hour)} for hour in (7, 8.5, 10)],
        marine_hours=[{"observation_time": at(hour)} for hour in range(6, 11)],
    )
    assert collect_tuples(
        coverage.missing_hour_runs(spark, data_dir),
        "feed",
        "first_missing",
        "missing_hours",
    ) == [
        ("tides", at(6), 5),
        ("weather", at(6), 1),
        ("weather", at(8), 2),
    ]


def test_swell_rose_first_sector_is_centered_on_north(spark, tmp_path):
    swell_values = {
        "swell_wave_direction": [348.75, 360, 11.25, 348, 361],
        "swell_wave_height": [0.9, 0, 1, 7, 1],
    }
    default_values = dict.fromkeys(
        MARINE_HISTORY.variables + WEATHER_HISTORY.variables, [1] * 5
    )
    body = {
        "hourly": {
            "time": [at(hour).isoformat() for hour in range(5)],
            **default_values,
            **swell_values,
        }
    }
    responses = [
        response(feed.name, body) for feed in (MARINE_HISTORY, WEATHER_HISTORY)
    ]
    rose_df = history.swell_rose(
        spark,
        write_tables(
            tmp_path, surf_spots=[{}], spot_profiles=[{}], api_responses=responses
        ),
    )
    assert collect_tuples(rose_df) == [
        (1, 0, 0, 2, 0.5),
        (1, 1, 1, 1, 0.25),
        (1, 15, 4, 1, 0.25),
    ]
