"""Declared schemas and keys of the raw tables. All timestamps are UTC."""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A raw table definition. `key` is unique except in load logs, which can hold several revisions per key."""

    name: str
    schema: str
    key: tuple[str, ...] = ()


def columns_ddl(names: Iterable[str], data_type: str = "DOUBLE") -> str:
    """Return the DDL for several columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


def variable_type(variable: str) -> str:
    return "INT" if variable == "weather_code" else "DOUBLE"


def _load_log_table(name: str, columns: str, key: tuple[str, ...]) -> Table:
    return Table(name, f"id BIGINT, {columns}, ingested_at TIMESTAMP_NTZ", key)


SPOT_HOUR_KEY = ("spot_id", "observation_time")
SPOT_DAY_KEY = ("spot_id", "local_date")
STATION_HOUR_KEY = ("tide_station_id", "observation_time")

# In a load log, the latest record for a key is the one that sorts last by these columns.
LOAD_ORDER = ("ingested_at", "id")

# Provider variable names mapped to their standardized staging column names.
WEATHER_VARIABLES = {
    "temperature_2m": "air_temperature_c",
    "apparent_temperature": "apparent_temperature_c",
    "dew_point_2m": "dew_point_c",
    "relative_humidity_2m": "relative_humidity_pct",
    "precipitation": "precipitation_mm",
    "rain": "rain_mm",
    "showers": "showers_mm",
    "snowfall": "snowfall_cm",
    "weather_code": "weather_code",
    "cloud_cover": "cloud_cover_pct",
    "cloud_cover_low": "cloud_cover_low_pct",
    "cloud_cover_mid": "cloud_cover_mid_pct",
    "cloud_cover_high": "cloud_cover_high_pct",
    "wind_speed_10m": "wind_speed_kmh",
    "wind_direction_10m": "wind_direction_deg",
    "wind_gusts_10m": "wind_gusts_kmh",
    "pressure_msl": "pressure_msl_hpa",
    "surface_pressure": "surface_pressure_hpa",
    "visibility": "visibility_m",
}
MARINE_VARIABLES = {
    "wave_height": "wave_height_m",
    "wave_direction": "wave_direction_deg",
    "wave_period": "wave_period_s",
    "wave_peak_period": "wave_peak_period_s",
    "wind_wave_height": "wind_wave_height_m",
    "wind_wave_direction": "wind_wave_direction_deg",
    "wind_wave_period": "wind_wave_period_s",
    "wind_wave_peak_period": "wind_wave_peak_period_s",
    "swell_wave_height": "swell_height_m",
    "swell_wave_direction": "swell_direction_deg",
    "swell_wave_period": "swell_period_s",
    "swell_wave_peak_period": "swell_peak_period_s",
    "sea_surface_temperature": "sea_surface_temperature_c",
    "sea_level_height_msl": "sea_level_height_msl",
    "ocean_current_velocity": "ocean_current_velocity_ms",
    "ocean_current_direction": "ocean_current_direction_deg",
}

# Variables available in historical forecasts and in the weather and marine archives.
FORECAST_VARIABLES = (
    "temperature_2m",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
    "precipitation",
    "cloud_cover",
)
WEATHER_HISTORY_VARIABLES = (
    "temperature_2m",
    "precipitation",
    "cloud_cover",
    "visibility",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
)
MARINE_HISTORY_VARIABLES = (
    "wave_height",
    "wave_direction",
    "wave_period",
    "swell_wave_height",
    "swell_wave_direction",
    "swell_wave_period",
    "sea_surface_temperature",
)

# Timestamps that the daylight provider returns for each day.
SUN_TIMES = (
    "sunrise",
    "sunset",
    "dawn",
    "dusk",
    "first_light",
    "last_light",
    "civil_twilight_begin",
    "civil_twilight_end",
)

# The fields of a spot's `scoring` struct.
SCORING_PARAMETERS = (
    "period_too_short_s",
    "period_optimal_min_s",
    "period_optimal_max_s",
    "period_too_long_s",
    "wind_optimal_max_kmh",
    "wind_very_good_max_kmh",
    "wind_good_max_kmh",
    "wind_poor_max_kmh",
    "wind_extreme_kmh",
    "swell_height_low_max_m",
    "swell_height_optimal_min_m",
    "swell_height_optimal_max_m",
    "swell_height_large_min_m",
    "swell_height_extreme_min_m",
    "size_too_small_max_m",
    "size_ideal_min_m",
    "size_ideal_max_m",
    "size_large_min_m",
    "size_extreme_min_m",
    "tide_low_score",
    "tide_low_mid_score",
    "tide_mid_score",
    "tide_high_mid_score",
    "tide_high_score",
)

_GRID_CELL_HOUR_DDL = """spot_id BIGINT, latitude DOUBLE, longitude DOUBLE, elevation DOUBLE,
    observation_time TIMESTAMP_NTZ"""

SURF_SPOTS = Table(
    "surf_spots",
    """spot_id BIGINT, spot_name STRING, country STRING, region STRING, latitude DOUBLE,
    longitude DOUBLE, timezone STRING""",
    ("spot_id",),
)
SPOT_CHARACTERISTICS = Table(
    "spot_characteristics",
    """spot_id BIGINT, break_type STRING, break_orientation_deg DOUBLE, tide_preference STRING,
    preferred_period_min_s DOUBLE, difficulty STRING, source STRING""",
    ("spot_id",),
)
SPOT_SCORING = Table(
    "spot_scoring", f"spot_id BIGINT, {columns_ddl(SCORING_PARAMETERS)}", ("spot_id",)
)
SPOT_PROFILES = Table(
    "spot_profiles",
    f"{SPOT_CHARACTERISTICS.schema}, scoring STRUCT<{columns_ddl(SCORING_PARAMETERS)}>",
    ("spot_id",),
)
DIRECTION_WINDOWS = Table(
    "direction_windows",
    """spot_id BIGINT, direction_type STRING, direction_min_deg DOUBLE, direction_max_deg DOUBLE,
    preference_level STRING, source STRING""",
)
WEATHER_HOURS = _load_log_table(
    "weather_hours",
    ", ".join(
        [
            _GRID_CELL_HOUR_DDL,
            *(f"{name} {variable_type(name)}" for name in WEATHER_VARIABLES),
        ]
    ),
    SPOT_HOUR_KEY,
)
MARINE_HOURS = _load_log_table(
    "marine_hours",
    f"{_GRID_CELL_HOUR_DDL}, {columns_ddl(MARINE_VARIABLES)}",
    SPOT_HOUR_KEY,
)
FORECAST_HISTORY = _load_log_table(
    "forecast_history",
    f"""spot_id BIGINT, observation_time TIMESTAMP_NTZ, forecast_horizon_days INT,
    latitude DOUBLE, longitude DOUBLE, {columns_ddl(FORECAST_VARIABLES)}""",
    (*SPOT_HOUR_KEY, "forecast_horizon_days"),
)
DAYLIGHT_DAYS = _load_log_table(
    "daylight_days",
    f"""spot_id BIGINT, observation_date DATE, timezone STRING, utc_offset STRING, latitude DOUBLE,
    longitude DOUBLE, {columns_ddl(SUN_TIMES, "TIMESTAMP_NTZ")}, day_length_seconds INT""",
    ("spot_id", "observation_date"),
)
TIDE_STATIONS = Table(
    "tide_stations",
    """tide_station_id STRING, spot_id BIGINT, station_name STRING, latitude DOUBLE,
    longitude DOUBLE, distance_to_spot_km DOUBLE, source STRING, license STRING,
    commercial_use BOOLEAN, station_type STRING, timezone STRING, chart_datum STRING,
    datums_source STRING, is_active BOOLEAN, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ,
    ingested_at TIMESTAMP_NTZ""",
    ("tide_station_id",),
)
TIDE_LEVELS = _load_log_table(
    "tide_levels",
    """tide_station_id STRING, observation_time TIMESTAMP_NTZ, water_level_m DOUBLE, datum STRING,
    units STRING""",
    STATION_HOUR_KEY,
)
BUOY_READINGS = _load_log_table(
    "buoy_readings",
    """spot_id BIGINT, platform_id STRING, time_text STRING, latitude DOUBLE, longitude DOUBLE,
    variable STRING, value DOUBLE, value_qc INT, institution STRING, doi STRING,
    product_doi STRING""",
    ("id",),
)
SESSION_RATINGS = _load_log_table(
    "session_ratings",
    "spot_id BIGINT, rater_id BIGINT, observation_time TIMESTAMP_NTZ, rating DOUBLE",
    ("spot_id", "rater_id", "observation_time"),
)
API_RESPONSES = Table(
    "api_responses",
    """response_id BIGINT, feed STRING, run_date DATE, attempt INT, spot_id BIGINT,
    tide_station_id STRING, start_date DATE, end_date DATE, fetched_at TIMESTAMP_NTZ,
    http_status INT, body STRING""",
    ("response_id",),
)
CONTEST_PAGES = Table(
    "contest_pages",
    """page_id BIGINT, event_id STRING, event_name STRING, event_year INT, spot_name STRING,
    tour STRING, url STRING, fetched_at TIMESTAMP_NTZ, html STRING""",
    ("page_id",),
)
CHECK_LIST = Table(
    "declared_checks",
    """check_id BIGINT, model STRING, check_name STRING, check_kind STRING, column_names ARRAY<STRING>,
    accepted ARRAY<STRING>, parent_model STRING""",
    ("check_id",),
)
