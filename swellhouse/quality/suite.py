"""Data quality checks declared for each model."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swellhouse.plans.buoys import READING_KEY, REPORT_KEY, REPORT_MEASURES
from swellhouse.plans.catalog import Catalog
from swellhouse.plans.directions import DIRECTION_TYPES, PREFERENCE_LEVELS
from swellhouse.plans.facts import WAVE_MEASURES
from swellhouse.plans.indexes import BANDS
from swellhouse.plans.scoring import SWELL_INDEXES, WIND_INDEXES
from swellhouse.quality.checks import (
    Suite,
    accepted_values,
    not_null,
    build_range_checks,
    relationship,
    run_checks,
    unique,
    valid_angle,
)
from swellhouse.quality.rules import DAILY_RULES, HOURLY_RULES, REGISTRY_RULES
from swellhouse.runs import DEFAULT_AS_OF
from swellhouse.session import run_concurrently
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import SPOT_DAY_KEY, SPOT_HOUR_KEY, STATION_HOUR_KEY
from swellhouse.storage.warehouse import Warehouse

POSITION_COLUMNS = ("latitude", "longitude")
REQUIRED_WEATHER = ("air_temperature_c", "wind_speed_kmh", "wind_direction_deg")
REQUIRED_CHARACTERISTICS = (
    "break_type",
    "break_orientation_deg",
    "tide_preference",
    "difficulty",
    "source",
)
REQUIRED_STATION_COLUMNS = (*POSITION_COLUMNS, "distance_to_spot_km")
REQUIRED_LEVEL_COLUMNS = ("water_level_m", "datum", "units")
CONDITION_RANGE_COLUMNS = ("wind_direction_deg", *WAVE_MEASURES)
BUOY_RANGE_COLUMNS = tuple(
    name for code, name in REPORT_MEASURES.items() if code != "TEMP"
)

_LOCAL_HOUR_COLUMNS = (
    *SPOT_HOUR_KEY,
    "spot_name",
    "timezone",
    "local_observation_time",
    "local_date",
)

DECLARED_CHECKS: Suite = {
    "surf_spots": [
        unique("spot_id"),
        *not_null("spot_id", "spot_name", *POSITION_COLUMNS, "timezone"),
    ],
    "tide_stations": [
        unique("tide_station_id"),
        *not_null(
            "tide_station_id", "spot_id", "station_name", *REQUIRED_STATION_COLUMNS
        ),
        *REGISTRY_RULES,
    ],
    "stage_weather": [
        unique("id"),
        *not_null("ingested_at", *SPOT_HOUR_KEY, *POSITION_COLUMNS),
    ],
    "stage_marine": [
        unique("id"),
        *not_null("ingested_at", *SPOT_HOUR_KEY, *POSITION_COLUMNS),
    ],
    "stage_forecast_history": [
        unique("id"),
        *not_null(
            "ingested_at", *SPOT_HOUR_KEY, "forecast_horizon_days", *POSITION_COLUMNS
        ),
    ],
    "stage_daylight": [
        unique("id"),
        *not_null(
            "ingested_at",
            "spot_id",
            "observation_date",
            "timezone",
            "utc_offset",
            *POSITION_COLUMNS,
        ),
    ],
    "stage_tide_levels": [
        unique("id"),
        *not_null("ingested_at", *STATION_HOUR_KEY, *REQUIRED_LEVEL_COLUMNS),
    ],
    "stage_weather_history": not_null(
        *SPOT_HOUR_KEY, *POSITION_COLUMNS, *REQUIRED_WEATHER
    ),
    "stage_marine_history": not_null(
        *SPOT_HOUR_KEY,
        *POSITION_COLUMNS,
        "wave_height_m",
        "wave_direction_deg",
        "wave_period_s",
    ),
    "stage_buoy_readings": [
        unique(*READING_KEY),
        *not_null(*READING_KEY, "spot_id", *POSITION_COLUMNS, "ingested_at"),
    ],
    "stage_heat_results": [
        unique("page_id", "record_number"),
        *not_null("event_id", "event_name", "surfer_name"),
    ],
    "surf_conditions": [
        unique(*SPOT_HOUR_KEY),
        relationship("spot_id", "surf_spots"),
        *not_null(*_LOCAL_HOUR_COLUMNS, *WAVE_MEASURES),
        *build_range_checks(*CONDITION_RANGE_COLUMNS),
    ],
    "forecast_evolution": [
        relationship("spot_id", "surf_spots"),
        *not_null(*SPOT_HOUR_KEY, "forecast_horizon_days", "spot_name", "country"),
    ],
    "buoy_wave_conditions": [
        unique(*SPOT_HOUR_KEY),
        *not_null(*REPORT_KEY, "variable_count"),
        *build_range_checks(*BUOY_RANGE_COLUMNS),
    ],
    "spot_dimension": [
        unique("spot_id"),
        relationship("spot_id", "surf_spots"),
        *not_null("spot_id", "spot_name", *REQUIRED_CHARACTERISTICS),
        valid_angle("break_orientation_deg"),
    ],
    "direction_window_dimension": [
        relationship("spot_id", "spot_dimension"),
        *not_null(
            "spot_id",
            "direction_type",
            "direction_min_deg",
            "direction_max_deg",
            "preference_level",
            "source",
        ),
        accepted_values("direction_type", DIRECTION_TYPES),
        accepted_values("preference_level", PREFERENCE_LEVELS),
        valid_angle("direction_min_deg"),
        valid_angle("direction_max_deg"),
    ],
    "hourly_fact": [
        unique(*SPOT_HOUR_KEY),
        relationship("spot_id", "spot_dimension"),
        *not_null(
            *_LOCAL_HOUR_COLUMNS,
            *WIND_INDEXES,
            *SWELL_INDEXES,
            "size_index",
            "tide_position",
            "tide_index",
        ),
        *not_null("surf_index", "surf_quality_band"),
        accepted_values("surf_quality_band", BANDS),
        *HOURLY_RULES,
    ],
    "daily_fact": [
        unique(*SPOT_DAY_KEY),
        relationship("spot_id", "spot_dimension"),
        *not_null(
            *SPOT_DAY_KEY,
            "spot_name",
            "timezone",
            "forecast_date",
            "best_hour",
            "best_surf_index",
        ),
        *not_null(
            "surf_index_avg", "surf_index_min", "surf_index_max", "surf_quality_band"
        ),
        *not_null("scored_hours", *(f"{band.lower()}_hours" for band in BANDS)),
        accepted_values("surf_quality_band", BANDS),
        *DAILY_RULES,
    ],
    "historical_fact": [
        relationship("spot_id", "surf_spots"),
        *not_null(*SPOT_HOUR_KEY, "spot_name", *REQUIRED_WEATHER, *WAVE_MEASURES),
    ],
}


def get_declared_checks(*model_names: str) -> Suite:
    """Return the declared checks for the given models, skipping models that have none."""
    return {
        name: DECLARED_CHECKS[name] for name in model_names if name in DECLARED_CHECKS
    }


def declared_check_suite(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run every declared check on every model, store the failing rows, and return one row per check."""
    models = Catalog(RawTables(spark, data_dir, warehouse_dir).deduplicated(), as_of)
    reused_model_chains = [
        ["hourly_fact", "daily_fact"],
        ["stage_buoy_readings", "buoy_wave_conditions"],
        ["stage_heat_results"],
        ["surf_conditions"],
        ["forecast_evolution"],
        ["historical_fact"],
    ]
    run_concurrently(
        spark, *(partial(models.materialize, *chain) for chain in reused_model_chains)
    )
    return run_checks(
        models, DECLARED_CHECKS, Warehouse(spark, warehouse_dir), "declared_check_suite"
    )
