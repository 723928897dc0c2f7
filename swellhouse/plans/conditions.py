"""Unified conditions: weather, marine, tide and daylight data in one row per spot and hour.

The steps are separate functions so that each model joins only what it needs. No join uses a
broadcast hint, because the spot tables grow with the data: Spark broadcasts them while their
measured size allows it, and otherwise shuffles them and splits skewed partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from swellhouse.operators.frames import join_lookup
from swellhouse.operators.series import Series, estimate_distinct_count
from swellhouse.plans import staging, tides
from swellhouse.plans.daylight import LIGHT_COLUMNS, build_local_days, with_daylight
from swellhouse.plans.directions import with_shore_wind, with_swell_alignment
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import (
    DIRECTION_WINDOWS,
    MARINE_HOURS,
    SPOT_HOUR_KEY,
    SPOT_PROFILES,
    SURF_SPOTS,
)

WEATHER_MEASURES = (
    "air_temperature_c",
    "precipitation_mm",
    "cloud_cover_pct",
    "visibility_m",
    "wind_speed_kmh",
    "wind_direction_deg",
    "wind_gusts_kmh",
)
SEA_MEASURES = (
    *(
        f"{wave_type}_{measure}"
        for wave_type in ("wave", "wind_wave", "swell")
        for measure in ("height_m", "direction_deg", "period_s", "peak_period_s")
    ),
    "sea_surface_temperature_c",
)
SHORE_WIND_COLUMNS = (
    "offshore_wind_direction_deg",
    "wind_relative_angle_deg",
    "wind_condition",
)
TIDE_COLUMNS = ("water_level_m", "tide_rate_m_per_hour", "tide_phase")
CYCLE_COLUMNS = (
    *SPOT_HOUR_KEY,
    "water_level_m",
    "previous_turn.time AS previous_turning_time",
    "previous_turn.level AS previous_turning_level",
    "next_turn.time AS next_turning_time",
    "next_turn.level AS next_turning_level",
    "tide_position",
)


def join_forecast_hours(raw: RawTables) -> DataFrame:
    """Inner join the weather and marine forecasts on spot and hour.

    Both sides are already partitioned by the join key (stored tables by bucketing, landed logs
    during staging), so the sort-merge join needs no shuffle.
    """
    weather_df = staging.weather(raw).selectExpr(*SPOT_HOUR_KEY, *WEATHER_MEASURES)
    return weather_df.join(
        staging.marine(raw).selectExpr(*SPOT_HOUR_KEY, *SEA_MEASURES).hint("merge"),
        list(SPOT_HOUR_KEY),
    )


def join_forecast_and_tide_hours(raw: RawTables) -> DataFrame:
    """Left join tide data to `join_forecast_hours`. Both sides have the same partitioning and sort order."""
    tide_df = tides.build_spot_tides(raw).select(*SPOT_HOUR_KEY, *TIDE_COLUMNS)
    return join_forecast_hours(raw).join(
        tide_df.hint("merge"), list(SPOT_HOUR_KEY), "left"
    )


def get_spots_with_profiles(raw: RawTables) -> DataFrame:
    """Inner join the registered spots with their profiles."""
    return raw.read(SURF_SPOTS).join(raw.read(SPOT_PROFILES), "spot_id")


def with_spot_columns(hours_df: DataFrame, raw: RawTables) -> DataFrame:
    """Add spot and profile columns, dropping rows for spots without a profile."""
    return join_lookup(hours_df, get_spots_with_profiles(raw), ["spot_id"])


def build_spot_hours(raw: RawTables) -> DataFrame:
    """Build the unified conditions without the tide, daylight and derived direction columns."""
    return with_spot_columns(join_forecast_hours(raw), raw)


def get_spot_series(raw: RawTables) -> Series:
    """Return the hourly series per spot. Its length is bounded by the distinct hours in the marine forecasts."""
    return Series(
        ["spot_id"],
        ["observation_time"],
        estimate_distinct_count(raw.read(MARINE_HOURS), "observation_time"),
    )


def build_unified_conditions(raw: RawTables) -> DataFrame:
    hours_df = with_swell_alignment(
        join_forecast_and_tide_hours(raw),
        raw.read(DIRECTION_WINDOWS),
        get_spot_series(raw).longest,
    )
    return with_daylight(
        with_shore_wind(with_spot_columns(hours_df, raw)), build_local_days(raw)
    ).selectExpr(
        *SPOT_HOUR_KEY,
        "spot_name",
        "timezone",
        *WEATHER_MEASURES,
        "break_orientation_deg",
        *SEA_MEASURES,
        *SHORE_WIND_COLUMNS,
        "swell_direction_alignment_deg",
        "local_observation_time",
        "local_date",
        *TIDE_COLUMNS,
        *LIGHT_COLUMNS,
    )


def surf_conditions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return weather, marine, tide and daylight data per spot and hour (day and night), in UTC and local time.

    Each row requires both forecasts and a spot profile. Missing tide, daylight or direction windows yield nulls.
    """
    return build_unified_conditions(RawTables(spark, data_dir, warehouse_dir))


def wind_shore_classes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify each spot's hourly wind as offshore, cross-shore or onshore."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    hours_df = staging.weather(raw).join(raw.read(SPOT_PROFILES), "spot_id")
    return with_shore_wind(hours_df).select(*SPOT_HOUR_KEY, *SHORE_WIND_COLUMNS)


def swell_alignment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the angle between each hour's swell direction and the spot's nearest swell window centre."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    hours_df = staging.marine(raw).select(*SPOT_HOUR_KEY, "swell_direction_deg")
    return with_swell_alignment(
        hours_df, raw.read(DIRECTION_WINDOWS), get_spot_series(raw).longest
    )


def tide_turning_points(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find each spot's high and low tides in its hourly conditions."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    return tides.find_turning_points(
        with_spot_columns(join_forecast_and_tide_hours(raw), raw), get_spot_series(raw)
    )


def tide_cycle_position(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each hour's position between the surrounding low and high tides, from 0 to 1."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    hours_df = with_spot_columns(join_forecast_and_tide_hours(raw), raw).select(
        *SPOT_HOUR_KEY, *TIDE_COLUMNS
    )
    return tides.with_cycle_position(hours_df, get_spot_series(raw)).selectExpr(
        *CYCLE_COLUMNS
    )
