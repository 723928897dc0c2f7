"""Staging models: the latest records of each append-only raw table, with standard unit-suffixed column names.

No filters or conversions are applied, and rows for unregistered spots are retained.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from swellhouse.sources import schemas
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import Table

STANDARD_NAMES = {**schemas.WEATHER_VARIABLES, **schemas.MARINE_VARIABLES}

_POSITION_COLUMNS = ("latitude", "longitude")


def alias_to_standard_names(columns: Iterable[str]) -> list[str]:
    """Return select expressions that rename provider variables and pass other columns through."""
    return [
        f"{name} AS {STANDARD_NAMES[name]}" if name in STANDARD_NAMES else name
        for name in columns
    ]


def _stage_log(raw: RawTables, table: Table, *columns: str) -> DataFrame:
    return raw.current(table).selectExpr(
        *table.key, "id", *alias_to_standard_names(columns), "ingested_at"
    )


def weather(raw: RawTables) -> DataFrame:
    return _stage_log(
        raw,
        schemas.WEATHER_HOURS,
        *_POSITION_COLUMNS,
        "elevation",
        *schemas.WEATHER_VARIABLES,
    )


def marine(raw: RawTables) -> DataFrame:
    return _stage_log(
        raw,
        schemas.MARINE_HOURS,
        *_POSITION_COLUMNS,
        "elevation",
        *schemas.MARINE_VARIABLES,
    )


def earlier_forecasts(raw: RawTables) -> DataFrame:
    return _stage_log(
        raw, schemas.FORECAST_HISTORY, *_POSITION_COLUMNS, *schemas.FORECAST_VARIABLES
    )


def daylight(raw: RawTables) -> DataFrame:
    columns = (
        "timezone",
        "utc_offset",
        *_POSITION_COLUMNS,
        *schemas.SUN_TIMES,
        "day_length_seconds",
    )
    return _stage_log(raw, schemas.DAYLIGHT_DAYS, *columns)


def tide_levels(raw: RawTables) -> DataFrame:
    return _stage_log(raw, schemas.TIDE_LEVELS, "water_level_m", "datum", "units")


def stage_weather(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest weather forecast for each spot and hour."""
    return weather(RawTables(spark, data_dir, warehouse_dir))


def stage_marine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest marine forecast for each spot and hour."""
    return marine(RawTables(spark, data_dir, warehouse_dir))


def stage_forecast_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return historical forecasts, one row per spot, hour and forecast horizon."""
    return earlier_forecasts(RawTables(spark, data_dir, warehouse_dir))


def stage_daylight(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest sun times for each spot and local date."""
    return daylight(RawTables(spark, data_dir, warehouse_dir))


def stage_tide_levels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest predicted water level for each station and timestamp."""
    return tide_levels(RawTables(spark, data_dir, warehouse_dir))
