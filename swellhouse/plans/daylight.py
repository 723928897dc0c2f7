"""Local time conversion, daylight flags and the expected hours of a complete local day."""

from pyspark.sql import DataFrame, SparkSession

from swellhouse.functions.times import local_day_start, to_local_time
from swellhouse.operators.frames import (
    with_columns,
    with_columns_evaluated_once,
    join_lookup,
)
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import (
    DAYLIGHT_DAYS,
    SPOT_DAY_KEY,
    SPOT_HOUR_KEY,
    SURF_SPOTS,
    WEATHER_HOURS,
)

LIGHT_TIMES = ("first_light", "sunrise", "sunset", "last_light")
LIGHT_COLUMNS = (
    *LIGHT_TIMES,
    *(f"{name}_local" for name in LIGHT_TIMES),
    "is_daylight",
    "is_surfable_light",
)


def build_local_days(raw: RawTables) -> DataFrame:
    """Build one row per spot and local date, with daylight times in UTC and local time.

    `expected_times` lists the timestamps from first to last light that are a whole number of elapsed
    hours after local midnight, so DST transition days are 23 or 25 hours long.
    """
    days_df = (
        raw.current(DAYLIGHT_DAYS)
        .selectExpr("spot_id", "observation_date AS local_date", *LIGHT_TIMES)
        .join(raw.read(SURF_SPOTS).select("spot_id", "timezone"), "spot_id")
    )
    days_df = with_columns(
        days_df,
        **{f"{name}_local": to_local_time(name, "timezone") for name in LIGHT_TIMES},
        day_start=local_day_start("local_date", "timezone"),
        day_end=local_day_start("date_add(local_date, 1)", "timezone"),
    )
    expected_times_expr = """filter(sequence(day_start, day_end, INTERVAL 1 HOUR),
        hour -> hour + INTERVAL 1 HOUR <= day_end AND hour >= first_light AND hour <= last_light)"""
    return with_columns_evaluated_once(
        days_df, expected_times=expected_times_expr
    ).drop("timezone", "day_start", "day_end")


def get_expected_spot_hours(raw: RawTables) -> DataFrame:
    return build_local_days(raw).selectExpr(
        *SPOT_DAY_KEY, "explode(expected_times) AS observation_time"
    )


def with_daylight(hours_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Add local time, the `build_local_days` columns and both light flags. `hours_df` needs a `timezone` column."""
    local_time = to_local_time("observation_time", "timezone")
    local_hours_df = with_columns(
        hours_df, local_observation_time=local_time, local_date=local_time.cast("date")
    )
    return with_columns(
        join_lookup(local_hours_df, days_df, SPOT_DAY_KEY, "left"),
        is_daylight="coalesce(local_observation_time BETWEEN sunrise_local AND sunset_local, false)",
        is_surfable_light=(
            "coalesce(local_observation_time BETWEEN first_light_local AND last_light_local, false)"
        ),
    )


def local_light_flags(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each weather hour in its spot's local time, with daylight and surfable-light flags."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    hours_df = (
        raw.read(WEATHER_HOURS)
        .select(*SPOT_HOUR_KEY)
        .distinct()
        .join(raw.read(SURF_SPOTS), "spot_id")
    )
    return with_daylight(hours_df, build_local_days(raw)).select(
        *SPOT_HOUR_KEY, "local_observation_time", "local_date", *LIGHT_COLUMNS
    )


def expected_hours(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the surfable-light hours expected for each spot and local day, whether or not a forecast exists."""
    return get_expected_spot_hours(RawTables(spark, data_dir, warehouse_dir))
