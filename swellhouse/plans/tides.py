"""Derive each spot's hourly water level, rate and phase from station time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, desc_nulls_last, lag, when

from swellhouse.functions.columns import Expression, as_column
from swellhouse.functions.times import hour_start
from swellhouse.operators.frames import with_columns
from swellhouse.operators.keyed import get_first_per_key
from swellhouse.operators.series import Next, Previous, Series
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import (
    LOAD_ORDER,
    SPOT_HOUR_KEY,
    STATION_HOUR_KEY,
    TIDE_LEVELS,
    TIDE_STATIONS,
)

STABLE_RATE_M_PER_HOUR = 0.01

TURN_STRUCT = (
    "struct(observation_time AS time, water_level_m AS level, tide_phase AS phase)"
)

# Water level normalized between the surrounding turning points: 0 at the lower one and 1 at the higher.
TIDE_POSITION_SQL = """
    CASE WHEN water_level_m IS NOT NULL AND previous_turn.level <> next_turn.level THEN
        least(1D, greatest(0D, (water_level_m - least(previous_turn.level, next_turn.level))
            / abs(next_turn.level - previous_turn.level)))
    END"""


def get_earliest_samples(levels: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the earliest sample per station, UTC hour and `extra_keys`, with its original timestamp as `sampled_at`.

    `levels` need not be deduplicated: a single sort selects both the earliest sample and its latest version.
    """
    by_hour = with_columns(
        levels,
        sampled_at="observation_time",
        observation_time=hour_start("observation_time"),
    )
    return get_first_per_key(
        by_hour,
        [*STATION_HOUR_KEY, *extra_keys],
        ["sampled_at", *map(desc, LOAD_ORDER)],
    )


def downsample_to_hourly(levels: DataFrame) -> DataFrame:
    """Return the earliest sample per station and UTC hour, with its timestamp truncated to the hour."""
    return get_earliest_samples(levels).select(
        *STATION_HOUR_KEY, "water_level_m", "datum", "units"
    )


def tide_phase(rate: Expression) -> Column:
    """Classify a rate in metres per hour as RISING, FALLING or STABLE, or UNKNOWN if it is null."""
    rate = as_column(rate)
    return (
        when(rate.isNull(), "UNKNOWN")
        .when(rate > STABLE_RATE_M_PER_HOUR, "RISING")
        .when(rate < -STABLE_RATE_M_PER_HOUR, "FALLING")
        .otherwise("STABLE")
    )


def with_rate_and_phase(
    hourly_levels: DataFrame, partition_column: str = "tide_station_id"
) -> DataFrame:
    """Add the level change since the same station's row exactly one hour earlier, and the resulting phase.

    Each row is duplicated into the following hour, so no task needs a station's whole series. The result
    is partitioned by `partition_column` and hour; each station must map to a single value of that column.
    """
    exploded = with_columns(hourly_levels, hours_later="explode(array(0, 1))")
    exploded = with_columns(
        exploded, observation_time="observation_time + hours_later * INTERVAL 1 HOUR"
    )
    hour_window = Window.partitionBy(partition_column, "observation_time").orderBy(
        "tide_station_id", desc("hours_later")
    )
    previous_level = when(
        lag("tide_station_id").over(hour_window) == col("tide_station_id"),
        lag("water_level_m").over(hour_window),
    )
    rates = exploded.withColumn(
        "tide_rate_m_per_hour", col("water_level_m") - previous_level
    )
    original_rows = rates.filter("hours_later = 0").drop("hours_later")
    return original_rows.withColumn("tide_phase", tide_phase("tide_rate_m_per_hour"))


def read_station_periods(raw: RawTables) -> DataFrame:
    return raw.read(TIDE_STATIONS).select(
        "tide_station_id", "spot_id", "valid_from", "valid_to"
    )


def station_precedence_order() -> list[Column | str]:
    """Return the sort order that ranks stations valid for the same spot at the same time."""
    return [desc_nulls_last("valid_from"), "tide_station_id"]


def filter_to_validity_period(
    hourly_levels: DataFrame, periods: DataFrame
) -> DataFrame:
    """Filter hourly levels to their station's validity period and add the period's columns."""
    return (
        hourly_levels.join(periods, "tide_station_id")
        .filter("valid_from IS NULL OR valid_from <= observation_time")
        .filter("valid_to IS NULL OR observation_time < valid_to")
    )


def get_valid_hourly_levels(raw: RawTables) -> DataFrame:
    """Return the hourly levels within their station's validity period, with the station's `spot_id`."""
    return filter_to_validity_period(
        downsample_to_hourly(raw.read(TIDE_LEVELS)), read_station_periods(raw)
    )


def build_spot_tides(raw: RawTables) -> DataFrame:
    """Build each spot's tide from the station valid at each hour, preferring the latest `valid_from` on overlap."""
    rates = with_rate_and_phase(get_valid_hourly_levels(raw), "spot_id")
    return get_first_per_key(rates, SPOT_HOUR_KEY, station_precedence_order()).select(
        *SPOT_HOUR_KEY,
        "tide_station_id",
        "water_level_m",
        "tide_rate_m_per_hour",
        "tide_phase",
    )


def with_turn_flag(hours: DataFrame, series: Series) -> DataFrame:
    """Add `is_turn`: true if the tide is rising or falling and its next movement, however much later, is the reverse."""
    direction_sql = "CASE WHEN tide_phase IN ('RISING', 'FALLING') THEN tide_phase END"
    scanned = series.scan(hours, next_movement=Next(direction_sql))
    return with_columns(
        scanned, is_turn=f"coalesce({direction_sql} <> next_movement, false)"
    ).drop("next_movement")


def find_turning_points(hours: DataFrame, series: Series) -> DataFrame:
    """Find the high and low tides in hourly rows that have a water level and a phase."""
    rising_or_falling = hours.filter("tide_phase IN ('RISING', 'FALLING')").select(
        *series.key, "observation_time", "water_level_m", "tide_phase"
    )
    return (
        with_turn_flag(rising_or_falling, series)
        .filter("is_turn")
        .selectExpr(
            *series.key,
            "observation_time AS turning_time",
            "water_level_m AS turning_level",
            "IF(tide_phase = 'RISING', 'HIGH', 'LOW') AS turning_kind",
        )
    )


def with_surrounding_turns(hours: DataFrame, series: Series) -> DataFrame:
    """Add `previous_turn`, which may be the current row, and `next_turn`."""
    turn_sql = f"CASE WHEN is_turn THEN {TURN_STRUCT} END"
    scanned = series.scan(
        with_turn_flag(hours, series),
        previous_turn=Previous(turn_sql),
        next_turn=Next(turn_sql),
    )
    return with_columns(
        scanned, previous_turn=f"coalesce({turn_sql}, previous_turn)"
    ).drop("is_turn")


def with_cycle_position(hours: DataFrame, series: Series) -> DataFrame:
    """Add the surrounding turning points and the `tide_position` between them."""
    return with_columns(
        with_surrounding_turns(hours, series), tide_position=TIDE_POSITION_SQL
    )


def tide_hourly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Downsample tide time series of any frequency to one level per station and hour."""
    return downsample_to_hourly(
        RawTables(spark, data_dir, warehouse_dir).read(TIDE_LEVELS)
    )


def tide_rate_phase(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each spot's hourly level, rate and phase. Rates are not computed across gaps or station changes."""
    return build_spot_tides(RawTables(spark, data_dir, warehouse_dir))
