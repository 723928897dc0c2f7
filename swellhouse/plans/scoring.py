"""Apply the scoring rules to every hour of every spot that has scoring thresholds."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from swellhouse.operators.frames import with_columns
from swellhouse.operators.series import SeriesMax, Series
from swellhouse.plans import indexes
from swellhouse.plans.conditions import build_spot_hours, with_spot_columns
from swellhouse.plans.directions import with_direction_scores
from swellhouse.plans.tide_bounds import build_tide_cycles
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import DIRECTION_WINDOWS, SPOT_HOUR_KEY

WIND_INDEXES = ("wind_speed_index", "wind_direction_index", "wind_index")
SWELL_INDEXES = (
    "swell_height_index",
    "swell_period_index",
    "calculated_swell_direction_index",
    "swell_index",
)

HAS_THRESHOLDS = "scoring IS NOT NULL"


def with_swell_and_wind(hours: DataFrame, raw: RawTables) -> DataFrame:
    """Filter hourly rows to spots with thresholds and add all swell and wind indexes."""
    direction_scored_hours = with_direction_scores(
        hours.filter(HAS_THRESHOLDS), raw.read(DIRECTION_WINDOWS)
    )
    return indexes.with_swell_indexes(indexes.with_wind_indexes(direction_scored_hours))


def with_tide_indexes(cycles: DataFrame, series: Series, raw: RawTables) -> DataFrame:
    """Filter tide cycles to spots with thresholds and add the tide index and last reliable tide time."""
    hours = with_spot_columns(cycles, raw).filter(HAS_THRESHOLDS)
    return series.scan(
        with_columns(hours, tide_index=indexes.tide_index()),
        last_reliable_tide_observation_time=SeriesMax(
            "IF(tide_index IS NULL, NULL, observation_time)"
        ),
    )


def with_surf_indexes(hours: DataFrame, raw: RawTables) -> DataFrame:
    """Add the remaining indexes and the quality band to hourly rows that already have a tide index."""
    component_scores = with_swell_and_wind(hours, raw)
    combined_scores = with_columns(
        component_scores,
        size_index=indexes.size_index(),
        surf_index=indexes.surf_index(),
    )
    return with_columns(combined_scores, surf_quality_band=indexes.quality_band())


def build_tide_scored_hours(
    raw: RawTables, since: datetime | None = None, key_filter: Column | None = None
) -> DataFrame:
    """Build tide cycles for spots with thresholds, adding the tide index and last reliable tide time."""
    return with_tide_indexes(*build_tide_cycles(raw, since, key_filter), raw)


def scored_hours(
    raw: RawTables, key_filter: Column | None = None, since: datetime | None = None
) -> DataFrame:
    """Return every hour with all indexes and its quality band, including nights and incomplete days.

    `key_filter` selects hours by key. When it is given, tide cycles are computed from keys and water levels
    alone, and weather and marine measures are read only for matching hours. If none of those precedes `since`,
    older history is not read, and a last reliable tide time before `since` may be null.
    """
    hours = (
        build_tide_scored_hours(raw)
        if key_filter is None
        else build_tide_scored_hours(raw, since, key_filter).filter(key_filter)
    )
    return with_surf_indexes(hours, raw)


def direction_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score swell and wind direction against the spot's direction windows, returning two rows per hour."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    return with_direction_scores(
        build_spot_hours(raw), raw.read(DIRECTION_WINDOWS)
    ).selectExpr(
        *SPOT_HOUR_KEY,
        """stack(2, 'SWELL', swell_direction_deg, swell_direction_score,
            'WIND', wind_direction_deg, wind_direction_score)
            AS (direction_type, direction_deg, direction_score)""",
    )


def wind_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score each hour's wind by speed and direction."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    return with_swell_and_wind(build_spot_hours(raw), raw).select(
        *SPOT_HOUR_KEY, *WIND_INDEXES
    )


def swell_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score each hour's swell by height, period and direction."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    return with_swell_and_wind(build_spot_hours(raw), raw).select(
        *SPOT_HOUR_KEY, *SWELL_INDEXES
    )


def size_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score how well each hour's overall wave height suits the spot."""
    hours = build_spot_hours(RawTables(spark, data_dir, warehouse_dir)).filter(
        HAS_THRESHOLDS
    )
    return hours.select(
        *SPOT_HOUR_KEY, "wave_height_m", indexes.size_index().alias("size_index")
    )


def tide_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each hour's tide position and index, plus the spot's latest hour with a non-null tide index."""
    return build_tide_scored_hours(RawTables(spark, data_dir, warehouse_dir)).select(
        *SPOT_HOUR_KEY,
        "tide_position",
        "tide_index",
        "last_reliable_tide_observation_time",
    )


def surf_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each hour's three component indexes, surf index and quality band."""
    return scored_hours(RawTables(spark, data_dir, warehouse_dir)).select(
        *SPOT_HOUR_KEY,
        "swell_index",
        "wind_index",
        "tide_index",
        "surf_index",
        "surf_quality_band",
    )
