"""The hourly and daily fact tables, and the completeness check that excludes incomplete local days."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, size, struct

from swellhouse.functions import times
from swellhouse.operators.frames import with_columns
from swellhouse.plans.daylight import LIGHT_TIMES, build_local_days, with_daylight
from swellhouse.plans.directions import with_shore_wind
from swellhouse.plans.indexes import BANDS, round_index, quality_band
from swellhouse.plans.scoring import SWELL_INDEXES, WIND_INDEXES, scored_hours
from swellhouse.runs import DEFAULT_AS_OF, HORIZON_DAYS
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import SPOT_DAY_KEY, SPOT_HOUR_KEY

WAVE_MEASURES = (
    "wave_height_m",
    "wave_direction_deg",
    "wave_period_s",
    "swell_height_m",
    "swell_direction_deg",
    "swell_period_s",
)
WIND_MEASURES = ("wind_speed_kmh", "wind_direction_deg", "wind_gusts_kmh")

# An expected hour is usable only if none of these is null.
REQUIRED_COLUMNS = (
    *LIGHT_TIMES,
    *WAVE_MEASURES,
    *WIND_MEASURES,
    "sea_surface_temperature_c",
    "water_level_m",
    "tide_rate_m_per_hour",
    "surf_index",
    "size_index",
)

HOURLY_FACT_COLUMNS = (
    *SPOT_HOUR_KEY,
    "spot_name",
    "timezone",
    "local_observation_time",
    "local_date",
    *WAVE_MEASURES,
    *WIND_MEASURES,
    "wind_condition",
    "sea_surface_temperature_c",
    "water_level_m",
    "tide_phase",
    "is_daylight",
    *WIND_INDEXES,
    *SWELL_INDEXES,
    "size_index",
    "tide_position",
    "tide_index",
    "surf_index",
    "surf_quality_band",
    "last_reliable_tide_observation_time",
)

# A published hour shares its local day with an hour in the horizon, so it is at most this many hours outside it.
_MAX_HOURS_PER_DAY = 27

_USABLE_COUNTS = {
    "hours_usable": "count_if(is_usable)",
    "hours_usable_in_light": "count_if(is_usable AND is_surfable_light)",
}
_IS_COMPLETE = "hours_in_horizon = hours_expected AND hours_usable = hours_expected AND hours_usable_in_light > 0"


def _get_horizon_bounds(
    as_of: date | Column, margin_hours: int = 0
) -> tuple[Column, Column]:
    """Return the UTC bounds [start, end) of the publishing horizon, padded by `margin_hours` on each side."""
    start = lit(as_of).cast("timestamp_ntz")
    return start - times.hours(margin_hours), start + times.hours(
        24 * HORIZON_DAYS + margin_hours
    )


def get_earliest_publish_time(as_of: date) -> datetime:
    """Return a lower bound on the observation times in the fact tables for `as_of`."""
    return datetime.combine(as_of, time()) - timedelta(hours=_MAX_HOURS_PER_DAY)


def _build_expected_days(raw: RawTables, as_of: date | Column) -> DataFrame:
    start, end = _get_horizon_bounds(as_of)
    times_in_horizon = F.filter(
        "expected_times", lambda hour: (hour >= start) & (hour < end)
    )
    return with_columns(
        build_local_days(raw),
        hours_expected="bigint(size(expected_times))",
        hours_in_horizon=size(times_in_horizon).cast("long"),
    )


def _build_candidate_hours(scored_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Join daylight times and daily hour counts to scored hours, and flag the usable expected hours."""
    has_measures = " AND ".join(
        f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS if name not in LIGHT_TIMES
    )
    has_light_times = " AND ".join(f"{name} IS NOT NULL" for name in LIGHT_TIMES)
    # Check for nulls before the join so that measures unused downstream are pruned from the shuffle.
    hours_df = with_daylight(with_columns(scored_df, is_measured=has_measures), days_df)
    return with_columns(
        hours_df,
        is_usable=f"array_contains(expected_times, observation_time) AND is_measured AND {has_light_times}",
    )


def published_hours(
    raw: RawTables,
    as_of: date | Column,
    scored_df: DataFrame | None = None,
    min_as_of: date | None = None,
) -> DataFrame:
    """Build the hourly fact table: the surfable-light hours of complete days within the `as_of` horizon.

    Completeness is checked with a window over each spot and day, so scoring runs only once. Pass
    `scored_df` to reuse an existing `scored_hours` result. `as_of` may also be a column expression
    based on `spot_id`, in which case `min_as_of` must be the earliest date it evaluates to.
    """
    bounds = _get_horizon_bounds(as_of, _MAX_HOURS_PER_DAY)
    start_time = get_earliest_publish_time(min_as_of or as_of)
    in_bounds = col("observation_time").between(*bounds)
    days_df = _build_expected_days(raw.between(start_time), as_of)
    days_df = days_df.filter(
        col("local_date").between(*(bound.cast("date") for bound in bounds))
    )
    candidates_df = _build_candidate_hours(
        (
            scored_hours(raw, in_bounds, start_time)
            if scored_df is None
            else scored_df.filter(in_bounds)
        ),
        days_df,
    ).filter(
        """hours_in_horizon = hours_expected
        AND (is_surfable_light OR array_contains(expected_times, observation_time))"""
    )
    day_window = Window.partitionBy(*SPOT_DAY_KEY)
    with_counts_df = candidates_df.withColumns(
        {name: F.expr(expr).over(day_window) for name, expr in _USABLE_COUNTS.items()}
    )
    complete_df = with_counts_df.filter(f"is_surfable_light AND {_IS_COMPLETE}")
    return with_shore_wind(complete_df).selectExpr(*HOURLY_FACT_COLUMNS)


def max_by_index(index_col: str, tiebreak_col: str, *columns: str) -> Column:
    """Aggregate to a struct of `columns` from the row with the highest index, breaking ties by lowest `tiebreak_col`."""
    return min_by(struct(*columns), struct(-round_index(index_col), tiebreak_col))


def summarise_days(hours_df: DataFrame) -> DataFrame:
    """Roll up the hourly fact table to daily grain. The quality band is based on the day's mean indexes."""
    mean_columns = {
        "avg_wave_height_m": "wave_height_m",
        "avg_swell_height_m": "swell_height_m",
        "avg_swell_period_s": "swell_period_s",
        "avg_wind_speed_kmh": "wind_speed_kmh",
        "avg_tide_level_m": "water_level_m",
    }
    score_exprs = {
        **{
            f"{name}_index_avg": f"avg({name}_index)"
            for name in ("surf", "swell", "wind", "tide")
        },
        "surf_index_min": "min(surf_index)",
        "surf_index_max": "max(surf_index)",
        "scored_hours": "count(surf_index)",
        **{
            f"{band.lower()}_hours": f"count_if(surf_quality_band = '{band}')"
            for band in reversed(BANDS)
        },
    }
    days_df = hours_df.groupBy(*SPOT_DAY_KEY, "spot_name", "timezone").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in score_exprs.items()),
        *(
            F.expr(f"avg({measure}) AS {name}")
            for name, measure in mean_columns.items()
        ),
        max_by_index(
            "surf_index",
            "local_observation_time",
            "local_observation_time",
            "surf_index",
        ).alias("best"),
    )
    return with_columns(
        days_df, surf_quality_band=quality_band("surf_index_avg", "{}_index_avg")
    ).selectExpr(
        *SPOT_DAY_KEY,
        "spot_name",
        "timezone",
        "local_date AS forecast_date",
        *score_exprs,
        "best.local_observation_time AS best_hour",
        "best.surf_index AS best_surf_index",
        *mean_columns,
        "surf_quality_band",
    )


def complete_days(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Report whether each local day is complete and publishable, with its expected, in-horizon and usable hour counts."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    days_df = _build_expected_days(raw, as_of)
    counts_df = (
        _build_candidate_hours(scored_hours(raw), days_df)
        .groupBy(*SPOT_DAY_KEY)
        .agg(*(F.expr(expr).alias(name) for name, expr in _USABLE_COUNTS.items()))
    )
    return (
        days_df.filter("hours_expected > 0")
        .join(counts_df, list(SPOT_DAY_KEY), "left")
        .fillna(0, list(_USABLE_COUNTS))
        .selectExpr(
            *SPOT_DAY_KEY,
            "hours_expected",
            "hours_in_horizon",
            "hours_usable",
            f"{_IS_COMPLETE} AS is_complete",
        )
    )
