"""Compute tide positions from a start time onward without scanning the full history.

An hour's position needs the previous turning point, however old it is. Whether an hour is a turning point
depends only on later hours, so those detected after any start time are exact, and at most one per spot
can be missing. A one-day lookback finds it for most spots. Only spots with a gap in that day are
searched further back, with a lookback window that grows by a factor of four on each pass.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from swellhouse.functions.times import timestamp_literal
from swellhouse.operators.frames import with_columns, union_all
from swellhouse.operators.series import Series
from swellhouse.plans import tides
from swellhouse.plans.conditions import (
    CYCLE_COLUMNS,
    TIDE_COLUMNS,
    join_forecast_hours,
    get_spot_series,
    join_forecast_and_tide_hours,
    with_spot_columns,
)
from swellhouse.runs import DEFAULT_AS_OF
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import MARINE_HOURS, SPOT_HOUR_KEY
from swellhouse.storage.scratch import checkpoint, materialize

INITIAL_LOOKBACK = timedelta(days=1)
LOOKBACK_GROWTH_FACTOR = 4

# Up to this length, reading the full history in one pass is cheaper than a lookback search.
SHORT_HISTORY_THRESHOLD = timedelta(days=8)

_MIN_TIMESTAMP = datetime.min + timedelta(hours=1)


def _read_tide_hours(
    raw: RawTables, start: datetime, end: datetime = datetime.max
) -> DataFrame:
    """Return the conditions' key and tide columns in [start, end). The preceding hour is read to compute the rate."""
    hours = join_forecast_and_tide_hours(raw.between(start - timedelta(hours=1), end))
    return hours.filter(col("observation_time") >= timestamp_literal(start)).select(
        *SPOT_HOUR_KEY, *TIDE_COLUMNS
    )


def _find_earlier_turns(
    raw: RawTables, unresolved: DataFrame, end: datetime
) -> list[DataFrame]:
    """Find each spot's last hour before `end` with the given `tide_phase`, as the struct `earlier_turn`.

    Each lookback window is read only for the spots that had no match in the more recent windows.
    """
    turn_dfs, lookback = [], INITIAL_LOOKBACK
    while (
        end > _MIN_TIMESTAMP
        and not unresolved.isEmpty()
        and raw.reaches_before(MARINE_HOURS, end)
    ):
        lookback = min(lookback * LOOKBACK_GROWTH_FACTOR, end - _MIN_TIMESTAMP)
        hours = _read_tide_hours(raw.of_spots(unresolved), end - lookback, end)
        latest_by_phase = hours.groupBy(*unresolved.columns).agg(
            expr(f"max({tides.TURN_STRUCT}) AS earlier_turn")
        )
        joined = checkpoint(
            unresolved.join(latest_by_phase, unresolved.columns, "left")
        )
        turn_dfs.append(joined.filter("earlier_turn IS NOT NULL").drop("tide_phase"))
        unresolved = joined.filter("earlier_turn IS NULL").drop("earlier_turn")
        end = end - lookback
    return turn_dfs


def find_missing_turns(
    raw: RawTables, recent_hours: DataFrame, start: datetime
) -> list[DataFrame]:
    """Find the `earlier_turn` for each spot that has hours with no previous turning point at or after `start`."""
    # Highs and lows alternate, so the missing turn is the last hour in the phase opposite to the first known turn.
    missing_previous = recent_hours.filter(
        "previous_turn IS NULL AND next_turn IS NOT NULL AND water_level_m IS NOT NULL"
    )
    unresolved = missing_previous.selectExpr(
        "spot_id", "IF(next_turn.phase = 'RISING', 'FALLING', 'RISING') AS tide_phase"
    )
    return _find_earlier_turns(raw, checkpoint(unresolved.distinct()), start)


def build_cycles_with_lookback(
    raw: RawTables, since: datetime
) -> tuple[DataFrame, Series]:
    """Return the hourly rows from `since` onward, with the `tide_position` a full scan would give, and their `Series`.

    `since` must be on an hour boundary. Rows with a position also have the previous and next turning points.
    """
    start = since - INITIAL_LOOKBACK
    series = get_spot_series(raw.between(start))
    recent_hours = tides.with_surrounding_turns(_read_tide_hours(raw, start), series)
    recent_hours = materialize(
        recent_hours.filter(col("observation_time") >= timestamp_literal(since))
    )
    if turn_dfs := find_missing_turns(raw, recent_hours, start):
        recent_hours = recent_hours.join(union_all(turn_dfs), "spot_id", "left")
        recent_hours = with_columns(
            recent_hours, previous_turn="coalesce(previous_turn, earlier_turn)"
        ).drop("earlier_turn")
    return with_columns(recent_hours, tide_position=tides.TIDE_POSITION_SQL), series


def build_tide_cycles(
    raw: RawTables, since: datetime | None = None, key_filter: Column | None = None
) -> tuple[DataFrame, Series]:
    """Build hourly rows with measures and `tide_position`, for the full history or at least from `since` onward.

    If `key_filter` is given, only matching rows get weather and marine measures. The measures are joined before
    the rows are partitioned by spot, so later per-spot operations need no further shuffle.
    """

    def with_measures(tide_hours: DataFrame) -> DataFrame:
        measures = join_forecast_hours(raw.between(since or datetime.min)).filter(
            "true" if key_filter is None else key_filter
        )
        return tide_hours.join(measures.hint("merge"), list(SPOT_HOUR_KEY), "left")

    if since and raw.reaches_before(MARINE_HOURS, since - SHORT_HISTORY_THRESHOLD):
        cycles, series = build_cycles_with_lookback(raw, since)
        return with_measures(cycles), series
    hours = join_forecast_and_tide_hours(raw)
    series = get_spot_series(raw)
    if key_filter is not None:
        hours = with_measures(hours.select(*SPOT_HOUR_KEY, *TIDE_COLUMNS))
    return tides.with_cycle_position(hours, series), series


def upcoming_tide_cycles(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each hour from `as_of` onward between a low and a high tide, with both turning points and its position.

    The cost scales with the requested date range, not the length of the history.
    """
    raw = RawTables(spark, data_dir, warehouse_dir)
    hours, _ = build_cycles_with_lookback(raw, datetime.combine(as_of, time()))
    return (
        with_spot_columns(hours, raw)
        .filter("tide_position IS NOT NULL")
        .selectExpr(*CYCLE_COLUMNS)
    )
