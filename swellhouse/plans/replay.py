"""Point-in-time replay of past daily runs, using only the data available on each run date.

Most rows are visible to many runs, so the hourly logs are shuffled as versions with a `known_from` run date.
Each hour is exploded into one row per run only inside the task that scores its spot.
"""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, row_number, struct

from swellhouse.functions.times import timestamp_literal
from swellhouse.operators.frames import with_columns, union_all
from swellhouse.operators.keyed import get_latest_per_key
from swellhouse.operators.series import Previous, Series
from swellhouse.operators.sizing import get_partition_count
from swellhouse.plans import tides
from swellhouse.plans.conditions import get_spot_series
from swellhouse.plans.facts import (
    REQUIRED_COLUMNS,
    get_earliest_publish_time,
    published_hours,
    summarise_days,
)
from swellhouse.plans.scoring import with_surf_indexes, with_tide_indexes
from swellhouse.plans.staging import alias_to_standard_names
from swellhouse.plans.tide_bounds import (
    INITIAL_LOOKBACK,
    SHORT_HISTORY_THRESHOLD,
    find_missing_turns,
)
from swellhouse.runs import DEFAULT_AS_OF, HORIZON_DAYS
from swellhouse.session import limit_codegen_method_size
from swellhouse.sources.feeds import CORE_FEEDS
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import (
    LOAD_ORDER,
    MARINE_HOURS,
    SPOT_DAY_KEY,
    SPOT_HOUR_KEY,
    TIDE_LEVELS,
    WEATHER_HOURS,
    Table,
)
from swellhouse.storage.scratch import materialize

_RUN_SCOPED_IDS = {
    "spot_id": "struct(spot_id AS id, run_date)",
    "tide_station_id": "string(run_date) || tide_station_id",
}


class _PointInTimeTables(RawTables):
    """Raw tables with each spot and station replicated per run, limited to the rows ingested by that run date.

    Spots are processed independently, so the standard models can compute all runs in one pass.
    Used only for sun times and for the older hours of spots with no recent tide turning point.
    """

    def __init__(self, spark: SparkSession, data_dir: str, first: date, last: date):
        super().__init__(spark, data_dir)
        self._plain = RawTables(spark, data_dir)
        self._runs = f"sequence(DATE '{first}', DATE '{last}')"

    def landed(self, table: Table) -> DataFrame:
        rows = self._plain.read(table)
        rows_per_run = with_columns(rows, run_date=f"explode({self._runs})")
        visible_rows = (
            rows_per_run.filter("date(ingested_at) <= run_date")
            if table in CORE_FEEDS.values()
            else rows_per_run
        )
        id_exprs = {
            name: expr for name, expr in _RUN_SCOPED_IDS.items() if name in rows.columns
        }
        return with_columns(visible_rows, **id_exprs).drop("run_date")

    hand_kept = landed


def _collect_hour_versions(raw: RawTables, first: date, last: date) -> DataFrame:
    """Collect arrays of `weather`, `sea` and `levels` versions per spot and hour, partitioned by spot.

    Each array holds at most one version per run and station, however many times the hour was loaded.
    """

    def read_versions(table: Table) -> DataFrame:
        rows = raw.read(table).filter(f"date(ingested_at) <= DATE '{last}'")
        return with_columns(
            rows, known_from=f"greatest(date(ingested_at), DATE '{first}')"
        )

    def stage_forecast_versions(table: Table, struct_name: str) -> DataFrame:
        versions = get_latest_per_key(
            read_versions(table), [*SPOT_HOUR_KEY, "known_from"], LOAD_ORDER
        )
        staged = versions.selectExpr(*alias_to_standard_names(versions.columns))
        measure_columns = [
            column for column in REQUIRED_COLUMNS if column in staged.columns
        ]
        return staged.select(
            *SPOT_HOUR_KEY, struct("known_from", *measure_columns).alias(struct_name)
        )

    precedence_window = Window.partitionBy("spot_id").orderBy(
        *tides.station_precedence_order()
    )
    stations = tides.read_station_periods(raw).withColumn(
        "station", row_number().over(precedence_window)
    )
    # Field order defines precedence: each run uses the minimum struct among the levels visible to it.
    levels = tides.filter_to_validity_period(
        tides.get_earliest_samples(read_versions(TIDE_LEVELS), "known_from"), stations
    ).selectExpr(
        *SPOT_HOUR_KEY,
        "struct(station, sampled_at, -unix_date(known_from) AS age, known_from, water_level_m) AS levels",
    )
    versions = union_all(
        [
            stage_forecast_versions(WEATHER_HOURS, "weather"),
            stage_forecast_versions(MARINE_HOURS, "sea"),
            levels,
        ]
    )
    row_counts = {
        table: raw.read(table).count()
        for table in (WEATHER_HOURS, MARINE_HOURS, TIDE_LEVELS)
    }
    num_partitions = get_partition_count(
        raw.spark,
        sum(row_counts.values()) + (last - first).days * row_counts[MARINE_HOURS],
    )
    grouped_versions = versions.repartition(num_partitions, "spot_id").groupBy(
        *SPOT_HOUR_KEY
    )
    return grouped_versions.agg(
        *(collect_list(name).alias(name) for name in ("weather", "sea", "levels"))
    )


def _resolve_hours_per_run(
    versions: DataFrame, series: Series, last: date
) -> DataFrame:
    """Resolve each hour's measures and tide as of every `run_date` on which both its forecasts were available."""
    hours = series.scan(versions, before=Previous("struct(observation_time, levels)"))
    first_available_date = (
        "greatest(array_min(weather.known_from), array_min(sea.known_from))"
    )
    hours = with_columns(
        hours.filter("size(weather) > 0 AND size(sea) > 0"),
        before="IF(before.observation_time + INTERVAL 1 HOUR = observation_time, before.levels, NULL)",
    )
    is_visible = "version -> version.known_from <= run_date"
    resolved_hours = with_columns(
        with_columns(
            hours, run_date=f"explode(sequence({first_available_date}, DATE '{last}'))"
        ),
        weather=f"array_max(filter(weather, {is_visible}))",
        sea=f"array_max(filter(sea, {is_visible}))",
        level=f"array_min(filter(levels, {is_visible}))",
    )
    previous_level = f"array_min(filter(before, {is_visible} AND version.station = level.station)).water_level_m"
    hours_with_rate = resolved_hours.selectExpr(
        *SPOT_HOUR_KEY,
        "run_date",
        "weather.*",
        "sea.*",
        "level.water_level_m",
        f"level.water_level_m - {previous_level} AS tide_rate_m_per_hour",
    )
    return with_columns(
        hours_with_rate.drop("known_from"),
        tide_phase=tides.tide_phase("tide_rate_m_per_hour"),
    )


def _score_hours_per_run(
    raw: RawTables, known: _PointInTimeTables, first: date, last: date
) -> DataFrame:
    """Score the hours each run could publish, keyed by the run-scoped spot ids used in `known`."""

    def filter_since(hours: DataFrame, start_time: datetime) -> DataFrame:
        return hours.filter(col("observation_time") >= timestamp_literal(start_time))

    def with_run_scoped_ids(hours: DataFrame) -> DataFrame:
        return with_columns(hours, spot_id=_RUN_SCOPED_IDS["spot_id"]).drop("run_date")

    publish_start = get_earliest_publish_time(first)
    has_long_history = raw.reaches_before(
        MARINE_HOURS, publish_start - SHORT_HISTORY_THRESHOLD
    )
    lookback_start = publish_start - (
        INITIAL_LOOKBACK if has_long_history else SHORT_HISTORY_THRESHOLD
    )
    recent_raw = raw.between(lookback_start - timedelta(hours=1))
    series = get_spot_series(recent_raw)
    run_series = replace(series, key=[*series.key, "run_date"])
    hours = _resolve_hours_per_run(
        _collect_hour_versions(recent_raw, first, last), series, last
    )
    recent_hours = filter_since(
        tides.with_surrounding_turns(filter_since(hours, lookback_start), run_series),
        publish_start,
    )
    if has_long_history and (
        turn_batches := find_missing_turns(
            known, with_run_scoped_ids(recent_hours), lookback_start
        )
    ):
        turns_by_run = F.expr(
            "map_from_entries(collect_list(struct(run_date, earlier_turn))) AS earlier_turns"
        )
        turns = union_all(turn_batches).selectExpr(
            "spot_id.run_date", "spot_id.id AS spot_id", "earlier_turn"
        )
        recent_hours = recent_hours.join(
            turns.groupBy("spot_id").agg(turns_by_run), "spot_id", "left"
        )
        recent_hours = with_columns(
            recent_hours,
            previous_turn="coalesce(previous_turn, earlier_turns[run_date])",
        )
    cycles = with_columns(recent_hours, tide_position=tides.TIDE_POSITION_SQL)
    return with_run_scoped_ids(
        with_surf_indexes(with_tide_indexes(cycles, run_series, raw), raw)
    )


def published_forecast_replay(
    spark: SparkSession,
    data_dir: str,
    first_run: date = DEFAULT_AS_OF - timedelta(HORIZON_DAYS),
    last_run: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each past run's forecast per spot and day, alongside the previous forecast. Nothing is published."""
    if first_run > last_run:
        raise ValueError("The first run must not be later than the last.")
    point_in_time_tables = _PointInTimeTables(spark, data_dir, first_run, last_run)
    hourly_scores = _score_hours_per_run(
        RawTables(spark, data_dir), point_in_time_tables, first_run, last_run
    )
    days = summarise_days(
        published_hours(
            point_in_time_tables, col("spot_id.run_date"), hourly_scores, first_run
        )
    ).selectExpr(
        "spot_id.run_date",
        "spot_id.id AS spot_id",
        "local_date",
        "datediff(local_date, spot_id.run_date) AS lead_days",
        "scored_hours",
        "surf_index_avg",
        "best_hour",
        "surf_quality_band",
    )
    with limit_codegen_method_size(spark):
        days = materialize(days)
    run_window = Window.partitionBy(*SPOT_DAY_KEY).orderBy("run_date")
    lag_columns = {
        "run_date": "run_date",
        "surf_index_avg": "surf_index_avg",
        "band": "surf_quality_band",
    }
    return days.withColumns(
        {
            f"previous_{name}": lag(column).over(run_window)
            for name, column in lag_columns.items()
        }
    )
