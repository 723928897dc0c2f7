"""Streaming jobs for the marine, conditions, tide turning point and daily fact tables."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from swellhouse.functions.times import hour_start
from swellhouse.jobs.incremental import get_affected_spots
from swellhouse.jobs.responses import (
    quarantine_rejected,
    raw_table,
    upsert_accepted,
    upsert_rows,
)
from swellhouse.operators.frames import cached, with_columns, union_all
from swellhouse.operators.series import Series, estimate_distinct_count
from swellhouse.plans import tides
from swellhouse.plans.conditions import with_spot_columns
from swellhouse.plans.directions import with_shore_wind
from swellhouse.plans.facts import published_hours
from swellhouse.plans.published import PublishedFacts
from swellhouse.plans.staging import alias_to_standard_names
from swellhouse.session import run_concurrently
from swellhouse.sources.feeds import CORE_FEEDS, MARINE
from swellhouse.sources.schemas import (
    API_RESPONSES,
    LOAD_ORDER,
    MARINE_HISTORY_VARIABLES,
    MARINE_HOURS,
    SPOT_DAY_KEY,
    SPOT_HOUR_KEY,
    TIDE_LEVELS,
    WEATHER_HOURS,
    Table,
)
from swellhouse.storage.scratch import checkpoint
from swellhouse.storage.warehouse import StoredTable, unchanged
from swellhouse.streaming.runner import Pace, StreamJob, get_affected_rows

LIVE_VARIABLES = {
    WEATHER_HOURS: ("wind_speed_10m", "wind_direction_10m"),
    MARINE_HOURS: (
        "wave_height",
        "swell_wave_height",
        "swell_wave_period",
        "swell_wave_direction",
    ),
}

# How far before and after a batch to search for stored turning points. Tides turn several times a day.
TURNING_POINT_SEARCH_INTERVAL = "INTERVAL 2 DAYS"


def _upsert_batch(
    job: StreamJob, batches: Mapping[Table, DataFrame]
) -> dict[Table, StoredTable]:
    """Upsert each source's micro-batch into the stream's state tables and return those tables."""
    tables = {source: job.table(source.name, source.key) for source in batches}
    run_concurrently(
        job.raw.spark,
        *(
            partial(tables[source].upsert, rows, LOAD_ORDER)
            for source, rows in batches.items()
        ),
    )
    return tables


def stream_marine_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert marine responses as they arrive. A late response only fills hours not covered by a newer one."""
    job = StreamJob("marine_upsert", spark, data_dir, warehouse_dir, pace)

    def process_batch(responses: DataFrame) -> None:
        with cached(MARINE.judge(responses)) as validated:
            run_concurrently(
                spark,
                lambda: upsert_accepted(MARINE, job.raw, job.warehouse, validated),
                lambda: quarantine_rejected(MARINE, validated, job.warehouse),
            )

    table = raw_table(job.warehouse, MARINE_HOURS)
    marine_hours = job.run(
        API_RESPONSES,
        lambda responses: responses.filter(f"feed = '{MARINE.name}'"),
        process_batch,
        table,
    )
    return marine_hours.select(
        *SPOT_HOUR_KEY, "response_id", *MARINE_HISTORY_VARIABLES, "ingested_at"
    )


def stream_conditions_join(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join the latest wind and wave data for each spot and hour. Either side may arrive first."""
    job = StreamJob("conditions_join", spark, data_dir, warehouse_dir, pace)
    conditions_table = job.table("conditions", SPOT_HOUR_KEY)

    def process_batch(batches: Mapping[Table, DataFrame]) -> None:
        state_tables = _upsert_batch(job, batches)
        affected_keys = union_all(
            rows.select(*SPOT_HOUR_KEY) for rows in batches.values()
        )

        def read_join_side(source: Table, id_alias: str) -> DataFrame:
            rows = get_affected_rows(
                state_tables[source], affected_keys, conditions_table
            )
            return rows.selectExpr(
                *SPOT_HOUR_KEY,
                f"id AS {id_alias}",
                *alias_to_standard_names(LIVE_VARIABLES[source]),
            )

        joined = read_join_side(WEATHER_HOURS, "weather_id").join(
            read_join_side(MARINE_HOURS, "marine_id"), list(SPOT_HOUR_KEY)
        )
        conditions_table.merge(
            with_shore_wind(with_spot_columns(joined, job.raw)).select(
                *SPOT_HOUR_KEY,
                "weather_id",
                "marine_id",
                "wind_speed_kmh",
                "wind_direction_deg",
                "wind_condition",
                "wave_height_m",
                "swell_height_m",
                "swell_period_s",
                "swell_direction_deg",
            )
        )

    def select_live_columns(source: Table, rows: DataFrame) -> DataFrame:
        return rows.select(*source.key, *LOAD_ORDER, *LIVE_VARIABLES[source])

    return job.run_many(
        {source: partial(select_live_columns, source) for source in LIVE_VARIABLES},
        process_batch,
        conditions_table,
    )


def _get_tide_recompute_bounds(
    samples: DataFrame, turns_table: StoredTable
) -> DataFrame:
    """Return each station's nearest turning points before and after the hours affected by new samples.

    The tide's movement at both points is unchanged, so no turning point outside that range can change.
    Only turning points near the batch are read; if there is none on one side, that side is unbounded.
    """
    hours = samples.select(
        "tide_station_id", hour_start("observation_time").alias("hour")
    )
    bound_exprs = (F.min("hour").alias("first"), F.max("hour").alias("last"))
    batch_bounds = checkpoint(hours.groupBy("tide_station_id").agg(*bound_exprs))
    search_ranges = batch_bounds.selectExpr(
        "tide_station_id",
        f"first - {TURNING_POINT_SEARCH_INTERVAL} AS start",
        f"last + {TURNING_POINT_SEARCH_INTERVAL} AS end",
    )
    return (
        batch_bounds.join(
            turns_table.read_between(search_ranges), "tide_station_id", "left"
        )
        .groupBy("tide_station_id")
        .agg(
            expr("max(turning_time) FILTER (WHERE turning_time < first) AS start"),
            expr(
                "min(turning_time) FILTER (WHERE turning_time > last + INTERVAL 1 HOUR) AS end"
            ),
        )
    )


def stream_tide_turns(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each station's high and low tides. A late sample can shift or remove one."""
    job = StreamJob("tide_turns", spark, data_dir, warehouse_dir, pace)
    turns_table = job.table("turns", ["tide_station_id", "turning_time"])

    def compute_turning_points(levels: DataFrame) -> DataFrame:
        max_series_length = estimate_distinct_count(
            levels, hour_start("observation_time")
        )
        series = Series(["tide_station_id"], ["observation_time"], max_series_length)
        return tides.find_turning_points(
            tides.with_rate_and_phase(tides.downsample_to_hourly(levels)), series
        )

    def process_batch(samples: DataFrame) -> None:
        levels_table = _upsert_batch(job, {TIDE_LEVELS: samples})[TIDE_LEVELS]
        if not turns_table.exists():
            turns_table.replace(compute_turning_points(levels_table.read()))
            return
        recompute_ranges = checkpoint(_get_tide_recompute_bounds(samples, turns_table))
        padded_ranges = with_columns(
            recompute_ranges,
            start="start - INTERVAL 1 HOUR",
            end="end + INTERVAL 1 HOUR",
        )
        turns_table.replace_between(
            recompute_ranges,
            compute_turning_points(levels_table.read_between(padded_ranges)),
        )

    return job.run(TIDE_LEVELS, unchanged, process_batch, turns_table)


def stream_daily_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update the raw tables and both fact tables. Days are published once complete and may be rescored or deleted.

    The facts' as-of date advances to `as_of` if that is later, and follows any later run. It never decreases.
    """
    job = StreamJob("daily_fact", spark, data_dir, warehouse_dir, pace)
    facts = PublishedFacts(job.warehouse)

    def process_batch(batches: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            spark,
            *(
                partial(upsert_rows, source, job.warehouse, rows)
                for source, rows in batches.items()
            ),
        )
        effective_as_of = facts.not_before_published(as_of)
        if facts.can_update(effective_as_of):
            spots = get_affected_spots(job.raw, batches)
            facts.update(
                spots, published_hours(job.raw.of_spots(spots), effective_as_of)
            )
        else:
            facts.publish(published_hours(job.raw, effective_as_of), effective_as_of)

    if facts.as_of() not in (None, facts.not_before_published(as_of)):
        process_batch({})
    daily_fact = job.run_many(
        dict.fromkeys(CORE_FEEDS.values(), unchanged),
        process_batch,
        job.warehouse.table("marts/daily_fact"),
    )
    return daily_fact.select(
        *SPOT_DAY_KEY,
        "scored_hours",
        "surf_index_avg",
        "best_hour",
        "best_surf_index",
        "surf_quality_band",
    )
