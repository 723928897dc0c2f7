"""Data coverage, gap detection and request planning for a run."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit

from swellhouse.functions.times import hour_start, timestamp_literal
from swellhouse.operators.frames import with_columns, union_all
from swellhouse.operators.stretches import with_hourly_run_id
from swellhouse.plans.daylight import get_expected_spot_hours
from swellhouse.plans.stations import active_stations, with_station_codes
from swellhouse.plans.tides import get_valid_hourly_levels
from swellhouse.runs import DEFAULT_AS_OF, DEFAULT_RUN_DATE, get_run_window
from swellhouse.sources import schemas
from swellhouse.sources.feeds import CORE_FEEDS, DAILY_FEEDS, STATIONS
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import SPOT_HOUR_KEY
from swellhouse.storage.scratch import materialize
from swellhouse.storage.warehouse import Warehouse


def run_window_coverage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Report completeness and freshness over the run window for each spot and core feed.

    A slot is a date for daylight and a UTC hour for the other feeds. It is fresh if it was ingested
    on or after the run date. Tide levels are attributed to the spot where their station is active.
    """
    raw = RawTables(spark, data_dir, warehouse_dir)
    window = get_run_window(run_date)
    start = datetime.combine(window.first_date, time.min)
    time_col = col("observation_time")

    def get_hourly_slots(log_df: DataFrame) -> DataFrame:
        in_window_df = log_df.filter(
            (time_col >= timestamp_literal(start))
            & (time_col < timestamp_literal(start + timedelta(window.days)))
        )
        return with_columns(in_window_df, slot=hour_start(time_col))

    days_df = raw.read(schemas.DAYLIGHT_DAYS).filter(
        col("observation_date").between(*window)
    )
    active_stations_df = (
        raw.read(schemas.TIDE_STATIONS)
        .filter("is_active")
        .select("tide_station_id", "spot_id")
    )
    feed_dfs = {
        "weather": get_hourly_slots(raw.read(schemas.WEATHER_HOURS)),
        "marine": get_hourly_slots(raw.read(schemas.MARINE_HOURS)),
        "daylight": with_columns(
            days_df, slot="CAST(observation_date AS TIMESTAMP_NTZ)"
        ),
        "tides": get_hourly_slots(raw.read(schemas.TIDE_LEVELS)).join(
            active_stations_df, "tide_station_id"
        ),
    }
    # A slot's latest ingestion time comes from its current rows, so no deduplication is needed.
    coverage_df = (
        union_all(
            df.selectExpr("spot_id", f"'{feed}' AS feed", "slot", "ingested_at")
            for feed, df in feed_dfs.items()
        )
        .groupBy("spot_id", "feed", "slot")
        .agg(F.max("ingested_at").alias("ingested_at"))
        .groupBy("spot_id", "feed")
        .agg(
            count("*").alias("present_slots"),
            count_if(col("ingested_at") >= timestamp_literal(start)).alias(
                "fresh_slots"
            ),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    return (
        _explode_feeds(raw.read(schemas.SURF_SPOTS), [feed.name for feed in CORE_FEEDS])
        .join(coverage_df, ["spot_id", "feed"], "left")
        .selectExpr(
            "spot_id",
            "feed",
            f"{window.days}L * IF(feed = 'daylight', 1, 24) AS expected_slots",
            "coalesce(present_slots, 0) AS present_slots",
            "coalesce(fresh_slots, 0) AS fresh_slots",
            "last_ingested_at",
        )
    )


def missing_hour_runs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find consecutive expected hours with missing weather, marine or tide data, so they can be refetched."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    feed_dfs = {
        "weather": raw.read(schemas.WEATHER_HOURS),
        "marine": raw.read(schemas.MARINE_HOURS),
        "tides": get_valid_hourly_levels(raw),
    }
    present_df = union_all(
        df.selectExpr(*SPOT_HOUR_KEY, f"'{feed}' AS feed")
        for feed, df in feed_dfs.items()
    )
    missing_df = _explode_feeds(get_expected_spot_hours(raw), list(feed_dfs)).join(
        present_df.distinct(), [*SPOT_HOUR_KEY, "feed"], "left_anti"
    )
    feed_day_key = ["spot_id", "feed", "local_date"]
    return (
        with_hourly_run_id(missing_df, feed_day_key, "observation_time")
        .groupBy(*feed_day_key, "run")
        .agg(
            F.min("observation_time").alias("first_missing"),
            F.max("observation_time").alias("last_missing"),
            count("*").alias("missing_hours"),
        )
        .drop("run")
    )


def fetch_plan(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Plan the requests for a daily run: one per spot and feed, covering the run window.

    Tides are requested by station. For spots without an active station, candidate stations are requested instead.
    """
    raw = RawTables(spark, data_dir, warehouse_dir)
    window = get_run_window(run_date)
    stations_df = active_stations(raw.read(schemas.TIDE_STATIONS)).select(
        "spot_id", "tide_station_id"
    )
    spots_df = raw.read(schemas.SURF_SPOTS).join(stations_df, "spot_id", "left")
    requests_df = _explode_feeds(
        spots_df, [feed.name for feed in DAILY_FEEDS]
    ).selectExpr(
        "spot_id",
        "IF(feed = 'tides' AND tide_station_id IS NULL, 'stations', feed) AS feed",
        f"DATE '{window.first_date}' AS start_date",
        f"DATE '{window.last_date}' AS end_date",
        "latitude",
        "longitude",
        "IF(feed = 'tides', tide_station_id, NULL) AS tide_station_id",
    )
    return with_station_codes(requests_df)


def unanswered_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return the `fetch_plan` requests without a valid response, marked REJECTED or NO_RESPONSE.

    Also upserts per-feed counts of planned, answered, rejected and no-response requests into `reports/requests`.
    """
    request_key = ["spot_id", "feed"]
    responses_df = (
        RawTables(spark, data_dir)
        .read(schemas.API_RESPONSES)
        .filter(col("run_date") == run_date)
    )
    validated_df = union_all(
        feed.judge(responses_df).select(
            *request_key, "fetched_at", "response_id", "http_status", "error"
        )
        for feed in (*DAILY_FEEDS, STATIONS)
    )
    response_stats_df = validated_df.groupBy(*request_key).agg(
        expr("count(DISTINCT response_id) AS responses"),
        expr("IF(bool_or(error IS NULL), 'ANSWERED', 'REJECTED') AS outcome"),
        expr("max(struct(fetched_at, response_id, http_status)) AS last"),
    )
    planned_df = fetch_plan(spark, data_dir, warehouse_dir, run_date).join(
        response_stats_df, request_key, "left"
    )
    outcomes_df = materialize(
        planned_df.selectExpr(
            *request_key,
            "start_date AS run_date",
            "tide_station_id",
            "coalesce(outcome, 'NO_RESPONSE') AS outcome",
            "coalesce(responses, 0) AS responses",
            *(
                f"last.{name} AS last_{name}"
                for name in ("response_id", "fetched_at", "http_status")
            ),
        )
    )
    outcome_by_column = {
        "answered": "ANSWERED",
        "rejected": "REJECTED",
        "silent": "NO_RESPONSE",
    }
    summary_df = outcomes_df.groupBy("run_date", "feed").agg(
        count("*").alias("planned"),
        *(
            count_if(col("outcome") == outcome).alias(name)
            for name, outcome in outcome_by_column.items()
        ),
    )
    Warehouse(spark, warehouse_dir).table(
        "reports/requests", ["run_date", "feed"]
    ).merge(summary_df)
    return outcomes_df.filter("outcome <> 'ANSWERED'")


def _explode_feeds(df: DataFrame, feed_names: list[str]) -> DataFrame:
    return df.withColumn("feed", explode(lit(feed_names)))
