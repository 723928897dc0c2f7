"""Jobs that ingest landed provider responses into the warehouse.

Each load validates every unprocessed response, quarantines the rejected ones with their bodies, and
stores a report per spot. All writes are keyed, so loads are idempotent, and a load with
no new input skips parsing and writing.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swellhouse.failures import report_failure
from swellhouse.jobs.arrivals import retry_with_probe, read_valid_rows, process_new_rows
from swellhouse.operators.frames import (
    cached,
    with_columns,
    join_lookup,
    create_empty_df,
    union_all,
)
from swellhouse.plans import loads
from swellhouse.plans.history import with_spot_coordinates, get_first_archived_hours
from swellhouse.session import run_concurrently
from swellhouse.sources import feeds
from swellhouse.sources.feeds import DAILY_FEEDS, ArchiveFeed, SeriesFeed
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import API_RESPONSES, SPOT_HOUR_KEY, SURF_SPOTS, Table
from swellhouse.storage.layout import TableLayout
from swellhouse.storage.scratch import checkpoint, materialize
from swellhouse.storage.warehouse import (
    BY_DAY,
    BY_MONTH,
    Step,
    StoredTable,
    Warehouse,
    unchanged,
)

logger = logging.getLogger(__name__)

# Bucketing by both spot and hour avoids skew from high-volume spots and matches the join keys exactly.
SPOT_HOUR_LAYOUT = TableLayout(joined_on=SPOT_HOUR_KEY)

# Distinguishes a corrected response that reuses its id from a duplicate delivery.
_RESPONSE_HASH_SQL = "xxhash64(http_status, body)"

type Store = Callable[[DataFrame], None]


class LoadSummary(NamedTuple):
    """Totals for one load. A spot is counted once per run in which it has responses."""

    rows_loaded: int
    spots: int
    failed_spots: int

    def __str__(self) -> str:
        return f"{self.rows_loaded} rows loaded, {self.failed_spots} of {self.spots} spots failed"


def raw_table(warehouse: Warehouse, table: Table) -> StoredTable:
    """Return the warehouse table for a load log, with one row per key."""
    layout = SPOT_HOUR_LAYOUT if table.key[:2] == SPOT_HOUR_KEY else TableLayout()
    return warehouse.table(f"raw/{table.name}", table.key, BY_DAY, layout)


def archive_table(warehouse: Warehouse, feed: ArchiveFeed) -> StoredTable:
    return warehouse.table(
        f"raw/{feed.name}", SPOT_HOUR_KEY, BY_MONTH, SPOT_HOUR_LAYOUT
    )


def response_status_table(warehouse: Warehouse, feed: SeriesFeed) -> StoredTable:
    """Return the table of validation statuses for responses processed by `load_unprocessed_responses`."""
    return warehouse.table(
        f"progress/{feed.name}_responses", ["run_date", "spot_id", "response_id"]
    )


def upsert_rows(
    log: Table,
    warehouse: Warehouse,
    *batches: DataFrame | None,
    precedence: Sequence[str] = loads.RESPONSE_PRECEDENCE,
) -> None:
    """Upsert rows from a load log or its feed's responses into the stored table, in one commit."""
    if input_dfs := [df for df in batches if df is not None]:
        empty_target_df = loads.to_stored_schema(
            create_empty_df(warehouse.spark, log.schema)
        )
        raw_table(warehouse, log).upsert(
            union_all([empty_target_df, *input_dfs]), precedence
        )


def upsert_accepted(
    feed: SeriesFeed,
    raw: RawTables,
    warehouse: Warehouse,
    judged: DataFrame | None,
    precedence: Sequence[str] = loads.RESPONSE_PRECEDENCE,
) -> None:
    """Upsert a daily feed's accepted rows, along with any rows added to its load log since the last load."""
    log = DAILY_FEEDS[feed]
    parsed_df = None if judged is None else feed.rows(judged)

    def upsert(log_df: DataFrame | None) -> None:
        upsert_rows(log, warehouse, log_df, parsed_df, precedence=precedence)

    process_new_rows(upsert, log, raw, warehouse, log.name)


def insert_archived(
    feed: ArchiveFeed, raw: RawTables, warehouse: Warehouse, judged: DataFrame
) -> None:
    """Insert missing hours into the history table. Stage those of unregistered spots for `promote_pending_hours`."""
    spots = raw.read(SURF_SPOTS)
    unregistered_df = judged.join(spots, "spot_id", "left_anti")
    hourly_df = with_spot_coordinates(get_first_archived_hours(feed, judged), spots)
    run_concurrently(
        warehouse.spark,
        lambda: archive_table(warehouse, feed).insert_absent(hourly_df),
        lambda: _pending_hours_table(warehouse, feed).insert_absent(
            get_first_archived_hours(feed, unregistered_df)
        ),
    )


def promote_pending_hours(
    feed: ArchiveFeed, raw: RawTables, warehouse: Warehouse
) -> None:
    """Move pending hours into the history table for spots that are now registered."""
    pending_table = _pending_hours_table(warehouse, feed)
    if (
        pending_table.exists()
        and not (
            ready_df := with_spot_coordinates(
                pending_table.read(), raw.read(SURF_SPOTS)
            )
        ).isEmpty()
    ):
        archive_table(warehouse, feed).insert_absent(ready_df)
        pending_table.merge(pending_table.read().limit(0), delete=ready_df)


def _pending_hours_table(warehouse: Warehouse, feed: ArchiveFeed) -> StoredTable:
    return warehouse.table(f"progress/{feed.name}_waiting", SPOT_HOUR_KEY, BY_MONTH)


def quarantine_rejected(
    feed: SeriesFeed, judged: DataFrame, warehouse: Warehouse
) -> None:
    rejected_df = loads.filter_rejected_responses(loads.summarise_validation(judged))
    warehouse.table(f"quarantine/{feed.name}", ["response_id"]).insert_absent(
        rejected_df
    )


def load_responses(
    feed: SeriesFeed,
    responses: DataFrame,
    warehouse: Warehouse,
    write_rows: Store,
    log: StoredTable | None = None,
) -> LoadSummary:
    """Parse a feed's responses once, then write its rows, quarantined responses and report per run and spot.

    If a status `log` is given, a spot's report includes its earlier attempts, and new statuses are logged last.
    """
    parsed_df = feed.judge(responses, by_volume=True)
    with cached(
        with_columns(
            parsed_df, digest=_RESPONSE_HASH_SQL, body="IF(error IS NULL, NULL, body)"
        )
    ) as validated_df:
        statuses = loads.summarise_validation(validated_df, "digest").drop("body")

        def write_report() -> LoadSummary:
            attempts = statuses
            if log and log.exists():
                previous_attempts = log.read_matching(
                    statuses.select("run_date", "spot_id")
                )
                attempts = statuses.unionByName(
                    previous_attempts.join(statuses, log.key, "left_anti")
                )
            outcomes = checkpoint(loads.spot_outcomes(attempts))
            warehouse.table(f"reports/{feed.name}", loads.SPOT_TASK_KEY).merge(outcomes)
            totals = outcomes.selectExpr(
                "coalesce(sum(rows_loaded), 0)", "count(*)", "count_if(failed)"
            )
            return LoadSummary(*totals.first())

        summary, *_ = run_concurrently(
            warehouse.spark,
            write_report,
            lambda: write_rows(validated_df),
            lambda: quarantine_rejected(feed, validated_df, warehouse),
        )
        if log:
            log.merge(statuses)
    (report_failure if summary.failed_spots else logger.info)(f"{feed.name}: {summary}")
    return summary


def load_unprocessed_responses(
    feed: SeriesFeed, responses: DataFrame, warehouse: Warehouse, write_rows: Store
) -> None:
    """Load responses with no recorded status. The rest are skipped before parsing, regardless of source file."""
    status_table = response_status_table(warehouse, feed)
    if status_table.exists():
        processed_df = status_table.read_matching(responses.select("run_date"))
        responses = materialize(
            with_columns(responses, digest=_RESPONSE_HASH_SQL).join(
                processed_df, [*status_table.key, "digest"], "left_anti"
            )
        )
    load_responses(feed, responses, warehouse, write_rows, status_table)


def _process_new_responses[T](
    process_batch: Callable[[DataFrame | None], T],
    feed: SeriesFeed,
    raw: RawTables,
    warehouse: Warehouse,
) -> T:
    return process_new_rows(
        process_batch,
        API_RESPONSES,
        raw,
        warehouse,
        f"{feed.name}_response",
        col("feed") == feed.name,
    )


def _ingest(
    feed: SeriesFeed, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    log = DAILY_FEEDS[feed]
    write_rows = partial(upsert_accepted, feed, raw, warehouse)

    def load_batch(responses: DataFrame | None) -> None:
        if responses is None:
            write_rows(None)
        else:
            load_unprocessed_responses(feed, responses, warehouse, write_rows)

    _process_new_responses(load_batch, feed, raw, warehouse)
    stored_df = raw_table(warehouse, log).read()
    return stored_df.select(
        *log.key, *stored_df.drop("id", "response_id", "run_date", *log.key).columns
    )


def load_new_history(
    feed: ArchiveFeed, raw: RawTables, warehouse: Warehouse
) -> DataFrame | None:
    """Backfill from the responses landed since the last load. Return their ids, or None if there are none."""

    def load_batch(responses: DataFrame | None) -> DataFrame | None:
        if responses is None:
            return None
        load_unprocessed_responses(
            feed, responses, warehouse, partial(insert_archived, feed, raw, warehouse)
        )
        return responses.select("response_id")

    promote_pending_hours(feed, raw, warehouse)
    return _process_new_responses(load_batch, feed, raw, warehouse)


def _backfill(
    feed: ArchiveFeed, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    load_new_history(feed, RawTables(spark, data_dir, warehouse.root), warehouse)
    return archive_table(warehouse, feed).read().drop("response_id")


def ingest_weather(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert landed weather forecasts by spot and hour, and return the merged table."""
    return _ingest(feeds.WEATHER, spark, data_dir, warehouse_dir)


def ingest_marine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert landed marine forecasts by spot and hour, and return the merged table."""
    return _ingest(feeds.MARINE, spark, data_dir, warehouse_dir)


def ingest_forecast_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert landed historical forecasts by spot, hour and horizon, and return the merged table."""
    return _ingest(feeds.FORECAST, spark, data_dir, warehouse_dir)


def ingest_daylight(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert landed daylight times by spot and local day, and return the merged table."""
    return _ingest(feeds.DAYLIGHT, spark, data_dir, warehouse_dir)


def ingest_tides(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert landed tide time series by station and timestamp, and return the merged table."""
    return _ingest(feeds.TIDES, spark, data_dir, warehouse_dir)


def backfill_weather_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the archived weather hours that are not stored yet, and return the history table."""
    return _backfill(feeds.WEATHER_HISTORY, spark, data_dir, warehouse_dir)


def backfill_marine_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the archived marine hours that are not stored yet, and return the history table."""
    return _backfill(feeds.MARINE_HISTORY, spark, data_dir, warehouse_dir)


def _daily_response_statuses(
    raw: RawTables, warehouse: Warehouse, summarise: Step = unchanged
) -> DataFrame:
    """Validate all readable daily feed responses and materialize their statuses, or a summary, in scratch space."""
    is_daily_feed = col("feed").isin([feed.name for feed in DAILY_FEEDS])

    def validate_responses(probe: bool) -> DataFrame:
        responses = read_valid_rows(
            API_RESPONSES, raw, warehouse, "response", is_daily_feed, probe
        )
        return materialize(summarise(loads.validate_daily_responses(responses)))

    return retry_with_probe(validate_responses)


def ingestion_run_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return counts and status for each run's daily feeds, and store the failed spots with their errors."""
    warehouse = Warehouse(spark, warehouse_dir)
    outcomes = _daily_response_statuses(
        RawTables(spark, data_dir), warehouse, loads.spot_outcomes
    )
    failures = outcomes.filter("failed").select(
        *loads.SPOT_TASK_KEY, "responses", "error"
    )
    warehouse.table("reports/failed_spots").replace(failures)
    return loads.summarise_task_statuses(outcomes)


def response_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine all rejected daily feed responses, flagging those that were recovered by a retry."""
    warehouse = Warehouse(spark, warehouse_dir)
    statuses = _daily_response_statuses(RawTables(spark, data_dir), warehouse)
    recovery_flags = loads.spot_outcomes(statuses).selectExpr(
        *loads.SPOT_TASK_KEY, "NOT failed AS recovered"
    )
    rejected_df = join_lookup(
        loads.filter_rejected_responses(statuses), recovery_flags, loads.SPOT_TASK_KEY
    )
    stored_df = warehouse.table("quarantine/daily_feeds").replace(rejected_df)
    return stored_df.select(
        "response_id", "feed", "run_date", "spot_id", "attempt", "reason", "recovered"
    )
