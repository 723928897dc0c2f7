"""Daily pipeline that loads landed responses and publishes the fact tables."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from swellhouse.failures import report_failure
from swellhouse.jobs.arrivals import read_valid_rows
from swellhouse.jobs.marts import DIMENSIONS, FORECAST_FACTS, publish
from swellhouse.jobs.responses import load_responses, upsert_accepted
from swellhouse.jobs.stations import register_missing_stations
from swellhouse.jobs.tasks import (
    FAILED,
    SKIPPED,
    SUCCESS,
    TaskResult,
    attempt,
    is_superseded,
    record_results,
    record_run_start,
)
from swellhouse.operators.frames import union_all
from swellhouse.plans.catalog import Catalog
from swellhouse.plans.loads import RUN_PRECEDENCE
from swellhouse.plans.published import PublishedFacts, get_serving_facts
from swellhouse.plans.serving import day_pages
from swellhouse.quality.checks import run_checks
from swellhouse.quality.suite import get_declared_checks
from swellhouse.runs import DEFAULT_LAST_RUN_DATE, DEFAULT_RUN_DATE
from swellhouse.session import run_concurrently
from swellhouse.sources import schemas
from swellhouse.sources.feeds import CORE_FEEDS, FORECAST, SeriesFeed
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import API_RESPONSES, SPOT_DAY_KEY
from swellhouse.storage.warehouse import BY_MONTH, Warehouse

_COUNTED_TABLES = {
    "weather": schemas.WEATHER_HOURS,
    "marine": schemas.MARINE_HOURS,
    "forecast": schemas.FORECAST_HISTORY,
    "daylight": schemas.DAYLIGHT_DAYS,
    "tide": schemas.TIDE_LEVELS,
    "station": schemas.TIDE_STATIONS,
}

DAY_SUMMARY_COLUMNS = (
    *SPOT_DAY_KEY,
    "spot_name",
    "scored_hours",
    "surf_index_avg",
    "swell_index_avg",
    "wind_index_avg",
    "tide_index_avg",
    "best_hour",
    "best_surf_index",
    "surf_quality_band",
)


class DailyRun:
    """The tasks for one run date. Every task is idempotent.

    If a later run has already published, a backfill run loads its own responses but builds as of that later date.
    """

    def __init__(self, data_dir: str, warehouse: Warehouse, run_date: date):
        self.raw = raw = RawTables(warehouse.spark, data_dir, warehouse.root)
        self.warehouse = warehouse
        self.run_date = run_date
        self.models = Catalog(
            raw, PublishedFacts(warehouse).not_before_published(run_date)
        )
        self._responses = read_valid_rows(
            API_RESPONSES, raw, warehouse, "response", col("run_date") == run_date
        )

    def execute(self) -> dict[str, TaskResult]:
        """Run all tasks, record their results and report failures. Forecast history loads concurrently.

        Invalid data only fails its own task. Exceptions from the build or its upstream tasks are re-raised at the end.
        """
        record_run_start(self.warehouse, self.run_date)
        forecast_result, results = run_concurrently(
            self.raw.spark, partial(attempt, self._load, FORECAST), self._load_and_build
        )
        results[FORECAST.name] = forecast_result
        record_results(self.warehouse, self.run_date, results)
        for name, result in results.items():
            if result.status != SUCCESS:
                report_failure(f"run of {self.run_date}, {name}: {result}")
            if result.crash and name != FORECAST.name:
                raise result.crash
        return results

    def _load_and_build(self) -> dict[str, TaskResult]:
        tasks = {feed.name: partial(attempt, self._load, feed) for feed in CORE_FEEDS}
        tasks["stations"] = partial(attempt, self._register_stations)
        results = dict(
            zip(tasks, run_concurrently(self.raw.spark, *tasks.values()), strict=True)
        )
        blocking = [
            name for name, result in results.items() if result.status != SUCCESS
        ]
        build_result = (
            TaskResult(SKIPPED, f"waiting for {', '.join(blocking)}")
            if blocking
            else attempt(self._build)
        )
        return {**results, "build": build_result}

    def _load(self, feed: SeriesFeed) -> TaskResult:
        upsert = partial(
            upsert_accepted, feed, self.raw, self.warehouse, precedence=RUN_PRECEDENCE
        )
        summary = load_responses(feed, self._responses, self.warehouse, upsert)
        return TaskResult(
            SUCCESS if summary.spots and not summary.failed_spots else FAILED,
            str(summary),
        )

    def _register_stations(self) -> TaskResult:
        register_missing_stations(self._responses, self.raw, self.warehouse)
        return TaskResult(SUCCESS, "registry stored")

    def _build(self) -> TaskResult:
        groups = (FORECAST_FACTS, DIMENSIONS)
        run_concurrently(
            self.raw.spark,
            *(
                partial(publish, self.models, self.warehouse, *group)
                for group in groups
            ),
        )
        suite = get_declared_checks("tide_stations", *DIMENSIONS, *FORECAST_FACTS)
        failed_count = (
            run_checks(self.models, suite, self.warehouse, "daily_refresh")
            .filter("status = 'FAIL'")
            .count()
        )
        return TaskResult(SUCCESS, f"marts published, {failed_count} checks failed")


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load a run's responses, publish and validate the marts, and return the daily summaries.

    If a core feed has no responses, or has a spot with no accepted response, nothing is published and the
    result is empty. A forecast history failure is recorded but does not block publishing.
    """
    run = DailyRun(data_dir, Warehouse(spark, warehouse_dir), run_date)
    build_succeeded = run.execute()["build"].status == SUCCESS
    daily_df = run.models["daily_fact"].select(*DAY_SUMMARY_COLUMNS)
    return daily_df if build_succeeded else daily_df.limit(0)


def _run_and_summarize(run: DailyRun) -> DataFrame:
    """Execute a run and return one row with its status and the resulting warehouse metrics."""
    results = run.execute()
    facts = PublishedFacts(run.warehouse)
    build_succeeded = results["build"].status == SUCCESS
    tables = {name: run.raw.read(table) for name, table in _COUNTED_TABLES.items()}
    tables |= dict(zip(FORECAST_FACTS, facts.read(), strict=True))
    row_counts = [
        df.selectExpr(f"count(*) AS {name}_rows") for name, df in tables.items()
    ]
    metrics_df = union_all(
        [
            *row_counts,
            tables["hourly_fact"].selectExpr("avg(surf_index) AS surf_index_avg"),
        ]
    )
    return metrics_df.select(
        lit(run.run_date).alias("run_date"),
        lit(results[FORECAST.name].status if build_succeeded else FAILED).alias(
            "run_status"
        ),
        lit(build_succeeded).alias("built"),
        lit(facts.as_of()).alias("published_as_of"),
        *(F.max(name).alias(name) for name in metrics_df.columns),
    )


def consecutive_daily_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_run: date = DEFAULT_RUN_DATE,
    last_run: date = DEFAULT_LAST_RUN_DATE,
) -> DataFrame:
    """Run the daily pipeline sequentially over a date range, and return the warehouse metrics after each run.

    Loaded data is kept even when a run fails, and the last successfully built facts stay published. An empty
    warehouse is seeded with facts as of the day before `first_run`. A restart resumes after the last recorded
    run. If that run failed, it is retried unless a later run has already started loading.
    """
    if first_run > last_run:
        raise ValueError("The first run must not be later than the last.")
    warehouse = Warehouse(spark, warehouse_dir)
    run_log = warehouse.table("reports/runs", ["run_date"], BY_MONTH)
    in_range = col("run_date").between(first_run, last_run)
    if not PublishedFacts(warehouse).as_of():
        previous_day_models = Catalog(
            RawTables(spark, data_dir, warehouse.root), first_run - timedelta(1)
        )
        publish(previous_day_models, warehouse, *FORECAST_FACTS)

    run_date = first_run
    if run_log.exists() and (
        latest := run_log.read().filter(in_range).orderBy(desc("run_date")).first()
    ):
        is_final = latest.run_status == SUCCESS or is_superseded(
            warehouse, latest.run_date
        )
        run_date = latest.run_date + timedelta(is_final)
    while run_date <= last_run:
        run_log.merge(_run_and_summarize(DailyRun(data_dir, warehouse, run_date)))
        run_date += timedelta(1)

    runs_df = run_log.read().filter(in_range)
    if failed_count := runs_df.filter(col("run_status") == FAILED).count():
        report_failure(
            f"{failed_count} of the runs from {first_run} to {last_run} failed"
        )
    return runs_df


def spot_day_page(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    spot_id: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the full dashboard page for each published spot and day, optionally filtered by spot or day.

    An existing warehouse is only read, and filtering by spot prunes row groups. If `warehouse_dir` is
    omitted, a daily run first publishes to scratch space.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        DailyRun(data_dir, warehouse, DEFAULT_RUN_DATE).execute()
    facts = PublishedFacts(warehouse)
    if not facts.as_of():
        return day_pages(
            *get_serving_facts(spark, data_dir, warehouse.root, None)
        ).limit(0)
    return day_pages(*facts.read(day), spot_id, day)
