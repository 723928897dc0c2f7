"""Streaming jobs for feed monitoring: buoy statistics, buoy outages and provider failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr, window

from swellhouse.functions.times import hour_start
from swellhouse.operators.frames import with_columns
from swellhouse.operators.keyed import deduplicate_by_key
from swellhouse.operators.sizing import get_partition_count
from swellhouse.operators.stretches import sessionize_events
from swellhouse.plans.buoys import IS_TRUSTED, filter_valid_time_readings
from swellhouse.sources.schemas import API_RESPONSES, BUOY_READINGS
from swellhouse.storage.scratch import checkpoint
from swellhouse.storage.warehouse import PARTITION_COLUMN, StoredTable
from swellhouse.streaming.runner import Pace, StreamJob, get_affected_rows

LATE_AFTER_HOURS = 24
MAX_REPORT_GAP_HOURS = 3

ALERT_WINDOW, ALERT_SLIDE = "1 hour", "15 minutes"
ALERT_MIN_FAILURES = 2
ALERT_MIN_FAILURE_PERCENT = 10


def stream_buoy_hourly(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate trusted readings by platform, variable and hour. Redelivered rows are deduplicated."""
    job = StreamJob("buoy_hourly", spark, data_dir, warehouse_dir, pace)
    hourly_key = ["platform_id", "variable", "hour_start"]
    state_table = job.table("readings", ["id", *hourly_key])
    stats_table = job.table("statistics", hourly_key)

    def aggregate_hourly(readings: DataFrame) -> DataFrame:
        return readings.groupBy(PARTITION_COLUMN, *hourly_key).agg(
            count("*").alias("readings"),
            F.min("value").alias("value_min"),
            F.max("value").alias("value_max"),
            F.round(avg("value"), 9).alias("value_avg"),
            count_if("is_late").alias("late_readings"),
        )

    def process_batch(readings: DataFrame) -> None:
        # IDs and hourly keys are nearly all distinct, so repartition before sorting or grouping on them.
        num_partitions = get_partition_count(spark, readings.count())
        state_table.insert_absent(
            deduplicate_by_key(readings.repartition(num_partitions, "id"), ["id"])
        )
        affected_rows = get_affected_rows(
            state_table, readings.select(*hourly_key), stats_table
        )
        stats_table.merge(
            aggregate_hourly(stats_table.arrange(affected_rows, num_partitions))
        )

    def select_trusted_readings(readings: DataFrame) -> DataFrame:
        return with_columns(
            filter_valid_time_readings(
                readings.filter(f"{IS_TRUSTED} AND abs(value) < double('Infinity')")
            ),
            hour_start=hour_start("observation_time"),
            is_late=f"ingested_at > observation_time + INTERVAL {LATE_AFTER_HOURS} HOURS",
        ).select("id", *hourly_key, "value", "is_late")

    return job.run(BUOY_READINGS, select_trusted_readings, process_batch, stats_table)


def _get_period_recompute_bounds(
    reports: DataFrame, periods_table: StoredTable
) -> DataFrame:
    """Return each platform's time range covering its new reports and the periods they may extend or merge.

    Periods are partitioned by end time, so those that closed before the batch are never read.
    """
    time_col = "observation_time"
    max_gap = f"INTERVAL {MAX_REPORT_GAP_HOURS} HOURS"
    batch_bounds = checkpoint(
        reports.groupBy("platform_id").agg(
            F.min(time_col).alias("first"), F.max(time_col).alias("last")
        )
    )
    search_ranges = batch_bounds.selectExpr(
        "platform_id",
        f"first - {max_gap} AS start",
        "CAST(NULL AS TIMESTAMP_NTZ) AS end",
    )
    overlap_filter = f"FILTER (WHERE last_report >= first - {max_gap} AND first_report <= last + {max_gap})"
    return (
        batch_bounds.join(
            periods_table.read_between(search_ranges), "platform_id", "left"
        )
        .groupBy("platform_id")
        .agg(
            expr(f"least(min(first), min(first_report) {overlap_filter}) AS start"),
            expr(
                f"greatest(max(last), max(last_report) {overlap_filter}) + INTERVAL 1 SECOND AS end"
            ),
        )
    )


def stream_buoy_uptime(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sessionize each platform's reports into continuous uptime periods. A late report can merge two periods."""
    job = StreamJob("buoy_uptime", spark, data_dir, warehouse_dir, pace)
    report_key = ["platform_id", "observation_time"]
    state_table = job.table("reports", report_key)
    periods_table = job.table("periods_by_end", ["platform_id", "last_report"])

    def sessionize_reports(reports: DataFrame) -> DataFrame:
        periods = sessionize_events(
            reports, ["platform_id"], "observation_time", MAX_REPORT_GAP_HOURS
        )
        return periods.selectExpr(
            "platform_id",
            "first AS first_report",
            "last AS last_report",
            "events AS reports",
        )

    def process_batch(reports: DataFrame) -> None:
        state_table.insert_absent(reports.distinct())
        if not periods_table.exists():
            periods_table.replace(sessionize_reports(state_table.read()))
            return
        recompute_ranges = checkpoint(
            _get_period_recompute_bounds(reports, periods_table)
        )
        periods_table.replace_between(
            recompute_ranges,
            sessionize_reports(state_table.read_between(recompute_ranges)),
        )

    return job.run(
        BUOY_READINGS,
        lambda readings: filter_valid_time_readings(readings).select(*report_key),
        process_batch,
        periods_table,
    )


def stream_feed_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count failures and retries per feed over one-hour sliding windows, and flag high failure rates."""
    job = StreamJob("feed_alerts", spark, data_dir, warehouse_dir, pace)
    window_key = ["feed", "window_start"]
    state_table = job.table("attempts", ["response_id", *window_key])
    alerts_table = job.table("windows", window_key)

    def process_batch(attempts: DataFrame) -> None:
        state_table.insert_absent(deduplicate_by_key(attempts, state_table.key))
        counts = (
            get_affected_rows(state_table, attempts.select(*window_key), alerts_table)
            .groupBy(*window_key)
            .agg(
                expr("count(*) AS responses"),
                expr("count_if(http_status IS DISTINCT FROM 200) AS failures"),
                expr("count_if(attempt > 1) AS retries"),
            )
        )
        alert_condition = f"failures >= {ALERT_MIN_FAILURES} AND 100 * failures >= {ALERT_MIN_FAILURE_PERCENT} * responses"
        alerts_table.merge(with_columns(counts, alert=alert_condition))

    def assign_windows(responses: DataFrame) -> DataFrame:
        windowed = responses.withColumn(
            "window", window("fetched_at", ALERT_WINDOW, ALERT_SLIDE)
        )
        return windowed.selectExpr(
            "response_id",
            "feed",
            "window.start AS window_start",
            "http_status",
            "attempt",
        )

    return job.run(API_RESPONSES, assign_windows, process_batch, alerts_table)
