"""Load results for landed API responses: merged rows, rejected responses and per-feed task status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from swellhouse.operators.frames import with_columns, union_all
from swellhouse.operators.keyed import deduplicate_by_key
from swellhouse.sources.feeds import CORE_FEEDS, DAILY_FEEDS

# Response rows take precedence over load log rows; within each source, the latest row wins.
RESPONSE_PRECEDENCE = ("response_id IS NOT NULL", "ingested_at", "response_id", "id")

# Across daily runs, the later run takes precedence even if an earlier run's response was ingested more recently.
RUN_PRECEDENCE = ("run_date", *RESPONSE_PRECEDENCE)

SPOT_TASK_KEY = ("run_date", "feed", "spot_id")

_VALIDATION_COLUMNS = (
    "response_id",
    *SPOT_TASK_KEY,
    "attempt",
    "fetched_at",
    "http_status",
    "reason",
    "error",
)


def to_stored_schema(log_rows: DataFrame) -> DataFrame:
    """Conform load log rows to the stored table's schema by adding null lineage columns."""
    return with_columns(log_rows, response_id="bigint(NULL)", run_date="date(NULL)")


def summarise_validation(
    validated_responses: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per response with its validation result, `rows_loaded`, body if rejected, and `extra_columns`."""
    outcome_exprs = (
        "IF(error IS NULL, row_count, 0) AS rows_loaded",
        "IF(error IS NULL, NULL, body) AS body",
    )
    return deduplicate_by_key(
        validated_responses.selectExpr(
            *_VALIDATION_COLUMNS, *outcome_exprs, *extra_columns
        ),
        ["response_id"],
    )


def validate_daily_responses(responses: DataFrame) -> DataFrame:
    validated_by_feed = (
        feed.judge(responses).drop("payload", "times") for feed in DAILY_FEEDS
    )
    return summarise_validation(union_all(validated_by_feed))


def filter_rejected_responses(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter("error IS NOT NULL").drop("rows_loaded")


def spot_outcomes(verdicts: DataFrame) -> DataFrame:
    """Aggregate counts per run, feed and spot. If no attempt succeeded, set `failed` and report the latest `error`."""
    all_failed = "bool_and(error IS NOT NULL)"
    return verdicts.groupBy(*SPOT_TASK_KEY).agg(
        expr("count(*) AS responses"),
        expr("count(error) AS rejected_responses"),
        expr("sum(rows_loaded) AS rows_loaded"),
        expr(f"{all_failed} AS failed"),
        expr(
            f"IF({all_failed}, max_by(error, (fetched_at, response_id)), NULL) AS error"
        ),
    )


def summarise_task_statuses(outcomes: DataFrame) -> DataFrame:
    """Return counts and status per run and feed. A run may build only if all its core feeds succeeded."""
    task_counts = outcomes.groupBy("run_date", "feed").agg(
        *(
            F.sum(name).alias(name)
            for name in ("responses", "rejected_responses", "rows_loaded")
        ),
        count("*").alias("spots"),
        count_if("failed").alias("failed_spots"),
    )
    core_feed_succeeded = col("feed").isin([feed.name for feed in CORE_FEEDS]) & expr(
        "failed_spots = 0"
    )
    return with_columns(
        task_counts,
        status="IF(failed_spots > 0, 'FAILED', 'SUCCESS')",
        build_allowed=count_if(core_feed_succeeded).over(Window.partitionBy("run_date"))
        == len(CORE_FEEDS),
    )
