"""Consecutive runs, sessionization and trailing totals for time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lag

from swellhouse.functions.times import epoch_seconds, hours
from swellhouse.operators.frames import with_columns
from swellhouse.operators.series import (
    Previous,
    Series,
    SumAfter,
    SumBefore,
    get_max_group_size,
)
from swellhouse.storage.scratch import checkpoint


def _time_bucket(time_col: str, bucket_hours: int):
    return floor(epoch_seconds(time_col) / (bucket_hours * 3600))


def with_hourly_run_id(
    df: DataFrame, day_key: Sequence[str], time_col: str
) -> DataFrame:
    """Add `run`, an id shared by consecutive rows of a day that are exactly one hour apart."""
    window = Window.partitionBy(*day_key).orderBy(time_col)
    is_consecutive = (lag(time_col).over(window) + hours(1)).eqNullSafe(col(time_col))
    return df.withColumn("run", ~is_consecutive).withColumn(
        "run", count_if("run").over(window)
    )


def sessionize_events(
    events: DataFrame, key: Sequence[str], time_col: str, max_gap_hours: int
) -> DataFrame:
    """Return each key's sessions as `first`, `last` and `events`, split at gaps over `max_gap_hours`.

    Events in a time bucket of that length always share a session, so they are pre-aggregated and
    only the buckets are sorted, regardless of a key's event rate.
    """
    buckets = checkpoint(
        events.groupBy(*key, _time_bucket(time_col, max_gap_hours).alias("block")).agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            count("*").alias("events"),
        )
    )
    series = Series(key, ["block"], get_max_group_size(buckets, key))
    flagged = with_columns(
        series.scan(buckets, last_before=Previous("last")),
        opens=f"bigint(coalesce(first - last_before > INTERVAL {max_gap_hours} HOURS, true))",
    )
    return (
        series.scan(flagged, opened_before=SumBefore("opens"))
        .groupBy(*key, expr("opened_before + opens AS period"))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("period")
    )


def with_trailing_totals(
    df: DataFrame, key: Sequence[str], time_col: str, value_col: str, window_hours: int
) -> DataFrame:
    """Add `trailing_sum` and `trailing_count` of a key's values in the `window_hours` before each row.

    The window includes its start but excludes the row's own timestamp. A sliding frame would sum
    the whole window again for every row. Instead, time is bucketed by the window length, so a window
    is a suffix of the previous bucket plus a prefix of the current one. Both are running totals, and
    since nothing is subtracted, an outlier cannot degrade the precision of later rows.
    """
    df = checkpoint(df.withColumn("_block", _time_bucket(time_col, window_hours)))
    bucket_key = [*key, "_block"]
    replicated = with_columns(
        with_columns(df, _echo="explode(array(0, 1))"),
        _block="_block + _echo",
        _at=f"{time_col} + _echo * INTERVAL {window_hours} HOURS",
    )
    scanned = Series(
        bucket_key, ["_at", "_echo"], 2 * get_max_group_size(df, bucket_key)
    ).scan(
        replicated,
        own_sum=SumBefore(f"IF(_echo = 0, {value_col}, 0)"),
        own_count=SumBefore("1 - _echo"),
        echo_sum=SumAfter(f"IF(_echo = 1, {value_col}, 0)"),
        echo_count=SumAfter("_echo"),
    )
    return scanned.filter("_echo = 0").selectExpr(
        *(name for name in df.columns if name != "_block"),
        "own_sum + echo_sum AS trailing_sum",
        "own_count + echo_count AS trailing_count",
    )
