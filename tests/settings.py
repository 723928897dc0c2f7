"""Temporary Spark session configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from swellhouse.operators.series import MAX_SERIES_ROWS_SETTING

FORCE_RANGE_PARTITIONING = {MAX_SERIES_ROWS_SETTING: "0"}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
