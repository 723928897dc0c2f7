"""Partition sizing that keeps the number of rows per task bounded as the input grows.

Load logs compress to a few bytes per row, so neither the size of a file split nor a fixed number of
shuffle partitions indicates how many rows a task will have to sort.
"""

from math import ceil

from pyspark.sql import SparkSession

ROWS_PER_TASK_SETTING = "spark.swellhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000


def shares(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for `row_count` rows at the configured rows per task."""
    return ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for `row_count` rows, with at least one partition per core."""
    return max(shares(spark, row_count), spark.sparkContext.defaultParallelism)
