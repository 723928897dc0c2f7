"""Ordered scans over series of any length.

A window partitioned by key puts each series into one task. `Series.scan` does that only when the
longest series is known to fit. Otherwise it range-partitions the rows, scans each partition
independently, and combines the results with per-partition aggregates of the rest of the series.
Both strategies give the same result.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from swellhouse.functions.columns import Expression, as_column
from swellhouse.session import get_shuffle_partitions
from swellhouse.storage.scratch import materialize

MAX_SERIES_ROWS_SETTING = "spark.swellhouse.maxSeriesRows"
DEFAULT_MAX_SERIES_ROWS = 500_000

_RANGE = "_range"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True, eq=False)
class Scan(ABC):
    """A window function over `value` in a series that can be computed across range partitions."""

    value: Expression

    @abstractmethod
    def over(
        self, column: str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Return the window expression that computes the scan within one partition."""

    @abstractmethod
    def summary(self, column: str, order: Sequence[str]) -> Column:
        """Return the partial aggregate for one range partition."""

    def combine(self, local_col: str, carry_col: str) -> Column:
        """Combine the partition-local result with the result carried over from the other partitions."""
        return coalesce(local_col, carry_col)


class Previous(Scan):
    """The nearest non-null value strictly before the row."""

    def over(self, column, partition_cols, order):
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return expr(f"lag({column}) IGNORE NULLS").over(window)

    def summary(self, column, order):
        return max_by(column, when(isnotnull(column), struct(*order)))


class Next(Scan):
    """The nearest non-null value strictly after the row."""

    def over(self, column, partition_cols, order):
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return expr(f"lead({column}) IGNORE NULLS").over(window)

    def summary(self, column, order):
        return min_by(column, when(isnotnull(column), struct(*order)))


class SeriesMax(Scan):
    """The maximum value of the whole series."""

    def over(self, column, partition_cols, order):
        return F.max(column).over(Window.partitionBy(*partition_cols))

    def summary(self, column, order):
        return F.max(column)

    def combine(self, local_col, carry_col):
        return greatest(local_col, carry_col)


class SumBefore(Scan):
    """The sum of the values strictly before the row, 0 if there are none."""

    def over(self, column, partition_cols, order):
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(*_PRECEDING_ROWS)
        )
        return coalesce(F.sum(column).over(window), lit(0))

    def summary(self, column, order):
        return F.sum(column)

    def combine(self, local_col, carry_col):
        return col(local_col) + col(carry_col)


class SumAfter(SumBefore):
    """The sum of the values strictly after the row, 0 if there are none."""

    def over(self, column, partition_cols, order):
        return super().over(column, partition_cols, [desc(name) for name in order])


@dataclass(frozen=True)
class Series:
    """Rows that share `key`, in ascending `order`. No series has more than `longest` rows."""

    key: Sequence[str]
    order: Sequence[str]
    longest: int

    def scan(self, df: DataFrame, /, **scans: Scan) -> DataFrame:
        """Add one column per scan. Ties in `order` are broken arbitrarily."""
        inputs = {f"_{name}": as_column(scan.value) for name, scan in scans.items()}
        df = df.withColumns(inputs)
        max_series_rows = df.sparkSession.conf.get(
            MAX_SERIES_ROWS_SETTING, str(DEFAULT_MAX_SERIES_ROWS)
        )
        if self.key and self.longest <= int(max_series_rows):
            scanned = df.withColumns(_build_scan_columns(scans, self.key, self.order))
        else:
            scanned = self._scan_in_ranges(df, scans)
        return scanned.drop(*inputs)

    def _scan_in_ranges(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        # The hash lets a long run of ties span partitions. Materializing pins the sampled range boundaries.
        partitioned = df.repartitionByRange(
            num_partitions, *self.key, *self.order, xxhash64(*df.columns)
        )
        partitioned = materialize(partitioned.withColumn(_RANGE, spark_partition_id()))
        segment_key = [*self.key, _RANGE]

        summaries = partitioned.groupBy(*segment_key).agg(
            *(
                scan.summary(f"_{name}", self.order).alias(f"_{name}")
                for name, scan in scans.items()
            )
        )
        carry_values = summaries.withColumns(
            _build_scan_columns(scans, self.key, [_RANGE])
        ).select(struct(*segment_key).alias("_piece"), struct(*scans).alias("_carried"))
        return (
            partitioned.withColumn("_piece", struct(*segment_key))
            .withColumns(_build_scan_columns(scans, ["_piece"], self.order))
            .join(carry_values, "_piece")
            .withColumns(
                {
                    name: scan.combine(name, f"_carried.{name}")
                    for name, scan in scans.items()
                }
            )
            .drop("_piece", "_carried", _RANGE)
        )


def _build_scan_columns(
    scans: dict[str, Scan], partition_cols: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    return {
        name: scan.over(f"_{name}", partition_cols, order)
        for name, scan in scans.items()
    }


def get_max_group_size(df: DataFrame, key: Sequence[str]) -> int:
    """Return the maximum number of rows that share a key."""
    return df.groupBy(*key).count().agg(F.max("count")).first()[0] or 0


def estimate_distinct_count(df: DataFrame, column: Expression) -> int:
    """Return a column's approximate distinct count, which bounds the length of any series unique on it."""
    return df.agg(approx_count_distinct(as_column(column))).first()[0]
