"""Exact ranks and quantiles for groups of any size.

Both first count the rows per distinct value, then take a running total of those counts with
`Series`, so neither ties nor large groups cause partition skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    isnotnull,
    monotonically_increasing_id,
    spark_partition_id,
)

from swellhouse.functions.columns import Expression, as_column
from swellhouse.operators.frames import join_lookup
from swellhouse.operators.series import Series, SumBefore, get_max_group_size
from swellhouse.storage.scratch import checkpoint


def count_order_values(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per key and distinct `order` value, with `ties`, `rows_before` and `values_before`."""
    counts = checkpoint(df.groupBy(*key, *order).agg(count("*").alias("ties")))
    series = Series(key, order, get_max_group_size(counts, key))
    return series.scan(
        counts, rows_before=SumBefore("ties"), values_before=SumBefore("1L")
    )


def with_ranks(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add `rank` and `dense_rank` within each key, ascending by the non-null columns `order`."""
    df = checkpoint(df)
    ranks = count_order_values(df, key, order).selectExpr(
        *key, *order, "rows_before + 1 AS rank", "values_before + 1 AS dense_rank"
    )
    return join_lookup(df, ranks, [*key, *order])


def compute_exact_quantiles(
    df: DataFrame, key: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return `value_count` and the named quantiles of the non-null values for each key.

    With n sorted values indexed from 0, quantile p is linearly interpolated at position p * (n - 1).
    """
    counts = count_order_values(df.filter(isnotnull(value_col)), key, [value_col])
    totals = counts.groupBy(*key).agg(F.sum("ties").alias("value_count"))

    def value_at(position: str) -> str:
        return f"max({value_col}) FILTER (WHERE rows_before <= {position})"

    def interpolate_quantile(name: str, probability: float) -> Column:
        position = f"{probability}D * (value_count - 1)"
        low = value_at(f"floor({position})")
        high = value_at(f"ceil({position})")
        return expr(
            f"{low} + ({position} - floor({position})) * ({high} - {low}) AS {name}"
        )

    return (
        join_lookup(counts, totals, key)
        .groupBy(*key, "value_count")
        .agg(
            *(
                interpolate_quantile(name, probability)
                for name, probability in quantiles.items()
            )
        )
    )


def with_row_index(df: DataFrame, order: Sequence[Expression]) -> tuple[DataFrame, int]:
    """Return `df` with a zero-based `position` in `order`, and its row count. Ties are broken arbitrarily."""
    sort_keys = {f"_key_{i}": as_column(key) for i, key in enumerate(order)}
    ordered = checkpoint(
        checkpoint(df.withColumns(sort_keys))
        .orderBy(*sort_keys)
        .withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        ordered.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    total = 0
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = total - first_row_id
        total += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    return (
        ordered.selectExpr(*df.columns, f"_serial + {offset_expr} AS position"),
        total,
    )
