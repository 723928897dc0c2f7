"""Interval overlap detection without an all-pairs comparison within each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct

from swellhouse.functions.times import epoch_seconds
from swellhouse.operators.frames import with_columns

# Grid cell widths start at one second and grow 16x per level until one cell covers the full time range.
_CELL_BITS = range(0, 49, 4)
_UNBOUNDED_SECONDS = 2**46


def find_overlapping_pairs(
    df: DataFrame, key_cols: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return each pair of overlapping intervals with the same key as the structs `first` and `second`.

    Two intervals overlap if each starts before the other ends. Null bounds are treated as unbounded.

    `first` starts no later than `second`, so it contains the start of `second`. Each interval is
    indexed in the finest time grid whose cell width is at least its length, so it spans at most two
    cells, and each start probes its own cell in every grid. The cost for a key with many consecutive
    intervals therefore depends only on its row count and the nearby candidate pairs.
    """

    def to_seconds(bound_col: str, default: int) -> Column:
        return coalesce(epoch_seconds(bound_col), lit(default))

    grid_levels = f"array({', '.join(map(str, _CELL_BITS))})"
    intervals_df = df.select(
        *key_cols,
        struct("*").alias("period"),
        to_seconds(start_col, -_UNBOUNDED_SECONDS).alias("opens"),
        to_seconds(end_col, _UNBOUNDED_SECONDS).alias("closes"),
    )
    indexed_df = with_columns(
        intervals_df.filter("opens <= closes"),
        bits=f"array_min(filter({grid_levels}, bits -> shiftleft(1L, bits) >= closes - opens))",
    ).selectExpr(
        *key_cols,
        "bits",
        "explode(sequence(shiftright(opens, bits), shiftright(closes, bits))) AS cell",
        "period AS first",
    )
    probe_df = with_columns(intervals_df, bits=f"explode({grid_levels})").selectExpr(
        *key_cols, "bits", "shiftright(opens, bits) AS cell", "period AS second"
    )
    return (
        indexed_df.join(probe_df, [*key_cols, "bits", "cell"])
        .filter(
            f"(first.{start_col}, first.{id_col}) < (second.{start_col}, second.{id_col})"
        )
        .filter(
            f"(first.{start_col} < second.{end_col} AND second.{start_col} < first.{end_col}) IS NOT FALSE"
        )
        .select("first", "second")
    )
