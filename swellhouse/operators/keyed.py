"""Top-N selection and deduplication by key.

Spark plans a filter on `row_number` as a window group limit on both sides of the shuffle. Each map
task emits only its local top rows per key, so a reducer receives only a few rows for a key however many
versions or duplicates it has. Unlike `max_by` on a struct, this still allows column pruning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from swellhouse.functions.columns import Expression, as_column


def get_top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key according to `order_by`, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def get_first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`. The entire row is kept, including nulls."""
    return get_top_n_per_key(df, key_cols, order_by, 1, "_rank").drop("_rank")


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[Expression]
) -> DataFrame:
    """Return the row with the highest version for each key. Null versions are treated as the oldest."""
    return get_first_per_key(
        df, key_cols, [desc(as_column(column)) for column in version_cols]
    )


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are identical."""
    return get_first_per_key(df, key_cols, key_cols)


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return (
        df.groupBy(*key_cols).agg(count("*").alias("row_count")).filter("row_count > 1")
    )
