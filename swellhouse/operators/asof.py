"""As-of join that matches each row to the nearest preceding and following rows of another table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct

from swellhouse.operators.frames import union_all
from swellhouse.operators.series import Next, Previous, Series


def asof_join(left_df: DataFrame, right_df: DataFrame, series: Series) -> DataFrame:
    """Add the struct columns `before` and `after` to `left_df`, each holding a row of `right_df` or null.

    `before` is the last right row with the same key at or before the left row, and `after` is the
    first one strictly after it, with no distance limit. Both inputs are unioned into one series, so
    the join costs one sort regardless of how many right rows a key has.
    """
    value_cols = [name for name in right_df.columns if name not in series.key]
    right_struct_df = right_df.select(
        *series.key, *series.order, struct(*value_cols).alias("_mark")
    )
    combined_df = union_all([left_df, right_struct_df]).withColumn(
        "_is_row", isnull("_mark")
    )
    right_first_series = replace(series, order=[*series.order, "_is_row"])
    scanned_df = right_first_series.scan(
        combined_df, before=Previous("_mark"), after=Next("_mark")
    )
    return scanned_df.filter("_is_row").drop("_mark", "_is_row")
