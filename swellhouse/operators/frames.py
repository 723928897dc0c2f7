"""Common DataFrame transformation helpers."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from swellhouse.functions.columns import Expression, as_column


def with_columns(rows: DataFrame, /, **columns: Expression) -> DataFrame:
    """Add or replace columns. Strings are parsed as SQL expressions."""
    return rows.withColumns(
        {name: as_column(column) for name, column in columns.items()}
    )


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Expression) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    The optimizer inlines a plain projection into every downstream filter that references it, which would
    parse a document several times. Generator expressions are never inlined.
    """
    for name, column in columns.items():
        rows = rows.withColumn(name, explode(array(as_column(column))))
    return rows


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) LIMIT 0"
    )


def diff_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed_df = with_columns(left_df, _sign="1").unionByName(
        with_columns(right_df, _sign="-1")
    )
    return (
        signed_df.groupBy(*left_df.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign <> 0")
        .drop("_sign")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a computed lookup table with one row per join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its key and would skip that shuffle, so the key is recomputed
    here to force one. The lookup is still broadcast when its runtime size is small enough.
    """
    return rows.join(
        with_columns_evaluated_once(lookup_df, **{key_cols[0]: key_cols[0]}),
        list(key_cols),
        how,
    )


def repartition_for_parsing(documents_df: DataFrame) -> DataFrame:
    """Repartition documents so that expensive parsing uses all cores even when there are few input files.

    Input with at least one file per core is returned unchanged.
    """
    n_cores = documents_df.sparkSession.sparkContext.defaultParallelism
    return (
        documents_df.repartition(n_cores)
        if len(documents_df.inputFiles()) < n_cores
        else documents_df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
