"""Manually maintained spot seed files: CSV with a header, read with explicit schemas.

These files are edited by hand, so each line is validated independently: invalid lines are quarantined with
a reason and the rest load. Only an invalid header fails a whole file, since the column order is then unknown.
"""

import threading
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count_distinct, from_csv, struct, translate

from swellhouse.failures import report_failure
from swellhouse.operators.frames import (
    with_columns,
    with_columns_evaluated_once,
    join_lookup,
)
from swellhouse.sources import schemas
from swellhouse.sources.schemas import SCORING_PARAMETERS, Table
from swellhouse.storage.scratch import checkpoint
from swellhouse.storage.warehouse import Warehouse

SEEDED_TABLES = (schemas.SURF_SPOTS, schemas.SPOT_PROFILES, schemas.DIRECTION_WINDOWS)

# An empty field is null and "" is an empty string. Whitespace, quotes and line breaks are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": "\0",
}
_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "bad_line"}

_NUMERIC_LINE_PATTERN = r'\A[-+.0-9eE," \t]*\z'

_quarantine_lock = threading.Lock()


def write_seed(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files that `read_seed` reads back unchanged."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_seed(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read an unedited CSV file or folder, failing fast on an invalid header or a malformed line."""
    return (
        spark.read.schema(table.schema)
        .options(**_CSV_READ_OPTIONS, mode="FAILFAST")
        .csv(path)
    )


def validate_seed_lines(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read all records of a CSV file or folder, tagging malformed ones with a `reason` and the raw `line`."""
    raw_df = (
        spark.read.schema(f"{table.schema}, bad_line STRING")
        .options(**_CSV_READ_OPTIONS, **_PERMISSIVE_OPTIONS)
        .csv(path)
    )
    # The CSV reader only detects malformed values in selected columns, so checkpoint to parse them all once.
    lines_df = checkpoint(raw_df).withColumnRenamed("bad_line", "line")
    return with_columns(
        lines_df,
        reason="IF(line IS NULL, NULL, 'a field is missing, surplus or of another type')",
    )


def validate_scoring_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse each `line` of a scoring file into `spot_id` and `scoring`, with a `reason` if it is invalid.

    The data is all numeric, so it is split into lines before parsing and an unbalanced quote cannot corrupt
    other lines. If a spot has lines with conflicting values, all of them are invalid.
    """
    columns = ["spot_id", *SCORING_PARAMETERS]
    raw_df = (
        spark.read.text(path)
        .selectExpr("value AS line", "_metadata.file_path")
        .filter("trim(line) <> ''")
    )
    raw_df = checkpoint(
        raw_df.withColumn("is_header", translate("line", '" ', "") == ",".join(columns))
    )
    if (
        headerless_file := raw_df.groupBy("file_path")
        .agg(bool_or("is_header").alias("found"))
        .filter("NOT found")
        .first()
    ):
        raise ValueError(
            f"{headerless_file.file_path} lacks the header {','.join(columns)}"
        )

    fields = from_csv(
        "line", f"{schemas.SPOT_SCORING.schema}, bad_line STRING", _PERMISSIVE_OPTIONS
    )
    parsed_df = with_columns_evaluated_once(
        raw_df.filter("NOT is_header"), fields=fields
    ).select("line", "fields.*")
    lines_df = with_columns(
        parsed_df,
        scoring=struct(*SCORING_PARAMETERS),
        reason=f"""CASE WHEN size(split(line, ',')) <> {len(columns)} THEN 'a field is missing or surplus'
            WHEN bad_line IS NOT NULL OR line NOT RLIKE r'{_NUMERIC_LINE_PATTERN}' THEN 'a value is no number'
            WHEN spot_id IS NULL THEN 'the spot is not named' END""",
    )
    version_counts_df = (
        lines_df.filter("reason IS NULL")
        .groupBy("spot_id")
        .agg(count_distinct("scoring").alias("versions"))
    )
    reason_expr = "coalesce(reason, IF(versions > 1, 'the spot has several different lines', NULL)) AS reason"
    return join_lookup(lines_df, version_counts_df, ["spot_id"], "left").selectExpr(
        "spot_id", "scoring", "line", reason_expr
    )


def require_valid_lines(
    lines_df: DataFrame, table_name: str, warehouse: Warehouse | None
) -> DataFrame:
    """Return the lines with no rejection `reason`. Rejected lines are quarantined unchanged and fail the job."""
    rejected_df = lines_df.filter("reason IS NOT NULL").select("line", "reason")
    if rejected_count := rejected_df.count():
        if warehouse:
            with _quarantine_lock:
                warehouse.table(
                    f"quarantine/{table_name}", rejected_df.columns
                ).insert_absent(rejected_df.distinct())
        report_failure(
            f"{rejected_count} lines of {table_name} were rejected; see quarantine/{table_name}"
        )
    return lines_df.filter("reason IS NULL").drop("line", "reason")


def make_seed_reader(
    spark: SparkSession, folder: str, warehouse: Warehouse | None
) -> Callable[[Table], DataFrame]:
    """Return a memoized reader that loads any of the `SEEDED_TABLES` from the four `<name>.csv` files.

    Spot profiles are built by left-joining spot characteristics to scoring parameters.
    """

    @cache
    def read_table(table: Table) -> DataFrame:
        if table == schemas.SPOT_PROFILES:
            return read_table(schemas.SPOT_CHARACTERISTICS).join(
                read_table(schemas.SPOT_SCORING).distinct(), "spot_id", "left"
            )
        path = f"{folder}/{table.name}.csv"
        if table == schemas.SPOT_SCORING:
            return require_valid_lines(
                checkpoint(validate_scoring_lines(spark, path)), table.name, warehouse
            )
        return require_valid_lines(
            validate_seed_lines(spark, table, path), table.name, warehouse
        )

    return read_table
