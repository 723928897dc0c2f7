"""Incremental file ingestion, with quarantine for unreadable files.

Data can arrive late, so neither ids nor timestamps identify new rows. Instead, each load tracks its
processed files in a checkpoint table. An unreadable file is quarantined by path and fails the job after
the other files are loaded. It is not checkpointed, so it is retried until it is fixed or removed.

Finding unreadable files requires an extra validation pass, the *probe*. Loads run without it first and
retry with it only after a file read error, so a valid batch incurs no overhead.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import batched

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, regexp_extract, try_url_decode, xxhash64

from swellhouse.failures import report_failure
from swellhouse.operators.frames import union_all
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import Table
from swellhouse.storage.scratch import new_scratch_path
from swellhouse.storage.warehouse import StoredTable, Warehouse

FILES_PER_SCAN = 10_000

FILE_KEY = ["file_path", "state"]

# A file's `state` (size and modification time) changes when it is rewritten.
FILE_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size || ' ' || unix_micros(_metadata.file_modification_time) AS state",
)

_FILE_READ_ERROR_PATTERN = re.compile("FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER")

type Delivery = AbstractContextManager[DataFrame | None]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `FILE_KEY` columns for every file at `path`, without opening the files."""
    return spark.read.format("binaryFile").load(path).selectExpr(*FILE_COLUMNS)


def _filter_by_files(scan: DataFrame, files: Sequence[Row]) -> DataFrame:
    """Filter a scan to the given files. Spark prunes by path at planning time, so no other files are opened."""
    return scan.filter(
        f"xxhash64(_metadata.file_path) IN ({', '.join(f'{file.tag}L' for file in files) or 'NULL'})"
    )


def _read_fault(df: DataFrame) -> str | None:
    """Scan `df` and return the root cause of a file read error, or None on success. Other errors are re-raised."""
    try:
        df.write.format("noop").mode("overwrite").save()
    except (Py4JJavaError, PySparkException) as error:
        if not _FILE_READ_ERROR_PATTERN.search(message := str(error)):
            raise
        return (
            re.findall("^Caused by: (.+)", message, re.MULTILINE)
            or message.splitlines()[:1]
        )[-1]
    return None


def _find_unreadable_files(
    scan: DataFrame, files: Sequence[Row]
) -> Iterator[tuple[Row, str]]:
    """Yield each unreadable file and its error message by recursively bisecting the groups that fail."""
    if read_error := _read_fault(_filter_by_files(scan, files)):
        if len(files) == 1:
            yield files[0], read_error
        else:
            yield from _find_unreadable_files(scan, files[: len(files) // 2])
            yield from _find_unreadable_files(scan, files[len(files) // 2 :])


def _quarantine_table(warehouse: Warehouse, load: str) -> StoredTable:
    return warehouse.table(f"quarantine/{load}_files", FILE_KEY)


def _read_valid_files(
    scan: DataFrame, files: DataFrame, warehouse: Warehouse, load: str, probe: bool
) -> tuple[DataFrame | None, DataFrame]:
    """Read `files`, quarantining the unreadable ones if `probe` is set.

    Returns the rows of the remaining files (None if no files remain) and a listing of those files.
    Each scan covers at most `FILES_PER_SCAN` files. Larger inputs are staged in scratch space in batches.
    """
    spark = warehouse.spark
    df = None
    error_dfs = []
    staging_path = None
    for batch in batched(
        files.withColumn("tag", xxhash64("file_path")).coalesce(1).toLocalIterator(),
        FILES_PER_SCAN,
    ):
        if errors := dict(_find_unreadable_files(scan, batch) if probe else ()):
            records = [
                {"file_path": file.file_path, "state": file.state, "reason": reason}
                for file, reason in errors.items()
            ]
            error_dfs.append(spark.createDataFrame(pa.Table.from_pylist(records)))
        if valid_files := [file for file in batch if file not in errors]:
            df = _filter_by_files(scan, valid_files)
            if staging_path or len(batch) == FILES_PER_SCAN:
                staging_path = staging_path or new_scratch_path(spark)
                df.write.mode("append").parquet(staging_path)
                df = spark.read.schema(scan.schema).parquet(staging_path)
    if error_dfs:
        unreadable = union_all(error_dfs)
        quarantine = _quarantine_table(warehouse, load)
        quarantine.insert_absent(unreadable.coalesce(1))
        report_failure(
            f"{unreadable.count()} files could not be read; see {quarantine.path}"
        )
        files = files.join(unreadable, FILE_KEY, "left_anti")
    return df, files


def _read_all_valid_files(
    scan: DataFrame, files: DataFrame, warehouse: Warehouse, load: str, probe: bool
) -> tuple[DataFrame, DataFrame]:
    """Read a full scan like `_read_valid_files`, but filter by path only if a file is unreadable."""
    if not probe or _read_fault(scan) is None:
        return scan, files
    df, files = _read_valid_files(scan, files, warehouse, load, probe)
    return scan.limit(0) if df is None else df, files


def retry_with_probe[T](attempt: Callable[[bool], T]) -> T:
    """Call `attempt(probe)` with probing off, and retry with it on after a file read error. It must be idempotent."""
    try:
        return attempt(False)
    except (Py4JJavaError, PySparkException) as error:
        if not _FILE_READ_ERROR_PATTERN.search(str(error)):
            raise
    return attempt(True)


@contextmanager
def new_in_scan(
    scan: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    load: str,
    probe: bool = True,
) -> Iterator[DataFrame | None]:
    """Yield the rows of the `files` that the named load has not processed, or None if there are no such files.

    The files are checkpointed once the block succeeds. `files` must be listed before `scan` is created.
    If any of them is already quarantined, they are probed regardless of `probe`.
    """
    checkpoint = warehouse.table(f"progress/{load}_files", FILE_KEY)
    quarantine = _quarantine_table(warehouse, load)
    if has_checkpoint := checkpoint.exists():
        files = files.join(checkpoint.read(), FILE_KEY, "left_anti")
    probe = probe or (
        quarantine.exists()
        and not files.join(quarantine.read(), FILE_KEY, "left_semi").isEmpty()
    )
    df, files = (_read_valid_files if has_checkpoint else _read_all_valid_files)(
        scan, files, warehouse, load, probe
    )
    yield df
    if df is not None:
        checkpoint.merge(files)


def read_new_rows(
    table: Table,
    raw: RawTables,
    warehouse: Warehouse,
    load: str,
    wanted: Column | str = "true",
    probe: bool = True,
) -> Delivery:
    """Incrementally read the rows of a landed table that match `wanted`. See `new_in_scan`."""
    files = list_files(raw.spark, raw.landed_path(table))
    return new_in_scan(raw.landed(table).filter(wanted), files, warehouse, load, probe)


def process_new_rows[T](
    process_batch: Callable[[DataFrame | None], T],
    table: Table,
    raw: RawTables,
    warehouse: Warehouse,
    load: str,
    wanted: Column | str = "true",
) -> T:
    """Call `process_batch` on the output of `read_new_rows`. After a file read error, retry with the readable files."""

    def attempt(probe: bool) -> T:
        with read_new_rows(table, raw, warehouse, load, wanted, probe) as df:
            return process_batch(df)

    return retry_with_probe(attempt)


def read_valid_rows(
    table: Table,
    raw: RawTables,
    warehouse: Warehouse,
    load: str,
    wanted: Column | str,
    probe: bool = True,
) -> DataFrame:
    """Read all landed rows that match `wanted` without checkpointing, skipping unreadable files if `probe` is set."""
    scan = raw.landed(table).filter(wanted)
    return (
        _read_all_valid_files(
            scan, list_files(raw.spark, raw.landed_path(table)), warehouse, load, probe
        )[0]
        if probe
        else scan
    )


def quarantine_failed_files(
    error: Exception, table: Table, raw: RawTables, warehouse: Warehouse, load: str
) -> set[str]:
    """Quarantine the landed files named in `error` that a probe confirms are unreadable, and return their paths."""
    if not _FILE_READ_ERROR_PATTERN.search(message := str(error)):
        return set()
    file_name = regexp_extract("file_path", "/[^/]+$", 0)
    is_in_message = lit(message).contains(file_name) | lit(message).contains(
        try_url_decode(file_name)
    )
    candidate_files = list_files(raw.spark, raw.landed_path(table)).filter(
        is_in_message
    )
    _, valid_files = _read_valid_files(
        raw.landed(table), candidate_files, warehouse, load, probe=True
    )
    return {
        file.file_path
        for file in candidate_files.join(valid_files, FILE_KEY, "left_anti").collect()
    }
