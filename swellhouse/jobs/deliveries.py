"""Incremental loads for sources that are not part of the daily run."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from swellhouse.jobs import observations, responses
from swellhouse.session import run_concurrently
from swellhouse.sources.feeds import MARINE_HISTORY, WEATHER_HISTORY
from swellhouse.sources.raw import RawTables
from swellhouse.storage.warehouse import StoredTable, Warehouse


class _SourceConfig(NamedTuple):
    table: Callable[[Warehouse], StoredTable]
    load: Callable[[RawTables, Warehouse], DataFrame | None]
    bookkeeping: Sequence[str]
    """Metadata columns that only order a key's versions and are excluded from change detection."""


# Keyed by the name of the job that returns the source's table.
_SOURCES = {
    "ingest_buoy_readings": _SourceConfig(
        observations.readings_table,
        observations.load_new_readings,
        observations.READING_BOOKKEEPING,
    ),
    "ingest_heat_results": _SourceConfig(
        observations.results_table, observations.load_new_pages, ["fetched_at"]
    ),
    **{
        f"backfill_{feed.name}": _SourceConfig(
            partial(responses.archive_table, feed=feed),
            partial(responses.load_new_history, feed),
            ["response_id"],
        )
        for feed in (WEATHER_HISTORY, MARINE_HISTORY)
    },
}


def _count_inserts_and_updates(
    table: StoredTable, since_version: int, metadata_cols: Sequence[str]
) -> tuple[int, int]:
    """Count the keys inserted and updated after `since_version`.

    Uses the counts recorded by the load when available, and otherwise compares the rewritten data.
    """
    if since_version == table.version():
        return 0, 0
    if not since_version:
        return table.read().count(), 0
    if table.version() == since_version + 1 and (counts := table.tally()):
        return counts["inserted"], counts["changed"]
    old_df, new_df = (
        df.select(
            *table.key, struct(*df.drop(*table.key, *metadata_cols).columns).alias(name)
        )
        for name, df in zip(
            ("old", "new"), table.read_rewritten(since_version), strict=True
        )
    )
    return (
        new_df.join(old_df, table.key, "left")
        .selectExpr("count_if(old IS NULL)", "count_if(old <> new)")
        .first()
    )


def load_deliveries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the buoy readings, contest pages and history responses that have landed since the last load.

    Returns one row per `raw_table` with `items_read` (distinct, including rejected items), `rows_inserted`,
    `rows_changed` and the resulting `rows_stored`. Cost scales with the new data rather than the table size.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw = RawTables(spark, data_dir, warehouse.root)
    report = warehouse.table("reports/last_delivery")
    cached_row_counts = report.notes() if report.exists() else {}

    def load_source(name: str, source: _SourceConfig) -> dict:
        table = source.table(warehouse)
        previous_version = table.version()
        items_df = source.load(raw, warehouse)
        inserted, updated = _count_inserts_and_updates(
            table, previous_version, source.bookkeeping
        )
        cached_version, cached_count = cached_row_counts.get(name, (0, 0))
        return {
            "raw_table": name,
            "items_read": 0 if items_df is None else items_df.distinct().count(),
            "rows_inserted": inserted,
            "rows_changed": updated,
            "rows_stored": (
                cached_count + inserted
                if cached_version == previous_version
                else table.read().count()
            ),
        }

    load_metrics = run_concurrently(
        spark, *(partial(load_source, *source) for source in _SOURCES.items())
    )
    row_counts = {
        name: [source.table(warehouse).version(), metrics["rows_stored"]]
        for (name, source), metrics in zip(_SOURCES.items(), load_metrics, strict=True)
    }
    result = spark.createDataFrame(pa.Table.from_pylist(load_metrics)).coalesce(1)
    if row_counts != cached_row_counts:
        report.replace(result, row_counts)
    return result
