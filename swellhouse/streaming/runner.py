"""Run file-source streaming queries that write to warehouse tables.

Late rows must never be dropped, so a watermark cannot bound Spark's state store. These streams
keep their state in keyed tables instead: each micro-batch is merged into them, and only the
affected results are recomputed. The writes are idempotent, so replaying a batch after a restart
has no further effect.

An unreadable file would fail its batch on every restart, so it is quarantined and the batch is
replayed without it. A stream processes each path only once, so a repaired file needs a new name.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swellhouse.jobs.arrivals import quarantine_failed_files
from swellhouse.operators.frames import union_all
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import Table
from swellhouse.storage.scratch import run_with_scratch_cleanup, materialize
from swellhouse.storage.warehouse import Step, StoredTable, Warehouse


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger settings. Without `interval`, the stream processes all available files and stops."""

    files_per_batch: int = 10_000
    interval: str | None = None


class StreamJob:
    """A streaming job whose checkpoint and tables are stored under `streams/<name>` in the warehouse."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None,
        config: Pace,
    ):
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.raw = RawTables(spark, data_dir, self.warehouse.root)
        self._folder = f"streams/{name}"
        self._pace = config
        self._bad_files: set[str] = set()

    def table(self, name: str, key: Sequence[str]) -> StoredTable:
        return self.warehouse.table(f"{self._folder}/{name}", key)

    def run(
        self,
        table: Table,
        transform: Step,
        process_batch: Callable[[DataFrame], None],
        target: StoredTable,
    ) -> DataFrame:
        """Resume from the checkpoint, pass each transformed micro-batch to `process_batch`, and return `target`'s rows."""
        return self.run_many(
            {table: transform}, lambda batches: process_batch(batches[table]), target
        )

    def run_many(
        self,
        transforms: Mapping[Table, Step],
        process_batch: Callable[[Mapping[Table, DataFrame]], None],
        target: StoredTable,
    ) -> DataFrame:
        """Like `run`, but for multiple sources. They share one query, so the tables have a single writer."""

        def dispatch_batch(batch: DataFrame) -> None:
            # Filters are not pushed down to a batch's files, so materialize it to avoid rereading every source on each use.
            batch, source_col = materialize(batch) if len(streams) > 1 else batch, col(
                "_source"
            )
            process_batch(
                {
                    table: batch.filter(source_col == table.name).select(
                        f"{table.name}.*"
                    )
                    for table in streams
                }
            )

        while True:
            streams = {
                table: transform(self._source(table))
                for table, transform in transforms.items()
            }
            tagged_stream = union_all(
                rows.selectExpr(
                    f"'{table.name}' AS _source", f"struct(*) AS {table.name}"
                )
                for table, rows in streams.items()
            )
            try:
                self._follow(tagged_stream, dispatch_batch)
                break
            except StreamingQueryException as error:
                if not self._set_aside(error, transforms):
                    raise
        if not target.exists():
            dispatch_batch(self.raw.spark.createDataFrame([], tagged_stream.schema))
        return target.read()

    def _source(self, table: Table) -> DataFrame:
        rows = self.raw.stream(table, self._pace.files_per_batch)
        return (
            rows.filter(~col("_metadata.file_path").isin(self._bad_files))
            if self._bad_files
            else rows
        )

    def _follow(
        self, stream: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> None:
        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.foreachBatch(
                lambda batch, _: run_with_scratch_cleanup(
                    self.raw.spark, partial(process_batch, batch)
                )
            )
            .option(
                "checkpointLocation", f"{self.warehouse.root}/{self._folder}/_progress"
            )
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _set_aside(self, error: Exception, tables: Iterable[Table]) -> bool:
        """Quarantine the files that failed a batch and return whether any were newly detected."""
        previous_count = len(self._bad_files)
        for table in tables:
            self._bad_files |= quarantine_failed_files(
                error, table, self.raw, self.warehouse, f"{self._folder}/{table.name}"
            )
        return len(self._bad_files) > previous_count


def get_affected_rows(
    state_table: StoredTable, group_keys: DataFrame, target: StoredTable
) -> DataFrame:
    """Return the rows of `state_table` matching `group_keys`, or all rows if `target` does not exist yet."""
    return (
        state_table.read_matching(group_keys) if target.exists() else state_table.read()
    )
