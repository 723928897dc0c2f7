"""Access to the raw source tables that all models are built from."""

from collections.abc import Mapping
from copy import copy
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import AtomicType

from swellhouse.functions.times import timestamp_literal
from swellhouse.operators.frames import with_columns, create_empty_df
from swellhouse.operators.keyed import get_latest_per_key
from swellhouse.operators.sizing import get_partition_count
from swellhouse.session import run_concurrently
from swellhouse.sources import schemas
from swellhouse.sources.schemas import LOAD_ORDER, SPOT_HOUR_KEY, Table
from swellhouse.sources.seeds import SEEDED_TABLES, make_seed_reader
from swellhouse.sources.station_registry import STATION_ID, StationRegistry
from swellhouse.storage.files import Folder
from swellhouse.storage.layout import BucketSpec
from swellhouse.storage.scratch import materialize, materialize_buckets
from swellhouse.storage.warehouse import Step, StoredTable, Warehouse, unchanged

# Each table's key starts with an entity ID (spot or station), followed by a time column.
DAILY_LOGS = (
    schemas.WEATHER_HOURS,
    schemas.MARINE_HOURS,
    schemas.FORECAST_HISTORY,
    schemas.DAYLIGHT_DAYS,
    schemas.TIDE_LEVELS,
)

MAX_KEYS_IN_FILTER = 200


def _filter_by_keys(keys_df: DataFrame) -> Step:
    """Build a filter from one column of keys. Small sets use IN instead of a semi join so scans can skip row groups."""
    (key_field,) = keys_df.schema
    if (
        isinstance(key_field.dataType, AtomicType)
        and len(key_rows := keys_df.take(MAX_KEYS_IN_FILTER + 1)) <= MAX_KEYS_IN_FILTER
    ):
        return lambda df: df.filter(
            col(key_field.name).isin([key for (key,) in key_rows])
        )
    return lambda df: df.join(keys_df, key_field.name, "left_semi")


class RawTables:
    """Reader for raw tables that uses the warehouse once loaded and falls back to landed data in `data_dir`.

    A landed table is a Parquet file or directory named `<name>.parquet`. If `data_dir` has a `seeds`
    directory, manually maintained tables are read from its CSV files instead. Edits to the landed station
    registry and spot profiles take effect immediately and are merged with the warehouse's changes.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._folder = Folder(spark, self.data_dir)
        self._warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None
        self._seeds = self._folder.has("seeds") and make_seed_reader(
            spark, f"{self.data_dir}/seeds", self._warehouse
        )
        self._replaced: dict[Table, DataFrame] = {}
        self._owners: dict[str, Step] = {}
        self._start = datetime.min
        self._end = datetime.max

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Self:
        """Return a copy with tables overridden by the given DataFrames, which must have one row per key."""
        clone = copy(self)
        clone._replaced = {**self._replaced, **overrides}
        return clone

    def between(
        self, start: datetime = datetime.min, end: datetime = datetime.max
    ) -> Self:
        """Return a copy with the daily logs filtered from `start` (inclusive) to `end` (exclusive).

        The daylight table includes both boundary dates. Stored tables are pruned to the matching date partitions.
        """
        clone = copy(self)
        clone._start, clone._end = max(start, self._start), min(end, self._end)
        return clone

    def of_spots(self, spots: DataFrame) -> Self:
        """Return a copy with the daily logs filtered to `spots` and their stations. `spot_id` must be unique."""
        clone = copy(self)
        spot_filter = _filter_by_keys(spots.select("spot_id"))
        clone._owners = {
            "spot_id": spot_filter,
            STATION_ID: _filter_by_keys(
                spot_filter(self.read(schemas.TIDE_STATIONS)).select(STATION_ID)
            ),
        }
        return clone

    def reaches_before(self, log: Table, cutoff: datetime) -> bool:
        """Return whether a daily log may have rows before `cutoff`. Stored tables are checked without a scan."""
        if log not in self._replaced and (table := self._stored_table(log.name)):
            return table.has_days_until(cutoff.date())
        return not self.between(end=cutoff).read(log).isEmpty()

    def deduplicated(self) -> Self:
        """Return a copy with each landed daily log deduplicated to the latest row per key and materialized for reuse.

        The hourly spot logs use the same bucketing, so models can join them without a shuffle.
        """
        logs = [log for log in DAILY_LOGS if not self._has_one_row_per_key(log)]
        row_counts = dict(
            zip(
                logs,
                run_concurrently(self.spark, *(self.read(log).count for log in logs)),
                strict=True,
            )
        )
        hourly_logs = [log for log in logs if log.key[:2] == SPOT_HOUR_KEY]
        bucket_spec = BucketSpec.holding(
            self.spark, SPOT_HOUR_KEY, max(map(row_counts.get, hourly_logs), default=0)
        )

        def deduplicate(log: Table) -> DataFrame:
            df = self.read(log)
            if log in hourly_logs:
                return materialize_buckets(
                    get_latest_per_key(bucket_spec.deal(df), log.key, LOAD_ORDER),
                    bucket_spec,
                    log.key,
                )
            repartitioned_df = df.repartition(
                get_partition_count(self.spark, row_counts[log]), *log.key
            )
            return materialize(
                get_latest_per_key(repartitioned_df, log.key, LOAD_ORDER)
            )

        deduplicated_dfs = run_concurrently(
            self.spark, *(partial(deduplicate, log) for log in logs)
        )
        return self.replacing(dict(zip(logs, deduplicated_dfs, strict=True)))

    def has_landed(self, table: Table) -> bool:
        return self._folder.has(f"{table.name}.parquet")

    def landed_path(self, table: Table) -> str:
        return f"{self.data_dir}/{table.name}.parquet"

    def landed(self, table: Table) -> DataFrame:
        """Read a landed table from the data directory using its declared schema."""
        return self.spark.read.schema(table.schema).parquet(self.landed_path(table))

    def stored(self, name: str) -> DataFrame | None:
        """Read the named raw table from the warehouse, or return None if it has not been loaded."""
        return table.read() if (table := self._stored_table(name)) else None

    def station_registry(self, warehouse: Warehouse) -> StationRegistry:
        """Return a station registry backed by `warehouse` and the landed stations table, if any."""
        table = schemas.TIDE_STATIONS
        landed_df = (
            self.landed(table)
            if self.has_landed(table)
            else create_empty_df(self.spark, table.schema)
        )
        return StationRegistry(warehouse, landed_df)

    def read(self, table: Table) -> DataFrame:
        """Read a table. Only landed load logs can contain multiple versions of a key."""
        if table in DAILY_LOGS:
            return self._daily_rows(table)
        if table in self._replaced:
            return self._replaced[table]
        if table == schemas.TIDE_STATIONS and self._stored_table(table.name):
            return self.station_registry(self._warehouse).read()
        df = self.hand_kept(table)
        return self._with_reloaded_scoring(df) if table == schemas.SPOT_PROFILES else df

    def hand_kept(self, table: Table) -> DataFrame:
        """Read a table from the data directory, using CSV seeds if available and Parquet otherwise."""
        return (
            self._seeds(table)
            if self._seeds and table in SEEDED_TABLES
            else self.landed(table)
        )

    def current(self, log: Table) -> DataFrame:
        """Return the latest row for each key of a load log."""
        return (
            self.read(log)
            if self._has_one_row_per_key(log)
            else get_latest_per_key(self.read(log), log.key, LOAD_ORDER)
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's landed files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(table.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a plain path to a single file but accepts a glob that matches it.
        return reader.parquet(f"{self.data_dir}/{{{table.name}}}.parquet")

    def _stored_table(self, name: str) -> StoredTable | None:
        table = self._warehouse and self._warehouse.table(f"raw/{name}")
        return table if table and table.exists() else None

    def _has_one_row_per_key(self, log: Table) -> bool:
        return log in self._replaced or (
            log in DAILY_LOGS and self._stored_table(log.name) is not None
        )

    def _daily_rows(self, log: Table) -> DataFrame:
        if log in self._replaced:
            df = self._replaced[log]
        elif table := self._stored_table(log.name):
            df = table.read_days(self._start.date(), self._end.date())
        else:
            df = self.landed(log)

        entity_key = log.key[0]
        time_column = col(log.key[1])
        has_daily_grain = log == schemas.DAYLIGHT_DAYS
        if self._start > datetime.min:
            df = df.filter(
                time_column
                >= (
                    self._start.date()
                    if has_daily_grain
                    else timestamp_literal(self._start)
                )
            )
        if self._end < datetime.max:
            df = df.filter(
                time_column <= self._end.date()
                if has_daily_grain
                else time_column < timestamp_literal(self._end)
            )
        return self._owners.get(entity_key, unchanged)(df)

    def _with_reloaded_scoring(self, profiles: DataFrame) -> DataFrame:
        """Apply each reloaded scoring config only while the data directory's config still matches its `replaces` value."""
        reloaded_df = self.stored(schemas.SPOT_SCORING.name)
        if reloaded_df is None:
            return profiles
        joined_df = profiles.join(
            reloaded_df.withColumnRenamed("scoring", "reloaded"), "spot_id", "left"
        )
        scoring_sql = (
            "IF(reloaded IS NOT NULL AND replaces <=> scoring, reloaded, scoring)"
        )
        return with_columns(joined_df, scoring=scoring_sql).select(*profiles.columns)
