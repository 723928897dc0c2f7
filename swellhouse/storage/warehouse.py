"""Versioned Parquet tables with atomic overwrites and upserts.

Plain Parquet has no MERGE, and overwriting a directory destroys the old table before the new one is
complete. Data is therefore always written to new directories, and a write becomes visible only when a
small numbered commit file references it. A job that fails midway leaves the previous version readable.

A table whose key includes a date or timestamp is partitioned by that column (daily by default), and
keyed reads and writes touch only the relevant partitions. An upsert writes only the changed rows.
These change sets are merged with the partition's base directory on read, and compacted when too many
accumulate. Each table supports one writer at a time. This module never deletes files.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, expr, lit
from pyspark.sql.types import StructType

from swellhouse.functions.columns import Expression
from swellhouse.operators.frames import with_columns, diff_rows, union_all
from swellhouse.operators.keyed import get_latest_per_key
from swellhouse.operators.sizing import get_partition_count
from swellhouse.storage.files import Folder
from swellhouse.storage.layout import BucketSpec, TableLayout
from swellhouse.storage.scratch import COMPRESSION, checkpoint, new_scratch_path

MAX_CHANGE_SETS = 24

# Partition granularity, as the length of the ISO date prefix used for the partition value.
BY_DAY = len("2025-01-31")
BY_MONTH = len("2025-01")

# The column that holds a row's partition value.
PARTITION_COLUMN = "_part"

_UNPARTITIONED = ""

type Step = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class _Commit:
    """One table version: each partition's directories, oldest first, and the writer's metadata."""

    number: int
    schema: dict
    key: list[str]
    parts: dict[str, list[str]]
    notes: dict
    buckets: dict | None = None
    tally: dict | None = None


class StoredTable:
    """A warehouse table. Only keyed reads and writes need `key`, whose columns must not contain nulls."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        parts: int = BY_DAY,
        layout: TableLayout = TableLayout(),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._part_length = parts
        self._layout = layout
        self._commits = Folder(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return self._has_commit(1)

    def version(self) -> int:
        """Return the latest version. Commits are numbered from 1 without gaps, so a binary search avoids listing them."""
        upper_bound = 1
        while self._has_commit(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda number: not self._has_commit(number)
        )

    def notes(self, version: int | None = None) -> dict:
        """Return the metadata that the writer committed with a version."""
        return self._read_commit(version).notes

    def tally(self, version: int | None = None) -> dict | None:
        """Return the row counts observed during a version's merge, if any."""
        return self._read_commit(version).tally

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one at `version`. Later writes do not affect the returned DataFrame."""
        commit = self._read_commit(version)
        return self._rows(commit, commit.parts)

    def read_days(
        self, first: date = date.min, last: date = date.max, version: int | None = None
    ) -> DataFrame:
        """Read the partitions covering the dates from `first` to `last`, without listing or opening any others."""
        commit = self._read_commit(version)
        lower_bound = str(first)[: self._part_length]
        upper_bound = str(last)
        return self._rows(
            commit,
            [
                part
                for part in commit.parts
                if part == _UNPARTITIONED or lower_bound <= part <= upper_bound
            ],
        )

    def has_days_until(self, last: date) -> bool:
        """Return whether any partition starts on or before `last`."""
        return any(part <= str(last) for part in self._read_commit().parts)

    def read_rewritten(self, since_version: int) -> tuple[DataFrame, DataFrame]:
        """Return the old and current contents of the partitions modified after `since_version`."""
        old = self._read_commit(since_version)
        current = self._read_commit()
        partitions = {
            part
            for part in old.parts | current.parts
            if old.parts.get(part) != current.parts.get(part)
        }
        return self._rows(old, partitions & old.parts.keys()), self._rows(
            current, partitions & current.parts.keys()
        )

    def read_matching(self, keys: DataFrame, tasks: int | None = None) -> DataFrame:
        """Read the rows that match `keys`, which contains some or all of the key columns.

        Partitions are pruned using `keys`, and the semi join is applied directly to each scan. For keys that
        are too large to broadcast, `tasks` optionally overrides the session's shuffle partition count.
        """

        def maybe_repartition(rows: DataFrame) -> DataFrame:
            return rows.repartition(tasks, *rows.columns) if tasks else rows

        commit, keys = self._read_commit(), checkpoint(
            maybe_repartition(keys).distinct()
        )
        partitions = self._parts_named(commit, keys)
        return self._rows(
            commit,
            partitions,
            lambda rows: rows.join(maybe_repartition(keys), keys.columns, "left_semi"),
        )

    def read_versions(self, keys: DataFrame) -> DataFrame:
        """Read all row versions in the partitions matching `keys`, including those since updated or deleted.

        This is a plain scan, for writers that resolve the versions of each key themselves.
        """
        commit = self._read_commit()
        rows = self._scan(
            commit,
            (
                name
                for part in self._parts_named(commit, keys)
                for name in commit.parts[part]
            ),
        )
        return rows.filter("_deleted IS NOT TRUE").drop("_deleted", "_commit")

    def read_between(self, time_ranges: DataFrame) -> DataFrame:
        """Read the rows in [`start`, `end`) for each group in `time_ranges`. A null bound means unbounded."""
        commit = self._read_commit()
        time_col = self._time(StructType.fromJson(commit.schema))
        group_cols = time_ranges.drop("start", "end").columns
        max_partition = F.max(coalesce(self._part_of("end"), lit(str(date.max))))
        bounds = (
            time_ranges.groupBy(self._part_of("start")).agg(max_partition).collect()
        )
        partitions = [
            part
            for part in commit.parts
            if any((low or part) <= part <= high for low, high in bounds)
        ]
        in_range = f"({time_col} < start OR {time_col} >= end) IS NOT TRUE"
        return self._rows(
            commit,
            partitions,
            lambda rows: rows.join(time_ranges, group_cols).filter(in_range),
        )

    def live_folders(self) -> list[str]:
        """Return the directories referenced by the current version. Other data directories may be expired."""
        return [
            f"{self.path}/{name}"
            for folders in self._read_commit().parts.values()
            for name in folders
        ]

    def arrange(self, rows: DataFrame, tasks: int) -> DataFrame:
        """Add `PARTITION_COLUMN` and range-partition the rows by that column and the key.

        The result can be grouped by partition and key without another shuffle. Writes also skip their shuffle
        if the column is still present. Do not use this for bucketed tables, which are hash-partitioned.
        """
        return self._dated(rows).repartitionByRange(tasks, PARTITION_COLUMN, *self.key)

    def replace(
        self, rows: DataFrame, notes: Mapping | None = None, observer: Step = unchanged
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot. `observer` is applied in the write stage."""
        join_keys = self._layout.joined_on
        return self._replace(
            rows,
            BucketSpec.holding(self.spark, join_keys, 0) if join_keys else None,
            notes,
            observer,
        )

    def _replace(
        self,
        rows: DataFrame,
        bucket_spec: BucketSpec | None,
        notes: Mapping | None = None,
        observer: Step = unchanged,
    ) -> DataFrame:
        bucket_config = bucket_spec and asdict(bucket_spec)
        partitions = self._write(rows, bucket_config, observer)
        schema = rows.drop(PARTITION_COLUMN).schema
        commit = _Commit(
            self.version() + 1,
            schema.jsonValue(),
            self.key,
            partitions,
            dict(notes or {}),
            bucket_config,
        )
        self._commit(commit)
        return self._rows(commit, partitions)

    def replace_if_changed(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, unless its contents are already identical."""
        if not self.exists() or not diff_rows(rows, self.read()).isEmpty():
            self.replace(rows)

    def merge(
        self,
        rows: DataFrame,
        delete: DataFrame | None = None,
        notes: Mapping | None = None,
        tally: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically upsert `rows` (one per key) and delete the keys in `delete`.

        No version is committed if there are no upserts, deletes or changes to `notes`. If the table exists,
        the rows that meet each condition in `tally` are counted during the write.
        """
        if not self.exists():
            self.replace(rows, notes)
            return
        previous = self._read_commit()
        observation = Observation()
        if tally:
            rows = rows.observe(
                observation,
                *(
                    count_if(expr(condition)).alias(name)
                    for name, condition in tally.items()
                ),
            )
        schema = StructType.fromJson(previous.schema).toNullable()
        changes = with_columns(
            rows.to(
                schema.add(rows.schema[PARTITION_COLUMN])
                if PARTITION_COLUMN in rows.columns
                else schema
            ),
            _deleted="false",
        )
        if delete is not None:
            changes = union_all(
                [changes, with_columns(delete.select(*self.key), _deleted="true")]
            )
        written = self._write(
            changes.withColumn("_commit", lit(previous.number + 1)), previous.buckets
        )
        if (
            _UNPARTITIONED in written
            and self._scan(previous, written[_UNPARTITIONED]).isEmpty()
        ):
            written = {}
        if not written and previous.notes == dict(notes or {}):
            return
        partitions = previous.parts | {
            part: previous.parts.get(part, []) + folders
            for part, folders in written.items()
        }
        commit = replace(
            previous,
            number=previous.number + 1,
            key=self.key,
            parts=partitions,
            notes=dict(notes or {}),
        )
        commit = replace(commit, tally=observation.get if tally and written else None)
        if to_compact := [
            part for part in written if len(partitions[part]) > MAX_CHANGE_SETS
        ]:
            other_partitions = {
                part: folders
                for part, folders in partitions.items()
                if part not in to_compact
            }
            commit = replace(
                commit,
                parts=other_partitions
                | self._write(self._rows(commit, to_compact), previous.buckets),
            )
        self._commit(commit)

    def upsert(self, rows: DataFrame, version_cols: Sequence[Expression]) -> None:
        """Upsert `rows`, keeping the existing or incoming row with the greatest `version_cols` for each key.

        Upserts are idempotent and order-independent.
        """
        if not self.exists():
            self._fill(rows, version_cols)
            return
        existing = self.read_matching(rows.select(*self.key))
        candidates = union_all(
            [
                with_columns(rows, _stored="false"),
                with_columns(existing, _stored="true"),
            ]
        )
        latest = get_latest_per_key(candidates, self.key, [*version_cols, "_stored"])
        self.merge(latest.filter("NOT _stored").drop("_stored"))

    def insert_absent(self, rows: DataFrame) -> None:
        """Insert the `rows` (one per key) whose keys do not exist yet. Existing rows are never updated."""
        if self.exists():
            rows = rows.join(
                self.read_matching(rows.select(*self.key)), self.key, "left_anti"
            )
        self.merge(rows)

    def replace_groups(
        self, group_keys: DataFrame, rows: DataFrame, notes: Mapping | None = None
    ) -> None:
        """Overwrite only the groups in `group_keys`, which contains a subset of the key columns, with `rows`."""
        if self.exists():
            self._exchange(self.read_matching(group_keys), rows, notes)
        else:
            self.replace(rows, notes)

    def replace_between(self, time_ranges: DataFrame, rows: DataFrame) -> None:
        """Overwrite the data within `time_ranges` with `rows`. See `read_between` for the range format."""
        self._exchange(self.read_between(time_ranges), rows)

    def _fill(self, rows: DataFrame, version_cols: Sequence[Expression]) -> None:
        """Run the initial load. One shuffle, sized by row count, serves both deduplication and the table layout."""
        if self._time(rows.schema) is None:
            self.replace(get_latest_per_key(rows, self.key, version_cols))
        elif join_keys := self._layout.joined_on:
            bucket_spec = BucketSpec.holding(self.spark, join_keys, rows.count())
            self._replace(
                get_latest_per_key(
                    self._dated(bucket_spec.deal(rows)),
                    [PARTITION_COLUMN, *self.key],
                    version_cols,
                ),
                bucket_spec,
            )
        else:
            repartitioned = self.arrange(
                rows, get_partition_count(self.spark, rows.count())
            )
            self.replace(
                get_latest_per_key(
                    repartitioned, [PARTITION_COLUMN, *self.key], version_cols
                )
            )

    def _exchange(
        self, old_rows: DataFrame, new_rows: DataFrame, notes: Mapping | None = None
    ) -> None:
        new_rows = checkpoint(new_rows)
        self.merge(
            new_rows, delete=old_rows.join(new_rows, self.key, "left_anti"), notes=notes
        )

    def _time(self, schema: StructType) -> str | None:
        """Return the date or timestamp key column used for partitioning, if any."""
        time_cols = {
            field.name
            for field in schema
            if field.dataType.typeName() in ("date", "timestamp_ntz")
        }
        return next((name for name in self.key if name in time_cols), None)

    def _period_of(self, time: str) -> Column:
        """Return the partition value expression.

        Daily values stay dates: strings need per-row formatting, and their sort prefix only reaches the month.
        """
        return expr(
            f"date({time})"
            if self._part_length == BY_DAY
            else f"left(date({time}), {self._part_length})"
        )

    def _part_of(self, time: str) -> Column:
        return self._period_of(time).cast("string")

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            PARTITION_COLUMN, self._period_of(self._time(rows.schema))
        )

    def _parts_named(self, commit: _Commit, keys: DataFrame) -> Iterable[str]:
        """Return the partitions that may contain any of `keys`."""
        if time_col := self._time(keys.schema):
            return commit.parts.keys() & {
                part
                for (part,) in keys.select(self._part_of(time_col)).distinct().collect()
            }
        return commit.parts.keys()

    def _scan(self, commit: _Commit, folders: Iterable[str]) -> DataFrame:
        """Scan `folders`, including the change set metadata columns `_deleted` and `_commit`."""
        read_schema = (
            StructType.fromJson(commit.schema)
            .add("_deleted", "boolean")
            .add("_commit", "integer")
        )
        if (folders := list(folders)) and commit.buckets:
            return BucketSpec(**commit.buckets).scan(
                self.spark, Folder(self.spark, self.path).uri(), folders, read_schema
            )
        return self.spark.read.schema(read_schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _rows(
        self, commit: _Commit, parts: Iterable[str], row_filter: Step = unchanged
    ) -> DataFrame:
        """Read and filter the given partitions. Only those with change sets need merging on read."""

        def scan(folders: Iterable[str]) -> DataFrame:
            return row_filter(self._scan(commit, folders))

        partition_folders = [commit.parts[part] for part in parts]
        changed_partitions = [
            folders for folders in partition_folders if len(folders) > 1
        ]
        if not changed_partitions:
            rows = scan(base for (base,) in partition_folders)
        elif commit.buckets:
            # All versions of a key share a bucket, so deduplication needs no shuffle and preserves bucketing.
            rows = get_latest_per_key(
                scan(name for folders in partition_folders for name in folders),
                commit.key,
                ["_commit"],
            )
        else:
            changes = scan(name for _, *deltas in changed_partitions for name in deltas)
            unchanged_rows = scan(base for base, *_ in changed_partitions).join(
                changes, commit.key, "left_anti"
            )
            base_only_rows = scan(
                base for base, *deltas in partition_folders if not deltas
            )
            rows = union_all(
                [
                    base_only_rows,
                    unchanged_rows,
                    get_latest_per_key(changes, commit.key, ["_commit"]),
                ]
            )
        return rows.filter("_deleted IS NOT TRUE").selectExpr(
            *StructType.fromJson(commit.schema).names
        )

    def _write(
        self, rows: DataFrame, bucket_config: dict | None, observer: Step = unchanged
    ) -> dict[str, list[str]]:
        """Write `rows` to a new directory and return the relative paths by partition."""
        name = uuid.uuid4().hex
        time_col = self._time(rows.schema)
        folder = Folder(self.spark, f"{self.path}/{name}")
        if time_col is None:
            observer(rows).write.parquet(folder.uri(), compression=COMPRESSION)
            return {_UNPARTITIONED: [name]}
        is_prepartitioned = PARTITION_COLUMN in rows.columns
        output_rows = rows if is_prepartitioned else self._dated(rows)
        if bucket_config:
            bucket_spec = BucketSpec(**bucket_config)
            writer = observer(
                output_rows if is_prepartitioned else bucket_spec.deal(output_rows)
            ).write.partitionBy(PARTITION_COLUMN)
            bucket_spec.save(
                self.spark,
                writer.option("compression", COMPRESSION),
                folder.uri(),
                self.key,
            )
        else:
            repartitioned = (
                output_rows
                if is_prepartitioned
                else output_rows.hint("rebalance", PARTITION_COLUMN)
            )
            writer = (
                observer(repartitioned)
                .sortWithinPartitions(PARTITION_COLUMN, *self.key)
                .write.partitionBy(PARTITION_COLUMN)
            )
            writer.options(**self._layout.parquet_options()).parquet(
                folder.uri(), compression=COMPRESSION
            )
        return {
            part.removeprefix(f"{PARTITION_COLUMN}="): [f"{name}/{part}"]
            for part in folder.subfolders()
        }

    def _commit(self, commit: _Commit) -> None:
        self._commits.create(f"{commit.number}.json", json.dumps(asdict(commit)))

    def _has_commit(self, number: int) -> bool:
        return self._commits.has(f"{number}.json")

    def _read_commit(self, version: int | None = None) -> _Commit:
        if not (number := version or self.version()):
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return _Commit(**json.loads(self._commits.read(f"{number}.json")))


class Warehouse:
    """A directory of stored tables. `root` defaults to a new, empty scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        parts: int = BY_DAY,
        layout: TableLayout = TableLayout(),
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", key, parts, layout)
