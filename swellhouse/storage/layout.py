"""Physical table layout, optimized for joins and point lookups using native Spark and Parquet features."""

import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from swellhouse.operators.sizing import shares
from swellhouse.session import get_shuffle_partitions

LOOKUP_ROW_GROUP_ROWS = 20_000

_catalog_lock = threading.Lock()


@dataclass(frozen=True)
class TableLayout:
    """The access patterns of a partitioned table. Its files are always sorted by its key."""

    joined_on: tuple[str, ...] = ()
    """Join keys to bucket by, so that tables bucketed on the same keys join without a shuffle."""
    looked_up_by: str | None = None
    """The leading key column, if it is used for point lookups."""

    def parquet_options(self) -> dict[str, object]:
        """Return writer options for point lookups: small row groups and a Bloom filter.

        Column statistics prune a lookup to one row group per file, and the Bloom filter may skip that one too.
        """
        if self.looked_up_by is None:
            return {}
        return {
            "parquet.block.row.count.limit": LOOKUP_ROW_GROUP_ROWS,
            f"parquet.bloom.filter.enabled#{self.looked_up_by}": True,
            f"parquet.bloom.filter.expected.ndv#{self.looked_up_by}": LOOKUP_ROW_GROUP_ROWS,
            # Parquet omits the Bloom filter for dictionary-encoded columns.
            f"parquet.enable.dictionary#{self.looked_up_by}": False,
        }


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class BucketSpec:
    """A Spark bucketing specification for the folders of a stored table.

    Spark only reads bucketing metadata from its catalog, so the folders are registered as partitions of an
    external table. The catalog entry owns no files and is recreated by any session that needs it.
    """

    columns: Sequence[str]
    count: int

    @classmethod
    def holding(
        cls, spark: SparkSession, columns: Sequence[str], row_count: int
    ) -> Self:
        """Create a spec with enough buckets that each can be sorted by a single task.

        The bucket count grows by doubling, so similarly sized tables tend to get the same count.
        """
        num_buckets = get_shuffle_partitions(spark)
        while num_buckets < shares(spark, row_count):
            num_buckets *= 2
        return cls(list(columns), num_buckets)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition the DataFrame into one partition per bucket."""
        return df.repartition(self.count, *self.columns)

    def save(
        self,
        spark: SparkSession,
        writer: DataFrameWriter,
        path: str,
        sort_columns: Sequence[str],
    ) -> None:
        """Save the writer's output as a new folder of bucketed files."""
        table_name = f"swellhouse_writing_{uuid.uuid4().hex}"
        writer.bucketBy(self.count, *self.columns).sortBy(*sort_columns).saveAsTable(
            table_name, "parquet", path=path
        )
        spark.sql(f"DROP TABLE {table_name}")

    def scan(
        self, spark: SparkSession, root: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the given folders under `root`, with one partition per bucket where that avoids a shuffle."""
        table_ddl = f"""({schema.toNullable().toDDL()}, _folder STRING) USING parquet PARTITIONED BY (_folder)
            CLUSTERED BY ({", ".join(self.columns)}) INTO {self.count} BUCKETS LOCATION {_quote_sql_string(root)}"""
        table_name = f"swellhouse_buckets_{sha256(table_ddl.encode()).hexdigest()[:32]}"
        partitions = (
            f"PARTITION (_folder = '{folder}') LOCATION {_quote_sql_string(f'{root}/{folder}')}"
            for folder in folders
        )
        with _catalog_lock:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        return (
            spark.table(table_name)
            .filter(f"_folder IN ({', '.join(map(_quote_sql_string, folders))})")
            .drop("_folder")
        )
