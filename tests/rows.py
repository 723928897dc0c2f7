"""Helpers for building small test datasets."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swellhouse.sources import schemas
from swellhouse.sources.schemas import Table

START = datetime(2025, 3, 30)

RAW_TABLES = {
    table.name: table for table in vars(schemas).values() if isinstance(table, Table)
}

_SERIAL_COLUMNS = ("id", "response_id", "page_id")
_DEFAULTS = {
    "spot_id": 1,
    "spot_name": "Home Reef",
    "timezone": "UTC",
    "latitude": 0.0,
    "longitude": 0.0,
    "ingested_at": START,
    "fetched_at": START,
    "run_date": date(2025, 3, 31),
    "attempt": 1,
    "http_status": 200,
    "tide_station_id": "net/1",
    "station_name": "Pier",
    "is_active": True,
    "platform_id": "007",
    "variable": "VHM0",
    "value_qc": 1,
    "event_id": "open",
    "event_name": "Home Open",
    "event_year": 2025,
    "tour": "main",
}


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def _to_arrow_table(schema: str, rows: list[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(columns, row, strict=True)) for row in rows]),
        schema,
    )


def _build_table_with_defaults(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw table in Arrow format, with sequential IDs from 1 and defaults for other required columns."""
    records = [
        {**_DEFAULTS, **dict.fromkeys(_SERIAL_COLUMNS, row_id), **row}
        for row_id, row in enumerate(rows, 1)
    ]
    return _to_arrow_table(table.schema, records)


def make_raw_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(_build_table_with_defaults(table, rows), table.schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every raw table as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, table in RAW_TABLES.items():
        pq.write_table(
            _build_table_with_defaults(table, tables.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def append_file(data_dir: Path, table: Table, rows: Iterable[Mapping]) -> Path:
    """Append the rows to a table in `data_dir` as a new Parquet file and return its path."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_build_table_with_defaults(table, rows), path)
    return path


def response(feed: str, body: object, **columns: object) -> dict:
    return {
        "feed": feed,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
