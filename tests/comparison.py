"""Helpers for comparing Spark results with DuckDB results."""

from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from swellhouse import sql_definitions

DAILY_LOADS = {
    "weather_hours": "ingest_weather",
    "marine_hours": "ingest_marine",
    "forecast_history": "ingest_forecast_history",
    "daylight_days": "ingest_daylight",
    "tide_levels": "ingest_tides",
}
CORE_LOADS = {
    table: load for table, load in DAILY_LOADS.items() if table != "forecast_history"
}


def connect(
    data_dir: str | Path, overrides: Mapping[str, pa.Table] | None = None
) -> duckdb.DuckDBPyConnection:
    """Create an in-memory database with a view for each raw table, substituting any tables in `overrides`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in (overrides or {}):
            connection.register(path.stem, overrides[path.stem])
        else:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_reference_sql(connection: duckdb.DuckDBPyConnection, name: str) -> pa.Table:
    return connection.sql(sql_definitions.build_statement(name)).to_arrow_table()


def get_merged_logs(
    connection: duckdb.DuckDBPyConnection, loads: Mapping[str, str] = CORE_LOADS
) -> dict[str, pa.Table]:
    """Return the tables after ingesting the connection's responses, with an `id` to match the load log schema."""
    merged = {
        table: run_reference_sql(connection, load) for table, load in loads.items()
    }
    return {
        table: rows.append_column("id", pa.array(range(rows.num_rows)))
        for table, rows in merged.items()
    }


def get_tables_after_load(connection: duckdb.DuckDBPyConnection) -> dict[str, pa.Table]:
    """Return the five daily tables and the station registry after ingesting the connection's responses."""
    connection.register(
        "discovered", run_reference_sql(connection, "discover_tide_stations")
    )
    registry = connection.sql(
        "FROM tide_stations UNION ALL BY NAME FROM discovered WHERE outcome = 'CREATED'"
    )
    return get_merged_logs(connection, DAILY_LOADS) | {
        "tide_stations": registry.to_arrow_table().drop_columns("outcome")
    }


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    actual, expected = _sort_rows(actual), _sort_rows(expected.cast(schema))
    for field in schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=2e-9,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{field.name} differs in {len(mismatches)} rows, first {mismatches[:3]}"
