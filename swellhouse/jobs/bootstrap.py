"""Bootstrap the warehouse from all landed data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swellhouse.jobs import observations, responses, stations
from swellhouse.jobs.marts import LAYERS, build_models
from swellhouse.operators.frames import union_all
from swellhouse.plans.published import PublishedFacts
from swellhouse.runs import DEFAULT_LAST_RUN_DATE
from swellhouse.session import run_concurrently
from swellhouse.sources.raw import RawTables
from swellhouse.storage.warehouse import Warehouse

LOADS = (
    responses.ingest_weather,
    responses.ingest_marine,
    responses.ingest_forecast_history,
    responses.ingest_daylight,
    responses.ingest_tides,
    observations.ingest_buoy_readings,
    observations.ingest_heat_results,
    responses.backfill_weather_history,
    responses.backfill_marine_history,
)

_INDEX_COLUMNS = {"hourly_fact": "surf_index", "daily_fact": "surf_index_avg"}


def _model_stats_row(name: str, layer: str, df: DataFrame) -> DataFrame:
    time_expr = (
        "observation_time"
        if "observation_time" in df.columns
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )
    return df.selectExpr(
        f"'{name}' AS model",
        f"'{layer}' AS layer",
        "count(*) AS row_count",
        f"min({time_expr}) AS first_time",
        f"max({time_expr}) AS last_time",
        f"avg({_INDEX_COLUMNS.get(name, 'double(NULL)')}) AS surf_index_avg",
    )


def warehouse_bootstrap(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_LAST_RUN_DATE,
) -> DataFrame:
    """Load all ten raw tables, build and validate every model, and return a warehouse inventory.

    Responses from all run dates are included, and rejected input is quarantined without blocking the job.
    If facts are already published for a date later than `as_of`, they are rebuilt for that later date.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    jobs = (*LOADS, stations.discover_tide_stations)
    *loaded_dfs, _ = run_concurrently(
        spark, *(partial(job, spark, data_dir, warehouse.root) for job in jobs)
    )
    as_of = PublishedFacts(warehouse).not_before_published(as_of)
    models = build_models(
        RawTables(spark, data_dir, warehouse.root),
        warehouse,
        as_of,
        "warehouse_bootstrap",
    )
    inventory = [
        *(
            _model_stats_row(load.__name__, "raw", df)
            for load, df in zip(LOADS, loaded_dfs, strict=True)
        ),
        _model_stats_row("tide_stations", "raw", models["tide_stations"]),
        *(
            _model_stats_row(name, layer, models[name])
            for layer, names in LAYERS.items()
            for name in names
        ),
    ]
    return warehouse.table("reports/inventory").replace(union_all(inventory))
