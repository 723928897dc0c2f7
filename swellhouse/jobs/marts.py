"""Jobs that publish the marts. Each mart is fully overwritten and checked; failed checks remove no rows.

The as-of date defaults to that of the published facts, so only an explicit date can roll them back.
"""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from swellhouse.operators.frames import union_all
from swellhouse.plans.catalog import Catalog
from swellhouse.plans.published import PublishedFacts
from swellhouse.plans.serving import dashboard_rows
from swellhouse.quality.checks import observe_row_checks, run_checks
from swellhouse.quality.suite import DECLARED_CHECKS, get_declared_checks
from swellhouse.session import run_concurrently
from swellhouse.sources import schemas
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import Table
from swellhouse.sources.seeds import read_seed, write_seed
from swellhouse.storage.warehouse import Step, Warehouse

LAYERS = {
    "staging": ("stage_weather", "stage_marine", "stage_forecast_history"),
    "intermediate": (
        "tide_hourly",
        "surf_conditions",
        "forecast_evolution",
        "buoy_wave_conditions",
    ),
    "mart": (
        "spot_dimension",
        "direction_window_dimension",
        "hourly_fact",
        "daily_fact",
        "historical_fact",
    ),
}

# Marts that build on one another, in dependency order.
DIMENSIONS = ("spot_dimension", "direction_window_dimension")
FORECAST_FACTS = ("hourly_fact", "daily_fact")


def publish(models: Catalog, warehouse: Warehouse, *names: str) -> None:
    """Overwrite marts in the given order; downstream marts read the written tables.

    The hourly and daily facts are always written together. Row checks run during the writes.
    """

    def build_check_step(name: str) -> Step:
        return observe_row_checks(models, name, DECLARED_CHECKS[name])

    if set(names) & set(FORECAST_FACTS):
        facts = PublishedFacts(warehouse).publish(
            models["hourly_fact"], models.as_of, *map(build_check_step, FORECAST_FACTS)
        )
        models["hourly_fact"], models["daily_fact"] = facts
    for name in names:
        if name not in FORECAST_FACTS:
            models[name] = warehouse.table(f"marts/{name}").replace(
                models[name], None, build_check_step(name)
            )


def publish_marts(models: Catalog, warehouse: Warehouse) -> None:
    """Write all five marts, running independent dependency chains concurrently."""
    chains = (FORECAST_FACTS, DIMENSIONS, ["historical_fact"])
    run_concurrently(
        warehouse.spark,
        *(partial(publish, models, warehouse, *chain) for chain in chains),
    )


def _publish_and_check(models: Catalog, warehouse: Warehouse, name: str) -> DataFrame:
    publish(models, warehouse, name)
    run_checks(models, get_declared_checks(name), warehouse, name)
    return models[name]


def _round_trip_seed_csv(df: DataFrame, seed: Table, warehouse: Warehouse) -> DataFrame:
    """Write seed rows to CSV, the format in which users edit them, and read them back."""
    path = f"{warehouse.root}/seeds/{seed.name}/{uuid.uuid4().hex}"
    write_seed(df, path)
    return read_seed(warehouse.spark, seed, path)


def spot_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the spots that have characteristics, via their seed CSV files."""
    models = Catalog(RawTables(spark, data_dir, warehouse_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    characteristics = models["spot_profiles"].drop("scoring")
    models["surf_spots"], models["spot_profiles"] = run_concurrently(
        spark,
        lambda: _round_trip_seed_csv(
            models["surf_spots"], schemas.SURF_SPOTS, warehouse
        ),
        lambda: _round_trip_seed_csv(
            characteristics, schemas.SPOT_CHARACTERISTICS, warehouse
        ),
    )
    return _publish_and_check(models, warehouse, "spot_dimension")


def direction_window_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the direction windows via their seed CSV file, each with its check results."""
    models = Catalog(RawTables(spark, data_dir, warehouse_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    models["direction_windows"] = _round_trip_seed_csv(
        models["direction_windows"], schemas.DIRECTION_WINDOWS, warehouse
    )
    publish(models, warehouse, "direction_window_dimension")
    return models["direction_window_dimension"]


def _publish_fact(
    name: str, raw: RawTables, warehouse: Warehouse, as_of: date | None
) -> DataFrame:
    return _publish_and_check(
        Catalog(raw, as_of or PublishedFacts(warehouse).resolve(None)), warehouse, name
    )


def hourly_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish every scored surfable-light hour of the complete local days in the week from `as_of`."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return _publish_fact("hourly_fact", raw, warehouse, as_of)


def daily_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish each complete local day's averages, hours per band, best hour and quality band."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return _publish_fact("daily_fact", raw, warehouse, as_of)


def historical_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish historical hourly weather and marine conditions with each spot's characteristics."""
    models = Catalog(RawTables(spark, data_dir, warehouse_dir))
    return _publish_and_check(
        models, Warehouse(spark, warehouse_dir), "historical_fact"
    )


def serving_hours(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the dashboard's serving table from the published facts, ordered by spot name and time.

    Existing facts are not modified and must match `as_of` if it is given. If there
    are none, they are published first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    facts = PublishedFacts(warehouse)
    as_of = facts.resolve(as_of)
    if not facts.as_of():
        publish(
            Catalog(RawTables(spark, data_dir, warehouse_dir), as_of),
            warehouse,
            *FORECAST_FACTS,
        )
    sort_cols = ("spot_name", "observation_time", "spot_id")
    return (
        warehouse.table("serving/hours")
        .replace(dashboard_rows(*facts.read()).orderBy(*sort_cols))
        .orderBy(*sort_cols)
    )


def build_models(
    raw: RawTables, warehouse: Warehouse, as_of: date, job_name: str
) -> Catalog:
    """Build all layers from deduplicated raw rows, write the marts, and store check results under `job_name`."""
    models = Catalog(raw.deduplicated(), as_of)
    run_concurrently(
        raw.spark,
        partial(publish_marts, models, warehouse),
        *(
            partial(models.materialize, name)
            for name in get_declared_checks(*LAYERS["intermediate"])
        ),
    )
    run_checks(
        models,
        get_declared_checks(*(name for names in LAYERS.values() for name in names)),
        warehouse,
        job_name,
    )
    return models


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build all models, write the five marts, run and store the checks, and report row and spot counts per model."""
    warehouse = Warehouse(spark, warehouse_dir)
    as_of = as_of or PublishedFacts(warehouse).resolve(None)
    models = build_models(
        RawTables(spark, data_dir, warehouse_dir), warehouse, as_of, "warehouse_build"
    )
    return warehouse.table("reports/model_sizes").replace(_model_row_counts(models))


def _model_row_counts(models: Catalog) -> DataFrame:
    def count_rows_and_spots(name: str, layer: str) -> DataFrame:
        df = models[name]
        spot_count = (
            count_distinct("spot_id")
            if "spot_id" in df.columns
            else lit(None).cast("long")
        )
        counts = df.agg(count("*").alias("row_count"), spot_count.alias("spot_count"))
        return counts.selectExpr(f"'{name}' AS model", f"'{layer}' AS layer", "*")

    return union_all(
        count_rows_and_spots(name, layer)
        for layer, names in LAYERS.items()
        for name in names
    )
