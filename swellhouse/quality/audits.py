"""Audit reports that show where the data violates quality expectations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from swellhouse.operators.frames import with_columns, join_lookup, union_all
from swellhouse.operators.keyed import get_latest_per_key, find_duplicate_keys
from swellhouse.operators.sizing import get_partition_count
from swellhouse.plans.catalog import Catalog
from swellhouse.plans.conditions import build_spot_hours
from swellhouse.plans.daylight import build_local_days, with_daylight
from swellhouse.plans.facts import WAVE_MEASURES, published_hours
from swellhouse.plans.scoring import scored_hours
from swellhouse.plans.tides import downsample_to_hourly
from swellhouse.quality import suite
from swellhouse.quality.checks import RowCheck, impossible, run_checks
from swellhouse.quality.rules import (
    HOURLY_RULES,
    count_stations_per_spot,
    find_station_overlaps,
)
from swellhouse.runs import DEFAULT_AS_OF
from swellhouse.session import run_concurrently, get_shuffle_partitions
from swellhouse.sources import schemas
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import LOAD_ORDER, SPOT_HOUR_KEY, TIDE_STATIONS, Table
from swellhouse.storage.scratch import materialize
from swellhouse.storage.warehouse import Warehouse

SPOT_CHILD_TABLES = (
    schemas.SPOT_PROFILES,
    schemas.DIRECTION_WINDOWS,
    schemas.WEATHER_HOURS,
    schemas.MARINE_HOURS,
    schemas.FORECAST_HISTORY,
    schemas.DAYLIGHT_DAYS,
    schemas.TIDE_STATIONS,
    schemas.BUOY_READINGS,
)


def count_nulls(model: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, computed in a single pass."""
    null_counts_sql = ", ".join(
        f"'{name}', count_if({name} IS NULL)" for name in columns
    )
    return (
        df.selectExpr("count(*) AS row_count", f"map({null_counts_sql}) AS nulls")
        .selectExpr("row_count", "explode(nulls) AS (column_name, null_count)")
        .selectExpr(
            f"'{model}' AS model",
            "column_name",
            "row_count",
            "null_count",
            "null_count = 0 AS passed",
        )
    )


def find_out_of_range_values(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per physically impossible value, with `column_name` and `bad_value`."""
    stack_args = ", ".join(
        f"'{name}', IF({impossible(name)}, {name}, NULL)" for name in columns
    )
    return (
        df.filter(" OR ".join(map(impossible, columns)))
        .selectExpr(
            *id_columns,
            f"stack({len(columns)}, {stack_args}) AS (column_name, bad_value)",
        )
        .filter("bad_value IS NOT NULL")
    )


def null_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the nulls in each required column that the sources do not guarantee to be non-null."""
    models = Catalog(RawTables(spark, data_dir, warehouse_dir))
    targets = {
        "stage_weather": (models["stage_weather"], suite.POSITION_COLUMNS),
        "stage_marine": (models["stage_marine"], suite.POSITION_COLUMNS),
        "ingest_buoy_readings": (models["stage_buoy_readings"], suite.POSITION_COLUMNS),
        "surf_conditions": (build_spot_hours(models.raw), WAVE_MEASURES),
        "historical_fact": (models["historical_fact"], WAVE_MEASURES),
        "spot_dimension": (models["spot_dimension"], suite.REQUIRED_CHARACTERISTICS),
        "tide_stations": (models["tide_stations"], suite.REQUIRED_STATION_COLUMNS),
        "tide_levels": (models["stage_tide_levels"], suite.REQUIRED_LEVEL_COLUMNS),
    }
    return union_all(
        count_nulls(model, df, columns) for model, (df, columns) in targets.items()
    )


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (spot, time) keys in models that should have one row per key.

    Nearly all keys are distinct, so rows are repartitioned to bound partition size before any sort or aggregation.
    """
    raw = RawTables(spark, data_dir)
    tables = (schemas.WEATHER_HOURS, schemas.MARINE_HOURS)
    hourly_partitions = get_partition_count(
        spark, sum(raw.read(table).count() for table in tables)
    )
    buoy_partitions = get_partition_count(
        spark, raw.read(schemas.BUOY_READINGS).count()
    )
    repartitioned = {
        table: raw.read(table).repartition(hourly_partitions, *SPOT_HOUR_KEY)
        for table in tables
    }
    deduplicated = raw.replacing(
        {
            table: get_latest_per_key(df, table.key, LOAD_ORDER)
            for table, df in repartitioned.items()
        }
    )
    targets = {
        **{table.name: df for table, df in repartitioned.items()},
        "surf_conditions": build_spot_hours(deduplicated).repartition(
            hourly_partitions, *SPOT_HOUR_KEY
        ),
        "buoy_wave_conditions": Catalog(raw)["buoy_wave_conditions"].repartition(
            buoy_partitions, *SPOT_HOUR_KEY
        ),
    }
    return union_all(
        find_duplicate_keys(df, SPOT_HOUR_KEY).selectExpr(f"'{model}' AS model", "*")
        for model, df in targets.items()
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered spot and station ids referenced by raw rows, with their row counts."""
    raw = RawTables(spark, data_dir)

    def find_orphans(parent: Table, children: Sequence[Table]) -> DataFrame:
        (join_key,) = parent.key
        return (
            union_all(
                raw.read(child).selectExpr(f"'{child.name}' AS child_table", join_key)
                for child in children
            )
            .groupBy("child_table", join_key)
            .count()
            .join(raw.read(parent), join_key, "left_anti")
            .selectExpr(
                "child_table",
                f"string({join_key}) AS missing_key",
                "count AS row_count",
            )
        )

    return union_all(
        [
            find_orphans(schemas.SURF_SPOTS, SPOT_CHILD_TABLES),
            find_orphans(TIDE_STATIONS, [schemas.TIDE_LEVELS]),
        ]
    )


def condition_range_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find out-of-range directions, heights and periods in the unified conditions."""
    return find_out_of_range_values(
        build_spot_hours(RawTables(spark, data_dir, warehouse_dir)),
        SPOT_HOUR_KEY,
        suite.CONDITION_RANGE_COLUMNS,
    )


def buoy_range_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find out-of-range directions, heights and periods in the wide-format buoy reports, regardless of quality flag."""
    reports = Catalog(RawTables(spark, data_dir, warehouse_dir))["buoy_wave_conditions"]
    return find_out_of_range_values(
        reports, [*SPOT_HOUR_KEY, "platform_id"], suite.BUOY_RANGE_COLUMNS
    ).select("platform_id", "observation_time", "column_name", "spot_id", "bad_value")


def station_registry_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find spots in the station registry without exactly one active station, or with an invalid validity period."""
    counts = count_stations_per_spot(
        RawTables(spark, data_dir, warehouse_dir).read(TIDE_STATIONS)
    )
    return counts.filter("active_stations <> 1 OR invalid_periods > 0")


def station_period_overlaps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find station pairs whose validity periods overlap for the same spot, with the overlapping interval."""
    return find_station_overlaps(
        RawTables(spark, data_dir, warehouse_dir).read(TIDE_STATIONS)
    )


def station_handover_offsets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    block_stations: int = 32,
) -> DataFrame:
    """Compute level offsets between each pair of a spot's stations, to show whether their datums and units agree.

    The self-join matches only hours where both stations have a level, so pairs with no shared hours cost nothing.
    A spot's stations are hashed into blocks of about `block_stations`, salting the join to spread pairs across tasks.
    """
    models = Catalog(RawTables(spark, data_dir, warehouse_dir))
    registry = models["tide_stations"].select("tide_station_id", "spot_id")
    multi_station_spots = find_duplicate_keys(registry, ["spot_id"]).selectExpr(
        "spot_id", f"ceil(row_count / {block_stations}) AS blocks"
    )
    stations_to_compare = join_lookup(registry, multi_station_spots, ["spot_id"])
    levels = materialize(
        downsample_to_hourly(
            models.raw.read(schemas.TIDE_LEVELS).join(
                stations_to_compare, "tide_station_id", "left_semi"
            )
        )
        .filter("water_level_m IS NOT NULL")
        .join(stations_to_compare, "tide_station_id")
        .selectExpr(
            *SPOT_HOUR_KEY,
            "blocks",
            "tide_station_id AS id",
            "water_level_m AS level",
            "(datum, units) AS scale",
        )
    )
    salted_levels = with_columns(levels, block="pmod(xxhash64(id), blocks)")
    replicated_levels = with_columns(levels, block="explode(sequence(0L, blocks - 1))")
    join_keys = [*SPOT_HOUR_KEY, "block"]
    return (
        salted_levels.repartition(get_shuffle_partitions(spark), *join_keys)
        .alias("a")
        .join(replicated_levels.hint("merge").alias("b"), join_keys)
        .filter("a.id < b.id")
        .groupBy(expr("a.id AS station_a"), expr("b.id AS station_b"), "spot_id")
        .agg(
            expr("count(*) AS shared_hours"),
            expr("round(avg(b.level - a.level), 9) AS mean_offset"),
            expr("min(b.level - a.level) AS min_offset"),
            expr("max(b.level - a.level) AS max_offset"),
            expr("bool_and(a.scale = b.scale) AS same_reference"),
        )
    )


def published_fact_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the hourly consistency checks on published and on all scored hours, to show what publishing filters out."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    models = Catalog(raw, as_of)
    scored = materialize(scored_hours(raw).drop("scoring"))
    checked_columns = (
        "timezone",
        "water_level_m",
        "tide_position",
        "tide_index",
        "surf_index",
        "surf_quality_band",
    )

    def materialize_with_daylight(hours: DataFrame) -> DataFrame:
        enriched = with_daylight(
            hours.select(*SPOT_HOUR_KEY, *checked_columns), build_local_days(raw)
        )
        return materialize(
            enriched.select(
                *SPOT_HOUR_KEY, *checked_columns, "local_date", "is_surfable_light"
            )
        )

    models["published"], models["ungated"] = run_concurrently(
        spark,
        lambda: materialize_with_daylight(published_hours(raw, as_of, scored)),
        lambda: materialize_with_daylight(scored),
    )
    checks = [
        RowCheck("index_null", "surf_index IS NULL"),
        RowCheck("outside_light", "NOT is_surfable_light"),
    ]
    checks_by_model = dict.fromkeys(["published", "ungated"], [*checks, *HOURLY_RULES])
    results = run_checks(
        models,
        checks_by_model,
        Warehouse(spark, warehouse_dir),
        "published_fact_checks",
    )
    return results.selectExpr(
        "model AS target", "check_name", "violations", "violations = 0 AS passed"
    )
