"""Buoy measurements: current readings, wide reports, and their comparison with the forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    radians,
    try_divide,
    when,
)

from swellhouse.functions.angles import vector_bearing
from swellhouse.functions.times import hour_start, parse_iso_time, seconds_between
from swellhouse.operators.asof import asof_join
from swellhouse.operators.frames import (
    with_columns,
    with_columns_evaluated_once,
    join_lookup,
    union_all,
)
from swellhouse.operators.series import Series, get_max_group_size
from swellhouse.operators.sizing import shares, get_partition_count
from swellhouse.operators.stretches import with_trailing_totals
from swellhouse.plans import staging
from swellhouse.plans.forecasts import get_issued_sea_forecasts
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import (
    BUOY_READINGS,
    LOAD_ORDER,
    MARINE_HOURS,
    SPOT_HOUR_KEY,
)

READING_KEY = ("platform_id", "observation_time", "variable")
REPORT_KEY = ("spot_id", "platform_id", "observation_time", "latitude", "longitude")

CORRECTABLE_COLUMNS = (
    "latitude",
    "longitude",
    "value",
    "value_qc",
    "institution",
    "doi",
    "product_doi",
)

# The load time and id of a reading's latest version.
CORRECTION_ORDER = ("corrected_at", "correction_id")

# Maps the provider's variable codes to column names in the wide report.
REPORT_MEASURES = {
    "VHM0": "significant_wave_height_m",
    "VTPK": "peak_wave_period_s",
    "VMDR": "mean_wave_direction_deg",
    "VTM02": "mean_wave_period_s",
    "TEMP": "sea_surface_temperature_c",
    "VAVH": "average_upper_third_wave_height_m",
    "VAVT": "average_upper_third_wave_period_s",
    "VZMX": "maximum_wave_height_zero_crossing_m",
    "VEMH": "estimated_maximum_wave_height_m",
    "VGHS": "generic_significant_wave_height_m",
    "VGTA": "generic_average_wave_period_s",
}
SIGNIFICANT_HEIGHT_VARIABLES = ("VHM0", "VGHS")
HEIGHT_VARIABLES = (*SIGNIFICANT_HEIGHT_VARIABLES, "VAVH", "VZMX", "VEMH")
MEAN_DIRECTION_VARIABLES = ("VMDR", "VDIR")

# The quality flags "good" and "probably good".
IS_TRUSTED = "value_qc IN (1, 2)"

MATCHUP_TOLERANCE_HOURS = 3
SPIKE_BASELINE_HOURS = 3
SPIKE_MIN_BASELINE_READINGS = 3
SPIKE_RATIO = 2

_VERSION_AGGREGATES = {"first": "min(first)", "last": "max(last)"}
_FINITE_OR_NULL = "IF(abs({0}) < double('Infinity'), {0}, NULL)"


def with_observation_time(log: DataFrame) -> DataFrame:
    """Parse `time_text` into a UTC `observation_time`, which is null if parsing fails."""
    return with_columns_evaluated_once(
        log, observation_time=parse_iso_time("time_text")
    )


def filter_valid_time_readings(log: DataFrame) -> DataFrame:
    return with_observation_time(log).filter("observation_time IS NOT NULL")


def to_versions(
    readings: DataFrame,
    correctable_cols: Sequence[str],
    last_load_cols: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Convert each row to `first` and `last` structs for the earliest and latest versions it represents."""
    correction_exprs = [
        f"{column} AS {name}"
        for column, name in zip(last_load_cols, CORRECTION_ORDER, strict=True)
    ]
    return readings.selectExpr(
        *READING_KEY,
        f"struct({', '.join(LOAD_ORDER)}, spot_id) AS first",
        f"struct({', '.join([*correction_exprs, *correctable_cols])}) AS last",
    )


def _versions_to_readings(merged: DataFrame, *extra_cols: str) -> DataFrame:
    passthrough_cols = dict.fromkeys([*READING_KEY, *extra_cols])
    readings = merged.select(
        *passthrough_cols,
        "first.spot_id",
        "last.*",
        *(f"first.{name}" for name in LOAD_ORDER),
    )
    return with_columns(readings, value=_FINITE_OR_NULL.format("value"))


def merge_versions(versions: DataFrame, key: Sequence[str] = READING_KEY) -> DataFrame:
    """Deduplicate to the latest reading per key, keeping the spot and load metadata of the first version.

    The result records the first and last loads, so it can be merged again with older or newer rows. `key` is
    `READING_KEY` in the desired sort order, plus any derived columns that `versions` is partitioned by.
    """
    return _versions_to_readings(
        versions.groupBy(*key).agg(
            *(expr(f"{agg} AS {name}") for name, agg in _VERSION_AGGREGATES.items())
        ),
        *key,
    )


def get_revised_readings(
    versions: DataFrame, key: Sequence[str] = READING_KEY
) -> DataFrame:
    """Merge like `merge_versions`, but return only readings that differ from their `is_stored` versions.

    Rows are flagged `is_new` or `is_changed`. If neither is set, only the load metadata differs.
    """

    def build_load_struct(prefix: str) -> str:
        return f"struct({prefix}first AS first, {', '.join(f'{prefix}last.{name}' for name in CORRECTION_ORDER)})"

    def build_content_struct(prefix: str) -> str:
        other_fields = ", ".join(
            f"{prefix}last.{name}" for name in CORRECTABLE_COLUMNS if name != "value"
        )
        value = _FINITE_OR_NULL.format(f"{prefix}last.value")
        return f"struct({prefix}first.spot_id, {prefix}first.ingested_at, {other_fields}, {value} AS value)"

    merged = versions.groupBy(*key).agg(
        *(expr(f"{agg} AS {name}") for name, agg in _VERSION_AGGREGATES.items()),
        *(
            expr(f"{agg} FILTER (WHERE is_stored) AS stored_{name}")
            for name, agg in _VERSION_AGGREGATES.items()
        ),
    )
    revised = with_columns(
        merged.filter(
            f"stored_first IS NULL OR {build_load_struct('')} <> {build_load_struct('stored_')}"
        ),
        is_new="stored_first IS NULL",
        is_changed=f"stored_first IS NOT NULL AND {build_content_struct('')} <> {build_content_struct('stored_')}",
    )
    return _versions_to_readings(revised, *key, "is_new", "is_changed")


def get_current_readings(
    raw: RawTables,
    variables: Sequence[str] = (),
    columns: Sequence[str] = ("value", "value_qc"),
) -> DataFrame:
    """Return the current reading per platform, timestamp and variable, filtered to `variables` if given.

    Corrections are rare, so map-side aggregation would sort whole file splits while barely reducing the
    shuffle. A landed log is therefore repartitioned first, keeping each platform report in one partition.
    """
    variable_filter = col("variable").isin(*variables) if variables else lit(True)
    readings = raw.stored(BUOY_READINGS.name)
    if readings is None:
        log = raw.landed(BUOY_READINGS).filter(variable_filter)
        versions = to_versions(filter_valid_time_readings(log), columns)
        num_partitions = get_partition_count(raw.spark, log.count())
        # Put the timestamp first to give the aggregate's sort a high-cardinality prefix.
        key = ("observation_time", "platform_id", "variable")
        readings = merge_versions(
            versions.repartition(num_partitions, "platform_id", "observation_time"), key
        )
    return readings.filter(variable_filter).select(
        *READING_KEY, "spot_id", *columns, "ingested_at"
    )


def get_readings_with_position(raw: RawTables) -> DataFrame:
    return get_current_readings(raw, columns=("latitude", "longitude", "value"))


def pivot_wave_reports(readings: DataFrame) -> DataFrame:
    """Pivot readings to one wide row per platform report and position."""
    return readings.groupBy(*REPORT_KEY).agg(
        *(
            expr(f"max(value) FILTER (WHERE variable = '{code}') AS {name}")
            for code, name in REPORT_MEASURES.items()
        ),
        count("*").alias("variable_count"),
    )


def aggregate_hourly_observations(raw: RawTables) -> DataFrame:
    """Return the mean trusted wave height and direction for each spot and UTC hour with a height reading."""
    is_height = col("variable").isin(*SIGNIFICANT_HEIGHT_VARIABLES)
    readings = with_columns(
        get_current_readings(
            raw, SIGNIFICANT_HEIGHT_VARIABLES + MEAN_DIRECTION_VARIABLES
        ).filter(IS_TRUSTED),
        observation_time=hour_start("observation_time"),
        height=when(is_height & expr("value > 0"), col("value")),
        direction=when(~is_height & expr("value BETWEEN 0 AND 360"), radians("value")),
    )
    return (
        readings.groupBy(*SPOT_HOUR_KEY)
        .agg(
            expr("count(height) AS height_readings"),
            expr("count(DISTINCT IF(height IS NULL, NULL, platform_id)) AS platforms"),
            expr("avg(height) AS observed_height_m"),
            vector_bearing("avg(sin(direction))", "avg(cos(direction))").alias(
                "observed_direction_deg"
            ),
        )
        .filter("height_readings > 0")
    )


def buoy_wave_conditions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Pivot long-format buoy measurements to one row per platform report, ignoring quality flags."""
    return pivot_wave_reports(
        get_readings_with_position(RawTables(spark, data_dir, warehouse_dir))
    )


def observed_wave_hours(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the observed wave height and direction per spot and hour, from trusted readings."""
    return aggregate_hourly_observations(RawTables(spark, data_dir, warehouse_dir))


def buoy_spikes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return wave heights more than twice the trailing three-hour mean, ignoring quality flags."""
    heights = get_current_readings(
        RawTables(spark, data_dir, warehouse_dir), HEIGHT_VARIABLES
    ).filter("value > 0")
    series_key = ["platform_id", "variable"]
    return (
        with_trailing_totals(
            heights, series_key, "observation_time", "value", SPIKE_BASELINE_HOURS
        )
        .selectExpr(
            *series_key,
            "observation_time",
            "spot_id",
            "value",
            "value_qc",
            "try_divide(trailing_sum, trailing_count) AS baseline",
            "trailing_count AS baseline_readings",
        )
        .filter(
            f"baseline_readings >= {SPIKE_MIN_BASELINE_READINGS} AND round(value / baseline, 6) > {SPIKE_RATIO}"
        )
    )


def buoy_model_matchups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each trusted significant wave height to the forecast interpolated at its timestamp."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    readings = get_current_readings(raw, SIGNIFICANT_HEIGHT_VARIABLES).filter(
        f"{IS_TRUSTED} AND value > 0"
    )
    forecasts = (
        staging.marine(raw)
        .filter("wave_height_m >= 0")
        .select(*SPOT_HOUR_KEY, "wave_height_m")
    )
    all_readings = raw.stored(BUOY_READINGS.name) or raw.landed(BUOY_READINGS)
    source_logs = [
        all_readings.filter(col("variable").isin(*SIGNIFICANT_HEIGHT_VARIABLES)),
        raw.read(MARINE_HOURS),
    ]
    max_series_rows = get_max_group_size(
        union_all(log.select("spot_id") for log in source_logs), ["spot_id"]
    )

    tolerance = f"INTERVAL {MATCHUP_TOLERANCE_HOURS} HOURS"
    joined = with_columns(
        asof_join(
            readings,
            forecasts,
            Series(["spot_id"], ["observation_time"], max_series_rows),
        ),
        before=f"IF(observation_time - before.observation_time <= {tolerance}, before, NULL)",
        after=f"""CASE WHEN before.observation_time = observation_time THEN before
            WHEN after.observation_time - observation_time <= {tolerance} THEN after END""",
    )
    elapsed = seconds_between("before.observation_time", "observation_time").cast(
        "double"
    )
    gap = seconds_between("before.observation_time", "after.observation_time").cast(
        "double"
    )
    return with_columns(
        joined, progress=coalesce(try_divide(elapsed, gap), lit(0))
    ).selectExpr(
        *READING_KEY,
        "spot_id",
        "value AS observed_height_m",
        "before.observation_time AS time_before",
        "after.observation_time AS time_after",
        "before.wave_height_m + progress * (after.wave_height_m - before.wave_height_m) AS model_height_m",
    )


def wave_forecast_errors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute bias, MAE and RMSE of all loaded wave height forecasts against buoys, per spot and lead time."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    forecasts = get_issued_sea_forecasts(raw).filter(
        "wave_height >= 0 AND ingested_at <= observation_time"
    )
    errors = join_lookup(
        forecasts, aggregate_hourly_observations(raw), SPOT_HOUR_KEY
    ).selectExpr(
        "spot_id",
        "extract(DAY FROM observation_time - ingested_at) AS lead_days",
        "wave_height - observed_height_m AS error",
    )
    return errors.groupBy("spot_id", "lead_days").agg(
        expr("count(*) AS forecasts"),
        expr("round(avg(error), 9) AS bias_m"),
        expr("round(avg(abs(error)), 9) AS mae_m"),
        expr("round(sqrt(avg(error * error)), 9) AS rmse_m"),
    )


def buoy_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate p50, p90 and p99 of trusted values per spot and variable, with at most 0.1% rank error.

    Each group is sketched in one partition, unless the largest is too big for a task and the keys are salted.
    """
    raw = RawTables(spark, data_dir, warehouse_dir)
    group_cols = ["spot_id", "variable"]
    log = raw.stored(BUOY_READINGS.name) or raw.landed(BUOY_READINGS)
    num_salts = shares(spark, get_max_group_size(log, group_cols))
    salt_cols = (
        [expr(f"pmod(xxhash64(platform_id, observation_time), {num_salts})")]
        if num_salts > 1
        else []
    )
    return (
        get_current_readings(raw)
        .filter(f"{IS_TRUSTED} AND value IS NOT NULL")
        .repartition(get_partition_count(spark, log.count()), *group_cols, *salt_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("readings"),
            percentile_approx("value", [0.5, 0.9, 0.99], 1000).alias("at"),
        )
        .selectExpr(
            "spot_id",
            "variable",
            "readings",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )
