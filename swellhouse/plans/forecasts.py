"""Forecast revisions over time. Reliability is intentionally kept separate from the surf index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellhouse.functions.angles import signed_angle_difference
from swellhouse.operators.frames import with_columns
from swellhouse.operators.keyed import get_latest_per_key
from swellhouse.operators.series import (
    Next,
    Previous,
    Series,
    SumBefore,
    get_max_group_size,
)
from swellhouse.plans import staging
from swellhouse.plans.conditions import build_spot_hours
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import FORECAST_VARIABLES, MARINE_HOURS, SPOT_HOUR_KEY

FORECAST_MEASURES = tuple(staging.STANDARD_NAMES[name] for name in FORECAST_VARIABLES)

# Measures whose revision is a simple difference, mapped to (staging column, unit).
REVISED_MEASURES = {
    "temperature": ("air_temperature_c", "c"),
    "wind_speed": ("wind_speed_kmh", "kmh"),
    "wind_gusts": ("wind_gusts_kmh", "kmh"),
    "precipitation": ("precipitation_mm", "mm"),
    "cloud_cover": ("cloud_cover_pct", "pct"),
}


def revisions(raw: RawTables) -> DataFrame:
    """Join each earlier forecast to the latest one for the same spot and hour, and compute the differences."""
    earlier_df = staging.earlier_forecasts(raw).selectExpr(
        *SPOT_HOUR_KEY,
        "forecast_horizon_days",
        *(f"{name} AS forecast_{name}" for name in FORECAST_MEASURES),
    )
    revision_exprs = [
        expr
        for measure, (column, unit) in REVISED_MEASURES.items()
        for expr in (
            f"forecast_{column} - {column} AS {measure}_revision_{unit}",
            f"abs(forecast_{column} - {column}) AS {measure}_absolute_revision_{unit}",
        )
    ]
    return earlier_df.join(build_spot_hours(raw), list(SPOT_HOUR_KEY)).selectExpr(
        *SPOT_HOUR_KEY,
        "forecast_horizon_days",
        "spot_name",
        "country",
        "region",
        *(f"forecast_{name}" for name in FORECAST_MEASURES),
        *(f"{name} AS latest_forecast_{name}" for name in FORECAST_MEASURES),
        *revision_exprs,
    )


def get_issued_sea_forecasts(raw: RawTables) -> DataFrame:
    """Return all ingested marine forecasts, deduplicated to one row per spot, hour and ingestion time."""
    return get_latest_per_key(
        raw.landed(MARINE_HOURS), [*SPOT_HOUR_KEY, "ingested_at"], ["id"]
    )


def forecast_evolution(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare forecasts made one to seven days ahead with the latest forecast for the same hour."""
    return revisions(RawTables(spark, data_dir, warehouse_dir))


def forecast_reliability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the bias and magnitude of forecast revisions per spot, horizon and measure."""
    signed_revisions = {
        **{
            measure: f"{measure}_revision_{unit}"
            for measure, (_, unit) in REVISED_MEASURES.items()
        },
        "wind_direction": signed_angle_difference(
            "latest_forecast_wind_direction_deg", "forecast_wind_direction_deg"
        ),
    }
    summary_structs = ", ".join(
        f"""struct('{measure}' AS measure, count({measure}) AS revisions,
            round(avg({measure}), 9) AS mean_revision, avg(abs({measure})) AS mean_absolute_revision,
            sqrt(avg({measure} * {measure})) AS rms_revision)"""
        for measure in signed_revisions
    )
    return (
        with_columns(
            revisions(RawTables(spark, data_dir, warehouse_dir)), **signed_revisions
        )
        .groupBy("spot_id", "forecast_horizon_days")
        .agg(F.expr(f"array({summary_structs}) AS summaries"))
        .selectExpr("spot_id", "forecast_horizon_days", "inline(summaries)")
        .filter("revisions > 0")
    )


def swell_forecast_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history that upserts overwrite: each hour's swell forecast versions and validity periods (SCD Type 2)."""
    raw = RawTables(spark, data_dir)
    swell_expr = (
        "struct(swell_wave_height, swell_wave_period, swell_wave_direction) AS swell"
    )
    forecasts_df = get_issued_sea_forecasts(raw).selectExpr(
        *SPOT_HOUR_KEY, "ingested_at AS known_from", swell_expr
    )
    ingestion_series = Series(
        SPOT_HOUR_KEY,
        ["known_from"],
        get_max_group_size(raw.landed(MARINE_HOURS), SPOT_HOUR_KEY),
    )
    changes_df = ingestion_series.scan(forecasts_df, replaced=Previous("swell")).filter(
        "swell IS DISTINCT FROM replaced"
    )
    versions_df = ingestion_series.scan(
        changes_df.drop("replaced"),
        older_versions=SumBefore("1"),
        known_to=Next("known_from"),
    )
    return versions_df.selectExpr(
        *SPOT_HOUR_KEY,
        "int(older_versions + 1) AS version_number",
        "known_from",
        "known_to",
        "swell.*",
    )
