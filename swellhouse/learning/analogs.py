"""Nearest-neighbour search for analog days: the historical days, at any spot, most similar to a forecast day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from swellhouse.functions.times import hour_start
from swellhouse.operators.vectors import find_nearest_vectors
from swellhouse.plans.conditions import build_spot_hours
from swellhouse.plans.history import build_historical_hours
from swellhouse.sources.raw import RawTables

SYNOPTIC_HOURS = (0, 6, 12, 18)
DEFAULT_NUM_PROBES = 48

# The difference in each feature that counts as one unit of distance.
FEATURE_SCALES = {"swell_height_m": 0.5, "swell_period_s": 2.0, "wind_speed_kmh": 10.0}


def build_day_vectors(hourly_df: DataFrame) -> DataFrame:
    """Build a scaled feature `vector` for each spot and UTC day that has every feature at all synoptic hours."""
    observation_time = col("observation_time")
    features_sql = ", ".join(
        f"max({feature} / {scale}D) FILTER (WHERE hour = {hour})"
        for feature, scale in FEATURE_SCALES.items()
        for hour in SYNOPTIC_HOURS
    )
    return (
        hourly_df.withColumn("hour", F.hour(observation_time))
        .filter(
            col("hour").isin(*SYNOPTIC_HOURS)
            & (observation_time == hour_start(observation_time))
        )
        .groupBy("spot_id", observation_time.cast("date").alias("day"))
        .agg(expr(f"array_compact(array({features_sql})) AS vector"))
        .filter(size("vector") == len(FEATURE_SCALES) * len(SYNOPTIC_HOURS))
        .selectExpr("struct(spot_id, day) AS id", "vector")
    )


def analog_days(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    count: int = 5,
    probes: int = DEFAULT_NUM_PROBES,
) -> DataFrame:
    """Return the historical days with the most similar swell and wind for each forecast day, ranked by distance.

    Every historical day is indexed. Each forecast day searches only its `probes` nearest index cells, of
    about a thousand days each, so a longer history makes the search approximate instead of slower.
    """
    raw = RawTables(spark, data_dir, warehouse_dir)
    return find_nearest_vectors(
        build_day_vectors(build_spot_hours(raw)),
        build_day_vectors(build_historical_hours(raw)),
        count,
        probes=probes,
    ).selectExpr(
        "id.spot_id",
        "id.day AS forecast_date",
        "rank AS analog_rank",
        "neighbour.spot_id AS analog_spot_id",
        "neighbour.day AS analog_date",
        "distance",
    )
