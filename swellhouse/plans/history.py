"""Historical conditions from the providers' archives, and per-spot statistics derived from them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, month

from swellhouse.functions.angles import compass_sector
from swellhouse.functions.times import to_local_time
from swellhouse.operators.frames import with_columns
from swellhouse.operators.keyed import get_first_per_key
from swellhouse.plans.conditions import with_spot_columns
from swellhouse.plans.directions import with_shore_wind
from swellhouse.plans.staging import STANDARD_NAMES, alias_to_standard_names
from swellhouse.sources.feeds import MARINE_HISTORY, WEATHER_HISTORY, ArchiveFeed
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import API_RESPONSES, SPOT_HOUR_KEY, SURF_SPOTS

ROSE_SECTORS = 16
TOP_HEIGHT_CLASS = 4

HISTORICAL_FACT_COLUMNS = (
    *SPOT_HOUR_KEY,
    "spot_name",
    *(
        STANDARD_NAMES[name]
        for name in WEATHER_HISTORY.variables + MARINE_HISTORY.variables
    ),
    "break_type",
    "break_orientation_deg",
    "tide_preference",
    "preferred_period_min_s",
    "difficulty",
)


def get_first_archived_hours(
    feed: ArchiveFeed, validated_responses: DataFrame
) -> DataFrame:
    """Return the earliest ingested archive record for each spot and hour, with its `response_id`."""
    first_records = get_first_per_key(
        feed.rows(validated_responses),
        SPOT_HOUR_KEY,
        ["ingested_at", "response_id", "position"],
    )
    return first_records.select(*SPOT_HOUR_KEY, *feed.variables, "response_id")


def with_spot_coordinates(hours: DataFrame, spots: DataFrame) -> DataFrame:
    """Filter hourly rows to registered spots and add each spot's coordinates."""
    measure_columns = [name for name in hours.columns if name not in SPOT_HOUR_KEY]
    return hours.join(spots, "spot_id").select(
        *SPOT_HOUR_KEY, "latitude", "longitude", *measure_columns
    )


def read_archived_hours(raw: RawTables, feed: ArchiveFeed) -> DataFrame:
    """Read the stored history, or derive it from the landed responses if no backfill has run."""
    hours = raw.stored(feed.name)
    if hours is None:
        hours = get_first_archived_hours(feed, feed.judge(raw.read(API_RESPONSES)))
    return hours.select(*SPOT_HOUR_KEY, *feed.variables)


def stage_archive(raw: RawTables, feed: ArchiveFeed) -> DataFrame:
    return read_archived_hours(raw, feed).selectExpr(
        *SPOT_HOUR_KEY, *alias_to_standard_names(feed.variables)
    )


def get_backfilled_hours(raw: RawTables, feed: ArchiveFeed) -> DataFrame:
    return with_spot_coordinates(read_archived_hours(raw, feed), raw.read(SURF_SPOTS))


def stage_archive_with_coordinates(raw: RawTables, feed: ArchiveFeed) -> DataFrame:
    return with_spot_coordinates(stage_archive(raw, feed), raw.read(SURF_SPOTS))


def build_historical_hours(raw: RawTables) -> DataFrame:
    """Inner-join the weather and marine archives by spot and hour for profiled spots, and add the spot columns."""
    marine_hours = stage_archive(raw, MARINE_HISTORY).hint("merge")
    return with_spot_columns(
        stage_archive(raw, WEATHER_HISTORY).join(marine_hours, list(SPOT_HOUR_KEY)), raw
    )


def stage_weather_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return archived weather per registered spot and hour, with standard column names."""
    return stage_archive_with_coordinates(
        RawTables(spark, data_dir, warehouse_dir), WEATHER_HISTORY
    )


def stage_marine_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return archived marine conditions per registered spot and hour, with standard column names."""
    return stage_archive_with_coordinates(
        RawTables(spark, data_dir, warehouse_dir), MARINE_HISTORY
    )


def monthly_climatology(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate historical conditions by local calendar month per spot, per country and overall."""
    avg_measures = {
        "swell_height_avg": "swell_height_m",
        "swell_period_avg": "swell_period_s",
        "wind_speed_avg": "wind_speed_kmh",
        "water_temperature_avg": "sea_surface_temperature_c",
        "offshore_share": "IF(wind_relative_angle_deg IS NULL, NULL, double(wind_condition = 'OFFSHORE'))",
    }
    hours = with_shore_wind(
        build_historical_hours(RawTables(spark, data_dir, warehouse_dir))
    )
    grouping_sets = [
        ["country", "spot_id", "month_number"],
        ["country", "month_number"],
        ["month_number"],
    ]
    return (
        with_columns(
            hours, month_number=month(to_local_time("observation_time", "timezone"))
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            expr(
                """CASE WHEN grouping(spot_id) = 0 THEN 'spot' WHEN grouping(country) = 0 THEN 'country'
                ELSE 'all' END AS area_level"""
            ),
            count("*").alias("history_hours"),
            F.max("swell_height_m").alias("swell_height_max"),
            *(
                expr(f"avg({measure}) AS {name}")
                for name, measure in avg_measures.items()
            ),
        )
        .select(
            "area_level",
            *grouping_sets[0],
            "history_hours",
            "swell_height_avg",
            "swell_height_max",
            *list(avg_measures)[1:],
        )
    )


def swell_rose(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each spot's swell frequency distribution by compass sector and one-metre height bin."""
    bin_counts = (
        build_historical_hours(RawTables(spark, data_dir, warehouse_dir))
        .filter("swell_height_m >= 0 AND swell_direction_deg BETWEEN 0 AND 360")
        .groupBy(
            "spot_id",
            compass_sector("swell_direction_deg", ROSE_SECTORS).alias("sector"),
            expr(f"int(least(swell_height_m, {TOP_HEIGHT_CLASS})) AS height_class"),
        )
        .agg(count("*").alias("swell_hours"))
    )
    spot_total = F.sum("swell_hours").over(Window.partitionBy("spot_id"))
    return bin_counts.withColumn("hour_share", col("swell_hours") / spot_total)
