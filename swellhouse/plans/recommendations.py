"""Surf time and spot recommendations derived from the published facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, min_by, struct

from swellhouse.functions.geo import AXES, chord_km, great_circle_km
from swellhouse.operators.frames import with_columns
from swellhouse.operators.keyed import get_top_n_per_key
from swellhouse.operators.neighbours import MatchPredicate, PointIndex, z_order
from swellhouse.operators.ranking import with_row_index
from swellhouse.operators.stretches import with_hourly_run_id
from swellhouse.plans.facts import max_by_index
from swellhouse.plans.geography import (
    NEARBY_KM,
    spatial_sort_key,
    with_cartesian_coordinates,
)
from swellhouse.plans.indexes import BANDS, round_index
from swellhouse.plans.published import get_serving_facts
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import SPOT_DAY_KEY, SURF_SPOTS
from swellhouse.storage.scratch import checkpoint

GOOD_BANDS = BANDS[BANDS.index("GOOD") :]


def surf_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Group consecutive hours rated GOOD or better into sessions, per spot and published day."""
    hours, _ = get_serving_facts(spark, data_dir, warehouse_dir, as_of)
    good_hours = hours.filter(col("surf_quality_band").isin(*GOOD_BANDS))
    return (
        with_hourly_run_id(good_hours, SPOT_DAY_KEY, "observation_time")
        .groupBy(*SPOT_DAY_KEY, "run")
        .agg(
            F.min("observation_time").alias("first_hour"),
            F.max("observation_time").alias("last_hour"),
            min_by("local_observation_time", "observation_time").alias("local_start"),
            F.count("*").alias("session_hours"),
            avg("surf_index").alias("surf_index_avg"),
            F.max("surf_index").alias("surf_index_max"),
        )
        .select(
            "spot_id",
            "first_hour",
            "last_hour",
            "local_date",
            "local_start",
            "session_hours",
            "surf_index_avg",
            "surf_index_max",
        )
    )


def best_surf_window(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
    window_hours: int = 3,
) -> DataFrame:
    """Return the consecutive-hour window with the highest mean index per spot and day; ties go to the earliest."""
    hours, _ = get_serving_facts(spark, data_dir, warehouse_dir, as_of)
    hours = with_hourly_run_id(hours, SPOT_DAY_KEY, "observation_time")
    forward_window = (
        Window.partitionBy(*SPOT_DAY_KEY, "run")
        .orderBy("observation_time")
        .rowsBetween(0, window_hours - 1)
    )
    candidates = hours.select(
        *SPOT_DAY_KEY,
        col("observation_time").alias("window_start"),
        col("local_observation_time").alias("local_start"),
        avg("surf_index").over(forward_window).alias("surf_index_avg"),
        F.min("surf_index").over(forward_window).alias("surf_index_min"),
        F.count("*").over(forward_window).alias("hours"),
    ).filter(f"hours = {window_hours}")
    best_candidate = max_by_index(
        "surf_index_avg",
        "window_start",
        "window_start",
        "local_start",
        "surf_index_avg",
        "surf_index_min",
    )
    return (
        candidates.groupBy(*SPOT_DAY_KEY)
        .agg(best_candidate.alias("best"))
        .select(*SPOT_DAY_KEY, "best.*")
    )


def country_top_spots(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
    count: int = 5,
) -> DataFrame:
    """Return the top `count` spots per country and published day, with the number of spots ranked."""
    spots = RawTables(spark, data_dir).read(SURF_SPOTS)
    _, days = get_serving_facts(spark, data_dir, warehouse_dir, as_of)
    output_columns = (
        "spot_id",
        "spot_name",
        "surf_index_avg",
        "surf_quality_band",
        "best_hour",
    )
    country_day_key = ["country", "local_date"]
    spot_countries = spots.filter("country IS NOT NULL").select("spot_id", "country")
    days = checkpoint(
        days.join(spot_countries, "spot_id").select(*country_day_key, *output_columns)
    )
    spot_counts = days.groupBy(*country_day_key).agg(F.count("*").alias("ranked_spots"))
    top_spots = get_top_n_per_key(
        days,
        country_day_key,
        [desc(round_index("surf_index_avg")), "spot_id"],
        count,
        "spot_rank",
    )
    return top_spots.join(spot_counts, country_day_key).select(
        *country_day_key, "spot_rank", *output_columns, "ranked_spots"
    )


def find_better_alternatives(days: DataFrame, radius_km: float) -> DataFrame:
    """For each spot and day, count the higher-scoring spots within `radius_km` and return the best one.

    `days` must include coordinates and `surf_index_avg`. Date and score are also search dimensions,
    so dense areas are counted per bounding box rather than per point.
    """
    points = with_columns(
        with_cartesian_coordinates(days),
        day="unix_date(local_date)",
        score=round_index("surf_index_avg"),
    )
    # A single numeric rank, ordered from worst to best, lets a hash aggregate select the best row.
    points = with_row_index(points, ["score", "~spot_id"])[0].withColumnRenamed(
        "position", "merit"
    )
    index = PointIndex(
        points,
        axes=[*AXES, "day", "score"],
        order=[
            "day",
            spatial_sort_key("floor(latitude)", "floor(longitude)"),
            z_order("pmod(latitude, 1)", "pmod(longitude, 1)", "score / 100"),
        ],
        tag="merit",
    )
    boxes = index.matching_boxes(
        index.points.select(*SPOT_DAY_KEY, *index.axes),
        MatchPredicate(
            "day BETWEEN box.min_day AND box.max_day", "box.min_day = box.max_day"
        ),
        MatchPredicate("box.max_score > score", "box.min_score > score"),
        index.within(chord_km(radius_km), AXES),
    )
    match_stats = boxes.groupBy(*SPOT_DAY_KEY).agg(
        F.sum("box.points").alias("alternatives"), F.max("box.tag").alias("merit")
    )
    spot_details = points.select(
        "merit", struct("spot_id", "surf_index_avg", *AXES).alias("best")
    )
    joined = points.drop("merit").join(
        match_stats.join(spot_details, "merit"), list(SPOT_DAY_KEY), "left"
    )
    distance = great_circle_km(
        f"sqrt({' + '.join(f'pow(best.{axis} - {axis}, 2)' for axis in AXES)})"
    )
    return with_columns(joined, distance_km=distance).selectExpr(
        *SPOT_DAY_KEY,
        "surf_index_avg",
        "coalesce(alternatives, 0) AS alternatives",
        "best.spot_id AS better_spot_id",
        "best.surf_index_avg AS better_index_avg",
        "distance_km",
    )


def better_spot_nearby(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
    radius_km: float = NEARBY_KM,
) -> DataFrame:
    """Return the best higher-scoring spot within `radius_km` for each spot and published day."""
    spots = RawTables(spark, data_dir).read(SURF_SPOTS)
    _, days = get_serving_facts(spark, data_dir, warehouse_dir, as_of)
    days = days.join(spots, "spot_id")
    return find_better_alternatives(
        days.select(*SPOT_DAY_KEY, "surf_index_avg", "latitude", "longitude"), radius_km
    )
