"""Geospatial queries: nearest tide stations and regional swell events."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from swellhouse.functions.geo import AXES, cartesian_km, chord_km, great_circle_km
from swellhouse.operators.components import connected_components
from swellhouse.operators.frames import with_columns, join_lookup, union_all
from swellhouse.operators.keyed import get_first_per_key, get_top_n_per_key
from swellhouse.operators.neighbours import MatchPredicate, PointIndex, z_order
from swellhouse.plans import staging
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import SURF_SPOTS, TIDE_STATIONS
from swellhouse.storage.scratch import checkpoint

NEARBY_KM = 50.0
BIG_SWELL_M = 2.0
DISTANCE_DECIMALS = 6


def with_cartesian_coordinates(locations: DataFrame) -> DataFrame:
    return locations.withColumns(cartesian_km("latitude", "longitude"))


def spatial_sort_key(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return a Z-order sort key that preserves spatial locality."""
    return z_order(f"({latitude} + 180) / 360", f"({longitude} + 180) / 360")


def find_nearest_stations(
    spots: DataFrame, stations: DataFrame, count: int
) -> DataFrame:
    """Return each spot's `count` nearest stations at any distance, ranked from 1; ties go to the smaller id."""
    valid_stations = stations.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    # Among stations with identical coordinates, only the `count` smallest ids can appear in the result.
    eligible_stations = get_top_n_per_key(
        valid_stations, ["latitude", "longitude"], ["tide_station_id"], count, "rank"
    )
    index = PointIndex(
        with_cartesian_coordinates(
            eligible_stations.select(
                "tide_station_id", "commercial_use", "latitude", "longitude"
            )
        ),
        axes=AXES,
        order=[spatial_sort_key()],
        tag="struct(tide_station_id, commercial_use)",
    )
    queries = with_cartesian_coordinates(spots).select("spot_id", *AXES)
    candidates = index.nearest_candidates(
        queries, ["spot_id"], count, slack=2 / 10**DISTANCE_DECIMALS
    )
    distances = candidates.select(
        "spot_id", "tag.*", great_circle_km("distance").alias("distance_km")
    )
    distance_order = [F.round("distance_km", DISTANCE_DECIMALS), "tide_station_id"]
    return get_top_n_per_key(
        distances, ["spot_id"], distance_order, count, "station_rank"
    ).select(
        "spot_id", "station_rank", "tide_station_id", "distance_km", "commercial_use"
    )


def _grid_cell_sql(cell_size_km: float) -> str:
    """Return SQL for a struct of a swell day's date and its 3D grid cell."""
    cell_coordinates = ", ".join(
        f"int(floor({axis} / {cell_size_km}D)) AS {axis}" for axis in AXES
    )
    return f"struct(day, {cell_coordinates})"


def _find_system_components(points: DataFrame, max_chord_km: float) -> DataFrame:
    """Find the connected components of the preliminary `system` labels, linking points within `max_chord_km`.

    The search prunes bounding boxes that contain only the query point's own system.
    """
    index = PointIndex(
        points,
        axes=[*AXES, "day", "system"],
        order=["day", spatial_sort_key()],
        tag="system",
    )
    # Edges are undirected, so each point only needs to query its own date and the previous one.
    queries = index.points.selectExpr(
        "system", *AXES, "explode(array(day, day - 1)) AS day"
    )
    same_day = MatchPredicate(
        "day BETWEEN box.min_day AND box.max_day", "box.min_day = box.max_day"
    )
    has_other_system = "box.min_system <> system OR box.max_system <> system"
    matches = checkpoint(
        index.matching_boxes(
            queries,
            same_day,
            MatchPredicate(has_other_system, has_other_system),
            index.within(max_chord_km, AXES),
        )
        .selectExpr(
            "system AS source",
            "box.tag AS target",
            "IF(box.points > 1, box.id, NULL) AS box_id",
        )
        .distinct()
    )
    multi_point_boxes = (
        matches.filter("box_id IS NOT NULL").select("box_id", "target").distinct()
    )
    member_edges = index.members(multi_point_boxes).selectExpr(
        "system AS source", "target"
    )
    return connected_components(
        union_all([matches.select("source", "target"), member_edges])
    )


def _relabel_systems(points: DataFrame, components: DataFrame) -> DataFrame:
    joined = points.join(
        components.withColumnRenamed("node", "system"), "system", "left"
    )
    return with_columns(joined, system="coalesce(component, system)").drop("component")


def cluster_swell_days(swell_days: DataFrame, radius_km: float) -> DataFrame:
    """Cluster swell days (`spot_id`, `swell_date`, `peak_m`, coordinates) into connected systems.

    Points in the same grid cell on the same date are all connected, so each cell starts as one system.
    A first pass merges dense areas using a few representative points per cell, at a cost independent of density.
    A second pass over all points finds the remaining edges, which can only occur at a system's boundary.
    """
    max_chord_km = chord_km(radius_km)
    cell_size_km = max_chord_km / math.sqrt(3)
    points = checkpoint(
        with_columns(
            with_columns(
                with_cartesian_coordinates(swell_days), day="unix_date(swell_date)"
            ),
            system=_grid_cell_sql(cell_size_km),
        )
    )
    representatives = get_first_per_key(
        with_columns(points, part=_grid_cell_sql(cell_size_km / 2)),
        ["part"],
        ["spot_id"],
    ).drop("part")
    points = _relabel_systems(
        points, _find_system_components(representatives, max_chord_km)
    )
    members = _relabel_systems(points, _find_system_components(points, max_chord_km))
    system_stats = members.groupBy("system").agg(
        F.min(struct("swell_date", "spot_id")).alias("origin"),
        F.count("*").alias("system_size"),
        F.max("peak_m").alias("system_peak_m"),
    )
    return join_lookup(members, system_stats, ["system"]).selectExpr(
        "spot_id",
        "swell_date",
        "origin.swell_date AS system_date",
        "origin.spot_id AS system_spot_id",
        "system_size",
        "system_peak_m",
    )


def nearest_tide_stations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the nearest registered stations for every spot, active or not, as candidate tide sources."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    return find_nearest_stations(raw.read(SURF_SPOTS), raw.read(TIDE_STATIONS), count)


def swell_systems(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    radius_km: float = NEARBY_KM,
) -> DataFrame:
    """Cluster big-swell days into events, linking neighbouring spots on the same or adjacent dates.

    Each system is identified by its earliest member and includes its size and peak height.
    """
    raw = RawTables(spark, data_dir, warehouse_dir)
    swell_days = (
        staging.marine(raw)
        .filter(col("swell_height_m") >= BIG_SWELL_M)
        .groupBy("spot_id", col("observation_time").cast("date").alias("swell_date"))
        .agg(F.max("swell_height_m").alias("peak_m"))
        .join(
            raw.read(SURF_SPOTS).select("spot_id", "latitude", "longitude"), "spot_id"
        )
    )
    return cluster_swell_days(swell_days, radius_km)
