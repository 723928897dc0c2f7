"""Typical sea states: k-means clusters of swell height, swell period and wind speed."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    expr,
    lit,
    stddev_pop,
    struct,
)

from swellhouse.plans.conditions import build_spot_hours
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import SPOT_HOUR_KEY
from swellhouse.storage.scratch import checkpoint
from swellhouse.storage.warehouse import Warehouse

FEATURE_COLUMNS = ("swell_height_m", "swell_period_s", "wind_speed_kmh")

# Clustering has converged once at most this fraction of rows would be reassigned to another centroid.
MAX_REASSIGNED_FRACTION = 0.01

_SCALED_COLUMNS = tuple(f"scaled_{name}" for name in FEATURE_COLUMNS)

type Centre = Sequence[float]


def _standardize_features(hours: DataFrame) -> DataFrame:
    feature_stats = hours.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats, strict=True)
    ]
    return hours.withColumns(dict(zip(_SCALED_COLUMNS, scaled, strict=True)))


def _init_centroids(points: DataFrame, num_clusters: int) -> list[Centre]:
    """Return well-separated initial centroids from a few k-means iterations over all rows."""
    if num_clusters == 1 or points.isEmpty():
        return [[0.0] * len(FEATURE_COLUMNS)]
    features = points.select(array_to_vector(array(*_SCALED_COLUMNS)).alias("features"))
    model = KMeans(k=num_clusters, solver="row", seed=1, maxIter=15).fit(features)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(centroids: Sequence[Centre]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's index as `group`."""

    def squared_distance(centroid: Centre) -> str:
        return " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(_SCALED_COLUMNS, centroid, strict=True)
        )

    candidates = (
        f"struct({squared_distance(centroid)} AS distance, {i} AS group)"
        for i, centroid in enumerate(centroids)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _run_kmeans(
    points: DataFrame, centroids: list[Centre], num_clusters: int
) -> tuple[Column, list[Row]]:
    """Run Lloyd's algorithm on all rows until convergence; return the assignment column and per-cluster stats.

    Convergence is based on the fraction of reassigned rows rather than on distances, so it is robust to outliers.
    While there are fewer than `num_clusters` clusters, the point farthest from its centroid seeds a new one.
    """
    while True:
        nearest = _nearest_centroid(centroids)
        clusters = (
            points.groupBy(nearest.group.alias("group"))
            .agg(
                array(*map(avg, _SCALED_COLUMNS)).alias("mean"),
                avg(FEATURE_COLUMNS[0]).alias("height"),
                F.max(struct(nearest.distance, array(*_SCALED_COLUMNS))).alias(
                    "farthest"
                ),
            )
            .collect()
        )
        clusters.sort()
        max_distance, farthest_point = max(
            (cluster.farthest for cluster in clusters), default=(0, None)
        )
        if max_distance == 0:
            return nearest.group, clusters
        if len(clusters) < num_clusters:
            centroids = [
                *(centroids[cluster.group] for cluster in clusters),
                farthest_point,
            ]
            continue
        centroids = [cluster.mean for cluster in clusters]
        if (
            points.agg(
                avg((_nearest_centroid(centroids).group != nearest.group).cast("int"))
            ).first()[0]
            <= MAX_REASSIGNED_FRACTION
        ):
            return nearest.group, clusters


def with_sea_states(hours: DataFrame, num_clusters: int) -> DataFrame:
    """Add the `sea_state` cluster label, numbered from 0 by ascending mean swell height. No cluster is empty."""
    points = _standardize_features(checkpoint(hours))
    cluster_id, clusters = _run_kmeans(
        points, _init_centroids(points, num_clusters), num_clusters
    )
    ids_by_height = [
        cluster.group
        for cluster in sorted(
            clusters, key=lambda cluster: (cluster.height, cluster.group)
        )
    ]
    state = array_position(lit(ids_by_height).cast("array<int>"), cluster_id) - 1
    return points.select(*hours.columns, state.cast("int").alias("sea_state"))


def sea_state_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, count: int = 6
) -> DataFrame:
    """Cluster the valid forecast hours into at most `count` sea states and persist the centroids."""
    hours = (
        build_spot_hours(RawTables(spark, data_dir, warehouse_dir))
        .filter("swell_height_m >= 0 AND swell_period_s > 0 AND wind_speed_kmh >= 0")
        .select(*SPOT_HOUR_KEY, *FEATURE_COLUMNS)
    )
    clustered_hours = with_sea_states(hours, count)
    centroids = clustered_hours.groupBy("sea_state").agg(
        F.count("*").alias("hours"),
        *(avg(name).alias(name) for name in FEATURE_COLUMNS),
    )
    Warehouse(spark, warehouse_dir).table("models/sea_state_centres").replace(centroids)
    return clustered_hours
