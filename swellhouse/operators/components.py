"""Connected components by alternating star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in path length, the edge count never increases, and a node's
neighbours are only aggregated, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from swellhouse.operators.frames import join_lookup
from swellhouse.storage.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (`source`, `target`) edges, label each connected `node` with the minimum node of its `component`.

    The minimum node itself has no output row.
    """
    oriented_df = edges_df.filter("source <> target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS component"
    )
    components_df = materialize(oriented_df.distinct())
    while not _is_star_forest(components_df):
        components_df = materialize(
            _link_to_min_neighbour(_shortcut_edges(components_df)).distinct()
        )
    return components_df


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("component").alias("least"))


def _shortcut_edges(edges_df: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed(
        "node", "component"
    )
    joined_df = join_lookup(edges_df, min_neighbours_df, ["component"], "left")
    return joined_df.selectExpr("node", "coalesce(least, component) AS component")


def _link_to_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    return join_lookup(edges_df, _get_min_neighbours(edges_df), ["node"]).selectExpr(
        "IF(component = least, node, component) AS node", "least AS component"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    flagged_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return flagged_df.filter("tangled").isEmpty()
