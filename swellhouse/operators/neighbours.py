"""Exact range and nearest-neighbour joins that avoid all-pairs comparisons in dense areas.

Points are sorted along a space-filling curve and packed into an R-tree with a fan-out of sixteen.
Each node is a `box` that stores its bounds and point count. A query traverses the tree with one
join per level, pruning boxes that cannot match and accepting fully matching boxes without
expanding them. Boxes on a level hold equal numbers of points, so the work does not depend on
spatial skew.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, explode, least, struct

from swellhouse.operators.frames import with_columns, join_lookup
from swellhouse.operators.ranking import with_row_index
from swellhouse.session import get_shuffle_partitions
from swellhouse.storage.scratch import checkpoint

FANOUT = 16

# A level is broadcast if it has at most this many boxes, of a few hundred bytes each.
MAX_BROADCAST_BOXES = 200_000


def z_order(*normalized_exprs: str) -> Column:
    """Return a Z-order sort key that keeps nearby points together. Each SQL expression should be in [0, 1]."""
    bits = 60 // len(normalized_exprs)
    quantized = ", ".join(
        f"bigint(least(greatest({expr}, 0D), 1D) * {2**bits - 1})"
        for expr in normalized_exprs
    )
    next_bits = " + ".join(
        f"bit_get(steps[{axis}], bit) * {2**axis}"
        for axis in range(len(normalized_exprs))
    )
    return F.expr(
        f"""transform(array(array({quantized})), steps -> aggregate(
            sequence({bits - 1}, 0), 0L, (code, bit) -> code * {2 ** len(normalized_exprs)} + {next_bits}))[0]"""
    )


class MatchPredicate(NamedTuple):
    """SQL predicates on a query and a `box`: `some` if any of its points may match, `every` if all do.

    For a box with a single point, both must agree.
    """

    some: str
    every: str


class PointIndex:
    """A spatial index over the numeric columns `axes`, with points packed into boxes in the given `order`.

    The `box` struct has `id`, `points`, `min_<axis>`, `max_<axis>` and `tag`, the maximum value
    of the SQL expression `tag` among its points. Queries must also have the axis columns.
    """

    def __init__(
        self,
        points: DataFrame,
        axes: Sequence[str],
        order: Sequence[Column | str],
        tag: str,
    ):
        self.axes = tuple(axes)
        indexed, count = with_row_index(points, order)
        self._depth = 1
        while FANOUT**self._depth < count:
            self._depth += 1
        # The root has id 1, and a parent's id is its child's id integer-divided by the fan-out.
        self.points = with_columns(
            indexed, box_id=f"{FANOUT**self._depth}L + position"
        ).drop("position")
        bounds = [
            f"{axis} AS {bound}_{axis}" for axis in axes for bound in ("min", "max")
        ]
        boxes = self.points.selectExpr(
            "box_id AS id", "1L AS points", f"{tag} AS tag", *bounds
        )
        self._levels = []
        for height in range(self._depth):
            parents = checkpoint(self._parents(boxes))
            level = parents.selectExpr("id AS _parent", "_children")
            self._levels.insert(
                0,
                (
                    broadcast(level)
                    if count / FANOUT**height <= MAX_BROADCAST_BOXES
                    else level
                ),
            )
            boxes = parents.drop("_children")

    def _parents(self, boxes: DataFrame) -> DataFrame:
        bounds = [
            f"{bound}({bound}_{axis}) AS {bound}_{axis}"
            for axis in self.axes
            for bound in ("min", "max")
        ]
        aggregates = map(F.expr, ["sum(points) AS points", "max(tag) AS tag", *bounds])
        children = collect_list(struct(*boxes.columns)).alias("_children")
        parents = boxes.groupBy(F.expr(f"id DIV {FANOUT} AS parent")).agg(
            *aggregates, children
        )
        return parents.withColumnRenamed("parent", "id")

    def least_distance(self, axes: Sequence[str] = ()) -> str:
        """Return SQL for the minimum distance from a query to a box."""
        deltas = (
            f"greatest(box.min_{axis} - {axis}, {axis} - box.max_{axis}, 0D)"
            for axis in axes or self.axes
        )
        return f"sqrt({' + '.join(f'pow({delta}, 2)' for delta in deltas)})"

    def greatest_distance(self, axes: Sequence[str] = ()) -> str:
        """Return SQL for the distance from a query to the farthest corner of a box."""
        deltas = (
            f"greatest({axis} - box.min_{axis}, box.max_{axis} - {axis})"
            for axis in axes or self.axes
        )
        return f"sqrt({' + '.join(f'pow({delta}, 2)' for delta in deltas)})"

    def within(self, radius: float, axes: Sequence[str] = ()) -> MatchPredicate:
        """Return a predicate matching points at most `radius` away, measured along `axes` (default: all)."""
        return MatchPredicate(
            f"{self.least_distance(axes)} <= {radius}D",
            f"{self.greatest_distance(axes)} <= {radius}D",
        )

    def matching_boxes(
        self, queries: DataFrame, *predicates: MatchPredicate
    ) -> DataFrame:
        """Join each query to disjoint boxes that contain exactly the points satisfying all predicates.

        The returned boxes do not include their bounds.
        """
        may_match = " AND ".join(f"({predicate.some})" for predicate in predicates)
        all_match = " AND ".join(f"({predicate.every})" for predicate in predicates)

        def prune_boxes(expanded: DataFrame, prior_match: str) -> DataFrame:
            full_match = f"coalesce({prior_match}, IF({all_match}, struct(box.id, box.points, box.tag), NULL)) AS _whole"
            candidates = expanded.filter(f"{prior_match} IS NOT NULL OR {may_match}")
            return candidates.selectExpr(
                *queries.columns, full_match, "box.id AS _parent"
            )

        frontier = prune_boxes(self._top_boxes(queries), prior_match="NULL")
        for level in self._levels[1:]:
            # Negate the join key of a fully matching box so it finds no children and passes through unexpanded.
            keyed = with_columns(frontier, _parent="coalesce(-_whole.id, _parent)")
            expanded = with_columns(
                keyed.join(level, "_parent", "left"), box="explode_outer(_children)"
            )
            frontier = prune_boxes(expanded, prior_match="_whole")
        return frontier.selectExpr(*queries.columns, "_whole AS box")

    def nearest_candidates(
        self, queries: DataFrame, key: Sequence[str], k: int, slack: float = 0.0
    ) -> DataFrame:
        """Return candidate points for each query, as `tag` and `distance`, that include its `k` nearest.

        All points at most `slack` farther than the k-th nearest are also included. `key` identifies a query.
        """
        frontier = with_columns(self._top_boxes(queries), _reach="double('Infinity')")
        within_radius = f"{self.least_distance()} <= _reach + {slack}D"
        radius_bound = F.expr(
            f"IF(box.points >= {k}, {self.greatest_distance()}, NULL)"
        )
        for level in self._levels[1:]:
            pruned = (
                frontier.withColumns(
                    {"_parent": col("box.id"), "_near": F.expr(self.least_distance())}
                )
                .withColumn(
                    "_reach",
                    F.min(least(radius_bound, "_reach")).over(Window.partitionBy(*key)),
                )
                .filter(f"_near <= _reach + {slack}D")
            )
            expanded = with_columns(
                pruned.join(level, "_parent"), box="explode(_children)"
            )
            frontier = expanded.drop("_parent", "_children", "_near").filter(
                within_radius
            )
        return frontier.selectExpr(
            *key, "box.tag", f"{self.least_distance()} AS distance"
        )

    def members(self, boxes: DataFrame) -> DataFrame:
        """Join each row to all points in the box identified by its `box_id`."""
        ancestors = ", ".join(
            f"box_id DIV {FANOUT**height}" for height in range(self._depth)
        )
        return join_lookup(
            with_columns(self.points, box_id=f"explode(array({ancestors}))"),
            boxes,
            ["box_id"],
        )

    def _top_boxes(self, queries: DataFrame) -> DataFrame:
        """Pair queries with the root's children, repartitioning round-robin because query cost varies by area."""
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        with_root = queries.repartition(num_partitions).withColumn(
            "_top", self._levels[0].select("_children").scalar()
        )
        return with_root.withColumn("box", explode("_top")).drop("_top")
