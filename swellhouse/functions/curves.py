"""Piecewise linear scoring curves whose thresholds are columns, so they can differ by row."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Knot(NamedTuple):
    """A threshold and its score. Each is a number or a SQL expression."""

    threshold: str | float
    score: str | float


def score_curve(value: str, knots: Sequence[Knot], beyond: str | float) -> Column:
    """Score the SQL expression `value` from 0 to 100 by linear interpolation.

    The score is interpolated between the first listed knot at or above the value and the previous knot.
    This avoids division by zero, even if thresholds are equal or out of order. Values at or below the
    first knot get its score, and values above all knots get `beyond`. The score is null if the
    value or any knot's threshold or score is null.
    """
    inputs = [
        value,
        *(expr for knot in knots for expr in knot if isinstance(expr, str)),
    ]
    all_not_null = " AND ".join(f"({expr}) IS NOT NULL" for expr in inputs)
    points = [(f"({knot.threshold})", f"double({knot.score})") for knot in knots]
    first_x, first_y = points[0]
    segments = " ".join(
        f"WHEN ({value}) <= {x1} THEN {y0} + (({value}) - {x0}) / ({x1} - {x0}) * ({y1} - {y0})"
        for (x0, y0), (x1, y1) in pairwise(points)
    )
    score = (
        f"CASE WHEN ({value}) <= {first_x} THEN {first_y} {segments} ELSE {beyond} END"
    )
    return F.expr(
        f"CASE WHEN {all_not_null} THEN least(100D, greatest(0D, {score})) END"
    )
