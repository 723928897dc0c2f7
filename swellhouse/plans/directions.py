"""Wind and swell directions relative to a spot's coastline and preferred direction windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from swellhouse.functions.angles import (
    angle_between,
    arc_midpoint,
    normalize_bearing,
    clockwise_angle,
)
from swellhouse.operators.asof import asof_join
from swellhouse.operators.frames import with_columns, join_lookup
from swellhouse.operators.series import Series, get_max_group_size

DIRECTION_TYPES = ("SWELL", "WIND")
PREFERENCE_LEVELS = ("PRIMARY", "SECONDARY")

# Maximum angle from the offshore direction for each wind class (inclusive).
OFFSHORE_MAX_DEG = 45
CROSS_SHORE_MAX_DEG = 135

# Direction scores at the primary window's centre, at its edges and at a secondary window's outer edge.
CENTRE_SCORE = 100
PRIMARY_EDGE_SCORE = 65
OUTER_EDGE_SCORE = 45

_SPOT_TYPE_KEY = ["spot_id", "direction_type"]
_SIDES = ("before", "after")
_HAS_EDGES = "direction_min_deg IS NOT NULL AND direction_max_deg IS NOT NULL"


def with_shore_wind(hours_df: DataFrame) -> DataFrame:
    """Add the spot's offshore direction, the wind angle relative to it, and the wind class."""
    offshore_direction = normalize_bearing("break_orientation_deg + 180")
    wind_angles_df = with_columns(
        hours_df,
        offshore_wind_direction_deg=offshore_direction,
        wind_relative_angle_deg=angle_between(offshore_direction, "wind_direction_deg"),
    )
    return with_columns(
        wind_angles_df,
        wind_condition=f"""CASE
            WHEN wind_direction_deg IS NULL THEN 'UNKNOWN'
            WHEN wind_relative_angle_deg <= {OFFSHORE_MAX_DEG} THEN 'OFFSHORE'
            WHEN wind_relative_angle_deg <= {CROSS_SHORE_MAX_DEG} THEN 'CROSS_SHORE'
            ELSE 'ONSHORE' END""",
    )


def with_swell_alignment(
    hours_df: DataFrame, windows_df: DataFrame, hours_per_spot: int
) -> DataFrame:
    """Add the angle between the swell direction and the spot's nearest swell window centre.

    An as-of join on heading finds the closest centre on each side, for any number of windows.
    Centres are duplicated at +/-360 degrees to handle wraparound.
    """
    centres_df = (
        windows_df.filter(f"direction_type = 'SWELL' AND {_HAS_EDGES}")
        .select(
            "spot_id",
            arc_midpoint("direction_min_deg", "direction_max_deg").alias("centre"),
        )
        .distinct()
        .selectExpr(
            "spot_id",
            "centre",
            "explode(array(centre - 360, centre, centre + 360)) AS heading",
        )
    )
    headings_df = with_columns(
        hours_df, heading=normalize_bearing("swell_direction_deg")
    )
    max_series_length = hours_per_spot + 3 * get_max_group_size(windows_df, ["spot_id"])
    joined_df = asof_join(
        headings_df, centres_df, Series(["spot_id"], ["heading"], max_series_length)
    )
    min_angle = least(
        angle_between("heading", "before.centre"),
        angle_between("heading", "after.centre"),
    )
    return with_columns(joined_df, swell_direction_alignment_deg=min_angle).drop(
        "heading", "before", "after"
    )


def aggregate_preferred_arcs(windows_df: DataFrame) -> DataFrame:
    """Aggregate each spot's direction windows into the fixed-size structs `swell_arcs` and `wind_arcs`.

    Each holds the primary window's `start`, `end` and `span`, plus the spans of the longest and shortest
    adjacent secondary windows on each side. Secondaries on one side share an edge, so they are nested:
    inside them the longest scores highest, and outside them the nearest outer edge belongs to the
    longest or the shortest. Two spans per side are therefore enough to compute the exact score.
    """
    bounded_windows_df = windows_df.filter(_HAS_EDGES)
    primary_windows_df = (
        bounded_windows_df.filter("preference_level = 'PRIMARY'")
        .groupBy(*_SPOT_TYPE_KEY)
        .agg(
            normalize_bearing("max(direction_min_deg)").alias("start"),
            normalize_bearing("max(direction_max_deg)").alias("end"),
        )
    )
    window_start = normalize_bearing("direction_min_deg")
    window_end = normalize_bearing("direction_max_deg")
    secondary_span = when(
        F.expr("preference_level = 'SECONDARY'"),
        clockwise_angle(window_start, window_end),
    )
    precedes_primary = window_end == col("start")
    spans_df = with_columns(
        join_lookup(bounded_windows_df, primary_windows_df, _SPOT_TYPE_KEY),
        span=clockwise_angle("start", "end"),
        before=when(precedes_primary, secondary_span),
        after=when(~precedes_primary & (window_start == col("end")), secondary_span),
    )
    field_exprs = {
        **{name: f"max({name})" for name in ("start", "end", "span")},
        **{f"longest_{side}": f"max({side})" for side in _SIDES},
        **{f"shortest_{side}": f"min({side})" for side in _SIDES},
    }

    def build_arcs_struct(direction_type: str) -> Column:
        filtered_exprs = (
            f"{expr} FILTER (WHERE direction_type = '{direction_type}') AS {name}"
            for name, expr in field_exprs.items()
        )
        return F.expr(
            f"struct({', '.join(filtered_exprs)}) AS {direction_type.lower()}_arcs"
        )

    return spans_df.groupBy("spot_id").agg(*map(build_arcs_struct, DIRECTION_TYPES))


def direction_score(direction_col: str, arcs_col: str) -> Column:
    """Return a direction's highest score against an `aggregate_preferred_arcs` struct, or null if none applies.

    The score decreases from the primary window's centre to its edges, then across the secondary
    windows, and from their outer edges to zero on the opposite side of the compass.
    """
    heading = f"pmod({direction_col}, 360)"
    primary_offset = f"pmod({heading} - {arcs_col}.start, 360)"
    edge_offsets = {
        "before": f"pmod({arcs_col}.start - {heading}, 360)",
        "after": f"pmod({heading} - {arcs_col}.end, 360)",
    }

    def build_fraction_expr(offset: str, span_field: str) -> str:
        return f"IF({offset} <= {arcs_col}.{span_field}, try_divide({offset}, {arcs_col}.{span_field}), NULL)"

    score_exprs = [
        f"{CENTRE_SCORE} - {CENTRE_SCORE - PRIMARY_EDGE_SCORE} * abs(2 * {build_fraction_expr(primary_offset, 'span')} - 1)"
    ]
    for side, offset in edge_offsets.items():
        score_exprs += [
            f"{PRIMARY_EDGE_SCORE} - {PRIMARY_EDGE_SCORE - OUTER_EDGE_SCORE} * {build_fraction_expr(offset, f'longest_{side}')}",
            f"{OUTER_EDGE_SCORE} * abs(1 - abs({offset} - {arcs_col}.longest_{side}) / 180)",
            f"{OUTER_EDGE_SCORE} * abs(1 - abs({offset} - {arcs_col}.shortest_{side}) / 180)",
        ]
    return F.expr(f"greatest({', '.join(score_exprs)})")


def with_direction_scores(hours_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Add `swell_direction_score` and `wind_direction_score`."""
    return with_columns(
        join_lookup(
            hours_df, aggregate_preferred_arcs(windows_df), ["spot_id"], "left"
        ),
        swell_direction_score=direction_score("swell_direction_deg", "swell_arcs"),
        wind_direction_score=direction_score("wind_direction_deg", "wind_arcs"),
    )
