"""Scoring rules that map conditions to indexes from 0 to 100, and indexes to quality bands.

Every rule is a plain column expression over an hour's measures and its spot's `scoring` struct.
A missing measure or threshold yields a null index; values are never imputed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from swellhouse.functions.curves import Knot, score_curve
from swellhouse.operators.frames import with_columns

# Scoring curves: each knot maps one of the spot's thresholds to a score.
WIND_SPEED_CURVE = (
    Knot("scoring.wind_optimal_max_kmh", 100),
    Knot("scoring.wind_very_good_max_kmh", 80),
    Knot("scoring.wind_good_max_kmh", 40),
    Knot("scoring.wind_poor_max_kmh", 10),
    Knot("scoring.wind_extreme_kmh", 0),
)
SWELL_HEIGHT_CURVE = (
    Knot(0, 0),
    Knot("scoring.swell_height_low_max_m", 30),
    Knot("scoring.swell_height_optimal_min_m", 65),
    Knot(
        "(scoring.swell_height_optimal_min_m + scoring.swell_height_optimal_max_m) / 2",
        100,
    ),
    Knot("scoring.swell_height_optimal_max_m", 65),
    Knot("scoring.swell_height_large_min_m", 45),
    Knot("scoring.swell_height_extreme_min_m", 10),
)
SWELL_PERIOD_CURVE = (
    Knot(0, 0),
    Knot("scoring.period_too_short_s", 30),
    Knot("scoring.period_optimal_min_s", 65),
    Knot("(scoring.period_optimal_min_s + scoring.period_optimal_max_s) / 2", 100),
    Knot("scoring.period_optimal_max_s", 65),
    Knot("scoring.period_too_long_s", 45),
)
WAVE_SIZE_CURVE = (
    Knot("scoring.size_too_small_max_m", 20),
    Knot("scoring.size_ideal_min_m", 100),
    Knot("scoring.size_ideal_max_m", 100),
    Knot("scoring.size_large_min_m", 60),
    Knot("scoring.size_extreme_min_m", 0),
)
TIDE_CURVE = (
    Knot(0, "scoring.tide_low_score"),
    Knot(0.25, "scoring.tide_low_mid_score"),
    Knot(0.5, "scoring.tide_mid_score"),
    Knot(0.75, "scoring.tide_high_mid_score"),
    Knot(1, "scoring.tide_high_score"),
)

# Fallback scores for a non-null direction that no direction window scores.
DEFAULT_WIND_DIRECTION_SCORE = 40
DEFAULT_SWELL_DIRECTION_SCORE = 0

# Quality bands from worst to best, and the minimum indexes they require.
BANDS = ("POOR", "FAIR", "GOOD", "VERY_GOOD", "EXCELLENT")
BAND_THRESHOLDS = {"FAIR": 30, "GOOD": 50, "VERY_GOOD": 70, "EXCELLENT": 85}
EXCELLENT_COMPONENT_THRESHOLDS = {"swell": 75, "wind": 70, "tide": 50}

# Indexes are compared as if rounded to this many decimals, so floating-point error never changes a band.
INDEX_DECIMALS = 9


class Weights(NamedTuple):
    """Component weights for the surf index, as numbers or SQL expressions."""

    swell: float | str = 0.6
    wind: float | str = 0.25
    tide: float | str = 0.15


def meets_threshold(index: str, threshold: float) -> str:
    """Return a SQL predicate testing whether `index`, rounded to `INDEX_DECIMALS`, is at least `threshold`."""
    return f"({index} >= {threshold - 0.5 / 10**INDEX_DECIMALS}D)"


def round_index(index: Column | str) -> Column:
    """Round an index to the precision used for ranking."""
    return F.round(index, INDEX_DECIMALS)


def _score_with_inverse_decay(measure: str, curve: tuple[Knot, ...]) -> Column:
    """Score `measure` on `curve`, decaying in inverse proportion to the measure beyond the last threshold."""
    last_knot = curve[-1]
    return score_curve(
        measure, curve, beyond=f"{last_knot.score} * {last_knot.threshold} / {measure}"
    )


def with_wind_indexes(hours: DataFrame) -> DataFrame:
    """Add the wind speed, direction and combined indexes, penalising the combined index when both are low."""
    components = with_columns(
        hours,
        wind_speed_index=score_curve("wind_speed_kmh", WIND_SPEED_CURVE, beyond=0),
        wind_direction_index=f"""CASE WHEN wind_direction_deg IS NOT NULL
            THEN coalesce(wind_direction_score, {DEFAULT_WIND_DIRECTION_SCORE}) END""",
    )
    max_index = "greatest(wind_direction_index, wind_speed_index)"
    penalty = f"CASE WHEN {meets_threshold(max_index, 50)} THEN 1D WHEN {meets_threshold(max_index, 30)} THEN 0.75D ELSE 0.6D END"
    return with_columns(
        components,
        wind_index=f"(0.6 * wind_direction_index + 0.4 * wind_speed_index) * {penalty}",
    )


def with_swell_indexes(hours: DataFrame) -> DataFrame:
    """Add the swell height, period, direction and combined indexes."""
    components = with_columns(
        hours,
        swell_height_index=_score_with_inverse_decay(
            "swell_height_m", SWELL_HEIGHT_CURVE
        ),
        swell_period_index=_score_with_inverse_decay(
            "swell_period_s", SWELL_PERIOD_CURVE
        ),
        calculated_swell_direction_index=f"""CASE WHEN swell_direction_deg IS NOT NULL
            THEN coalesce(swell_direction_score, {DEFAULT_SWELL_DIRECTION_SCORE}) END""",
    )
    return with_columns(
        components,
        swell_index="0.5 * swell_height_index + 0.25 * swell_period_index + 0.25 * calculated_swell_direction_index",
    )


def size_index() -> Column:
    """Score how well the overall wave height suits the spot. This is not included in the surf index."""
    return score_curve("wave_height_m", WAVE_SIZE_CURVE, beyond=0)


def tide_index() -> Column:
    """Score how well the position in the tide cycle suits the spot."""
    return score_curve("tide_position", TIDE_CURVE, beyond=TIDE_CURVE[-1].score)


def surf_index(weights: Weights = Weights()) -> Column:
    """Return the weighted mean of the swell, wind and tide indexes, capped at 100; null if any is null."""
    weighted_sum = f"{weights.swell} * swell_index + {weights.wind} * wind_index + {weights.tide} * tide_index"
    return expr(f"CASE WHEN {weighted_sum} > 100 THEN 100 ELSE {weighted_sum} END")


def quality_band(
    index_column: str = "surf_index", component_template: str = "{}_index"
) -> Column:
    """Return the quality band for `index_column`; `component_template` formats the component column names."""
    meets_component_thresholds = " AND ".join(
        meets_threshold(component_template.format(name), threshold)
        for name, threshold in EXCELLENT_COMPONENT_THRESHOLDS.items()
    )
    band_conditions = {
        band: meets_threshold(index_column, threshold)
        for band, threshold in BAND_THRESHOLDS.items()
    }
    band_conditions["EXCELLENT"] += f" AND {meets_component_thresholds}"
    when_clauses = " ".join(
        f"WHEN {band_conditions[band]} THEN '{band}'"
        for band in reversed(band_conditions)
    )
    return expr(f"CASE {when_clauses} WHEN {index_column} IS NOT NULL THEN 'POOR' END")
