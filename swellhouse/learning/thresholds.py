"""Fit each spot's scoring thresholds and direction windows to its historical conditions.

Each threshold is fitted to a quantile of the spot's own conditions, so "optimal" and "extreme"
are relative to that spot. Fitted values are blended with the manually configured values, which
act as a prior, weighted by sample size. The output follows the schema of the manually maintained
tables and is a drop-in replacement for them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from swellhouse.functions.angles import (
    normalize_bearing,
    signed_angle_difference,
    vector_bearing,
)
from swellhouse.functions.times import hour_start
from swellhouse.operators.frames import with_columns, union_all
from swellhouse.plans.buoys import (
    MEAN_DIRECTION_VARIABLES,
    SIGNIFICANT_HEIGHT_VARIABLES,
    IS_TRUSTED,
    get_current_readings,
)
from swellhouse.plans.directions import aggregate_preferred_arcs
from swellhouse.plans.history import build_historical_hours
from swellhouse.session import run_concurrently
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import (
    DIRECTION_WINDOWS,
    SCORING_PARAMETERS,
    SPOT_PROFILES,
)
from swellhouse.storage.scratch import checkpoint
from swellhouse.storage.warehouse import Warehouse


class ThresholdSpec(NamedTuple):
    """The quantile for each of a measure's thresholds, in ascending order, and their minimum spacing."""

    quantiles: dict[str, float]
    spacing: float


THRESHOLD_SPECS = {
    "swell_period_s": ThresholdSpec(
        {
            "period_too_short_s": 0.05,
            "period_optimal_min_s": 0.5,
            "period_optimal_max_s": 0.9,
            "period_too_long_s": 0.99,
        },
        spacing=0.25,
    ),
    "wind_speed_kmh": ThresholdSpec(
        {
            "wind_optimal_max_kmh": 0.25,
            "wind_very_good_max_kmh": 0.5,
            "wind_good_max_kmh": 0.75,
            "wind_poor_max_kmh": 0.9,
            "wind_extreme_kmh": 0.98,
        },
        spacing=1.0,
    ),
    "swell_height_m": ThresholdSpec(
        {
            "swell_height_low_max_m": 0.2,
            "swell_height_optimal_min_m": 0.45,
            "swell_height_optimal_max_m": 0.8,
            "swell_height_large_min_m": 0.92,
            "swell_height_extreme_min_m": 0.99,
        },
        spacing=0.05,
    ),
    "wave_height_m": ThresholdSpec(
        {
            "size_too_small_max_m": 0.2,
            "size_ideal_min_m": 0.4,
            "size_ideal_max_m": 0.8,
            "size_large_min_m": 0.92,
            "size_extreme_min_m": 0.99,
        },
        spacing=0.05,
    ),
}

# Per-hour weights for the mean direction, favouring high-energy swell and light wind.
DIRECTION_WEIGHTS = {
    "swell": "pow(coalesce(swell_height_m, wave_height_m, 1), 2)",
    "wind": "exp(-abs(wind_speed_kmh) / 10)",
}

# Weight of the manually configured prior, as an equivalent number of observed hours.
PRIOR_HOURS = 720

# Bounds on the half-width estimated from the data. Manually configured widths are not clamped.
MIN_HALF_WIDTH_DEG = 10.0
MAX_HALF_WIDTH_DEG = 60.0

# Buoy variables used as proxies for the swell period, closest match first.
BUOY_PERIOD_CODES = ("VTPK", "VTM10", "VAVT", "VTM02", "VGTA")

SECONDARY_WIDTH_DEG = 20
FITTED_SOURCE = "FITTED"


def get_hourly_observations(raw: RawTables) -> DataFrame:
    """Aggregate trusted buoy readings into hourly wave height, period and direction per spot."""

    def avg_sql(
        variables: Sequence[str],
        value_expr: str = "value",
        predicate: str = "value > 0",
    ) -> str:
        return f"avg({value_expr}) FILTER (WHERE variable IN ({', '.join(map(repr, variables))}) AND {predicate})"

    is_valid_bearing = "value BETWEEN 0 AND 360"
    east, north = (
        avg_sql(MEAN_DIRECTION_VARIABLES, f"{trig}(radians(value))", is_valid_bearing)
        for trig in ("sin", "cos")
    )
    readings = get_current_readings(
        raw, SIGNIFICANT_HEIGHT_VARIABLES + BUOY_PERIOD_CODES + MEAN_DIRECTION_VARIABLES
    ).filter(IS_TRUSTED)
    return readings.groupBy(
        "spot_id", hour_start("observation_time").alias("hour")
    ).agg(
        F.expr(f"{avg_sql(SIGNIFICANT_HEIGHT_VARIABLES)} AS wave_height_m"),
        F.expr(
            f"coalesce({', '.join(avg_sql([name]) for name in BUOY_PERIOD_CODES)}) AS swell_period_s"
        ),
        vector_bearing(east, north).alias("swell_direction_deg"),
    )


def compute_spot_stats(hours: DataFrame) -> DataFrame:
    """Compute per-spot hour counts and quantiles for each measure, and weighted mean swell and wind vectors."""
    agg_exprs = []
    for measure, spec in THRESHOLD_SPECS.items():
        quantiles = ", ".join(map(str, spec.quantiles.values()))
        agg_exprs += [
            f"count_if({measure} > 0) AS {measure}_hours",
            f"percentile_approx({measure}, array({quantiles}), 1000) FILTER (WHERE {measure} > 0) AS {measure}_at",
        ]
    for kind, weight in DIRECTION_WEIGHTS.items():
        filter_sql = (
            f"FILTER (WHERE {kind}_direction_deg BETWEEN 0 AND 360 AND {weight} > 0)"
        )
        agg_exprs.append(f"count(*) {filter_sql} AS {kind}_hours")
        agg_exprs += [
            f"sum({weight} * {trig}(radians({kind}_direction_deg))) {filter_sql} / sum({weight}) {filter_sql} AS {kind}_{axis}"
            for axis, trig in (("east", "sin"), ("north", "cos"))
        ]
    return hours.groupBy("spot_id").agg(
        count("*").alias("evidence_hours"), *map(F.expr, agg_exprs)
    )


def fit_scoring_thresholds(spots: DataFrame) -> DataFrame:
    """Replace `scoring` with fitted thresholds in profiles joined to the output of `compute_spot_stats`.

    Each measure's thresholds are strictly increasing. The archives have no tide data, so tide scores are unchanged.
    """
    field_exprs = {name: f"scoring.{name}" for name in SCORING_PARAMETERS}
    for measure, spec in THRESHOLD_SPECS.items():
        data_weight = f"{measure}_hours / ({measure}_hours + {PRIOR_HOURS})"
        threshold = "0D"
        for i, name in enumerate(spec.quantiles):
            observed = f"{measure}_at[{i}]"
            prior = f"scoring.{name}"
            blended = f"coalesce({prior} + {data_weight} * ({observed} - {prior}), {observed}, {prior})"
            threshold = f"round(greatest({blended}, {threshold} + {spec.spacing}), 2)"
            field_exprs[name] = f"IF({blended} IS NULL, NULL, {threshold})"
    fields = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    return with_columns(
        spots,
        scoring=f"IF(scoring IS NULL AND evidence_hours IS NULL, NULL, struct({fields}))",
    )


def fit_direction_windows(
    spots: DataFrame, kind: str, half_width_bounds: tuple[float, float]
) -> DataFrame:
    """Fit a primary window and a secondary on each side, for spots with data for `kind` (swell or wind).

    The primary is centred on the weighted mean direction, and its half-width is the angular deviation.
    That deviation is clamped to `half_width_bounds` before it is blended with the manually configured window.
    The sample size is scaled by the mean resultant length, so dispersed directions carry less weight.
    """
    lower_bound, upper_bound = half_width_bounds
    direction_stats = with_columns(
        spots,
        centre=vector_bearing(f"{kind}_east", f"{kind}_north"),
        agreement=f"least(hypot({kind}_east, {kind}_north), 1)",
        kept_half_width=f"nullif({kind}_arcs.span, 0) / 2",
        kept_centre=f"{kind}_arcs.start + {kind}_arcs.span / 2",
    ).filter("centre IS NOT NULL")
    weighted = with_columns(
        direction_stats,
        half_width=f"least({upper_bound}D, greatest({lower_bound}D, degrees(sqrt(2 * (1 - agreement)))))",
        trust=f"agreement * {kind}_hours / (agreement * {kind}_hours + {PRIOR_HOURS})",
        shift=signed_angle_difference("kept_centre", "centre"),
    )
    blended = with_columns(
        weighted,
        centre="rint(coalesce(kept_centre + trust * shift, centre))",
        half_width="greatest(1, rint(coalesce(kept_half_width + trust * (half_width - kept_half_width), half_width)))",
    )
    arcs = blended.selectExpr(
        "spot_id",
        f"""stack(3,
            'SECONDARY', centre - half_width - {SECONDARY_WIDTH_DEG}, centre - half_width,
            'PRIMARY', centre - half_width, centre + half_width,
            'SECONDARY', centre + half_width, centre + half_width + {SECONDARY_WIDTH_DEG}
        ) AS (preference_level, opens, closes)""",
    )
    return arcs.select(
        "spot_id",
        lit(kind.upper()).alias("direction_type"),
        normalize_bearing("opens").alias("direction_min_deg"),
        normalize_bearing("closes").alias("direction_max_deg"),
        "preference_level",
        lit(FITTED_SOURCE).alias("source"),
    )


def scoring_threshold_fit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_half_width: float = MIN_HALF_WIDTH_DEG,
    max_half_width: float = MAX_HALF_WIDTH_DEG,
) -> DataFrame:
    """Fit and persist new profiles and windows; return each spot's thresholds and primary windows.

    The fit uses the archived hours plus the spot's hourly buoy observations. `min_half_width` and
    `max_half_width`, in degrees, bound the primary window estimated from this data, before blending.
    """
    if not 0 <= min_half_width <= max_half_width:
        raise ValueError("The least half-width must lie between 0 and the greatest.")
    raw = RawTables(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    profiles = raw.read(SPOT_PROFILES)
    prior_windows = raw.read(DIRECTION_WINDOWS)
    archived = build_historical_hours(raw).select(
        "spot_id", *THRESHOLD_SPECS, "swell_direction_deg", "wind_direction_deg"
    )
    spots = checkpoint(
        profiles.join(
            compute_spot_stats(union_all([archived, get_hourly_observations(raw)])),
            "spot_id",
            "left",
        ).join(aggregate_preferred_arcs(prior_windows), "spot_id", "left")
    )
    half_width_bounds = (min_half_width, max_half_width)
    refitted = checkpoint(
        union_all(
            fit_direction_windows(spots, kind, half_width_bounds)
            for kind in DIRECTION_WEIGHTS
        )
    )
    all_windows = union_all(
        [
            refitted,
            prior_windows.join(refitted, ["spot_id", "direction_type"], "left_anti"),
        ]
    )
    new_profiles, new_windows = run_concurrently(
        spark,
        lambda: warehouse.table("models/fitted_spot_profiles").replace(
            fit_scoring_thresholds(spots).selectExpr(
                *profiles.columns, "coalesce(evidence_hours, 0) AS evidence_hours"
            )
        ),
        lambda: warehouse.table("models/fitted_direction_windows").replace(all_windows),
    )
    return new_profiles.join(
        aggregate_preferred_arcs(new_windows), "spot_id", "left"
    ).selectExpr(
        "spot_id",
        "evidence_hours",
        "scoring.*",
        *(
            f"{kind}_arcs.{endpoint} AS {kind}_direction_{bound}_deg"
            for kind in DIRECTION_WEIGHTS
            for endpoint, bound in (("start", "min"), ("end", "max"))
        ),
    )
