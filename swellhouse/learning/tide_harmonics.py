"""Least-squares fit of each station's main tidal constituents.

A standard aggregation reduces each station's samples to its normal equations, so the fit scales to
any number of samples. The resulting small linear system is then solved in a single row per station.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from swellhouse.functions.times import (
    EPOCH,
    hour_start,
    timestamp_literal,
    seconds_between,
)
from swellhouse.operators.frames import (
    with_columns,
    with_columns_evaluated_once,
    join_lookup,
)
from swellhouse.operators.series import Next, Series, get_max_group_size
from swellhouse.plans.tides import downsample_to_hourly
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import STATION_HOUR_KEY, TIDE_LEVELS
from swellhouse.storage.scratch import checkpoint

# The periods in hours of the principal lunar and solar semidiurnal and the two main diurnal tides.
CONSTITUENTS = {"m2": 12.4206012, "s2": 12.0, "k1": 23.9344696, "o1": 25.8193417}
MIN_SAMPLED_HOURS = 300

# Resolving individual constituents takes two weeks of data, but interpolating their sum across a gap takes far less.
MIN_HOURS_TO_FILL_GAPS = 72
MAX_FILLED_GAP_HOURS = 48

# A term is treated as collinear if its mean square, after regressing out the other terms, is below this.
_COLLINEARITY_TOLERANCE = 1e-10

_HARMONIC_TERMS = {
    f"{name}_{trig}": f"{trig}(2 * pi() * pmod(seconds / {period * 3600}D, 1))"
    for name, period in CONSTITUENTS.items()
    for trig in ("cos", "sin")
}
_TERMS = ("constant", *_HARMONIC_TERMS)


def _with_regression_terms(df: DataFrame) -> DataFrame:
    with_seconds = with_columns(
        df,
        seconds=seconds_between(timestamp_literal(EPOCH), "observation_time").cast(
            "double"
        ),
    )
    return with_columns(with_seconds, constant="1D", **_HARMONIC_TERMS)


def fit_constituents(
    samples: DataFrame, min_hours: int = MIN_SAMPLED_HOURS
) -> DataFrame:
    """Return `samples`, `residual_rms` and the coefficient struct `fit` per station with at least `min_hours` of data.

    The residual and coefficients are null if the samples cannot resolve the constituents.
    """
    samples = samples.filter("water_level_m IS NOT NULL").select(
        "tide_station_id", "observation_time", "water_level_m"
    )
    eligible_stations = (
        samples.groupBy("tide_station_id")
        .agg(count_distinct(hour_start("observation_time")).alias("hours"))
        .filter(col("hours") >= min_hours)
    )
    columns = [*_TERMS, "water_level_m"]
    num_terms = len(_TERMS)
    indices = range(num_terms + 1)
    products = {
        (i, j): f"avg({columns[i]} * {columns[j]})"
        for i, j in combinations_with_replacement(indices, 2)
    }
    matrix = ", ".join(
        f"array({', '.join(products[min(i, j), max(i, j)] for j in indices)})"
        for i in indices
    )
    moments = (
        _with_regression_terms(samples)
        .groupBy("tide_station_id")
        .agg(count("*").alias("samples"), expr(f"array({matrix}) AS moments"))
        .join(eligible_stations, "tide_station_id", "left_semi")
    )
    # Gauss-Jordan elimination leaves the coefficients, then the mean squared residual, in the last column.
    solve_sql = f"""aggregate(sequence(0, {num_terms - 1}), moments, (m, k) -> CASE WHEN m[k][k] > {_COLLINEARITY_TOLERANCE}
        THEN transform(m, (line, i) -> zip_with(line, m[k], (own, pivot) ->
            IF(i = k, own / m[k][k], own - line[k] * pivot / m[k][k]))) END)"""
    coefficients = ", ".join(
        f"solved[{i}][{num_terms}] AS {term}" for i, term in enumerate(_TERMS)
    )
    return with_columns_evaluated_once(moments, solved=solve_sql).selectExpr(
        "tide_station_id",
        "samples",
        f"sqrt(abs(solved[{num_terms}][{num_terms}])) AS residual_rms",
        f"struct({coefficients}) AS fit",
    )


def with_fitted_level(hours: DataFrame) -> DataFrame:
    """Add `fitted_level_m` to rows with an `observation_time` and a `fit`."""
    level_sql = " + ".join(f"fit.{term} * {term}" for term in _TERMS)
    return _with_regression_terms(hours).selectExpr(
        *hours.columns, f"{level_sql} AS fitted_level_m"
    )


def tide_harmonic_fit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each station's mean level, main constituent amplitudes and residual RMS."""
    return fit_constituents(
        RawTables(spark, data_dir, warehouse_dir).current(TIDE_LEVELS)
    ).selectExpr(
        "tide_station_id",
        "samples",
        "fit.constant AS mean_level",
        *(
            f"hypot(fit.{name}_cos, fit.{name}_sin) AS {name}_amplitude"
            for name in CONSTITUENTS
        ),
        "residual_rms",
    )


def tide_gap_estimates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_gap_hours: int = MAX_FILLED_GAP_HOURS,
    min_sampled_hours: int = MIN_HOURS_TO_FILL_GAPS,
) -> DataFrame:
    """Find all gaps between each station's first and last observed hour, and fill them where the fit is reliable.

    A FILLED gap has one row per hour. Other gaps have a single row with a null hour and level: TOO_LONG if longer
    than `max_gap_hours`, or NO_FIT if the station has fewer than `min_sampled_hours` or cannot be fitted.
    """
    levels = RawTables(spark, data_dir, warehouse_dir).current(TIDE_LEVELS)
    observed = checkpoint(
        downsample_to_hourly(levels)
        .filter("water_level_m IS NOT NULL")
        .select(*STATION_HOUR_KEY)
    )
    series = Series(
        ["tide_station_id"],
        ["observation_time"],
        get_max_group_size(observed, ["tide_station_id"]),
    )
    gaps = series.scan(observed, resumes=Next("observation_time")).selectExpr(
        "tide_station_id",
        "observation_time + INTERVAL 1 HOUR AS first_missing",
        "resumes - INTERVAL 1 HOUR AS last_missing",
        "bigint(resumes - observation_time) DIV 3600 - 1 AS missing_hours",
    )
    classified_gaps = with_columns(
        join_lookup(
            gaps.filter("missing_hours > 0"),
            fit_constituents(levels, min_sampled_hours),
            series.key,
            "left",
        ),
        status=f"""CASE WHEN missing_hours > {max_gap_hours} THEN 'TOO_LONG'
            WHEN residual_rms IS NULL THEN 'NO_FIT' ELSE 'FILLED' END""",
    )
    hours_sql = "explode_outer(IF(status = 'FILLED', sequence(first_missing, last_missing, INTERVAL 1 HOUR), NULL))"
    return with_fitted_level(
        with_columns(classified_gaps, observation_time=hours_sql)
    ).select(
        *gaps.columns, "status", "observation_time", "fitted_level_m", "residual_rms"
    )
