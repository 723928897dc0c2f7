"""Calibration reports for each spot's scoring thresholds and the component weights."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, expr, lit

from swellhouse.operators.frames import (
    with_columns,
    with_columns_evaluated_once,
    join_lookup,
)
from swellhouse.operators.ranking import compute_exact_quantiles, count_order_values
from swellhouse.plans.history import build_historical_hours
from swellhouse.plans.indexes import (
    BANDS,
    EXCELLENT_COMPONENT_THRESHOLDS,
    Weights,
    round_index,
    quality_band,
    meets_threshold,
    surf_index,
)
from swellhouse.plans.scoring import scored_hours, with_swell_and_wind
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import SESSION_RATINGS, SPOT_HOUR_KEY
from swellhouse.storage.scratch import materialize

SWELL_PERCENTAGES = (50, 60, 70)
WIND_PERCENTAGES = (20, 25, 30)
PERIOD_QUANTILES = {
    "period_p25_s": 0.25,
    "period_median_s": 0.5,
    "period_p75_s": 0.75,
    "period_p90_s": 0.9,
}


def historical_score_backtest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backtest swell and wind scores on each spot's history to show if its thresholds are too lenient or strict.

    Prime hours are those whose swell and wind both meet the thresholds for the excellent band.
    """
    raw = RawTables(spark, data_dir, warehouse_dir)
    is_scored = "swell_index IS NOT NULL AND wind_index IS NOT NULL"
    is_prime = " AND ".join(
        meets_threshold(f"{name}_index", EXCELLENT_COMPONENT_THRESHOLDS[name])
        for name in ("swell", "wind")
    )
    return (
        with_swell_and_wind(build_historical_hours(raw), raw)
        .groupBy("spot_id")
        .agg(
            expr("count(*) AS history_hours"),
            expr(f"count_if({is_scored}) AS scored_hours"),
            expr(f"avg(swell_index) FILTER (WHERE {is_scored}) AS swell_index_avg"),
            expr(f"avg(wind_index) FILTER (WHERE {is_scored}) AS wind_index_avg"),
            expr(f"count_if({is_prime}) AS prime_hours"),
        )
    )


def weight_sensitivity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the hours per spot that change quality band under alternative component weights."""

    def get_band_rank(band: Column | str) -> Column:
        return array_position(lit(list(BANDS)), band)

    weight_grid = ", ".join(
        f"({swell}, {wind})"
        for swell, wind in product(SWELL_PERCENTAGES, WIND_PERCENTAGES)
    )
    weights = Weights(
        "swell_pct / 100", "wind_pct / 100", "(100 - swell_pct - wind_pct) / 100"
    )
    raw = RawTables(spark, data_dir, warehouse_dir)
    hours = with_columns(
        scored_hours(raw), standing=get_band_rank(col("surf_quality_band"))
    )
    reweighted = with_columns(
        hours.selectExpr("*", f"inline(array({weight_grid})) AS (swell_pct, wind_pct)"),
        reweighted_index=surf_index(weights),
    )
    return (
        with_columns(
            reweighted,
            band_change=get_band_rank(quality_band("reweighted_index"))
            - col("standing"),
        )
        .groupBy("spot_id", "swell_pct", "wind_pct")
        .agg(
            expr("count(reweighted_index) AS scored_hours"),
            expr("avg(reweighted_index) AS surf_index_avg"),
            expr("count_if(band_change > 0) AS hours_up"),
            expr("count_if(band_change < 0) AS hours_down"),
        )
        .filter("scored_hours > 0")
    )


def swell_period_calibration(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute exact percentiles of each spot's historical swell periods and the fraction in its optimal range."""
    periods = materialize(
        build_historical_hours(RawTables(spark, data_dir, warehouse_dir))
        .filter("swell_period_s > 0")
        .selectExpr(
            "spot_id",
            "swell_period_s",
            """int(swell_period_s >= scoring.period_optimal_min_s)
            * int(swell_period_s <= scoring.period_optimal_max_s) AS is_optimal""",
        )
    )
    optimal_shares = periods.groupBy("spot_id").agg(
        avg("is_optimal").alias("optimal_share")
    )
    return (
        compute_exact_quantiles(
            periods, ["spot_id"], "swell_period_s", PERIOD_QUANTILES
        )
        .withColumnRenamed("value_count", "period_hours")
        .join(optimal_shares, "spot_id")
    )


def index_rating_agreement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Correlate the surf index and each of its components with surfer ratings, per spot.

    Uses Spearman's rank correlation with average ranks for ties. It is null if either variable is constant.
    """
    raw = RawTables(spark, data_dir, warehouse_dir)
    ratings = raw.current(SESSION_RATINGS).filter("rating BETWEEN 0 AND 10")
    components = ", ".join(
        f"'{name}', {name}_index" for name in ("surf", "swell", "wind", "tide")
    )
    scored = with_columns_evaluated_once(
        scored_hours(raw), surf_index="surf_index"
    ).filter("surf_index IS NOT NULL")
    rated = ratings.join(scored, list(SPOT_HOUR_KEY))
    pairs = rated.selectExpr(
        "spot_id", "rater_id", "rating", f"stack(4, {components}) AS (component, index)"
    )
    pairs = materialize(with_columns(pairs, score=round_index("index")))
    group_cols = ["spot_id", "component"]

    ranked = pairs
    for column in ("rating", "score"):
        ranks = count_order_values(pairs, group_cols, [column]).selectExpr(
            *group_cols, column, f"rows_before + ties / 2 AS {column}_rank"
        )
        ranked = join_lookup(ranked, ranks, [*group_cols, column])
    spearman = "try_divide(covar_pop(rating_rank, score_rank), stddev_pop(rating_rank) * stddev_pop(score_rank))"
    return ranked.groupBy(*group_cols).agg(
        expr("count(*) AS ratings"),
        expr("count(DISTINCT rater_id) AS raters"),
        expr("avg(rating) AS rating_avg"),
        expr("avg(index) AS index_avg"),
        expr(f"round({spearman}, 9) AS rank_correlation"),
    )
