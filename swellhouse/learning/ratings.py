"""Bradley-Terry strength ratings for surfers, fitted from pairwise comparisons within heats.

Every pair of surfers in a heat is compared, but the pairs are never materialized. Points are derived
from ranks, and the sum over opponents is decomposed into per-surfer factors and their per-heat totals.
Heats of any size therefore use the same code path, and the cost is linear in the number of entries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from swellhouse.functions.reciprocals import compute_poles, reciprocal_factors
from swellhouse.operators.frames import with_columns_evaluated_once, join_lookup
from swellhouse.operators.ranking import count_order_values
from swellhouse.plans.contests import get_scored_entries
from swellhouse.sources.raw import RawTables
from swellhouse.storage.scratch import checkpoint, materialize

NUM_ITERATIONS = 20

_TOTALS_COLUMNS = ("surfer_id", "duels", "points")


def _compute_exposures(
    entries: DataFrame, surfers: DataFrame, poles: Sequence[float]
) -> DataFrame:
    """For each entry, sum 1 / (own strength + opponent strength) over the opponents in its heat.

    Both joins are sort-merge joins: broadcasting would collect entries, surfers or heats to the driver every iteration.
    """
    surfer_factors = with_columns_evaluated_once(
        surfers, factors=reciprocal_factors("strength", poles)
    )
    entry_factors = join_lookup(entries.hint("merge"), surfer_factors, ["surfer_id"])
    factor_sums = ", ".join(f"sum(factors[{i}])" for i in range(len(poles)))
    heat_totals = entry_factors.groupBy("heat").agg(
        expr(f"array({factor_sums}) AS field")
    )
    products = "zip_with(factors, field, (own, everyone) -> own * (everyone - own))"
    return join_lookup(entry_factors.hint("merge"), heat_totals, ["heat"]).selectExpr(
        *_TOTALS_COLUMNS,
        "strength",
        f"aggregate({products}, 0D, (total, product) -> total + product) AS exposure",
    )


def _update_strengths(exposures: DataFrame) -> DataFrame:
    """Compute the next strengths. A prior of one win and one loss against strength 1 keeps them finite."""
    return exposures.groupBy(*_TOTALS_COLUMNS).agg(
        expr("(points + 1) / (2 / (max(strength) + 1) + sum(exposure)) AS strength")
    )


def rate_surfers(entries: DataFrame, updates: int = NUM_ITERATIONS) -> DataFrame:
    """Return `duels`, `points` and `strength` per surfer, given entries (`heat`, `surfer_id`, `heat_score`)."""
    entries = checkpoint(entries.select("heat", "surfer_id", "heat_score"))
    heat_sizes = (
        entries.groupBy("heat").agg(count("*").alias("size")).filter("size > 1")
    )
    score_ranks = count_order_values(entries, ["heat"], ["heat_score"])
    entries = materialize(
        join_lookup(
            join_lookup(entries, score_ranks, ["heat", "heat_score"]),
            heat_sizes,
            ["heat"],
        )
    )
    surfers = entries.groupBy("surfer_id").agg(
        expr("sum(size - 1) AS duels"),
        expr("sum(rows_before + (ties - 1) / 2) AS points"),
        expr("1D AS strength"),
    )
    for _ in range(updates):
        min_strength, max_strength = surfers.agg(
            F.min("strength"), F.max("strength")
        ).first()
        if min_strength is None:
            break
        surfers = materialize(
            _update_strengths(
                _compute_exposures(
                    entries, surfers, compute_poles(min_strength, max_strength)
                )
            )
        )
    return surfers


def surfer_strengths(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rate surfers by their head-to-head results, adjusted for opponent strength."""
    return rate_surfers(get_scored_entries(RawTables(spark, data_dir, warehouse_dir)))
