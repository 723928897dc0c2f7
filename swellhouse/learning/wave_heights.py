"""Bias-correct wave height forecasts using each spot's buoy observations.

Forecast grid cells lie offshore, and the coast attenuates or amplifies waves by a roughly constant factor.
The model estimates that factor per spot as the median ratio of observed to forecast height, which is
robust to outliers, and shrinks it towards the global median when a spot has few examples.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx

from swellhouse.functions.times import timestamp_literal
from swellhouse.plans import staging
from swellhouse.plans.buoys import aggregate_hourly_observations
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import SPOT_HOUR_KEY
from swellhouse.storage.scratch import checkpoint
from swellhouse.storage.warehouse import Warehouse

DEFAULT_TRAINING_END = datetime(2025, 4, 2)

# Weight of the global factor, as an equivalent number of per-spot examples.
PRIOR_EXAMPLES = 2


def fit_height_factors(examples: DataFrame) -> DataFrame:
    """Fit a correction `factor` per spot, plus a fallback row with a null `spot_id` for spots without examples."""
    ratios = examples.filter("wave_height_m > 0").selectExpr(
        "spot_id", "observed_height_m / wave_height_m AS ratio"
    )
    median = percentile_approx("ratio", 0.5, 1000)
    global_factor = ratios.agg(coalesce(median, lit(1.0))).first()[0]
    count = F.count("*")
    smoothed_factor = (count * median + PRIOR_EXAMPLES * global_factor) / (
        count + PRIOR_EXAMPLES
    )
    spot_factors = ratios.groupBy("spot_id").agg(
        count.alias("examples"), smoothed_factor.alias("factor")
    )
    return spot_factors.union(
        examples.sparkSession.sql("SELECT bigint(NULL), 0L, ?", [global_factor])
    )


def apply_height_correction(hours: DataFrame, factors: DataFrame) -> DataFrame:
    """Add `corrected_height_m` to rows with a `spot_id` and a forecast `wave_height_m`."""
    fallback = factors.filter("spot_id IS NULL").first().factor
    corrected = col("wave_height_m") * coalesce("factor", lit(fallback))
    return hours.join(factors, "spot_id", "left").select(
        *hours.columns, corrected.alias("corrected_height_m")
    )


def wave_height_correction(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    training_end: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train on the observed hours before `training_end`, persist the model, and correct the remaining hours."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    observed = (
        staging.marine(raw)
        .filter("wave_height_m >= 0")
        .join(aggregate_hourly_observations(raw), list(SPOT_HOUR_KEY))
    )
    examples = checkpoint(
        observed.select(*SPOT_HOUR_KEY, "wave_height_m", "observed_height_m")
    )
    is_train = col("observation_time") < timestamp_literal(training_end)
    table = Warehouse(spark, warehouse_dir).table("models/wave_height_factors")
    return apply_height_correction(
        examples.filter(~is_train),
        table.replace(fit_height_factors(examples.filter(is_train))),
    )
