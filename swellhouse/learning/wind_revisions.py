"""Logistic regression model for the probability of a large revision to an early wind forecast."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, exp, expr, lit

from swellhouse.functions.times import timestamp_literal
from swellhouse.plans.forecasts import revisions
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import SPOT_HOUR_KEY
from swellhouse.storage.scratch import checkpoint
from swellhouse.storage.warehouse import Warehouse

DEFAULT_TRAINING_END = datetime(2025, 3, 29)
LARGE_REVISION_KMH = 5

# Features derived from the forecast horizon in days and the forecast wind speed in km/h.
FEATURES = {
    "per_day": "double(forecast_horizon_days)",
    "per_log_day": "ln(greatest(forecast_horizon_days, 1))",
    "per_kmh": "speed",
    "per_log_kmh": "log1p(abs(speed))",
    "per_day_and_log_kmh": "forecast_horizon_days * log1p(abs(speed))",
}

# Pseudocount added to both classes for each feature combination, so the fit is finite even if one class is absent.
SMOOTHING = 0.01


def build_labelled_examples(forecast_revisions: DataFrame) -> DataFrame:
    """Return the model inputs and the `large_revision` label for forecasts with a known wind revision."""
    return forecast_revisions.filter(
        "wind_speed_absolute_revision_kmh IS NOT NULL"
    ).selectExpr(
        *SPOT_HOUR_KEY,
        "forecast_horizon_days",
        "forecast_wind_speed_kmh AS speed",
        f"round(wind_speed_absolute_revision_kmh, 6) > {LARGE_REVISION_KMH} AS large_revision",
    )


def fit_revision_model(examples: DataFrame) -> DataFrame:
    """Fit the model and return one row with the `intercept` and a coefficient per feature.

    Examples with identical inputs are pre-aggregated into weights, so the solver never scans the full dataset.
    """
    weighted_examples = checkpoint(
        examples.groupBy("forecast_horizon_days", "speed")
        .agg(count("*").alias("total"), count_if("large_revision").alias("large"))
        .select(
            array_to_vector(array(*map(expr, FEATURES.values()))).alias("features"),
            expr(
                f"stack(2, 1D, large + {SMOOTHING}D, 0D, total - large + {SMOOTHING}D) AS (label, weight)"
            ),
        )
    )
    coeffs = dict.fromkeys(["intercept", *FEATURES], 0.0)
    if not weighted_examples.isEmpty():
        model = LogisticRegression(
            weightCol="weight", regParam=1e-3, tol=1e-4, maxIter=50
        ).fit(weighted_examples)
        coeffs = dict(
            zip(
                coeffs,
                [model.intercept, *model.coefficients.toArray().tolist()],
                strict=True,
            )
        )
    return examples.sparkSession.range(1, numPartitions=1).select(
        *(lit(coeffs[name]).alias(name) for name in coeffs)
    )


def predict_revision_probability(model: DataFrame) -> Column:
    """Return the probability of a large revision for each row from `build_labelled_examples`."""
    coeffs = model.first()
    log_odds = sum(
        (expr(feature) * coeffs[name] for name, feature in FEATURES.items()),
        lit(coeffs.intercept),
    )
    return 1 / (1 + exp(-log_odds))


def wind_revision_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    training_end: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train on the hours before `training_end`, persist the model, and score the remaining forecasts."""
    examples = checkpoint(
        build_labelled_examples(revisions(RawTables(spark, data_dir, warehouse_dir)))
    )
    is_train = col("observation_time") < timestamp_literal(training_end)
    table = Warehouse(spark, warehouse_dir).table("models/wind_revision_risk")
    model = table.replace(fit_revision_model(examples.filter(is_train)))
    return (
        examples.filter(~is_train)
        .withColumn("risk", predict_revision_probability(model))
        .drop("speed")
    )
