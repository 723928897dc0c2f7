"""Expose the models as Spark SQL temporary views."""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swellhouse.jobs.marts import FORECAST_FACTS, LAYERS, publish_marts
from swellhouse.plans.catalog import MODELS, Catalog
from swellhouse.plans.published import PublishedFacts
from swellhouse.plans.serving import DASHBOARD_MODELS
from swellhouse.runs import DEFAULT_AS_OF
from swellhouse.sources.raw import RawTables
from swellhouse.storage.warehouse import Warehouse

MODEL_NAMES = (*MODELS, *DASHBOARD_MODELS)

RELEASE_CHECK_SQL = """
WITH layers AS (
    SELECT spot_id, count_if(layer = 'weather') AS weather_rows, count_if(layer = 'marine') AS marine_rows,
        count_if(layer = 'conditions') AS condition_rows, count_if(layer = 'published') AS published_hours
    FROM (
        SELECT spot_id, 'weather' AS layer FROM stage_weather
        UNION ALL SELECT spot_id, 'marine' FROM stage_marine
        UNION ALL SELECT spot_id, 'conditions' FROM surf_conditions
        UNION ALL SELECT spot_id, 'published' FROM hourly_fact
    )
    GROUP BY spot_id
),
days AS (
    SELECT spot_id, count(*) AS published_days, min(local_date) AS first_date, max(local_date) AS last_date
    FROM daily_fact
    GROUP BY spot_id
)
SELECT spot_id, spot_name,
    CASE WHEN published_days > 0 THEN 'PUBLISHED'
        WHEN has_profile IS NULL THEN 'NO_PROFILE'
        WHEN has_scoring IS NOT TRUE THEN 'NO_SCORING'
        WHEN zeroifnull(condition_rows) = 0 THEN 'NO_CONDITIONS'
        ELSE 'INCOMPLETE' END AS status,
    zeroifnull(weather_rows) AS weather_rows, zeroifnull(marine_rows) AS marine_rows,
    zeroifnull(condition_rows) AS condition_rows, zeroifnull(published_hours) AS published_hours,
    zeroifnull(published_days) AS published_days, first_date, last_date,
    wave_text, swell_text, period_text, water_text
FROM surf_spots
LEFT JOIN (SELECT spot_id, true AS has_profile FROM spot_dimension) USING (spot_id)
LEFT JOIN (SELECT spot_id, scoring IS NOT NULL AS has_scoring FROM spot_profiles) USING (spot_id)
LEFT JOIN layers USING (spot_id)
LEFT JOIN days USING (spot_id)
LEFT JOIN (SELECT *, local_date AS first_date FROM day_condition_texts) USING (spot_id, first_date)
"""


def register_models(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
    names: Iterable[str] = MODEL_NAMES,
) -> None:
    """Register models as temporary views in the session, without building or changing the warehouse.

    Staging and intermediate models are lazy plans over the raw tables, so predicate pushdown and column
    pruning apply. A mart reads its published table, falling back to its plan if unpublished. Views are pinned
    to the table versions at registration time: register again to see later loads.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    facts = PublishedFacts(warehouse)
    models = Catalog(RawTables(spark, data_dir, warehouse_dir), facts.resolve(as_of))
    if facts.as_of():
        models["hourly_fact"], models["daily_fact"] = facts.read()
    for name in LAYERS["mart"]:
        if (
            name not in FORECAST_FACTS
            and (table := warehouse.table(f"marts/{name}")).exists()
        ):
            models[name] = table.read()
    for name in names:
        df = (
            DASHBOARD_MODELS[name](models["hourly_fact"])
            if name in DASHBOARD_MODELS
            else models[name]
        )
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run a Spark SQL query, registering only the models whose names appear in it."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    register_models(
        spark,
        data_dir,
        warehouse_dir,
        as_of,
        [name for name in MODEL_NAMES if name in tokens],
    )
    return spark.sql(statement)


def sql_release_check(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return a post-build report of each spot's row counts per layer, forecast dates and first-day conditions.

    `status` explains why a spot has no published days. If `warehouse_dir` is given, it is only read.
    Otherwise the marts are first published to scratch space.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        publish_marts(
            Catalog(RawTables(spark, data_dir), as_of or DEFAULT_AS_OF), warehouse
        )
    return run_sql(spark, data_dir, RELEASE_CHECK_SQL, warehouse.root, as_of)
