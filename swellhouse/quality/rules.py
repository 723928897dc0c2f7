"""Domain-specific data quality rules that span multiple columns."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from swellhouse.operators.intervals import find_overlapping_pairs
from swellhouse.plans.catalog import Catalog
from swellhouse.plans.indexes import BANDS, INDEX_DECIMALS
from swellhouse.quality.checks import QueryCheck, RowCheck
from swellhouse.sources.schemas import SPOT_DAY_KEY, SPOT_HOUR_KEY
from swellhouse.sources.station_registry import EMPTY_PERIOD_CONDITION


def count_stations_per_spot(registry: DataFrame) -> DataFrame:
    """Count each spot's total stations, active stations and stations with an empty validity period."""
    return registry.groupBy("spot_id").agg(
        count("*").alias("stations"),
        count_if("is_active").alias("active_stations"),
        count_if(expr(EMPTY_PERIOD_CONDITION)).alias("invalid_periods"),
    )


def find_station_overlaps(registry: DataFrame) -> DataFrame:
    """Return station pairs whose validity periods overlap for the same spot. Null bounds are open-ended."""
    periods = registry.select("spot_id", "tide_station_id", "valid_from", "valid_to")
    return find_overlapping_pairs(
        periods, ["spot_id"], "tide_station_id", "valid_from", "valid_to"
    ).selectExpr(
        "least(first.tide_station_id, second.tide_station_id) AS tide_station_id",
        "greatest(first.tide_station_id, second.tide_station_id) AS conflicting_station",
        "first.spot_id",
        "second.valid_from AS overlap_from",
        "least(first.valid_to, second.valid_to) AS overlap_to",
    )


def _find_missing_hours(hours: DataFrame, models: Catalog) -> DataFrame:
    start_date = hours.agg(F.min("local_date")).first()[0] or date.max
    expected_df = models.since("expected_hours", start_date)
    required_df = expected_df.join(
        hours.select(*SPOT_DAY_KEY).distinct(), list(SPOT_DAY_KEY), "left_semi"
    )
    return required_df.join(
        hours.select(*SPOT_HOUR_KEY), list(SPOT_HOUR_KEY), "left_anti"
    )


def _find_band_count_mismatches(hours: DataFrame, _: Catalog) -> DataFrame:
    daily_counts = hours.groupBy(*SPOT_DAY_KEY).agg(
        count("surf_index").alias("scored_hours"),
        count_if(col("surf_quality_band").isin(*BANDS)).alias("banded_hours"),
    )
    return daily_counts.filter("scored_hours <> banded_hours")


REGISTRY_RULES = (
    RowCheck("period_not_empty", EMPTY_PERIOD_CONDITION),
    QueryCheck(
        "one_active_station",
        lambda registry, _: count_stations_per_spot(registry).filter(
            "active_stations <> 1"
        ),
    ),
    QueryCheck(
        "periods_do_not_overlap", lambda registry, _: find_station_overlaps(registry)
    ),
)

HOURLY_RULES = (
    RowCheck(
        "tide_range",
        "tide_position NOT BETWEEN 0 AND 1 OR tide_index NOT BETWEEN 0 AND 100",
    ),
    RowCheck(
        "tide_nulls",
        """(tide_position IS NULL) <> (tide_index IS NULL)
        OR water_level_m IS NULL AND coalesce(tide_position, tide_index) IS NOT NULL""",
    ),
    QueryCheck("missing_hours", _find_missing_hours),
    QueryCheck("band_counts", _find_band_count_mismatches),
)

DAILY_RULES = (
    RowCheck(
        "band_counts",
        f"{' + '.join(f'{band.lower()}_hours' for band in BANDS)} <> scored_hours",
    ),
    RowCheck(
        "mean_between_extremes",
        f"greatest(surf_index_min - surf_index_avg, surf_index_avg - surf_index_max) > 1E-{INDEX_DECIMALS}",
    ),
)
