"""The spot and direction window dimensions."""

from pyspark.sql import DataFrame

from swellhouse.plans.directions import DIRECTION_TYPES, PREFERENCE_LEVELS


def join_spot_characteristics(
    spots_df: DataFrame, characteristics_df: DataFrame
) -> DataFrame:
    """Inner join spots with their characteristics, leaving the values unchanged."""
    return spots_df.drop("timezone").join(characteristics_df.drop("scoring"), "spot_id")


def with_window_check_flags(
    windows_df: DataFrame, spot_dimension_df: DataFrame
) -> DataFrame:
    """Add a boolean flag per validation check to each direction window, keeping duplicates."""
    known_spots_df = spot_dimension_df.selectExpr("spot_id", "true AS is_known")
    checks = {
        "spot_ok": "is_known",
        "type_ok": f"direction_type IN {DIRECTION_TYPES}",
        "angles_ok": "direction_min_deg BETWEEN 0 AND 360 AND direction_max_deg BETWEEN 0 AND 360",
        "level_ok": f"preference_level IN {PREFERENCE_LEVELS}",
        "source_ok": "source IS NOT NULL",
    }
    return windows_df.join(known_spots_df, "spot_id", "left").selectExpr(
        *windows_df.columns,
        *(f"({condition}) IS TRUE AS {name}" for name, condition in checks.items()),
    )
