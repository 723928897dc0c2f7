"""Select tide stations from the provider's candidates and apply the selections to the registry."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from swellhouse.functions.times import timestamp_literal
from swellhouse.operators.frames import (
    with_columns,
    with_columns_evaluated_once,
    union_all,
)
from swellhouse.operators.keyed import get_first_per_key, get_latest_per_key
from swellhouse.sources.feeds import STATIONS
from swellhouse.sources.station_registry import STATION_ID

# Station metadata supplied by the provider.
STATION_ATTRIBUTES = (
    "station_name",
    "latitude",
    "longitude",
    "distance_to_spot_km",
    "source",
    "license",
    "station_type",
    "timezone",
    "chart_datum",
    "datums_source",
)


def active_stations(registry: DataFrame) -> DataFrame:
    """Return each spot's active station, breaking ties by the lowest station id."""
    return get_first_per_key(registry.filter("is_active"), ["spot_id"], [STATION_ID])


def with_station_codes(df: DataFrame) -> DataFrame:
    """Split the station id at its first slash into `source_code` and `station_code`; both are null without a slash."""
    parts_sql = (
        f"CASE WHEN contains({STATION_ID}, '/') THEN split({STATION_ID}, '/', 2) END"
    )
    return with_columns(
        df, source_code=f"get({parts_sql}, 0)", station_code=f"get({parts_sql}, 1)"
    )


def select_stations(responses: DataFrame) -> DataFrame:
    """Select the nearest candidate licensed for commercial use from each spot's latest valid response.

    The station columns are null if no candidate qualifies. `offered` lists all candidate ids.
    """
    nearest_sql = """get(payload, array_min(transform(payload, (it, position) -> CASE
        WHEN it.license.commercial_use AND string(it.id) IS NOT NULL AND string(it.name) IS NOT NULL
            AND it.distance IS NOT NULL
        THEN named_struct('distance', it.distance, 'position', position) END)).position)"""
    choices = with_columns_evaluated_once(
        STATIONS.judge(responses).filter("error IS NULL"), station=nearest_sql
    ).selectExpr(
        "spot_id",
        "size(payload) AS candidates",
        "CAST(payload.id AS ARRAY<STRING>) AS offered",
        *(
            f"CAST(station.{field} AS STRING) AS {column}"
            for field, column in STATIONS.texts.items()
        ),
        "station.latitude",
        "station.longitude",
        "station.distance AS distance_to_spot_km",
        "fetched_at AS ingested_at",
        "response_id",
    )
    return get_latest_per_key(
        choices, ["spot_id"], ["ingested_at", "response_id"]
    ).drop("response_id")


def _deduplicate_station_choices(choices: DataFrame) -> DataFrame:
    """Deduplicate choices by station, keeping the lowest `spot_id`, and return them as active registry rows."""
    deduplicated = get_first_per_key(
        choices.filter(isnotnull(STATION_ID)), [STATION_ID], ["spot_id"]
    )
    return with_columns(
        deduplicated,
        commercial_use="true",
        is_active="true",
        valid_from="CAST(NULL AS TIMESTAMP_NTZ)",
        valid_to="CAST(NULL AS TIMESTAMP_NTZ)",
    )


def classify_discovery_outcomes(
    spots: DataFrame, registry: DataFrame, choices: DataFrame
) -> DataFrame:
    """Return each spot with its station's registry columns and a discovery `outcome`.

    EXISTING: the spot has an active station. CREATED: the chosen station is unassigned and should be registered.
    TAKEN: the chosen station is already registered or goes to a lower `spot_id`. NO_STATION: none was chosen.
    """
    spots = spots.select("spot_id")
    existing = active_stations(registry)
    candidates = choices.join(spots, "spot_id", "left_semi").join(
        existing, "spot_id", "left_anti"
    )
    created = _deduplicate_station_choices(candidates).join(
        registry, STATION_ID, "left_anti"
    )
    taken = candidates.filter(isnotnull(STATION_ID)).join(
        created, "spot_id", "left_anti"
    )
    outcomes = union_all(
        [
            with_columns(existing, outcome="'EXISTING'"),
            with_columns(created, outcome="'CREATED'"),
            with_columns(taken, outcome="'TAKEN'"),
        ]
    )
    spot_outcomes = spots.join(outcomes, "spot_id", "left").fillna(
        {"outcome": "NO_STATION"}
    )
    return spot_outcomes.select(*registry.columns, "outcome")


def upsert_active_stations(registry: DataFrame, choices: DataFrame) -> DataFrame:
    """Upsert each choice as its spot's active station and return the registry with an `action` per row.

    A choice is skipped if its id belongs to any other row, so ids stay unique and no spot gains an
    additional active station.
    """
    targets = active_stations(registry).selectExpr(
        "spot_id", f"{STATION_ID} AS target", "valid_from", "valid_to"
    )
    upserts = (
        _deduplicate_station_choices(choices)
        .drop("valid_from", "valid_to")
        .join(targets, "spot_id", "left")
        .join(registry.selectExpr(STATION_ID, "true AS registered"), STATION_ID, "left")
        .filter(f"registered IS NULL OR {STATION_ID} = target")
    )
    unchanged = registry.join(
        upserts.selectExpr(f"target AS {STATION_ID}"), STATION_ID, "left_anti"
    )
    changed = with_columns(upserts, action="IF(target IS NULL, 'INSERTED', 'UPDATED')")
    return union_all([with_columns(unchanged, action="'KEPT'"), changed]).select(
        *registry.columns, "action"
    )


def replace_withdrawn_stations(
    registry: DataFrame, choices: DataFrame, cutover: datetime
) -> DataFrame:
    """Replace stations the provider no longer offers and return the registry with an `action` per row.

    The old validity period closes and the new one opens at `cutover`. Historical levels keep the old id,
    and a spot is unchanged unless it has exactly one active station, valid at the cutover. The replacement is
    BLOCKED if one of the spot's inactive stations is valid past the cutover, since the periods would overlap.
    """
    cutover_ts = timestamp_literal(cutover)
    eligible_spots = (
        registry.filter("is_active")
        .groupBy("spot_id")
        .agg(
            count("*").alias("active"),
            F.min(struct(STATION_ID, "valid_from", "valid_to")).alias("old"),
        )
        .filter("active = 1")
        .filter(isnull("old.valid_from") | (col("old.valid_from") < cutover_ts))
        .filter(isnull("old.valid_to") | (col("old.valid_to") > cutover_ts))
    )
    candidates = (
        _deduplicate_station_choices(choices)
        .join(registry, STATION_ID, "left_anti")
        .join(eligible_spots, "spot_id")
        .filter(f"array_contains(offered, old.{STATION_ID}) IS NOT TRUE")
    )
    overlapping = registry.filter(
        ~col("is_active") & (isnull("valid_to") | (col("valid_to") > cutover_ts))
    )
    replacements = candidates.join(
        overlapping.selectExpr("spot_id", "'BLOCKED' AS action").distinct(),
        "spot_id",
        "left",
    )
    actions = replacements.selectExpr(
        f"old.{STATION_ID}", "coalesce(action, 'CLOSED') AS action"
    )
    updated_registry = with_columns(
        registry.join(actions, STATION_ID, "left").fillna({"action": "KEPT"}),
        is_active="is_active AND action <> 'CLOSED'",
        valid_to=when(col("action") == "CLOSED", cutover_ts).otherwise(col("valid_to")),
    )
    new_stations = with_columns(
        replacements.filter("action IS NULL"), valid_from=cutover_ts, action="'OPENED'"
    )
    return union_all([updated_registry, new_stations]).select(
        *registry.columns, "action"
    )
