"""Jobs that maintain the tide station registry.

Each job first merges the operator's edits, then applies its own change in a single validated commit.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from swellhouse.jobs.arrivals import retry_with_probe, read_valid_rows
from swellhouse.plans import stations
from swellhouse.plans.stations import STATION_ATTRIBUTES
from swellhouse.quality.rules import find_station_overlaps
from swellhouse.session import run_concurrently
from swellhouse.sources.feeds import STATIONS
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import API_RESPONSES, SURF_SPOTS, TIDE_STATIONS
from swellhouse.sources.station_registry import STATION_ID
from swellhouse.storage.scratch import checkpoint
from swellhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_CUT_OVER = datetime(2025, 4, 1)

_SUMMARY_COLUMNS = ("station_name", "distance_to_spot_km", "chart_datum")
_VALIDITY_COLUMNS = ("is_active", "valid_from", "valid_to")


def _select_stations(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    return retry_with_probe(
        lambda probe: checkpoint(
            stations.select_stations(_read_station_responses(raw, warehouse, probe))
        )
    )


def _read_station_responses(
    raw: RawTables, warehouse: Warehouse, probe: bool
) -> DataFrame:
    return read_valid_rows(
        API_RESPONSES, raw, warehouse, STATIONS.name, f"feed = '{STATIONS.name}'", probe
    )


def register_missing_stations(
    responses: DataFrame, raw: RawTables, warehouse: Warehouse
) -> DataFrame:
    """Register a station for each spot that lacks an active one, and return every spot's outcome."""
    registry = raw.station_registry(warehouse)
    existing_stations, selected_stations = run_concurrently(
        raw.spark,
        registry.catch_up,
        lambda: checkpoint(stations.select_stations(responses)),
    )
    outcomes = checkpoint(
        stations.classify_discovery_outcomes(
            raw.read(SURF_SPOTS), existing_stations, selected_stations
        )
    )
    new_stations = outcomes.filter("outcome = 'CREATED'").drop("outcome")
    unmatched_spots = outcomes.filter("outcome IN ('TAKEN', 'NO_STATION')").select(
        "spot_id", "outcome"
    )
    run_concurrently(
        raw.spark,
        lambda: registry.store(existing_stations.unionByName(new_stations)),
        lambda: warehouse.table("reports/spots_without_station").replace(
            unmatched_spots
        ),
    )
    return outcomes


def station_choice(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each spot's nearest candidate station that allows commercial use, and report spots without one."""
    warehouse = Warehouse(spark, warehouse_dir)
    selected_stations = _select_stations(RawTables(spark, data_dir), warehouse)
    unmatched_spots = selected_stations.filter(f"{STATION_ID} IS NULL").select(
        "spot_id", "candidates"
    )
    warehouse.table("reports/spots_without_candidate").replace(unmatched_spots)
    return stations.with_station_codes(selected_stations).select(
        "spot_id",
        "candidates",
        STATION_ID,
        "source_code",
        "station_code",
        *STATION_ATTRIBUTES,
    )


def discover_tide_stations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each spot's active station, registering its best candidate if it has none."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def register(probe: bool) -> DataFrame:
        return register_missing_stations(
            _read_station_responses(raw, warehouse, probe), raw, warehouse
        )

    return retry_with_probe(register).select(
        "spot_id", "outcome", STATION_ID, *_SUMMARY_COLUMNS
    )


def active_station_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each spot's selected station as its active row, and return the full registry."""
    raw = RawTables(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    registry = raw.station_registry(warehouse)
    merged_df = checkpoint(
        stations.upsert_active_stations(
            registry.catch_up(), _select_stations(raw, warehouse)
        )
    )
    registry.store(merged_df.drop("action"))
    return merged_df.select(
        STATION_ID,
        "spot_id",
        *STATION_ATTRIBUTES,
        "commercial_use",
        *_VALIDITY_COLUMNS,
        "action",
    )


def replace_tide_stations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut_over: datetime = DEFAULT_CUT_OVER,
) -> DataFrame:
    """Replace withdrawn stations at `cut_over`, and return the full registry.

    Registry constraints are checked before the write, and nothing is stored if the replacement would violate
    one. Spots blocked by a retired station's open validity period are reported.
    """
    raw = RawTables(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    registry = raw.station_registry(warehouse)
    updated_df = checkpoint(
        stations.replace_withdrawn_stations(
            registry.catch_up(), _select_stations(raw, warehouse), cut_over
        )
    )
    if overlap := _find_new_overlaps(updated_df).first():
        raise ValueError(
            f"The switch would give spot {overlap.spot_id} an overlap; nothing was stored."
        )
    registry.store(updated_df.drop("action"))
    blocked_df = updated_df.filter("action = 'BLOCKED'").select("spot_id", STATION_ID)
    if (
        blocked_count := warehouse.table("reports/blocked_station_switches")
        .replace(blocked_df)
        .count()
    ):
        logger.warning(
            "%d spots keep a withdrawn station; see reports/blocked_station_switches",
            blocked_count,
        )
    return updated_df.select(
        STATION_ID, "spot_id", *_SUMMARY_COLUMNS, *_VALIDITY_COLUMNS, "action"
    )


def _find_new_overlaps(updated_df: DataFrame) -> DataFrame:
    new_stations = updated_df.filter("action = 'OPENED'").selectExpr(
        "spot_id", f"{STATION_ID} AS opened"
    )
    overlaps = find_station_overlaps(
        updated_df.join(new_stations, "spot_id", "left_semi")
    ).join(new_stations, "spot_id")
    return overlaps.filter(f"opened IN ({STATION_ID}, conflicting_station)")


def merge_registry_edits(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    edited_registry: str | None = None,
) -> DataFrame:
    """Merge an operator's added, retired and corrected stations, and return the registry with each spot's outcome.

    `edited_registry` is the path to a full registry snapshot in Parquet, defaulting to the one in `data_dir`.
    The outcome is UNEDITED, APPLIED, CLASH (edits conflict with a job's change) or REFUSED (edits violate
    a constraint). CLASH and REFUSED spots keep their stored rows, are reported, and fail the job.
    """
    raw = RawTables(spark, data_dir)
    registry = raw.station_registry(Warehouse(spark, warehouse_dir))
    edited_df = (
        spark.read.schema(TIDE_STATIONS.schema).parquet(edited_registry)
        if edited_registry
        else None
    )
    merged_df = registry.land(edited_df).registry()
    return merged_df.select(
        STATION_ID,
        "spot_id",
        "station_name",
        "chart_datum",
        *_VALIDITY_COLUMNS,
        "outcome",
    )
