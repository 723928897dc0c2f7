"""The tide station registry, which an operator edits manually while jobs discover and replace stations.

The warehouse keeps the last landed registry as a merge base alongside the stored registry. Diffing a newly
landed registry against that base yields the operator's edits, which are merged into the stored registry
without reverting changes made by jobs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr

from swellhouse.failures import report_failure
from swellhouse.operators.components import connected_components
from swellhouse.operators.frames import with_columns, join_lookup, union_all
from swellhouse.operators.keyed import find_duplicate_keys
from swellhouse.operators.merging import three_way_merge
from swellhouse.operators.series import Previous, Series, get_max_group_size
from swellhouse.session import run_concurrently
from swellhouse.sources.schemas import TIDE_STATIONS
from swellhouse.storage.scratch import checkpoint
from swellhouse.storage.warehouse import Warehouse

STATION_ID = "tide_station_id"
EMPTY_PERIOD_CONDITION = "valid_from >= valid_to"
REQUIRED_COLUMNS = (STATION_ID, "spot_id", "station_name", "is_active")


@dataclass(frozen=True)
class RegistryMergeResult:
    """The result of merging edits: the `three_way_merge` rows, each with its spot's `outcome`."""

    stations: DataFrame
    refusals: DataFrame
    """The `spot_id` and `broken_constraint` of each constraint violation."""

    def registry(self) -> DataFrame:
        """Return the merged rows for APPLIED spots and the stored rows for all others, with the `outcome`."""
        return self._rows("merged", "stored")

    def next_base(self) -> DataFrame:
        """Return the next merge base. It excludes rejected edits, so the next merge detects them again."""
        return self._rows("edited", "base").drop("outcome")

    def clashes(self) -> DataFrame:
        return self.stations.selectExpr("spot_id", STATION_ID, "inline(clashes)")

    def _rows(self, applied_column: str, fallback_column: str) -> DataFrame:
        selected_df = with_columns(
            self.stations,
            row=f"IF(outcome = 'APPLIED', {applied_column}, {fallback_column})",
        )
        return (
            selected_df.filter("row IS NOT NULL").select("row.*", "outcome").distinct()
        )


def _with_merge_units(stations_df: DataFrame) -> DataFrame:
    """Add the atomic merge `unit`: a spot plus any spots linked to it by station reassignments."""
    target_expr = "explode(array(base.spot_id, edited.spot_id)) AS target"
    edges_df = stations_df.selectExpr("spot_id AS source", target_expr).filter(
        "source <> target"
    )
    if edges_df.isEmpty():
        return with_columns(stations_df, unit="struct(spot_id AS id)")
    joined_df = stations_df.join(
        connected_components(edges_df).withColumnRenamed("node", "spot_id"),
        "spot_id",
        "left",
    )
    return with_columns(
        joined_df, unit="struct(coalesce(component, spot_id) AS id)"
    ).drop("component")


def _find_constraint_violations(stations_df: DataFrame) -> DataFrame:
    """Validate the merged rows and return one row per spot and `broken_constraint`.

    If any periods overlap, two adjacent ones in start order do too, so no self-join is needed.
    """
    merged_df = stations_df.filter("merged IS NOT NULL").select(
        "unit", "listings", "merged.*"
    )
    period_series = Series(
        ["spot_id"],
        ["valid_from", STATION_ID],
        get_max_group_size(merged_df, ["spot_id"]),
    )
    merged_df = period_series.scan(
        merged_df,
        before=Previous(f"IF({EMPTY_PERIOD_CONDITION}, NULL, struct(valid_to))"),
    )
    violation_conditions = {
        "one_active_station": "count_if(is_active) > 1",
        "period_not_empty": f"bool_or({EMPTY_PERIOD_CONDITION})",
        "periods_do_not_overlap": (
            f"bool_or(before IS NOT NULL AND (before.valid_to <= valid_from OR {EMPTY_PERIOD_CONDITION}) IS NOT TRUE)"
        ),
        "station_id_unique": "max(listings) > 1",
        "required_columns_filled": f"bool_or({' OR '.join(f'{name} IS NULL' for name in REQUIRED_COLUMNS)})",
    }
    violations_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in violation_conditions.items()
    )
    spots_df = merged_df.groupBy("unit", "spot_id").agg(
        expr(f"array_compact(array({violations_sql})) AS broken")
    )
    return spots_df.selectExpr(
        "unit", "spot_id", "explode(broken) AS broken_constraint"
    )


def merge_edits(
    base_df: DataFrame, edited_df: DataFrame, stored_df: DataFrame
) -> RegistryMergeResult:
    """Merge the changes between `base_df` and `edited_df` into `stored_df`, atomically per spot.

    A spot's outcome is UNEDITED if it has no edits, CLASH if both sides made conflicting changes to a value,
    REFUSED if its merged rows would violate a constraint, and APPLIED otherwise.
    """
    stations_df = with_columns(
        three_way_merge(base_df, edited_df.distinct(), stored_df, [STATION_ID]),
        spot_id="coalesce(stored.spot_id, edited.spot_id, base.spot_id)",
        listings=count(STATION_ID).over(Window.partitionBy(STATION_ID)),
    )
    stations_df = _with_merge_units(checkpoint(stations_df))
    edits_df = (
        stations_df.filter("NOT edited <=> base")
        .groupBy("unit")
        .agg(expr("bool_or(size(clashes) > 0) AS clash"))
    )
    violations_df = checkpoint(
        _find_constraint_violations(
            stations_df.join(edits_df.filter("NOT clash"), "unit", "left_semi")
        )
    )
    outcomes_df = edits_df.join(
        violations_df.selectExpr("unit", "true AS refused").distinct(), "unit", "left"
    ).selectExpr(
        "unit",
        "CASE WHEN clash THEN 'CLASH' WHEN refused THEN 'REFUSED' ELSE 'APPLIED' END AS outcome",
    )
    result_df = join_lookup(stations_df, outcomes_df, ["unit"], "left").fillna(
        {"outcome": "UNEDITED"}
    )
    return RegistryMergeResult(checkpoint(result_df), violations_df.drop("unit"))


def _find_new_violations(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return a `fault` message for each violation a change would introduce. Existing per-spot violations are tolerated."""
    signed_df = union_all(
        [with_columns(before_df, sign="-1"), with_columns(after_df, sign="1")]
    )
    spots_df = signed_df.groupBy("spot_id").agg(
        expr(
            f"""CASE WHEN sum(sign) FILTER (WHERE {EMPTY_PERIOD_CONDITION}) > 0 THEN 'an empty period'
            WHEN sum(sign) FILTER (WHERE is_active) > 0 AND count_if(is_active AND sign > 0) > 1
                THEN 'a second active station' END AS fault"""
        )
    )
    duplicates_df = find_duplicate_keys(after_df, [STATION_ID]).selectExpr(
        f"concat_ws(' ', 'repeat station', {STATION_ID}) AS fault"
    )
    return duplicates_df.union(
        spots_df.dropna(subset="fault").selectExpr(
            "concat_ws(' ', 'give spot', spot_id, fault)"
        )
    )


def _compute_checksum(registry_df: DataFrame) -> str | None:
    """Return an order-independent checksum of the rows, or None if there are no rows."""
    return registry_df.selectExpr(
        "string(sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(38))))"
    ).first()[0]


class StationRegistry:
    """A warehouse's station registry. Its commit records the merge base version, so both update atomically.

    `landed_df` is the registry in the data folder. It counts as newly landed whenever it differs from the
    folder's contents at the last merge. An empty registry is treated as not delivered.
    """

    def __init__(self, warehouse: Warehouse, landed_df: DataFrame):
        self._warehouse = warehouse
        self._landed = landed_df
        self._stored = warehouse.table(f"raw/{TIDE_STATIONS.name}", TIDE_STATIONS.key)
        self._bases = warehouse.table(f"progress/landed_{TIDE_STATIONS.name}")

    def read(self) -> DataFrame:
        """Return the registry with the data folder's edits merged in, without writing to the warehouse."""
        if not self._stored.exists():
            return self._landed
        return (
            self._merge(self._landed).registry().drop("outcome")
            if self._new_digest()
            else self._stored.read()
        )

    def catch_up(self) -> DataFrame:
        """Commit the result of `read` and return the stored copy. The initial load is stored as is."""
        if not self._stored.exists():
            self._write(
                self._landed,
                self._landed,
                {"folder_digest": _compute_checksum(self._landed)},
            )
        elif self._new_digest():
            self.land()
        return self._stored.read()

    def land(self, edited_df: DataFrame | None = None) -> RegistryMergeResult:
        """Merge an edited registry (by default the data folder's) and report any rejected edits."""
        if edited_df is not None or not self._stored.exists():
            self.catch_up()
        metadata = (
            {"folder_digest": checksum} if (checksum := self._new_digest()) else {}
        )
        result = self._merge(self._landed if edited_df is None else edited_df)
        spot_counts = dict(
            result.stations.select("outcome", "spot_id")
            .distinct()
            .groupBy("outcome")
            .count()
            .collect()
        )
        run_concurrently(
            self._warehouse.spark,
            lambda: self._warehouse.table(
                "reports/registry_clashes"
            ).replace_if_changed(result.clashes()),
            lambda: self._warehouse.table(
                "reports/registry_refusals"
            ).replace_if_changed(result.refusals),
        )
        if "APPLIED" in spot_counts or metadata:
            self._write(
                result.registry().drop("outcome"),
                result.next_base(),
                self._stored.notes() | metadata,
            )
        for outcome, report in (
            ("CLASH", "registry_clashes"),
            ("REFUSED", "registry_refusals"),
        ):
            if outcome in spot_counts:
                report_failure(
                    f"the station edits of {spot_counts[outcome]} spots were held back; see reports/{report}"
                )
        return result

    def store(self, updated_df: DataFrame) -> None:
        """Overwrite the registry with a job's version. Raise without writing if it would introduce a violation."""
        if violation := _find_new_violations(self._stored.read(), updated_df).first():
            raise ValueError(f"The change would {violation.fault}; nothing was stored.")
        self._stored.replace(updated_df, self._stored.notes())

    def _new_digest(self) -> str | None:
        checksum = _compute_checksum(self._landed)
        return (
            None if checksum == self._stored.notes().get("folder_digest") else checksum
        )

    def _merge(self, edited_df: DataFrame) -> RegistryMergeResult:
        stored_df = self._stored.read()
        base_version = self._stored.notes().get("base_version")
        # Without a saved merge base, only added stations can be distinguished from changes made by jobs.
        base_df = (
            self._bases.read(base_version)
            if base_version
            else edited_df.join(stored_df, STATION_ID, "left_semi")
        )
        return merge_edits(
            base_df, base_df if edited_df.isEmpty() else edited_df, stored_df
        )

    def _write(
        self, registry_df: DataFrame, base_df: DataFrame, metadata: dict
    ) -> None:
        self._bases.replace(base_df)
        self._stored.replace(
            registry_df, metadata | {"base_version": self._bases.version()}
        )
