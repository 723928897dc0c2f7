"""Incremental refresh of the published facts, limited to the spots whose inputs changed.

The spot is the unit of recomputation: a revised tide can move turning points, and with them the
scores of other days, but there are no dependencies between spots.
"""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swellhouse.jobs.arrivals import read_new_rows, retry_with_probe
from swellhouse.jobs.responses import upsert_rows
from swellhouse.operators.frames import diff_rows, union_all
from swellhouse.plans.facts import published_hours
from swellhouse.plans.published import PublishedFacts
from swellhouse.session import run_concurrently
from swellhouse.sources.feeds import CORE_FEEDS, SeriesFeed
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import (
    API_RESPONSES,
    DIRECTION_WINDOWS,
    SPOT_DAY_KEY,
    SPOT_PROFILES,
    SURF_SPOTS,
    TIDE_LEVELS,
    TIDE_STATIONS,
    Table,
)
from swellhouse.storage.scratch import checkpoint, materialize
from swellhouse.storage.warehouse import Warehouse

INDEX_TOLERANCE = 1e-6

# Scoring inputs that users and jobs edit in place.
CONFIG_TABLES = (SURF_SPOTS, SPOT_PROFILES, DIRECTION_WINDOWS, TIDE_STATIONS)


def get_affected_spots(
    raw: RawTables, new_rows_by_table: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the distinct spots that have new rows. Tide levels map to a spot through their station."""

    def select_spot_ids(table: Table, df: DataFrame) -> DataFrame:
        if table == TIDE_LEVELS:
            df = (
                df.select("tide_station_id")
                .distinct()
                .join(raw.read(TIDE_STATIONS), "tide_station_id")
            )
        return df.select("spot_id")

    return materialize(
        union_all(
            select_spot_ids(table, df) for table, df in new_rows_by_table.items()
        ).distinct()
    )


@contextmanager
def changed_settings(raw: RawTables, warehouse: Warehouse) -> Iterator[DataFrame]:
    """Yield the `spot_id` of every row added to or removed from `CONFIG_TABLES` since the last refresh.

    The first refresh yields all rows. Changes are marked as applied only if the `with` block succeeds.
    """
    applied_table = warehouse.table("progress/refreshed/spot_settings")
    digests = (
        raw.read(table).selectExpr("spot_id", "xxhash64(to_json(struct(*))) AS digest")
        for table in CONFIG_TABLES
    )
    current_digests = checkpoint(union_all(digests))
    yield (
        diff_rows(current_digests, applied_table.read())
        if applied_table.exists()
        else current_digests
    )
    applied_table.replace_if_changed(current_digests)


def diff_daily_facts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the days that differ between two versions of the daily fact, labelled INSERT, UPDATE or DELETE."""
    summary_sql = "struct(surf_index_avg AS index, struct(scored_hours, best_hour, surf_quality_band AS band) AS rest)"
    return (
        old_df.selectExpr(*SPOT_DAY_KEY, f"{summary_sql} AS old")
        .join(
            new_df.selectExpr(*SPOT_DAY_KEY, f"{summary_sql} AS new"),
            list(SPOT_DAY_KEY),
            "full",
        )
        .filter(
            f"old.rest IS DISTINCT FROM new.rest OR abs(old.index - new.index) > {INDEX_TOLERANCE}"
        )
        .selectExpr(
            *SPOT_DAY_KEY,
            "CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_kind",
            "old.index AS old_surf_index_avg",
            "new.index AS new_surf_index_avg",
            "old.rest.band AS old_band",
            "new.rest.band AS new_band",
        )
    )


def _apply_increment(
    raw: RawTables, warehouse: Warehouse, as_of: date, probe: bool
) -> DataFrame:
    """Load new input, republish the hours of the affected spots, and return those spots."""
    applied_table = warehouse.table("progress/refreshed_responses", ["response_id"])

    def load_feed(feed: SeriesFeed, log_df: DataFrame | None) -> DataFrame | None:
        parsed_df = (
            None if responses is None else materialize(feed.rows(feed.judge(responses)))
        )
        upsert_rows(CORE_FEEDS[feed], warehouse, log_df, parsed_df)
        batches = [df for df in (log_df, parsed_df) if df is not None]
        return union_all(batches) if batches else None

    with ExitStack() as stack:
        responses, *log_dfs = (
            stack.enter_context(
                read_new_rows(
                    table, raw, warehouse, f"refreshed/{table.name}", probe=probe
                )
            )
            for table in (API_RESPONSES, *CORE_FEEDS.values())
        )
        if responses is not None and applied_table.exists():
            responses = responses.join(
                applied_table.read(), applied_table.key, "left_anti"
            )
        loaded_dfs = run_concurrently(
            raw.spark,
            *(
                partial(load_feed, *args)
                for args in zip(CORE_FEEDS, log_dfs, strict=True)
            ),
        )
        new_rows_by_table = {
            log: df
            for log, df in zip(CORE_FEEDS.values(), loaded_dfs, strict=True)
            if df is not None
        }
        new_rows_by_table[SURF_SPOTS] = stack.enter_context(
            changed_settings(raw, warehouse)
        )
        affected_spots = get_affected_spots(raw, new_rows_by_table)
        if not affected_spots.isEmpty():
            PublishedFacts(warehouse).update(
                affected_spots, published_hours(raw.of_spots(affected_spots), as_of)
            )
        if responses is not None:
            applied_table.merge(responses.select(*applied_table.key).distinct())
    return affected_spots


def incremental_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load the data landed since the last refresh, update both facts, and return the days that changed.

    Spots that were added or removed, or whose profile, windows or stations were edited, are also rescored.
    Published facts must match `as_of` if it is given. If there are none, they are published first.
    Input is marked as applied only once the facts reflect it, even if another job has already loaded it,
    so an interrupted refresh is safe to rerun.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw = RawTables(spark, data_dir, warehouse.root)
    facts = PublishedFacts(warehouse)
    as_of = facts.resolve(as_of)
    if not facts.can_update(as_of):
        facts.publish(published_hours(raw, as_of), as_of)
    _, old_daily_df = facts.read()
    affected_spots = retry_with_probe(partial(_apply_increment, raw, warehouse, as_of))
    return diff_daily_facts(
        *(
            df.join(affected_spots, "spot_id", "left_semi")
            for df in (old_daily_df, facts.read()[1])
        )
    )
