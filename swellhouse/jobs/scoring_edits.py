"""Reload the manually maintained scoring file after an edit and republish the affected facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from swellhouse.operators.frames import with_columns
from swellhouse.plans.facts import published_hours
from swellhouse.plans.published import PublishedFacts
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import SPOT_DAY_KEY, SPOT_PROFILES, SPOT_SCORING
from swellhouse.sources.seeds import validate_scoring_lines, require_valid_lines
from swellhouse.storage.scratch import checkpoint
from swellhouse.storage.warehouse import Warehouse

type Facts = tuple[DataFrame, DataFrame]


def _with_edit_status(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Label each validated line as REJECTED, or as CHANGED or UNCHANGED relative to its spot's current scoring."""
    current_scoring = profiles.selectExpr(
        "spot_id", "scoring AS current", "true AS has_profile"
    )
    reason_sql = "coalesce(reason, IF(has_profile, NULL, 'the spot has no profile'))"
    validated_df = with_columns(
        lines.join(current_scoring, "spot_id", "left"), reason=reason_sql
    )
    outcome_sql = "IF(reason IS NULL, IF(scoring <=> current, 'UNCHANGED', 'CHANGED'), 'REJECTED')"
    return validated_df.selectExpr(*lines.columns, f"{outcome_sql} AS outcome")


def with_edit_impact(spots: DataFrame, old_facts: Facts, new_facts: Facts) -> DataFrame:
    """Add each spot's published day count, number of days that changed band, and mean index before and after."""
    old_bands = old_facts[1].selectExpr(*SPOT_DAY_KEY, "surf_quality_band AS old_band")
    days_by_spot = (
        new_facts[1].join(old_bands, list(SPOT_DAY_KEY), "left").groupBy("spot_id")
    )
    counts = days_by_spot.agg(
        expr("count(*) AS published_days"),
        expr("count_if(surf_quality_band <> old_band) AS days_rebanded"),
    )
    impact_df = spots.join(counts, "spot_id", "left").fillna(
        0, ["published_days", "days_rebanded"]
    )
    for prefix, (hourly_df, _) in (("old", old_facts), ("new", new_facts)):
        means = hourly_df.groupBy("spot_id").agg(
            avg("surf_index").alias(f"{prefix}_surf_index_avg")
        )
        impact_df = impact_df.join(means, "spot_id", "left")
    return impact_df


def reload_scoring(
    spark: SparkSession,
    data_dir: str,
    scoring_file: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load an edited scoring file, republish both facts, and return each line's impact on its spot.

    The CSV has a header, with `spot_id` followed by all scoring parameters. An invalid line is quarantined and
    fails the job at the end. Spots with an invalid or missing line keep their current scoring. Only
    changed spots are rescored. Facts for `as_of` are published first if the warehouse has none.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw = RawTables(spark, data_dir, warehouse.root)
    facts = PublishedFacts(warehouse)
    profiles = raw.read(SPOT_PROFILES)
    as_of = as_of or facts.resolve(None)
    lines = checkpoint(
        _with_edit_status(validate_scoring_lines(spark, scoring_file), profiles)
    )
    changed_df = (
        require_valid_lines(lines, SPOT_SCORING.name, warehouse)
        .filter("outcome = 'CHANGED'")
        .drop("outcome")
        .distinct()
    )
    if not facts.can_update(as_of):
        facts.publish(published_hours(raw, as_of), as_of)
    old_facts = facts.read()

    if not changed_df.isEmpty():
        spots = changed_df.select("spot_id")
        updated_profiles = profiles.drop("scoring").join(changed_df, "spot_id")
        facts.update(
            spots,
            published_hours(
                raw.replacing({SPOT_PROFILES: updated_profiles}).of_spots(spots), as_of
            ),
        )
        # Store the scoring last so that a rerun after an interruption still detects these spots as changed.
        seed_scoring = raw.hand_kept(SPOT_PROFILES).selectExpr(
            "spot_id", "scoring AS replaces"
        )
        warehouse.table(f"raw/{SPOT_SCORING.name}", SPOT_SCORING.key).merge(
            changed_df.join(seed_scoring, "spot_id")
        )
    return with_edit_impact(lines.select("spot_id", "outcome"), old_facts, facts.read())
