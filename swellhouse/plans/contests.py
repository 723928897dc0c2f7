"""Contest results: heat records, the deduplicated results table and the tour leaderboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from swellhouse.operators.frames import with_columns, join_lookup
from swellhouse.operators.keyed import get_latest_per_key, deduplicate_by_key
from swellhouse.operators.ranking import with_ranks
from swellhouse.sources.contest_pages import validate_pages, explode_page_records
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import CONTEST_PAGES, SURF_SPOTS
from swellhouse.storage.scratch import checkpoint

RECORD_ID = ("page_id", "record_number")
RECORD_COLUMNS = (
    "round_name",
    "heat_number",
    "surfer_id",
    "surfer_name",
    "surfer_country",
    "heat_score",
    "waves_count",
    "best_wave_1",
    "best_wave_2",
)
RESULT_COLUMNS = (
    *RECORD_ID,
    "event_id",
    "event_name",
    "spot_id",
    "tour",
    *RECORD_COLUMNS,
)

# The round is not part of the key: if heat numbers restart in a new round, the latest record per key is kept.
RESULT_KEY = ("event_id", "heat_number", "entrant")
RESULT_VERSION = ("fetched_at", *RECORD_ID)


def validate_event_pages(pages_df: DataFrame, spots_df: DataFrame) -> DataFrame:
    """Deduplicate and validate pages, adding `spot_id`. Pages with an unknown spot get an error without being parsed."""
    spot_ids_df = spots_df.groupBy("spot_name").agg(F.min("spot_id").alias("spot_id"))
    pages_with_spot_df = join_lookup(
        deduplicate_by_key(pages_df, ["page_id"]), spot_ids_df, ["spot_name"], "left"
    )
    validated_df = validate_pages(pages_with_spot_df, wanted="spot_id IS NOT NULL")
    return with_columns(
        validated_df, error="IF(spot_id IS NULL, 'the spot is unknown', error)"
    )


def with_entrant_key(validated_df: DataFrame) -> DataFrame:
    """Explode pages into records with an `entrant` key: the surfer ID, falling back to the record ID."""
    entrant_expr = "coalesce('surfer ' || surfer_id, format_string('record %d/%d', page_id, record_number))"
    return explode_page_records(validated_df).selectExpr(
        *RESULT_COLUMNS, "fetched_at", f"{entrant_expr} AS entrant"
    )


def heat_results(raw: RawTables) -> DataFrame:
    """Return the latest record for each event, heat number and surfer."""
    results_df = raw.stored("heat_results")
    if results_df is None:
        validated_df = validate_event_pages(
            raw.read(CONTEST_PAGES), raw.read(SURF_SPOTS)
        )
        results_df = get_latest_per_key(
            with_entrant_key(validated_df), RESULT_KEY, RESULT_VERSION
        )
    return results_df.select(*RESULT_COLUMNS)


def get_scored_entries(raw: RawTables) -> DataFrame:
    """Return the results that have a surfer and a score. The `heat` struct uniquely identifies a heat."""
    return (
        heat_results(raw)
        .filter("surfer_id IS NOT NULL AND heat_score IS NOT NULL")
        .selectExpr(
            "struct(event_id, round_name, heat_number) AS heat",
            "tour",
            "surfer_id",
            "heat_score",
            "greatest(best_wave_1, best_wave_2) AS best_wave",
        )
    )


def heat_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records per heat and athlete from every parseable contest page."""
    pages_df = RawTables(spark, data_dir).read(CONTEST_PAGES).select("page_id", "html")
    return explode_page_records(
        validate_pages(deduplicate_by_key(pages_df, ["page_id"]))
    )


def surfer_leaderboard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank surfers within each tour by heats won, then by mean heat score. Ties share a rank."""
    entries_df = checkpoint(
        get_scored_entries(RawTables(spark, data_dir, warehouse_dir))
    )
    heat_stats_df = entries_df.groupBy("heat").agg(
        count("*").alias("surfers"), F.max("heat_score").alias("top_score")
    )
    totals_df = (
        join_lookup(entries_df, heat_stats_df, ["heat"])
        .groupBy("tour", "surfer_id")
        .agg(
            expr("count(DISTINCT heat.event_id) AS event_count"),
            expr("count(*) AS heats"),
            expr("count_if(surfers >= 2 AND heat_score = top_score) AS heats_won"),
            expr("avg(heat_score) AS heat_score_avg"),
            expr("max(best_wave) AS best_wave"),
        )
    )
    sort_keys_df = with_columns(
        totals_df, by_wins="-heats_won", by_score="-round(heat_score_avg, 9)"
    )
    return with_ranks(sort_keys_df, ["tour"], ["by_wins", "by_score"]).selectExpr(
        *totals_df.columns, "rank AS tour_rank"
    )
