"""Tests that every query with a SQL definition returns the same rows as that reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from swellhouse import sql_definitions
from swellhouse.registry import discover_entry_points
from tests.comparison import assert_same_rows, connect, run_reference_sql
from tests.settings import FORCE_RANGE_PARTITIONING, configured

QUERIES = discover_entry_points()

# Streaming queries are compared with their reference SQL in the streaming tests, across multiple batches.
QUERIES_WITH_REFERENCE_SQL = sorted(
    name
    for name in QUERIES.keys() & sql_definitions.names()
    if not name.startswith("stream_")
)


@pytest.fixture(scope="class")
def running(request, spark, data_dir):
    """Yield a future for each selected query. Planning time dominates small queries, so they run concurrently."""

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


class TestStatedQueries:
    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_query_matches_reference_sql(self, running, data_dir, name):
        assert_same_rows(
            running[name].result(), run_reference_sql(connect(data_dir), name)
        )


@pytest.mark.parametrize(
    "name",
    [
        "tide_scores",
        "swell_alignment",
        "swell_forecast_versions",
        "buoy_spikes",
        "buoy_model_matchups",
    ],
)
def test_range_partitioning_does_not_change_results(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    with configured(spark, FORCE_RANGE_PARTITIONING):
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_reference_sql(connect(data_dir), name)
        )
