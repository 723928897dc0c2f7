"""Test the physical plan properties that determine whether queries scale."""

import re

import pytest

from swellhouse.plans import buoys, coverage, history, staging, tides
from swellhouse.quality import audits
from tests.settings import configured


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    """Yield a function that returns a query's physical plan, with auto-broadcast disabled to simulate large tables."""

    def explain(query):
        df = query(spark, data_dir)
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with configured(spark, settings):
        yield explain


@pytest.mark.parametrize(
    "query",
    [
        history.monthly_climatology,
        buoys.buoy_model_matchups,
        audits.station_period_overlaps,
    ],
)
def test_plan_has_no_broadcast_cartesian_single_partition_or_python_nodes(
    plan_of, query
):
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan_of(query))


@pytest.mark.parametrize("query", [staging.stage_weather, tides.tide_hourly])
def test_partial_deduplication_runs_before_single_shuffle(plan_of, query):
    _, before_shuffle = plan_of(query).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_each_response_body_is_parsed_once(plan_of):
    assert plan_of(history.stage_marine_history).count("from_json(") == 1


def test_filters_are_pushed_down_to_scans(plan_of):
    assert "In(variable" in plan_of(buoys.observed_wave_hours)
    assert "EqualTo(feed,marine_history)" in plan_of(history.stage_marine_history)
    assert (
        plan_of(coverage.run_window_coverage).count(
            "GreaterThanOrEqual(observation_time"
        )
        == 3
    )
