"""Tests for querying models by name in SQL and for the quality checks that run during mart writes."""

import json
from datetime import date

import pytest

from swellhouse.__main__ import main
from swellhouse.jobs import marts
from swellhouse.plans.catalog import Catalog
from swellhouse.plans.published import PublishedFacts
from swellhouse.quality import checks
from swellhouse.quality.suite import get_declared_checks
from swellhouse.sources.raw import RawTables
from swellhouse.storage.warehouse import Warehouse
from swellhouse.streaming.forecasts import stream_daily_fact
from tests.comparison import assert_same_rows, connect
from tests.rows import collect_tuples

AS_OF = date(2025, 3, 31)


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    catalog = Catalog(RawTables(spark, data_dir), AS_OF)
    marts.publish_marts(catalog, warehouse)
    return catalog, warehouse


def test_cli_runs_ad_hoc_sql(spark, data_dir, built, tmp_path):
    statement = (
        "SELECT count(*) AS days FROM Daily_Fact JOIN spot_dimension USING (spot_id)"
    )
    output_path = tmp_path / "days"
    main(
        [
            "run_sql",
            data_dir,
            "--statement",
            statement,
            "--warehouse-dir",
            built[1].root,
            "--output",
            str(output_path),
        ]
    )
    assert collect_tuples(spark.read.parquet(str(output_path))) == [
        (built[0]["daily_fact"].count(),)
    ]


def test_row_checks_observed_on_write_match_a_rescan(spark, built, warehouse):
    catalog = built[0]
    mart_names = marts.LAYERS["mart"]
    suite = {
        name: [check for check in model_checks if isinstance(check, checks.RowCheck)]
        for name, model_checks in get_declared_checks(*mart_names).items()
    }
    rescan_catalog = Catalog(catalog.raw)
    observed_catalog = Catalog(catalog.raw)
    observed_catalog.observations = catalog.observations
    for name in mart_names:
        rescan_catalog[name], observed_catalog[name] = catalog[name], None
    observed_results = collect_tuples(
        checks.run_checks(observed_catalog, suite, warehouse, "observed")
    )
    assert observed_results == collect_tuples(
        checks.run_checks(rescan_catalog, suite, warehouse, "scanned")
    )

    assert any(violations for *_, violations, _, _ in observed_results)
    for _, name, kind, violations, _, sample in observed_results:
        assert bool(sample) == bool(violations) and len(sample) <= checks.SAMPLE_ROWS
        assert kind != "not_null" or all(
            json.loads(row)[name.removesuffix("_not_null")] is None for row in sample
        )


def test_stream_does_not_roll_back_published_facts(spark, data_dir, built):
    facts = PublishedFacts(built[1])
    daily_df = stream_daily_fact(spark, data_dir, built[1].root, date(2025, 3, 30))
    assert facts.as_of() == facts.not_before_published(None) == AS_OF
    assert_same_rows(daily_df, built[0]["daily_fact"].select(*daily_df.columns))
