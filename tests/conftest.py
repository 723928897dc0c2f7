import os
from pathlib import Path

import pytest

from swellhouse.session import build_session
from swellhouse.storage.warehouse import Warehouse
from tests.settings import FORCE_RANGE_PARTITIONING, configured


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many small plans, for which the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a zone with a DST transition in the test data to verify that results do not depend on this setting.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("swellhouse tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=[{}, FORCE_RANGE_PARTITIONING], ids=["whole", "in ranges"])
def either_scan(request, spark):
    """Run a test twice: with each series in a single task, and with each series range-partitioned."""
    with configured(spark, request.param):
        yield
