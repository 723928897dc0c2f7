"""Spark session setup and concurrent job submission."""

import threading
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The JVM does not JIT-compile larger methods, so one method containing all scoring curves would run interpreted.
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
LONGEST_COMPILED_METHOD = "8000"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The models share most of their generated code; the default codegen cache is too small to hold it.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    # Without this, a streaming query would retain the checkpoints of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Load logs compress to a few bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    METHOD_LIMIT_SETTING: LONGEST_COMPILED_METHOD,
}

# Stack of previous config values saved by active `switched_on` blocks, oldest first; None means unset.
_saved_conf_values: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)
_conf_lock = threading.Lock()


def build_session(
    app_name: str = "swellhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def switched_on(
    spark: SparkSession, setting: str, value: str | bool = True
) -> Iterator[None]:
    """Temporarily override a session setting. Blocks may overlap in any order; the last to exit restores it."""
    with _conf_lock:
        _saved_conf_values[spark, setting].append(spark.conf.get(setting, None))
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _conf_lock:
            if (previous_value := _saved_conf_values[spark, setting].pop()) is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, previous_value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap generated method size at the JIT limit, including in externally created sessions."""
    return switched_on(spark, METHOD_LIMIT_SETTING, LONGEST_COMPILED_METHOD)


def run_concurrently[T](spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All tasks finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
