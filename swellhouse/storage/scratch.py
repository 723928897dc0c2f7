"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from swellhouse.storage.files import Folder
from swellhouse.storage.layout import BucketSpec

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Failing rows, response bodies and sorted keys are repetitive, so Zstandard compresses them far better than Snappy.
COMPRESSION = "zstd"

# A Spark local property, so it applies to one thread and its child threads without affecting other jobs.
_STEP_FOLDER_PROPERTY = "swellhouse.scratch.steps"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, else the context's checkpoint folder.

    With neither, a local session falls back on a temporary folder. A cluster never does, because
    its executors could not see it.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                configured_folder or _create_local_fallback_folder(sc.master)
            )
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def _create_local_fallback_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    return Path(tempfile.mkdtemp(prefix="swellhouse-")).as_uri()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/swellhouse-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{_get_application_folder(spark)}/{uuid.uuid4().hex}"


def _new_step_path(spark: SparkSession) -> str:
    return f"{spark.sparkContext.getLocalProperty(_STEP_FOLDER_PROPERTY) or _get_application_folder(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch space and read them back.

    This truncates the lineage and gives downstream plans accurate size statistics and column pruning.
    """
    spark = rows.sparkSession
    path = _new_step_path(spark)
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_buckets(
    rows: DataFrame, bucket_spec: BucketSpec, sort_columns: Sequence[str]
) -> DataFrame:
    """Materialize rows already repartitioned by `bucket_spec`, so joins and aggregations on its columns avoid a shuffle."""
    spark = rows.sparkSession
    root = Folder(spark, _new_step_path(spark)).uri()
    bucket_spec.save(
        spark,
        rows.write.option("compression", COMPRESSION),
        f"{root}/rows",
        sort_columns,
    )
    return bucket_spec.scan(spark, root, ["rows"], rows.schema)


def run_with_scratch_cleanup[T, R](
    spark: SparkSession, func: Callable[[], T], save: Callable[[T], R] = lambda _: None
) -> R:
    """Run `func`, pass its result to `save`, then delete the intermediate data that `func` materialized.

    Data materialized by `save` or written to a `new_scratch_path` is retained.
    """
    sc = spark.sparkContext
    with Folder(
        spark, _get_application_folder(spark)
    ).temporary_subfolder() as step_folder:
        previous_folder = sc.getLocalProperty(_STEP_FOLDER_PROPERTY)
        sc.setLocalProperty(_STEP_FOLDER_PROPERTY, step_folder)
        try:
            result = func()
        finally:
            sc.setLocalProperty(_STEP_FOLDER_PROPERTY, previous_folder)
        return save(result)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint, which is faster than `materialize` for narrow rows."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
