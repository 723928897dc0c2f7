"""Shared helpers for text operators: text sanitization, document keys and materialization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from swellhouse.llm.arrays import CHUNK_BYTES
from swellhouse.operators.frames import join_lookup
from swellhouse.operators.keyed import get_first_per_key
from swellhouse.session import switched_on
from swellhouse.storage.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"

DOC_KEY = ["key_id", "key_text"]
DOC_KEY_SCHEMA = "key_id LONG, key_text LONG"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `CHUNK_BYTES`, unless the session already configures a batch size.

    This does not affect results. Spark's default 64 MB batch would be held off-heap and again in every worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return each document's `DOC_KEY` and sanitized `text`, with the original row in the `row` struct.

    The key combines id and text, so it also distinguishes documents with null or reused ids.
    Duplicate rows share a key. Nesting the input in `row` avoids name collisions with intermediate columns.
    """
    return documents.select(
        coalesce(col("doc_id").cast("long"), lit(-1)).alias("key_id"),
        xxhash64(sanitize_text()).alias("key_text"),
        sanitize_text().alias("text"),
        struct("*").alias("row"),
    )


def deduplicate_by_key(
    documents: DataFrame, key_cols: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Keep one row per key, chosen deterministically even if the other columns differ."""
    return get_first_per_key(documents, key_cols, [xxhash64(to_json("row"))])


def join_annotations(documents: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join keyed documents to `annotations`, which must have at most one row per key.

    Annotations are never broadcast: they grow with the corpus and their arrays expand to many times their size on disk.
    """
    return join_lookup(documents.hint("merge"), annotations, DOC_KEY, "left")


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files immediately.

    The shuffle files are no longer needed, and Spark would otherwise retain them until garbage collection.
    """
    with switched_on(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)
