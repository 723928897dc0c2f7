"""Helpers for computing measures once per distinct word and aggregating them per document."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import StructType

from swellhouse.llm.arrays import (
    to_list_array,
    iter_batch_chunks,
    parent_indices,
    split_words,
)
from swellhouse.llm.corpus import settle
from swellhouse.operators.frames import join_lookup

MAX_COMMON_WORDS = 250_000
MAX_COMMON_WORD_BYTES = 40


def _dictionary_encode_words(
    texts: pa.Array, fold_case: bool
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of each occurrence, and the word count of each text."""
    words, counts = split_words(pc.ascii_lower(texts) if fold_case else texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), counts


def count_words(texts_df: DataFrame, fold_case: bool = False) -> DataFrame:
    """Return each distinct `word` in `text` with its `occurrences` in the rows where `counted` is true.

    Counts are pre-aggregated per chunk and per task before the shuffle, so frequent words do not cause skew.
    """

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches):
            words, indices, counts = _dictionary_encode_words(chunk["text"], fold_case)
            is_counted = np.repeat(
                chunk["counted"].to_numpy(zero_copy_only=False), counts
            )
            yield pa.record_batch(
                {
                    "word": words,
                    "occurrences": np.bincount(
                        indices[is_counted], minlength=len(words)
                    ),
                }
            )

    partial_counts_df = texts_df.select("text", "counted").mapInArrow(
        count_per_chunk, "word STRING, occurrences LONG"
    )
    return partial_counts_df.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _collect_common_words(
    words_df: DataFrame, measures: Sequence[str], limit: int
) -> pa.Table:
    """Collect the most frequent short words to the driver, capped at `limit` rows regardless of corpus size."""
    frequency_bucket = floor(4 * log2(col("occurrences") + 1))
    short_words_df = words_df.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
    cutoff_bucket, total = -1, 0
    for bucket, n_words in sorted(
        short_words_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        total += n_words
        if total > limit:
            cutoff_bucket = bucket
            break
    return (
        short_words_df.filter(frequency_bucket > cutoff_bucket)
        .select("word", *measures)
        .toArrow()
        .combine_chunks()
    )


def sum_word_measures(
    texts_df: DataFrame,
    words_df: DataFrame,
    measures: Sequence[str],
    fold_case: bool = False,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """For each (`tag`, `text`) row, return `tag`, `n_words` and the sum of each measure over the text's words.

    `words_df` is a materialized table with `word`, `occurrences` and the measures for every word in the texts.
    The most frequent words are shipped in the task closure and summed map-side. Only the remaining words
    are shuffled and joined. Of those, only a word over the length limit can be a hot key, and adaptive query
    execution then splits its skewed partition. The result does not depend on which words are summed map-side.
    """
    common_words = _collect_common_words(words_df, measures, max_common_words)

    def sum_common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = {
            name: np.append(common_words[name].to_numpy(), 0.0) for name in measures
        }
        for chunk in iter_batch_chunks(batches):
            words, indices, counts = _dictionary_encode_words(chunk["text"], fold_case)
            lookup_idx, doc_idx = pc.index_in(words, common_words["word"]).fill_null(
                -1
            ).to_numpy()[indices], parent_indices(counts)
            sums = {
                name: np.bincount(doc_idx, value[lookup_idx], len(counts)).astype(float)
                for name, value in values.items()
            }
            rare_words = to_list_array(
                words.take(indices[lookup_idx < 0]),
                np.bincount(doc_idx[lookup_idx < 0], minlength=len(counts)),
            )
            yield pa.record_batch(
                {"n_words": counts, "rare": rare_words, **sums, "tag": chunk["tag"]}
            )

    fields = ", ".join(f"{name} DOUBLE" for name in measures)
    schema = StructType.fromDDL(f"n_words LONG, rare ARRAY<STRING>, {fields}").add(
        texts_df.schema["tag"]
    )
    common_sums_df = texts_df.select("tag", "text").mapInArrow(sum_common_words, schema)
    common_sums_df = settle(
        common_sums_df.withColumn("serial", monotonically_increasing_id())
    )

    rare_words_df = common_sums_df.select("serial", explode("rare").alias("word")).join(
        words_df, "word"
    )
    rare_sums_df = rare_words_df.groupBy("serial").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in measures)
    )
    totals = [expr(f"{name} + coalesce(rare_{name}, 0) AS {name}") for name in measures]
    return join_lookup(common_sums_df, rare_sums_df, ["serial"], "left").select(
        "tag", "n_words", *totals
    )
