"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last

from swellhouse.llm.arrays import (
    to_list_array,
    byte_lengths,
    offsets,
    parent_indices,
    concat_ranges,
    split_words,
    iter_text_chunks,
)
from swellhouse.llm.corpus import (
    DOC_KEY,
    with_document_key,
    deduplicate_by_key,
    sanitize_text,
    settle,
)
from swellhouse.llm.hamming_trie import MAX_LEAF_ROWS, find_spanning_edges
from swellhouse.operators.components import connected_components
from swellhouse.operators.frames import with_columns, join_lookup
from swellhouse.operators.keyed import get_first_per_key

HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash, hashing shingles in bounded batches as slices of the space-joined words."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(
        to_list_array(words.cast(pa.binary()), np.array([len(words)])), b" "
    )[0].as_py()
    word_starts = offsets(byte_lengths(words) + 1)

    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(offsets(word_counts)[:-1], shingle_counts)
    doc_indices = parent_indices(shingle_counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + widths[doc_indices]] - 1

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(doc_indices), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        shingles = [
            joined[start:end]
            for start, end in zip(
                starts[batch].tolist(), ends[batch].tolist(), strict=True
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(shingles),
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        batch_docs, doc_starts = np.unique(doc_indices[batch], return_index=True)
        bit_counts[batch_docs] += np.add.reduceat(
            bits.astype(np.uint16), doc_starts, dtype=np.uint16
        )
    return pa.array(np.packbits(2 * bit_counts > shingle_counts[:, None]).view("<i8"))


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the full text's 64-bit SimHash as a long. A bit is set if more than half of the shingle hashes set it.

    A-Z are lower-cased. Text shorter than a shingle counts as one shingle. Null text or text with no words returns 0.
    """

    @arrow_udf("LONG")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _compute_fingerprints(chunk, shingle_words)
            for texts in batches
            for chunk in iter_text_chunks(texts)
        )

    return simhash(sanitize_text(text))


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int, max_leaf_rows: int
) -> DataFrame:
    """Return each row's key, `doc_id`, `fingerprint` and `group`, the smallest fingerprint in its connected component."""
    fingerprints = with_document_key(documents).select(
        *DOC_KEY, "row.doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = settle(fingerprints)
    components = connected_components(
        find_spanning_edges(
            fingerprints.select("fingerprint"), max_distance, max_leaf_rows
        )
    )
    joined = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return settle(
        with_columns(joined, group="coalesce(component, fingerprint)").drop("component")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_leaf_rows: int = MAX_LEAF_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `fingerprint` and `component_id`, the smallest id in the group.
    Texts without words share the fingerprint 0. Repeated rows count as duplicates. Rows with null ids are
    also grouped, and `component_id` is null only if every id in the group is null. Other columns are ignored,
    and empty input produces an empty result.
    """
    grouped = _group_by_fingerprint(
        documents, shingle_words, max_distance, max_leaf_rows
    )
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_lookup(grouped, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_leaf_rows: int = MAX_LEAF_ROWS,
) -> DataFrame:
    """Keep exactly one full row per group from `near_duplicate_groups`, choosing the smallest id with nulls last."""
    grouped = _group_by_fingerprint(
        documents, shingle_words, max_distance, max_leaf_rows
    )
    canonical_keys = get_first_per_key(
        grouped, ["group"], [asc_nulls_last("doc_id"), "key_text"]
    ).select(*DOC_KEY)
    return deduplicate_by_key(
        with_document_key(documents).join(canonical_keys, DOC_KEY, "left_semi")
    ).select("row.*")
