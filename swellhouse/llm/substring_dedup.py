"""Exact substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues such that any two positions, shifted by some
common offset smaller than the period, both fall in it (Burkhardt and Kärkkäinen, 2003). Short anchors
are hashed only at those positions, yet two identical windows always contain an identical anchor at the
same offset. Only duplicate anchors are then extended to the full windows that contain them.

Occurrences are never compared pairwise. Each of the two passes counts fingerprints with partial
aggregation before the shuffle and returns the *unique* ones; all others are duplicates. A passage that
appears in a third of the corpus therefore costs no more than any other.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct

from swellhouse.llm.arrays import (
    to_list_array,
    iter_batch_chunks,
    offsets,
    parent_indices,
    split_words,
)
from swellhouse.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    with_document_key,
    settle,
    join_annotations,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RESULT_SCHEMA = "STRUCT<text: STRING, n_words: LONG, n_removed: LONG, removed: ARRAY<STRUCT<start: LONG, end: LONG>>>"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose pairwise differences cover every residue modulo `period`."""
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@dataclass(frozen=True)
class _AnchorLayout:
    """Anchor positions and length. The length is the maximum that fits in a window at every offset within a period."""

    window: int
    period: int
    cover: tuple[int, ...]

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1


class _Chunk:
    """A batch of documents flattened into one word array. Masks are indexed by word offset within the chunk."""

    def __init__(self, batch: pa.RecordBatch, layout: _AnchorLayout):
        self._rows, self._layout = batch, layout
        self._words, self._counts = split_words(batch["text"])
        self._starts, self._owner = offsets(self._counts), parent_indices(self._counts)
        self._position = np.arange(len(self._words)) - self._starts[self._owner]
        self._words_left = self._counts[self._owner] - self._position

    def anchors(self) -> np.ndarray:
        """Return a boolean mask of anchor start positions."""
        in_cover = np.isin(np.arange(self._layout.period), self._layout.cover)[
            self._position % self._layout.period
        ]
        return (
            in_cover
            & (self._words_left >= self._layout.anchor)
            & (self._counts >= self._layout.window)[self._owner]
        )

    def extensions(self) -> np.ndarray:
        """Return a boolean mask of the start positions of windows that contain a duplicate anchor."""
        is_duplicate = self._without(self.anchors(), "lone_anchors")
        return _dilate_forward(is_duplicate[::-1], self._layout.period)[::-1] & (
            self._words_left >= self._layout.window
        )

    def fingerprints(
        self, start_mask: np.ndarray, length: int, hash_cols: list[str]
    ) -> pa.RecordBatch:
        """Return the key, `position` and one or two independent 64-bit hashes of the `length` words at each start."""
        indices = np.flatnonzero(start_mask)
        encoded = self._words.cast(pa.binary()).dictionary_encode()
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_pylist())), "<u8"
        )
        columns = {
            name: self._rows[name].take(self._owner[indices]) for name in DOC_KEY
        }
        columns["position"] = self._position[indices].astype(np.int32)
        for half, name in enumerate(hash_cols):
            word_hashes = digests[half::2][encoded.indices.to_numpy()]
            hashes = np.zeros(len(indices), np.uint64)
            for offset in range(length):
                hashes = (hashes ^ word_hashes[offset:][indices]) * _HASH_MULTIPLIER
                hashes ^= hashes >> 32
            columns[name] = hashes.view(np.int64)
        return pa.record_batch(columns)

    def without_repeats(self) -> pa.StructArray:
        """Return the deduplicated text, word counts and removed spans for each document."""
        is_removed = _dilate_forward(
            self._without(self.extensions(), "lone_windows"), self._layout.window
        )
        n_removed = np.diff(offsets(is_removed)[self._starts])
        texts = pc.binary_join(
            to_list_array(
                self._words.filter(~is_removed).cast(pa.string()),
                self._counts - n_removed,
            ),
            " ",
        )

        is_start = is_removed & (~np.roll(is_removed, 1) | (self._position == 0))
        is_end = is_removed & (~np.roll(is_removed, -1) | (self._words_left == 1))
        spans = pa.StructArray.from_arrays(
            [self._position[is_start], self._position[is_end] + 1], ["start", "end"]
        )
        columns = [
            texts,
            self._counts,
            n_removed,
            to_list_array(spans, np.diff(offsets(is_start)[self._starts])),
        ]
        return pa.StructArray.from_arrays(
            columns, ["text", "n_words", "n_removed", "removed"]
        )

    def _without(self, mask: np.ndarray, column: str) -> np.ndarray:
        """Clear `mask` in place at the per-document positions listed in `column`."""
        positions = self._rows[column]
        doc_offsets = np.repeat(
            self._starts[:-1], positions.value_lengths().fill_null(0).to_numpy()
        )
        mask[doc_offsets + positions.flatten().to_numpy()] = False
        return mask


def _dilate_forward(mask: np.ndarray, distance: int) -> np.ndarray:
    """Extend each true value in `mask` forward to cover `distance` positions, including its own."""
    prefix_sums = np.cumsum(mask)
    return (
        prefix_sums
        > np.concatenate([np.zeros(distance, int), prefix_sums])[: len(mask)]
    )


def _find_unique_positions(
    df: DataFrame,
    layout: _AnchorLayout,
    mask_fn: Callable[[_Chunk], np.ndarray],
    length: int,
    hash_cols: list[str],
    output_col: str,
) -> DataFrame:
    """Collect each document's unique n-gram start positions into `output_col`.

    Uniqueness is corpus-wide, among the n-grams of `length` words whose starts are selected by `mask_fn`.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (_Chunk(batch, layout) for batch in iter_batch_chunks(batches)):
            yield chunk.fingerprints(mask_fn(chunk), length, hash_cols)

    schema = f"{DOC_KEY_SCHEMA}, position INT, " + ", ".join(
        f"{column} LONG" for column in hash_cols
    )
    location_aggs = [F.max(column).alias(column) for column in (*DOC_KEY, "position")]
    counts_df = (
        df.drop("row")
        .mapInArrow(compute_fingerprints, schema)
        .groupBy(*hash_cols)
        .agg(F.count("*").alias("n"), *location_aggs)
    )
    unique_df = counts_df.filter("n = 1").repartition(*DOC_KEY)
    return settle(
        unique_df.groupBy(*DOC_KEY).agg(
            sort_array(collect_list("position")).alias(output_col)
        )
    )


def remove_repeated_substrings(
    documents_df: DataFrame, window: int = 35, period: int = 21
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including those within one document, and duplicates are detected on the
    original input. `period` only trades anchor count against anchor length; windows are compared by
    128-bit fingerprints.

    Returns every input row with `text` (the remaining words joined by single spaces), `n_words`, `n_removed`
    and the `removed` spans of word positions (end exclusive). These replace input columns of the same
    names; other columns are unchanged. Null text is treated as empty, and null ids and duplicate rows get
    no special handling. Texts are never truncated, and empty input produces empty output.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must lie between 1 and the window.")
    layout = _AnchorLayout(window, period, difference_cover(period))

    @arrow_udf(_RESULT_SCHEMA)
    def remove_duplicate_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = iter_batch_chunks(map(pa.RecordBatch.from_struct_array, batches))
        return (_Chunk(chunk, layout).without_repeats() for chunk in chunks)

    df = with_document_key(documents_df)
    unique_anchors_df = _find_unique_positions(
        df, layout, _Chunk.anchors, layout.anchor, ["hash"], "lone_anchors"
    )
    df = join_annotations(df, unique_anchors_df)
    unique_windows_df = _find_unique_positions(
        df, layout, _Chunk.extensions, window, ["high", "low"], "lone_windows"
    )
    df = join_annotations(df, unique_windows_df)
    result_df = df.select(
        "row",
        remove_duplicate_spans(struct("text", "lone_anchors", "lone_windows")).alias(
            "result"
        ),
    )

    row = col("row")
    for name in ("text", "n_words", "n_removed", "removed"):
        row = row.withField(name, col("result")[name])
    return result_df.select(row.alias("row")).select("row.*")
