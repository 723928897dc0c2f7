"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
# For operations that need about 50 bytes of memory per byte of text.
SMALL_CHUNK_BYTES = 1 << 20


def chunk_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices, each no larger than `target_size` plus the size of its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sizes)]
        )
    ]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def _iter_chunks(
    rows: pa.Array | pa.RecordBatch, texts: pa.Array, chunk_bytes: int
) -> Iterator:
    for chunk_slice in chunk_slices(byte_lengths(texts), chunk_bytes):
        yield rows[chunk_slice]
        # Python workers are reused across tasks, and Arrow would otherwise retain freed memory while they are idle.
        pa.default_memory_pool().release_unused()


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = SMALL_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about `chunk_bytes` to bound memory usage. Individual texts are never split."""
    return _iter_chunks(texts, texts, chunk_bytes)


def iter_batch_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows, each with about `chunk_bytes` of text in `column`."""
    return (
        chunk
        for batch in batches
        for chunk in _iter_chunks(batch, batch[column], chunk_bytes)
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(starts - offsets(lengths)[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element of the flattened lists."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets(lengths), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = byte_lengths(parts.values) > 0
    return parts.values.filter(is_word), np.diff(
        offsets(is_word)[parts.offsets.to_numpy()]
    )


def concat_bytes(texts: pa.Array) -> np.ndarray:
    """Concatenate the bytes of all texts into one uint8 array."""
    joined = pc.binary_join(
        to_list_array(texts.cast(pa.binary()), np.array([len(texts)])), b""
    )
    return np.frombuffer(joined[0].as_py(), np.uint8)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all code points and the code point count of each text."""
    points = np.frombuffer(
        concat_bytes(texts).tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return points, pc.utf8_length(texts).to_numpy().astype(np.int64)


class IntegerMap:
    """An integer-to-integer mapping with vectorized lookups. Unknown keys map to `missing`."""

    def __init__(self, entries: Mapping[int, int], missing: int):
        self._keys = pd.Index(np.fromiter(entries, np.int64))
        self._values = np.array([*entries.values(), missing], np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys.ravel())].reshape(keys.shape)


class UnionFind:
    """Union-find over `range(size)`, which lets a task reduce any number of edges to a forest."""

    def __init__(self, size: int):
        self._root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self._root[left], self._root[right]
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def roots(self) -> np.ndarray:
        """Return each element's root, which is the smallest element in its connected component."""
        return self._root
