"""Byte-level BPE tokenization from a published rank table, as column functions that need no shuffle.

Within a pre-token, the leftmost lowest-ranked pair is always merged first. A segment tree over the byte
positions keeps that pair at its root, so each merge costs three point updates and even a million-byte
pre-token takes O(n log n) time. Merging is vectorized across the distinct pre-tokens of a chunk.
"""

import base64
import unicodedata
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from swellhouse.llm.arrays import (
    CHUNK_BYTES,
    IntegerMap,
    to_list_array,
    byte_lengths,
    concat_bytes,
    offsets,
    concat_ranges,
    chunk_slices,
    iter_text_chunks,
)
from swellhouse.llm.corpus import sanitize_text

RANKS_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that the published rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1
_NO_RANK = 2**31 - 1
_POSITION_MASK = 2**32 - 1
_CELLS_PER_BATCH = 1 << 16


class _PreTokenizer:
    """Splits text into pattern matches, using the same character classes as the tokenizer libraries.

    The `regex` package is several times faster than their engine, but recognizes newer Unicode letters and digits.
    The rare texts with code points unassigned in Python's Unicode database therefore fall back to `tokenizers`.
    """

    def __init__(self, pattern: str):
        self._fast = regex.compile(pattern)
        self._conservative = Split(Regex(pattern), "removed", invert=True)

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
            return self._fast.findall(text)
        return [match for match, _ in self._conservative.pre_tokenize_str(text)]


class _SegmentTrees:
    """One min segment tree per row of `ranks`, whose width must be a power of two.

    Each node stores `rank << 32 | position`, so the minimum is the lowest rank, with ties broken by leftmost position.
    """

    def __init__(self, ranks: np.ndarray):
        self._width = ranks.shape[1]
        levels = [ranks << 32 | np.arange(self._width)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, 0::2], levels[0][:, 1::2]))
        self._nodes = np.hstack([levels[0], *levels]).ravel()
        self._heights = np.arange(len(levels))[:, None]

    def least(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's minimum rank and its leftmost position."""
        root = self._nodes[rows * 2 * self._width + 1]
        return root >> 32, root & _POSITION_MASK

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per row and recompute each ancestor as the minimum of that leaf and the siblings on its path."""
        tree_offsets = rows * 2 * self._width
        path = (positions + self._width) >> self._heights
        candidates = np.concatenate(
            [[ranks << 32 | positions], self._nodes[tree_offsets + (path[:-1] ^ 1)]]
        )
        self._nodes[tree_offsets + path] = np.minimum.accumulate(candidates)


class ByteBpe:
    """A byte-level BPE tokenizer defined by `ranks`, which must cover all 256 bytes. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._split = _PreTokenizer(pattern)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._merges = IntegerMap(merges, _NO_RANK)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        split_texts = pa.array(
            map(self._split, texts.to_pylist()), pa.list_(pa.string())
        )
        pre_tokens = split_texts.values.cast(pa.binary()).dictionary_encode()
        ids = self._encode_pre_tokens(pre_tokens.dictionary).take(pre_tokens.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(split_texts.offsets), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        joined = pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), joined, None)

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Map in-vocabulary pre-tokens directly to their ids, and merge the rest in batches of equal padded width."""
        lengths = byte_lengths(pre_tokens)
        starts = offsets(lengths)
        ids = self._byte_ids[concat_bytes(pre_tokens)]
        vocab_ids = (
            pc.index_in(pre_tokens, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        )
        in_vocab = vocab_ids != _NO_TOKEN
        ids[np.repeat(in_vocab, lengths)] = _NO_TOKEN
        ids[starts[:-1][in_vocab]] = vocab_ids[in_vocab]

        widths = np.where(in_vocab, 0, 1 << np.frexp(lengths)[1])
        for width in np.unique(widths[~in_vocab]).tolist():
            bucket = np.flatnonzero(widths == width)
            for chunk_slice in chunk_slices(widths[bucket], _CELLS_PER_BATCH):
                positions = concat_ranges(
                    starts[bucket[chunk_slice]], lengths[bucket[chunk_slice]]
                )
                data_mask = np.arange(width) < lengths[bucket[chunk_slice], None]
                padded_ids = np.full(data_mask.shape, _NO_TOKEN)
                padded_ids[data_mask] = ids[positions]
                ids[positions] = self._merge(padded_ids)[data_mask]
        is_token = ids != _NO_TOKEN
        return pa.ListArray.from_arrays(
            offsets(is_token)[starts], ids[is_token].astype(np.int32)
        )

    def _merge(self, padded_ids: np.ndarray) -> np.ndarray:
        """Apply merges to each row until no ranked pair remains. Each token is stored at its first byte's position.

        Active positions form a circular doubly linked list. Every row ends in padding, which is never merged.
        """
        num_rows, width = padded_ids.shape
        trees = _SegmentTrees(
            self._merges[padded_ids << 32 | np.roll(padded_ids, -1, axis=1)]
        )
        next_pos, prev_pos = (
            np.tile(np.roll(np.arange(width), shift), num_rows) for shift in (-1, 1)
        )
        ids = padded_ids.ravel()
        rows = np.arange(num_rows)
        while len(rows := rows[trees.least(rows)[0] != _NO_RANK]):
            (merged, left), offset = trees.least(rows), rows * width
            predecessor = prev_pos[offset + left]
            right = next_pos[offset + left]
            successor = next_pos[offset + right]
            ids[offset + left], ids[offset + right] = merged, _NO_TOKEN
            next_pos[offset + left], prev_pos[offset + successor] = successor, left

            new_pairs = np.array(
                [
                    ids[offset + predecessor] << 32 | merged,
                    merged << 32 | ids[offset + successor],
                ]
            )
            for positions, ranks in zip(
                (predecessor, left, right),
                (*self._merges[new_pairs], _NO_RANK),
                strict=True,
            ):
                trees.update(rows, positions, ranks)
        return ids.reshape(num_rows, width)


def encode(text: Column | str, tokenizer: ByteBpe) -> Column:
    """Encode a text column as token ids, without special tokens. Null or empty text yields an empty array.

    Rows are encoded independently of document ids, duplicate rows and other columns, and an empty
    table stays empty. Texts are never truncated; among equally ranked pairs, the leftmost merges first.
    """

    @arrow_udf("ARRAY<INT>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            tokenizer.encode(chunk)
            for texts in batches
            for chunk in iter_text_chunks(texts)
        )

    return bpe_encode(sanitize_text(text))


def decode(ids: Column | str, tokenizer: ByteBpe) -> Column:
    """Decode token ids to bytes, returning null if the array is null or contains a null or unknown id."""

    @arrow_udf("BINARY")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk_slice in chunk_slices(
                4 * id_lists.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES
            ):
                yield tokenizer.decode(id_lists[chunk_slice])

    return bpe_decode(ids)


def round_trip(text: Column | str, tokenizer: ByteBpe) -> Column:
    """Encode and then decode text in a single UDF, returning a struct of `ids`, `packed` and `decoded`.

    `packed` holds the ids as little-endian unsigned 32-bit integers, the format used by training files.
    """

    @arrow_udf("STRUCT<ids: ARRAY<INT>, packed: BINARY, decoded: BINARY>")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in (
            tokenizer.encode(chunk)
            for texts in batches
            for chunk in iter_text_chunks(texts)
        ):
            id_lists = np.split(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
            )
            packed = pa.array(
                [token_ids.tobytes() for token_ids in id_lists], pa.binary()
            )
            yield pa.StructArray.from_arrays(
                [ids, packed, tokenizer.decode(ids)], ["ids", "packed", "decoded"]
            )

    return bpe_round_trip(sanitize_text(text))
