"""A fixed vocabulary of scored subword pieces, stored as a byte trie."""

import os
from collections.abc import Mapping
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from swellhouse.llm.arrays import IntegerMap, byte_lengths, concat_bytes

PIECE_MODEL = "piece_bpe_32k.model"
ROOT, NOWHERE = 0, -1

# Subtracted from the lowest piece score for byte fallback, as SentencePiece does for unknown characters.
_FALLBACK_PENALTY = 10.0


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Vocabulary:
    """Subword pieces with natural log-probabilities. A leading space marks a word-initial piece.

    Every single byte is a piece, so any word can be encoded; bytes missing from the input get a very low
    fallback score. Pieces with a non-leading space are dropped, since they can never match within a word.
    All other pieces and their scores are stored unchanged.
    """

    def __init__(self, log_probabilities: Mapping[str, float]):
        piece_scores = {
            piece.encode(): score
            for piece, score in log_probabilities.items()
            if piece and " " not in piece[1:]
        }
        fallback_score = min(piece_scores.values(), default=0.0) - _FALLBACK_PENALTY
        piece_scores = {
            bytes([byte]): fallback_score for byte in range(256)
        } | piece_scores
        self.pieces = list(piece_scores)
        self.scores = np.array(list(piece_scores.values()))

        arcs: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = ROOT
            for byte in piece:
                node = arcs.setdefault(node << 8 | byte, len(arcs) + 1)
            terminal_nodes.append(node)
        self._arcs = IntegerMap(arcs, NOWHERE)
        self._piece_at = np.full(len(arcs) + 2, NOWHERE)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load a vocabulary from a SentencePiece model file.

        Unigram scores are already log-probabilities. BPE scores are integers that only rank the
        pieces by frequency, so they are converted to log-probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_token_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, scores.round()):
            ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
            scores = -np.log(ranks * (1 / ranks).sum())
        pieces = (piece.replace("▁", " ") for piece in model.id_to_piece(ids))
        return cls(dict(zip(pieces, scores, strict=True)))

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each trie node's child for the next byte, or `NOWHERE` if there is no such transition."""
        return self._arcs[nodes << 8 | next_bytes]

    def piece_at(self, nodes: np.ndarray) -> np.ndarray:
        """Return the index of the piece that ends at each node, or `NOWHERE` if there is none."""
        return self._piece_at[nodes]


def encode_word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Prefix each word with a space and return the concatenated bytes and per-word byte lengths."""
    prefixed_words = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
    return concat_bytes(prefixed_words), byte_lengths(prefixed_words)
