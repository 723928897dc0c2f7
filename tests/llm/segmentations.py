"""Reference implementations of subword segmentation, used to verify the vectorized versions."""

import math
from collections.abc import Iterator, Mapping

import numpy as np


def all_segmentations(
    data: bytes, scores: Mapping[bytes, float]
) -> Iterator[list[bytes]]:
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in scores:
            yield from (
                [data[:end], *rest] for rest in all_segmentations(data[end:], scores)
            )


def _pieces_ending_at(
    data: bytes, end: int, scores: Mapping[bytes, float]
) -> list[tuple[int, float]]:
    return [
        (start, scores[data[start:end]])
        for start in range(max(0, end - 50), end)
        if data[start:end] in scores
    ]


def log10_marginal(word: str, scores: Mapping[bytes, float]) -> float:
    data, log_probs = f" {word}".encode(), [0.0]
    for end in range(1, len(data) + 1):
        log_probs.append(
            np.logaddexp.reduce(
                [
                    log_probs[start] + score
                    for start, score in _pieces_ending_at(data, end, scores)
                ]
            )
        )
    return log_probs[-1] / math.log(10)


def best_path(word: str, scores: Mapping[bytes, float]) -> tuple[float, int]:
    """Return the score and piece count of the best (Viterbi) segmentation."""
    data, best = f" {word}".encode(), [(0.0, 0)]
    for end in range(1, len(data) + 1):
        pieces = _pieces_ending_at(data, end, scores)
        best.append(
            max((best[start][0] + score, best[start][1] + 1) for start, score in pieces)
        )
    return best[-1]
