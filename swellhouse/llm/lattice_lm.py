"""Unigram language-model scores, marginalised over all subword segmentations of a text.

The model generates pieces independently until it emits an end-of-text token (Kudo, "Subword
Regularization", 2018). No piece spans two words, so a text's lattice is a chain of word lattices, and
each distinct word of the corpus is scored only once.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10, sign, struct

from swellhouse.llm.arrays import iter_batch_chunks, offsets, parent_indices
from swellhouse.llm.corpus import sanitize_text, settle
from swellhouse.llm.vocabulary import NOWHERE, ROOT, Vocabulary, encode_word_bytes
from swellhouse.llm.word_tables import count_words, sum_word_measures
from swellhouse.session import get_shuffle_partitions

SMOOTHING = 0.1

_LATTICE_BYTES = 1 << 18


class Lattice:
    """Segmentation lattice for a batch of words. Each piece occurrence is an edge between two byte boundaries."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        word_bytes, lengths = encode_word_bytes(words)
        word_offsets = offsets(lengths)
        starts, ends, pieces = self._matches(
            vocabulary, np.append(word_bytes, ord(" "))
        )
        word_idx = parent_indices(lengths)[starts]

        # Edges that end at the same offset within their words are independent, so they are processed in one step.
        depth = (ends - word_offsets[word_idx]).astype(
            np.min_scalar_type(lengths.max())
        )
        order = np.argsort(depth, kind="stable")
        self._steps = [slice(*step) for step in pairwise(offsets(np.bincount(depth)))]
        self._word = word_idx[order]
        self._piece = pieces[order]
        self._from, self._to = starts[order] + self._word, ends[order] + self._word
        self._first = word_offsets[:-1] + np.arange(len(words))
        self._last = word_offsets[1:] + np.arange(len(words))

    @staticmethod
    def _matches(vocabulary: Vocabulary, word_bytes: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece id of every match, traversing the trie from all byte offsets at once."""
        starts = ends = np.arange(len(word_bytes) - 1)
        nodes, matches = np.full(len(starts), ROOT), []
        while len(starts):
            nodes = vocabulary.step(nodes, word_bytes[ends])
            in_trie = nodes != NOWHERE
            starts = starts[in_trie]
            ends = ends[in_trie] + 1
            nodes = nodes[in_trie]
            pieces = vocabulary.piece_at(nodes)
            is_terminal = pieces != NOWHERE
            matches.append(
                (starts[is_terminal], ends[is_terminal], pieces[is_terminal])
            )
        return [np.concatenate(column) for column in zip(*matches, strict=True)]

    def _path_sums(self, scores: np.ndarray, backward: bool = False) -> np.ndarray:
        """Return each boundary's log-probability over all paths from the word's start, or to its end if `backward`."""
        sources, targets = (
            (self._to, self._from) if backward else (self._from, self._to)
        )
        log_probs = np.full(self._last[-1] + 1, -np.inf)
        edge_weights = scores[self._piece]
        log_probs[self._last if backward else self._first] = 0.0
        for step in reversed(self._steps) if backward else self._steps:
            np.logaddexp.at(
                log_probs, targets[step], log_probs[sources[step]] + edge_weights[step]
            )
        return log_probs

    def log_marginals(self, scores: np.ndarray) -> np.ndarray:
        """Return each word's log-probability, marginalised over all its segmentations."""
        return self._path_sums(scores)[self._last]

    def expected_uses(self, scores: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting words by their `occurrences`."""
        log_alpha = self._path_sums(scores)
        log_beta = self._path_sums(scores, backward=True)
        posteriors = np.exp(
            log_alpha[self._from]
            + scores[self._piece]
            + log_beta[self._to]
            - log_alpha[self._last][self._word]
        )
        return np.bincount(
            self._piece, posteriors * occurrences[self._word], len(scores)
        )


def _reestimate_scores(
    words: DataFrame, vocabulary: Vocabulary, scores: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one expectation-maximisation (EM) step on the word counts; return new scores and the expected piece total.

    The vocabulary's own probabilities act as a prior with a total weight of one pseudocount per piece.
    """

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(scores))
        for chunk in iter_batch_chunks(batches, "word", _LATTICE_BYTES):
            piece_counts += Lattice(vocabulary, chunk["word"]).expected_uses(
                scores, chunk["occurrences"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = words.filter("occurrences > 0").mapInArrow(
        compute_expected_counts, "piece LONG, uses DOUBLE"
    )
    expected_counts = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = len(scores) * np.exp(vocabulary.scores)
    counts[expected_counts["piece"].to_numpy()] += expected_counts["uses"].to_numpy()
    return np.log(counts / counts.sum()), expected_counts["uses"].to_numpy().sum()


def _score_words(
    words: DataFrame, vocabulary: Vocabulary, **models: np.ndarray
) -> DataFrame:
    """Add each word's log10 marginal probability under each of the named sets of piece scores."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches, "word", _LATTICE_BYTES):
            lattice = Lattice(vocabulary, chunk["word"])
            score_columns = {
                name: lattice.log_marginals(scores) / math.log(10)
                for name, scores in models.items()
            }
            yield pa.record_batch(
                {
                    "word": chunk["word"],
                    "occurrences": chunk["occurrences"],
                    **score_columns,
                }
            )

    return words.mapInArrow(
        score_partition,
        "word STRING, occurrences LONG, "
        + ", ".join(f"{name} DOUBLE" for name in models),
    )


def score_documents(
    documents: DataFrame, vocabulary: Vocabulary, held_out: Column, em_steps: int = 2
) -> DataFrame:
    """Score every document with a model trained on those that are not `held_out`. ASCII letters are lower-cased.

    Returns one row per input row, with `doc_id`, `held_out` and:

    - `n_tokens`: word count plus one end-of-text token.
    - `n_known`: number of those tokens seen in training.
    - `train_tokens`: total number of tokens in the training set.
    - `base_score`: baseline log10 probability under smoothed word frequencies.
    - `vocabulary_score`: log10 probability over all segmentations, weighted by the vocabulary's scores.
    - `score`: the same after adapting those weights to the training texts for `em_steps` (at least 1) EM steps.
    - `bits_per_token`: `score` as per-token cross-entropy, comparable across texts of different lengths.

    A null text is treated as empty and has only the end-of-text token. A null `held_out` is treated as false.
    Null ids and duplicate rows get no special handling, and other columns are ignored. Without training texts
    the weights are unchanged. Texts are never truncated, and empty input produces empty output.
    """
    is_held_out = coalesce(held_out, lit(False))
    texts = documents.select(
        struct("doc_id", is_held_out.alias("held_out")).alias("tag"),
        sanitize_text().alias("text"),
        (~is_held_out).alias("counted"),
    )
    words = settle(
        count_words(texts, fold_case=True).repartition(
            get_shuffle_partitions(documents.sparkSession), "word"
        )
    )
    num_train_docs = texts.filter("counted").count()
    num_train_words, num_distinct_words = words.selectExpr(
        "coalesce(sum(occurrences), 0)", "count_if(occurrences > 0)"
    ).first()
    smoothed_total = (
        num_train_words
        + num_train_docs
        + SMOOTHING * (num_distinct_words + (num_train_docs > 0) + 1)
    )

    adapted_scores = vocabulary.scores
    total_pieces = 0.0
    for _ in range(em_steps):
        adapted_scores, total_pieces = _reestimate_scores(
            words, vocabulary, adapted_scores
        )
    end_prob = (num_train_docs + 1) / (total_pieces + num_train_docs + 2)
    continue_log_prob = math.log1p(-end_prob)

    word_scores = _score_words(
        words,
        vocabulary,
        score=adapted_scores + continue_log_prob,
        vocabulary_score=vocabulary.scores + continue_log_prob,
    )
    word_scores = settle(word_scores).withColumns(
        {
            "known": sign("occurrences"),
            "base_score": log10((col("occurrences") + SMOOTHING) / smoothed_total),
        }
    )
    document_totals = sum_word_measures(
        texts,
        word_scores,
        ["known", "base_score", "score", "vocabulary_score"],
        fold_case=True,
    )
    return document_totals.select(
        "tag.*",
        (col("n_words") + 1).alias("n_tokens"),
        (col("known").cast("long") + int(num_train_docs > 0)).alias("n_known"),
        lit(num_train_words + num_train_docs).cast("long").alias("train_tokens"),
        (
            col("base_score")
            + math.log10((num_train_docs + SMOOTHING) / smoothed_total)
        ).alias("base_score"),
        *(
            (col(name) + math.log10(end_prob)).alias(name)
            for name in ("score", "vocabulary_score")
        ),
    ).withColumn("bits_per_token", -col("score") * math.log2(10) / col("n_tokens"))
