import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from swellhouse.llm import queries
from swellhouse.llm.lattice_lm import Lattice, score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    fold_case,
    sort_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.segmentations import all_segmentations, log10_marginal

WORDS = ["a", "surfing", "déjà", "🌊", "the", "▁x", "aaaaaaa"]


def test_vocabulary_probabilities_sum_to_one(vocabulary):
    assert np.exp(vocabulary.scores).sum() == pytest.approx(1, abs=1e-3)


def test_lattice_matches_brute_force_segmentation(vocabulary):
    scores = dict(zip(vocabulary.pieces, vocabulary.scores, strict=True))
    marginals, expected_counts = [], Counter()
    for frequency, word in enumerate(WORDS, 1):
        segmentations = all_segmentations(f" {word}".encode(), scores)
        paths = [(path, math.exp(sum(map(scores.get, path)))) for path in segmentations]
        marginals.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            for piece in path:
                expected_counts[piece] += frequency * probability / marginals[-1]

    lattice = Lattice(vocabulary, pa.array(WORDS))
    np.testing.assert_allclose(
        lattice.log_marginals(vocabulary.scores), np.log(marginals)
    )
    lattice_counts = lattice.expected_uses(
        vocabulary.scores, np.arange(1, len(WORDS) + 1)
    )
    np.testing.assert_allclose(
        lattice_counts, [expected_counts[piece] for piece in vocabulary.pieces]
    )


def test_edge_case_rows_match_reference_counts_and_scores(spark, vocabulary):
    rows = [*EDGE_CASE_ROWS, *((i, random_text(i, 30)) for i in range(20))]
    held_out = {doc_id: doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows}
    doc_tokens = [
        (doc_id, [*split_words(fold_case(text)), ""]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in doc_tokens
        if not held_out[doc_id]
        for token in tokens
    )
    scores = dict(zip(vocabulary.pieces, vocabulary.scores, strict=True))

    df = with_conflicting_columns(documents(spark, rows))
    scored = score_documents(df, vocabulary, col("doc_id") % 3 == 0).collect()
    eos_log10_prob = next(row.score for row in scored if row.doc_id == 900)
    non_eos_scores = {
        piece: score + math.log1p(-(10**eos_log10_prob))
        for piece, score in scores.items()
    }
    score_word = cache(lambda word: log10_marginal(word, non_eos_scores))
    expected = [
        (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(
                math.log10(
                    (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
                )
                for token in tokens
            ),
            sum(map(score_word, tokens[:-1])) + eos_log10_prob,
        )
        for doc_id, tokens in doc_tokens
    ]
    actual = sort_rows((*row[:6], row.vocabulary_score) for row in scored)
    assert actual == [pytest.approx(row) for row in sort_rows(expected)]
    assert all(-math.inf < row.score < 0 for row in scored)


def test_adapted_score_matches_brute_force_em(spark, vocabulary):
    texts = ["the surfing the a", "déjà surfing 🌊", "a surf"]
    prior_scores = scores = dict(zip(vocabulary.pieces, vocabulary.scores, strict=True))
    for _ in range(2):
        expected_counts = Counter()
        for word in " ".join(texts[:2]).split():
            paths = list(all_segmentations(f" {word}".encode(), scores))
            path_probs = np.exp([sum(map(scores.get, path)) for path in paths])
            for path, posterior in zip(
                paths, path_probs / path_probs.sum(), strict=True
            ):
                for piece in path:
                    expected_counts[piece] += posterior
        counts = Counter(
            {
                piece: len(prior_scores) * math.exp(score) + expected_counts[piece]
                for piece, score in prior_scores.items()
            }
        )
        total = counts.total()
        scores = {piece: math.log(count / total) for piece, count in counts.items()}
    eos_prob = 3 / (expected_counts.total() + 4)
    non_eos_scores = {
        piece: score + math.log1p(-eos_prob) for piece, score in scores.items()
    }
    expected = [
        sum(log10_marginal(word, non_eos_scores) for word in text.split())
        + math.log10(eos_prob)
        for text in texts
    ]
    scored_df = score_documents(
        documents(spark, enumerate(texts)), vocabulary, col("doc_id") == 2
    )
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(expected)


def test_held_out_texts_do_not_leak_into_training(spark, vocabulary):
    def compute_scores(held_out_text: str) -> list[float]:
        df = documents(
            spark,
            [(1, random_text(1, 200)), (2, random_text(2, 50)), (3, held_out_text)],
        )
        return [
            row.score
            for row in sorted(
                score_documents(df, vocabulary, col("doc_id") > 1).collect()
            )[:2]
        ]

    assert compute_scores(random_text(2, 50)) == pytest.approx(
        compute_scores("something else")
    )


def test_adaptation_improves_held_out_scores(spark, data_dir):
    scored = queries.lattice_scores(spark, data_dir).where("held_out").toPandas()
    assert scored.score.sum() > 0.8 * scored.vocabulary_score.sum()


@pytest.mark.parametrize("rows", [[], [(1, "only held out")]])
def test_empty_training_set(spark, vocabulary, rows):
    scored = score_documents(documents(spark, rows), vocabulary, lit(True)).collect()
    counts = [
        (row.n_tokens, row.n_known, row.train_tokens, row.base_score) for row in scored
    ]
    assert counts == [(4, 0, 0, 0)] * len(rows)
    assert all(
        row.score == pytest.approx(row.vocabulary_score, abs=1e-3) for row in scored
    )
