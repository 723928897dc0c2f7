from functools import cache

import pyarrow as pa
import pytest
from tokenizers.models import Unigram

from swellhouse.llm.token_counts import (
    best_segmentations,
    count_tokens,
    build_pre_token_table,
)
from swellhouse.llm.vocabulary import Vocabulary
from swellhouse.llm.word_tables import sum_word_measures
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.segmentations import best_path


def test_best_segmentation_need_not_extend_best_prefix_segmentation():
    vocabulary = Vocabulary({" a": -1, " ab": -1.5, "b": -2, "bc": -1, "c": -5})
    counts, scores = best_segmentations(vocabulary, pa.array(["a", "ab", "abc", "abé"]))
    assert counts.tolist() == [1, 1, 2, 3]
    assert scores.tolist() == [-1, -1.5, -2, -31.5]


def test_counts_match_unigram_tokenizer(vocabulary):
    pieces = zip(vocabulary.pieces, vocabulary.scores, strict=True)
    tokenizer = Unigram(
        [
            (piece.decode(), score)
            for piece, score in pieces
            if len(piece) > 1 or piece.isascii()
        ],
        0,
    )
    words = sorted(
        {
            *split_words(random_text(1, 3000)),
            "internationalization",
            "international",
            "inter",
        }
    )
    counts, _ = best_segmentations(vocabulary, pa.array(words))
    assert counts.tolist() == [len(tokenizer.tokenize(f" {word}")) for word in words]


def test_edge_case_rows_match_per_word_segmentation(spark, vocabulary):
    scores = dict(zip(vocabulary.pieces, vocabulary.scores, strict=True))
    segment_word = cache(lambda word: best_path(word, scores))
    doc_paths = [
        (doc_id, list(map(segment_word, split_words(text))))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(paths), sum(n for _, n in paths), sum(score for score, _ in paths))
        for doc_id, paths in doc_paths
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), vocabulary
    )
    assert sort_rows(counts_df.collect()) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_sums_are_independent_of_max_common_words(spark, vocabulary):
    df = documents(spark, EDGE_CASE_ROWS[:-2])
    texts_df = df.selectExpr("doc_id AS tag", "coalesce(text, '') AS text")
    pre_tokens_df = build_pre_token_table(df, vocabulary)
    none_common, some_common, all_common = (
        sort_rows(
            sum_word_measures(
                texts_df, pre_tokens_df, ["n_tokens"], max_common_words=limit
            ).collect()
        )
        for limit in (0, 30, 10**6)
    )
    assert none_common == some_common == all_common


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
