"""Tests for spelling variant grouping. All words and misspellings are synthetic test data."""

import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit, sequence

from swellhouse.llm import frequency_trie
from swellhouse.llm.spelling import group_spelling_variants, extract_words
from tests.llm.corpora import documents, with_conflicting_columns
from tests.llm.spellings import reference_spelling_groups
from tests.rows import make_df, collect_tuples


def occurrences(spark, counts):
    words_df = make_df(spark, "word STRING, n INT", counts.items())
    return words_df.withColumns(
        {"vector": explode(sequence(lit(1), "n")), "node": lit("x")}
    )


def random_counts(
    seed: int, alphabet: str, lengths: range, num_words: int
) -> dict[str, int]:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(num_words)
    )
    return {word: rng.choice([1, 2, 2, 3, 20, 20, 200]) for word in words}


def test_resolves_canonical_forms_ties_and_roots(spark):
    counts = {
        "offshore": 2000,
        "ofshore": 200,
        "ofshoree": 20,
        "ofshoreee": 2,
        "offshroe": 5,
        "offshare": 1,
    }
    counts |= {"barrels": 30, "barrell": 30, "barrelé": 3, "barrelz": 4, "barrel": 900}
    assert collect_tuples(group_spelling_variants(occurrences(spark, counts))) == [
        ("barrell", None, "barrell", 30, 3, None),
        ("barrels", None, "barrels", 30, 3, None),
        ("barrelz", None, "barrelz", 4, 3, None),
        ("barrelé", "barrell", "barrell", 3, 3, 30),
        ("offshore", None, "offshore", 2000, 1, None),
        ("offshroe", None, "offshroe", 5, 0, None),
        ("ofshore", "offshore", "offshore", 200, 2, 2000),
        ("ofshoree", "ofshore", "offshore", 20, 2, 200),
        ("ofshoreee", "ofshoree", "offshore", 2, 1, 20),
    ]


@pytest.mark.parametrize(
    "alphabet, lengths, min_length, node_letters",
    [
        ("abÉ", range(6, 10), 7, frequency_trie.MAX_NODE_LETTERS),
        ("aaaaaaaaaab🌊", range(7, 24), 7, 3000),
        ("abcdefghijklmnopqrstuvwxyzäöü×÷", range(1, 4), 1, 1500),
    ],
    ids=["one task", "counts beyond ten", "more letters than groups"],
)
def test_groups_match_reference_implementation(
    spark, alphabet, lengths, min_length, node_letters
):
    counts = random_counts(len(alphabet), alphabet, lengths, 3000)
    groups_df = group_spelling_variants(
        occurrences(spark, counts), min_length, node_letters=node_letters
    )
    assert collect_tuples(groups_df) == reference_spelling_groups(counts, min_length)


def test_large_anagram_group_is_split_across_tasks(spark):
    counts = dict.fromkeys(map("".join, permutations("abcdefg")), 2) | random_counts(
        5, "abcdefg", range(7, 9), 300
    )
    assert collect_tuples(
        group_spelling_variants(occurrences(spark, counts), node_letters=20_000)
    ) == reference_spelling_groups(counts)


def test_trie_search_finds_exactly_the_leaf_pairs_within_max_distance():
    rng = np.random.default_rng(3)
    counts = np.unique(
        rng.multinomial(rng.integers(2, 4, 500), np.ones(24) / 24), axis=0
    )
    trie, _ = frequency_trie._build_trie(
        pa.array(["".join(map(str, row)) for row in counts])
    )
    pairs = [
        sorted(pair)
        for batch in frequency_trie._find_close_leaf_pairs(trie, trie)
        for pair in zip(*batch, strict=True)
    ]
    surplus = np.maximum(counts[:, None] - counts, 0).sum(axis=2)
    assert (
        sorted(pairs)
        == np.argwhere(np.triu((surplus <= 1) & (surplus.T <= 1))).tolist()
    )


def test_extracts_and_groups_words_from_edge_case_documents(spark):
    long_word = "wave" * 1_100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "Short; ÉCUMEUSE×2, shoreline7Shoreline beſeech"),
        (None, f"{long_word} {long_word}s {long_word}"),
    ]
    words_df = extract_words(
        with_conflicting_columns(documents(spark, [*rows, rows[2]]))
    )
    assert collect_tuples(
        group_spelling_variants(words_df, min_count=1, dominance=2)
    ) == [
        ("shoreline", None, "shoreline", 4, 0, None),
        (long_word, None, long_word, 2, 1, None),
        (f"{long_word}s", long_word, long_word, 1, 1, 2),
        ("Écumeuse×", None, "Écumeuse×", 2, 0, None),
    ]


@pytest.mark.parametrize("counts", [{}, {None: 3, "": 3}], ids=["no rows", "no words"])
def test_input_without_words_returns_no_groups(spark, counts):
    assert group_spelling_variants(occurrences(spark, counts), min_length=0).isEmpty()


def test_rejects_dominance_ratio_of_one(spark):
    with pytest.raises(ValueError, match="commoner"):
        group_spelling_variants(occurrences(spark, {}), dominance=1)
