import random
from collections import Counter

import pytest

from swellhouse.llm import queries
from swellhouse.llm.substring_dedup import difference_cover, remove_repeated_substrings
from tests.comparison import assert_same_rows, connect, run_reference_sql
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    counts = Counter(
        tuple(words[i : i + window])
        for _, words in tokenized
        for i in range(len(words) - window + 1)
    )
    results = []
    for doc_id, words in tokenized:
        starts = [
            i for i in range(len(words)) if counts[tuple(words[i : i + window])] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append(
            (doc_id, cleaned_text, len(words), len(removed), sorted(removed))
        )
    return sort_rows(results)


def outcome(rows: list) -> list[tuple]:
    return sort_rows(
        (
            row.doc_id,
            row.text,
            row.n_words,
            row.n_removed,
            [i for span in row.removed for i in range(*span)],
        )
        for row in rows
    )


def test_difference_covers_are_minimal():
    assert [len(difference_cover(period)) for period in (1, 3, 7, 13, 21)] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_removes_repeats_at_any_offset_unless_shorter_than_window(spark):
    rows = []
    for offset in range(44):
        passage = random_text(1000 + offset, 35 if offset < 22 else 34)
        rows.append((2 * offset, f"{random_text(offset, offset)} {passage}"))
        rows.append((2 * offset + 1, f"first {passage} last"))
    rows += [
        (100, "again " * 36),
        (101, "once " * 35),
        *((200 + n, f"{n} {random_text(99, 70)} {n}") for n in range(300)),
    ]
    cleaned_rows = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    ).collect()
    assert outcome(cleaned_rows) == brute_force_dedup(rows + EDGE_CASE_ROWS, 35)
    assert all(
        row[name] == name for row in cleaned_rows for name in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize(("window", "period"), [(14, 7), (13, 13), (12, 1)])
def test_matches_brute_force_on_two_word_vocabulary(spark, window, period):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(100)
    ]
    cleaned_df = remove_repeated_substrings(documents(spark, rows), window, period)
    assert outcome(cleaned_df.collect()) == brute_force_dedup(rows, window)


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.substring_dedup(spark, data_dir),
        run_reference_sql(connect(data_dir), "substring_dedup"),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert outcome(
        remove_repeated_substrings(documents(spark, rows)).collect()
    ) == brute_force_dedup(rows, 35)
