"""Tests for boilerplate line removal. All names and addresses are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from swellhouse.llm import queries
from swellhouse.llm.line_dedup import (
    boilerplate_report,
    drop_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)

NAMES = ["Ana"] * 5 + ["Bo", "Cy", "Di", "Ed", "Flo", "Gus", "Hal"]


def make_page(page_number: int) -> str:
    lines = [
        f"Posted by {NAMES[page_number]} on 2024-03-{10 + page_number} in the forum",
        random_text(page_number, 25),
        f"Page {page_number} of 12",
        "",
        f"{page_number} {page_number * 7} | {page_number * 13}%",
        f"Posted by {random_text(100 + page_number, 6)}",
        " All  rights\treserved.\r" if page_number % 2 else "All rights reserved.",
    ]
    return "\n".join(lines)


def test_variable_fields_are_replaced_with_wildcards(spark):
    boilerplate_df = find_boilerplate_lines(
        documents(spark, [(i, make_page(i)) for i in range(12)])
    )
    assert sort_rows(
        boilerplate_df.groupBy("number", "template", "documents").count().collect()
    ) == [
        (0, "Posted by <*> on <*> in the forum", 12, 12),
        (2, "Page <*> of <*>", 12, 12),
        (6, "All rights reserved.", 12, 12),
    ]


def test_drops_only_lines_repeated_across_distinct_documents(spark):
    pages = [(i, make_page(i)) for i in range(5)]
    clean_rows = [
        *(
            (10 + i, f"Seen in only four texts\n{random_text(50 + i, 9)}")
            for i in range(4)
        ),
        *((20 + i, f"{random_text(60, 20)}\n{random_text(61, 20)}") for i in range(30)),
        (50, "The same line again\n" * 20_000),
        *EDGE_CASE_ROWS,
    ]
    report = boilerplate_report(
        with_conflicting_columns(documents(spark, [*pages, pages[0], *clean_rows]))
    ).collect()

    def strip_boilerplate(text: str) -> str:
        return "\n".join(text.split("\n")[i] for i in (1, 3, 4, 5))

    expected = [
        (doc_id, 7, 3, [0, 2, 6], strip_boilerplate(text))
        for doc_id, text in [*pages, pages[0]]
    ]
    expected += [
        (doc_id, text.count("\n") + 1 if text else 0, 0, [], text)
        for doc_id, text in clean_rows
    ]
    assert sort_rows(report) == sort_rows(expected)


def test_keep_first_retains_first_occurrence_and_drops_emptied_documents(spark):
    article = random_text(1, 30)
    mirror_rows = [(i, f"{article}\nMirror {i} of the site") for i in range(1, 7)]
    other_rows = [(7, f"{article}\nA reader's own remark"), (8, ""), (9, None)]
    df = with_conflicting_columns(documents(spark, mirror_rows + other_rows))

    cleaned_df = drop_boilerplate(df, keep_first=True)
    assert cleaned_df.columns == df.columns
    assert sort_rows(cleaned_df.select("doc_id", "text").collect()) == [
        mirror_rows[0],
        (7, "A reader's own remark"),
        *other_rows[1:],
    ]


def test_drops_timestamp_lines(spark):
    pages = [
        (i, f"Updated 2024-03-{10 + i} 12:{10 + i}\n{random_text(i, 9)}")
        for i in range(12)
    ]
    assert [
        row.dropped_lines
        for row in boilerplate_report(documents(spark, pages)).collect()
    ] == [[0]] * 12


def reference_dropped_lines(texts: list[str]) -> list[list[int]]:
    """Return the dropped line indices for each text, applying the default boilerplate rules line by line."""

    def mask_tokens(line: str) -> tuple[str, ...]:
        tokens = [
            "<*>" if re.search("[0-9@/]", token) else token
            for token in split_words(line)
        ]
        return tuple(
            tokens if any(map(str.isalpha, "".join(tokens))) else split_words(line)
        )

    def get_field_keys(tokens: tuple[str, ...]) -> list[tuple]:
        return [(len(tokens), tokens[:2], *field) for field in enumerate(tokens)]

    lines_by_text = {text: list(map(mask_tokens, text.split("\n"))) for text in texts}
    support = Counter(
        field
        for lines in lines_by_text.values()
        for tokens in set(lines)
        for field in get_field_keys(tokens)
    )

    def infer_template(tokens: tuple[str, ...]) -> tuple[str, ...] | None:
        counts = [support[field] for field in get_field_keys(tokens)]
        cutoff_support = sorted([*counts, 0], reverse=True)[
            max(math.ceil(0.6 * len(tokens)), min(len(tokens), 3)) - 1
        ]
        template_tokens = (
            token if n >= max(5, cutoff_support / 2) else "<*>"
            for token, n in zip(tokens, counts, strict=True)
        )
        return tuple(template_tokens) if cutoff_support >= 5 else None

    templates_by_text = {
        text: list(map(infer_template, lines)) for text, lines in lines_by_text.items()
    }
    texts_by_template = defaultdict(set)
    for text, templates in templates_by_text.items():
        for template in filter(None, templates):
            texts_by_template[template].add(text)
    return [
        [
            i
            for i, template in enumerate(templates_by_text[text])
            if len(texts_by_template[template]) >= 5
        ]
        for text in texts
    ]


def test_random_lines_with_tied_support_match_reference(spark):
    rng = random.Random(4)

    def make_line() -> str:
        return " ".join(
            rng.choices(["a", "a", "b", "c", "d", "-", "7", "8/9"], k=rng.randint(0, 6))
        )

    texts = ["\n".join(make_line() for _ in range(6)) for _ in range(400)]
    actual = sorted(boilerplate_report(documents(spark, enumerate(texts))).collect())
    assert [row.dropped_lines for row in actual] == reference_dropped_lines(texts)
    assert 300 < sum(row.n_dropped for row in actual) < 2000


def test_query_matches_reference(spark, data_dir):
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = sorted(queries.line_dedup(spark, data_dir).collect())
    assert [row.dropped_lines for row in actual] == reference_dropped_lines(texts)


def test_empty_input(spark):
    assert boilerplate_report(documents(spark, [])).collect() == []
