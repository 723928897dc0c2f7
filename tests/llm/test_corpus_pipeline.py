"""Tests for the corpus pipeline. All inline texts, including the toxic example, are synthetic."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from swellhouse.llm.corpus import settle
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def run_stages(spark, docs_df, data_dir) -> dict[str, list]:
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = settle(stage(spark, docs_df, data_dir))
        results[name] = docs_df.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    pages = [
        (i, f"{random_text(i, 80)}\nPage {i} of the archive", "pages") for i in range(8)
    ]
    duplicates = [(20 + i, random_text(20, 300), "books") for i in range(10)] + [
        (30, random_text(20, 300).title(), "books")
    ]
    rows = [
        *pages,
        *duplicates,
        (40, f"{random_text(40, 50)}. You stupid idiot.", "pages"),
        *EDGE_CASE_ROWS,
    ]
    results = run_stages(
        spark, with_conflicting_columns(documents(spark, rows)), small_dir
    )
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert Counter(row[0] for row in rows) - id_counts["toxicity"] == {40: 1}
    assert id_counts["line_dedup"] == id_counts["toxicity"]
    assert [
        row.doc_id for row in results["line_dedup"] if "archive" in (row.text or "")
    ] == [0]
    assert all(
        row.n_chars == len(row.text) for row in results["line_dedup"] if row.text
    )
    assert id_counts["line_dedup"] - id_counts["simhash_dedup"] == dict.fromkeys(
        [*range(21, 31), 901, 902, 906], 1
    )
    assert all(id_counts["source_mix"][doc_id] == 2 for doc_id in (*range(8), 20))
    assert sort_rows(
        (row.doc_id, row.decoded_sha256) for row in results["byte_bpe"]
    ) == sort_rows(
        (row.doc_id, sha256(row.text.encode()).hexdigest())
        for row in results["source_mix"]
    )
    placements = sorted(
        (row.shard, row.position, row.doc_id) for row in results["byte_bpe"]
    )
    assert placements == [
        (0, position, row.doc_id) for position, row in enumerate(results["source_mix"])
    ]


def test_removes_footer_and_keeps_one_intact_near_duplicate(spark, small_dir):
    paragraphs = [random_text(i, 200) for i in range(12)]
    footer = "Follow us for more stories"

    def make_variant(edit_index: int) -> str:
        return "\n".join(
            f"{text} indeed" if i == edit_index else text
            for i, text in enumerate(paragraphs)
        )

    pages = [(i, random_text(50 + i, 80)) for i in range(6)]
    docs_df = documents(
        spark,
        [
            (n, f"{text}\n{footer}")
            for n, text in [*pages, *((10 + n, make_variant(n)) for n in range(10))]
        ],
    )
    for stage in (
        corpus_pipeline.drop_boilerplate,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs_df = settle(stage(spark, docs_df, small_dir))
    assert sorted(docs_df.filter("doc_id > 0").select("doc_id", "text").collect()) == [
        *pages[1:],
        (10, make_variant(0)),
    ]


def test_all_stages_handle_empty_input(spark, small_dir):
    assert not any(run_stages(spark, documents(spark, []), small_dir).values())


def test_pipeline_end_to_end(spark, small_dir):
    id_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, small_dir).select("doc_id").collect()
    )
    assert len(id_counts) > 100
    assert set(id_counts.values()) == {1, 2}
