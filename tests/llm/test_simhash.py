import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from swellhouse.llm import queries
from swellhouse.llm.hamming_trie import find_close_pairs, find_spanning_edges
from swellhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    connected_components,
    documents,
    fold_case,
    sort_rows,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(fold_case(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate clusters of signed 64-bit fingerprints by flipping a few bits of earlier values."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return sorted({value - 2**64 * (value >> 63) for value in values})


@pytest.mark.parametrize("budget", [0, 2, 3])
def test_trie_join_finds_exactly_the_pairs_within_max_distance(budget):
    values = clustered_fingerprints(1, 600)
    left, right = values[::2], values[::3]
    batches = find_close_pairs(np.array(left), np.array(right), budget)
    actual = [pair for batch in batches for pair in zip(*batch, strict=True)]
    expected = [
        (i, j)
        for i, x in enumerate(left)
        for j, y in enumerate(right)
        if distance(x, y) <= budget
    ]
    assert sorted(actual) == expected


def test_splitting_oversized_nodes_preserves_connected_components(spark):
    values = sorted(
        {*clustered_fingerprints(2, 500), *(i << 44 for i in range(0, 2000, 7))}
    )
    df = spark.createDataFrame([(value,) for value in values * 2], "fingerprint LONG")
    edges = find_spanning_edges(df, 2, leaf_rows=40).collect()
    close_pairs = [pair for pair in combinations(values, 2) if distance(*pair) <= 2]
    assert connected_components(values, edges) == connected_components(
        values, close_pairs
    )


def test_simhash_groups_match_brute_force(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    hashes = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    groups = connected_components(
        hashes,
        [
            (a, b)
            for a, b in combinations(hashes, 2)
            if distance(hashes[a], hashes[b]) <= 2
        ],
    )
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", group) for doc_id, group in groups.items()
    ]
    assert sort_rows(queries.simhash_groups(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    df = with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, (None, "ONE")]))
    groups = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in near_duplicate_groups(df).collect()
    ]
    expected = [
        (doc_id, reference_fingerprint(text), doc_id if split_words(text) else 900)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(groups) == sort_rows(
        [*expected, (None, reference_fingerprint("one"), 903)]
    )

    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        set(EDGE_CASE_ROWS) - set(EDGE_CASE_ROWS[1:3])
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
