import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from swellhouse.llm import mixing, queries
from swellhouse.llm.mixing import (
    MixConfig,
    permute_index,
    plan_mix,
    build_cyclic_weights,
    allocate_shard_quotas,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)

SMALL_SHARDS = MixConfig(volume=1.5, max_epochs=2, block_words=20, shard_blocks=8)
SOURCES = {"B": 5, "a": 100, "é": 35, None: 60}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return ten-word documents from four sources whose cyclic weights are 3, 1, 2 and 3."""
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    return documents(
        spark,
        [
            (doc_id, random_text(doc_id, 10), source)
            for doc_id, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_mix(
        corpus, build_cyclic_weights(corpus, queries.SOURCE_WEIGHTS), SMALL_SHARDS
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(mix):
    rows = mix.summary().collect()
    targets = {"B": 100, "a": 1000, "é": 700, None: 1200}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {
        source: sum(row.taken for row in rows if row.source == source)
        for source in SOURCES
    } == targets


def test_shards_are_evenly_sized_mixed_and_shuffled(mix, corpus):
    placements = mix.placements.collect()
    assert Counter(row.shard for row in placements) == {
        **dict.fromkeys(range(18), 16),
        18: 12,
    }
    assert (
        np.mean(
            [
                len({row.origin for row in placements if row.shard == shard})
                for shard in range(18)
            ]
        )
        > 2.5
    )

    doc_ids = [row.doc_id for row in mix.documents(corpus).collect()]
    assert Counter(doc_ids) == Counter(row.key_id for row in placements)
    first_shard_ids = [
        row.key_id
        for row in sorted(placements, key=lambda row: row.order)
        if row.shard == 0
    ]
    assert any(
        doc_ids[start : start + 16] == first_shard_ids for start in range(len(doc_ids))
    )


def test_mix_is_deterministic_after_repartitioning(mix, corpus):
    repartitioned_df = corpus.repartition(5)
    repartitioned_mix = plan_mix(
        repartitioned_df,
        build_cyclic_weights(repartitioned_df, queries.SOURCE_WEIGHTS),
        SMALL_SHARDS,
    )
    assert sort_rows(repartitioned_mix.placements.collect()) == sort_rows(
        mix.placements.collect()
    )


@pytest.mark.parametrize("urns_per_row", [mixing.URNS_PER_ROW, 2])
def test_shard_quotas_sum_exactly_and_follow_hypergeometric_distribution(
    spark, monkeypatch, urns_per_row
):
    monkeypatch.setattr(mixing, "URNS_PER_ROW", urns_per_row)
    quotas = [26_000, 0, 9_000, 1_000, 4_000]
    shard_size = 40
    quotas_df = spark.createDataFrame(list(enumerate(quotas)), "urn LONG, quota LONG")
    allocations_df = allocate_shard_quotas(quotas_df, shard_size, seed=1)
    assert not re.search(
        "Python|Pandas|Arrow",
        allocations_df._jdf.queryExecution().executedPlan().toString(),
    )
    allocations = allocations_df.toPandas().sort_values("shard")
    assert (
        allocations.groupby("urn").blocks.cumsum() - allocations.blocks
        == allocations.first_slot
    ).all()

    block_counts = allocations.pivot(
        index="shard", columns="urn", values="blocks"
    ).fillna(0)
    assert block_counts.sum().to_dict() == {
        urn: quota for urn, quota in enumerate(quotas) if quota
    }
    assert block_counts.sum(axis=1).to_dict() == dict.fromkeys(range(1000), shard_size)
    proportions = block_counts.sum() / sum(quotas)
    np.testing.assert_allclose(
        block_counts.var(), shard_size * proportions * (1 - proportions), rtol=0.15
    )


@pytest.mark.parametrize("size", [150, 1024])
def test_block_permutation_is_not_a_rotation_or_reversal(spark, size):
    permutations_df = spark.range(size).select(
        *(permute_index(col("id"), lit(size), lit(key)) for key in (1, 2))
    )
    perm_a, perm_b = np.array(permutations_df.collect()).T
    assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert (
        len(set(np.diff(perm_a) % size)) > size / 2 and (perm_a == perm_b).mean() < 0.1
    )


def test_mix_matches_reference_sampling_per_source(spark):
    rng = random.Random(3)
    config = MixConfig(volume=1.5, max_epochs=2, block_words=30, shard_blocks=500)
    df = documents(
        spark,
        [
            (n, random_text(n, rng.randint(1, 5)), f"site {n % 300:03}")
            for n in range(1500)
        ],
    )
    mix = plan_mix(df, build_cyclic_weights(df, queries.SOURCE_WEIGHTS), config)
    sort_keys = [
        xxhash64(lit(0), lit(epoch).cast("long"), "doc_id", xxhash64("text"))
        for epoch in (0, 1)
    ]
    rows = (
        mix.summary()
        .join(df.select("doc_id", array(*sort_keys).alias("lots")), "doc_id")
        .collect()
    )

    for source in {row.source for row in rows}:
        source_rows, sampled_words = [
            row for row in rows if row.source == source
        ], Counter()
        epochs = range(2 if source_rows[0].target > source_rows[0].source_size else 1)
        candidates = [
            row
            for epoch in epochs
            for row in sorted(source_rows, key=lambda row: row.lots[epoch])
        ]
        while (
            candidates
            and sampled_words.total() + candidates[0].size <= source_rows[0].target
        ):
            sampled_words[candidates[0].doc_id] += candidates.pop(0).size
        shortfall = source_rows[0].target - sampled_words.total()
        if (
            candidates
            and (
                best_fit := min(candidates, key=lambda row: abs(shortfall - row.size))
            ).size
            / 2
            < shortfall
        ):
            sampled_words[best_fit.doc_id] += best_fit.size
        assert [row.taken for row in source_rows] == [
            sampled_words[row.doc_id] for row in source_rows
        ]
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )


def test_edge_case_rows_with_sources_split_across_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "URNS_PER_ROW", 2)
    rows = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (n, random_text(n, 1 + n % 17), f"site {n % 6}") for n in range(120)
    ]
    df = with_conflicting_columns(documents(spark, [*rows, (500, "", "wordless")]))
    weights = [
        (None, 1.0),
        ("site 0", 0.0),
        ("site 1", None),
        ("site 2", 0.01),
        ("site 3", 0.004),
        ("wordless", 5.0),
    ]
    mix = plan_mix(
        df,
        spark.createDataFrame(weights, "source STRING, weight DOUBLE"),
        MixConfig(1.0, 2, 50, 100),
    )

    summary = mix.summary().collect()
    assert sort_rows((row.doc_id, row.size) for row in summary) == sort_rows(
        [(500, 0), *((doc_id, len(split_words(text))) for doc_id, text, _ in set(rows))]
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in summary)
    for source in {row.source for row in summary}:
        source_rows = [row for row in summary if row.source == source]
        assert (source_rows[0].target > 0) == (source in (None, "site 2", "site 3"))
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )

    mixed_df = mix.documents(df)
    assert mixed_df.columns == df.columns
    assert sum(len(split_words(row.text)) for row in mixed_df.collect()) == sum(
        row.taken for row in summary
    )


def test_small_sources_meet_targets_within_tolerance(spark, data_dir):
    source_totals = (
        queries.source_mix(spark, data_dir)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert [sampled for _, _, sampled in source_totals] == pytest.approx(
        [target for _, target, _ in source_totals], rel=0.03
    )


def test_empty_input(spark):
    assert queries.plan_standard_mix(documents(spark, [])).summary().collect() == []
