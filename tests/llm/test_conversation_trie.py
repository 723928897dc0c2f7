"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from swellhouse.llm.conversation_trie import build_prefix_trie
from swellhouse.llm.queries import trie_report
from tests.llm.tries import reference_trie
from tests.rows import make_df, collect_tuples
from tests.settings import FORCE_RANGE_PARTITIONING, configured

TURNS_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
HELLO = ("user", "Hello")
REPLY = ("assistant", "Hi 🌊")


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 2 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return make_df(spark, TURNS_SCHEMA, rows).repartition(3)


def build_trie(spark, conversations, **sizes):
    ids_df = make_df(spark, "conv_id LONG", [(conv_id,) for conv_id in conversations])
    return build_prefix_trie(make_turns_df(spark, conversations), ids_df, **sizes)


def random_conversations(seed: int, n_conversations: int) -> dict:
    rng = random.Random(seed)
    turns = [
        HELLO,
        HELLO,
        HELLO,
        REPLY,
        ("user", ""),
        ("", "user"),
        ("assistant", "Hello"),
    ]
    conv_ids = rng.sample(
        [*range(-50, 2 * n_conversations), 2**62, -(2**62)], n_conversations
    )
    return {conv_id: rng.choices(turns, k=rng.randrange(9)) for conv_id in conv_ids}


def test_small_trie_has_expected_nodes_and_ends(spark):
    conversations = {
        7: [HELLO, REPLY],
        3: [HELLO],
        12: [HELLO, REPLY],
        5: [REPLY],
        9: [],
    }
    trie = build_trie(spark, conversations)
    assert collect_tuples(
        trie.with_last_turns(make_turns_df(spark, conversations))
    ) == [
        (3, 0, None, 5, 2, 2, 14, 1, None, None),
        (3, 1, 3, 3, 1, 1, 14, 1, *HELLO),
        (5, 1, 3, 1, 0, 1, 0, 1, *REPLY),
        (7, 2, 3, 2, 0, 1, 4, 2, *REPLY),
    ]
    assert collect_tuples(trie.ends) == [
        (3, 0, [9]),
        (3, 1, [3]),
        (5, 1, [5]),
        (7, 2, [7, 12]),
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_turns": 20, "stretch_turns": 3}],
    ids=["one shard", "many shards"],
)
def test_trie_matches_reference(spark, sizes):
    conversations = random_conversations(1, 400)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_tuples(
            trie_report(build_trie(spark, conversations, **sizes))
        ) == reference_trie(conversations)


def test_skewed_prefixes_and_long_conversations_are_split_into_bounded_chunks(spark):
    long_conv = [("user", str(i % 7)) for i in range(1500)]
    conversations = {
        -3: long_conv,
        -2: [*long_conv[:1200], REPLY],
        -1: long_conv[:700],
    } | dict.fromkeys(range(3000), [HELLO, REPLY])
    with configured(spark, FORCE_RANGE_PARTITIONING):
        trie = build_trie(spark, conversations, shard_turns=300, stretch_turns=100)
        assert collect_tuples(trie_report(trie)) == reference_trie(conversations)
    assert trie.ends.agg(F.max(size("conv_ids"))).first()[0] <= 100


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "é" * 3_000_000
    rows = [
        *[(1, None, None, "first"), (1, -5, "user", None), (1, 0, "user", long_text)],
        *[
            (2, 1, "", "first"),
            (2, 2, "user", ""),
            (2, 3, "user", long_text),
            (2, 3, "user", long_text),
        ],
        *[(3, 1, "", "first"), (3, 2, "user", ""), (3, 3, "user", long_text + "!")],
        (None, 0, "user", "nobody's"),
    ]
    conflicting_columns = dict.fromkeys(
        ["depth", "high", "low", "length", "is_turn", "members", "a.b"], lit("x")
    )
    prefix = [("", "first"), ("user", "")]
    long_turn = ("user", long_text)
    expected = reference_trie(
        {
            1: [*prefix, long_turn],
            2: [*prefix, long_turn, long_turn],
            3: [*prefix, ("user", long_text + "!")],
        }
    )
    assert (
        collect_tuples(
            trie_report(
                build_prefix_trie(
                    make_df(spark, TURNS_SCHEMA, rows).withColumns(conflicting_columns)
                )
            )
        )
        == expected
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [(1, 0, *HELLO), (1, 0, *REPLY), (2, 4, *REPLY), (2, 4, *HELLO)]
    assert collect_tuples(
        build_prefix_trie(make_df(spark, TURNS_SCHEMA, rows)).nodes, "depth", "n_convs"
    ) == [(0, 2), (1, 2), (2, 2)]


@pytest.mark.parametrize(
    "conversations", [{}, {4: [], 10: []}], ids=["none", "turnless"]
)
def test_input_without_turns(spark, conversations):
    assert collect_tuples(
        trie_report(build_trie(spark, conversations))
    ) == reference_trie(conversations)
