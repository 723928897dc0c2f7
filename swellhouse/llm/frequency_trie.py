"""Find words at edit distance 1 using a trie of letter counts.

Letters are assigned to groups, and a word's *frequency vector* counts its letters in each group. A single
edit increments at most one count and decrements at most one other. Words are indexed in a trie by their
successive counts, and a depth-first search over node pairs has an edit budget of one surplus and one
deficit. Candidate words in the resulting leaf pairs are then verified letter by letter.

Spark expands the top levels of the trie until every node is small enough for a task. Each node pair
still within the edit budget is then searched independently down to the leaves.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    explode,
    expr,
    sort_array,
    split,
    struct,
)

from swellhouse.llm.arrays import (
    IntegerMap,
    code_points,
    concat_bytes,
    offsets,
    parent_indices,
    concat_ranges,
    chunk_slices,
    iter_text_chunks,
)
from swellhouse.llm.corpus import settle
from swellhouse.operators.frames import with_columns, join_lookup
from swellhouse.session import get_shuffle_partitions

MAX_NODE_LETTERS = 600_000

NUM_LETTER_GROUPS = 24

# A vector stores only the last digit of each count, which changes by one (mod 10) whenever the count does.
_RADIX = 10
_SURPLUS, _DEFICIT = 1, 2
_STEP_COSTS = {0: 0, 1: _SURPLUS, _RADIX - 1: _DEFICIT}

_BATCH_SIZE = 1 << 16
_NO_CHILD = -1

type Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def _assign_letter_groups(words: DataFrame) -> dict[int, int]:
    """Map each observed code point to a group, greedily filling the least-loaded group in descending frequency order."""
    letter_counts = (
        words.select(explode(split("word", "")).alias("letter"))
        .groupBy("letter")
        .count()
    )
    loads, letter_groups = [0] * NUM_LETTER_GROUPS, {}
    for letter, frequency in sorted(
        letter_counts.collect(), key=lambda row: (-row["count"], row.letter)
    ):
        letter_groups[ord(letter)] = least_loaded = loads.index(min(loads))
        loads[least_loaded] += frequency
    return letter_groups


def _frequency_vector(word_col: str, letter_groups: dict[int, int]) -> Column:
    @arrow_udf("STRING")
    def frequency_vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        group_lookup = IntegerMap(letter_groups, missing=0)
        for chunk in (chunk for words in batches for chunk in iter_text_chunks(words)):
            chars, lengths = code_points(chunk)
            counts = np.bincount(
                parent_indices(lengths) * NUM_LETTER_GROUPS + group_lookup[chars],
                minlength=len(chunk) * NUM_LETTER_GROUPS,
            )
            yield pa.array(
                (counts % _RADIX + ord("0"))
                .astype(np.uint8)
                .view(f"S{NUM_LETTER_GROUPS}"),
                pa.string(),
            )

    return frequency_vector(word_col)


def _build_trie(vectors: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Build a trie from sorted vectors, returning a (node, digit) -> child table per depth and each vector's leaf."""
    levels = []
    nodes = np.zeros(len(vectors), np.int64)
    is_boundary = np.zeros(len(vectors) - 1, bool)
    for digits in np.ascontiguousarray(
        concat_bytes(vectors).reshape(-1, NUM_LETTER_GROUPS).T
    ) - ord("0"):
        is_boundary |= digits[1:] != digits[:-1]
        children = offsets(is_boundary)
        levels.append(np.full((nodes[-1] + 1, _RADIX), _NO_CHILD, np.int32))
        levels[-1][nodes, digits] = children
        nodes = children
    return levels, nodes


def _find_close_leaf_pairs(
    left_trie: list[np.ndarray], right_trie: list[np.ndarray]
) -> Pairs:
    """Yield leaf pairs within the edit budget in bounded batches. A self-join yields each pair only once."""
    stack = [(0, np.zeros((3, 1), np.int32))]
    while stack:
        depth, (left_nodes, right_nodes, spent) = stack.pop()
        if depth == NUM_LETTER_GROUPS:
            yield left_nodes, right_nodes
            continue
        left_children = left_trie[depth].take(left_nodes, axis=0).ravel()
        child_idx = np.flatnonzero(left_children != _NO_CHILD)
        pair_idx, digit = np.divmod(child_idx, _RADIX)
        left_nodes = left_children[child_idx]
        right_nodes = right_nodes[pair_idx]
        spent = spent[pair_idx]
        next_pairs = []
        for step, cost in _STEP_COSTS.items():
            right_children = right_trie[depth][right_nodes, (digit + step) % _RADIX]
            within_budget = (
                spent == _SURPLUS
                if cost == _DEFICIT and left_trie is right_trie
                else spent & cost == 0
            )
            valid_idx = np.flatnonzero(within_budget & (right_children != _NO_CHILD))
            next_pairs.append(
                [
                    left_nodes[valid_idx],
                    right_children[valid_idx],
                    spent[valid_idx] | cost,
                ]
            )
        pairs = np.hstack(next_pairs)
        stack += [
            (depth + 1, pairs[:, start : start + _BATCH_SIZE])
            for start in range(0, pairs.shape[1], _BATCH_SIZE)
        ]


class _KeyIndex:
    """An index from integer keys to row ids, numbered consecutively from `first`."""

    def __init__(self, keys: np.ndarray, first: int = 0):
        order = np.argsort(keys)
        unique_keys, self._sizes = np.unique(keys, return_counts=True)
        self._keys, self._starts, self._numbers = (
            pd.Index(unique_keys),
            offsets(self._sizes),
            order + first,
        )

    def join(self, items: np.ndarray, keys: np.ndarray) -> Pairs:
        """Pair each item with every row id matching its key, in bounded batches."""
        slots = self._keys.get_indexer(keys.astype(np.int64))
        items = items[slots >= 0]
        slots = slots[slots >= 0]
        sizes = self._sizes[slots]
        for chunk in chunk_slices(sizes, _BATCH_SIZE):
            yield np.repeat(items[chunk], sizes[chunk]), self._numbers[
                concat_ranges(self._starts[slots[chunk]], sizes[chunk])
            ]


def _generate_candidate_pairs(words: pa.Array, vectors: list[pa.Array]) -> Pairs:
    """Yield candidate word pairs within one node or across two. `words` is concatenated in node order.

    A single edit preserves either the prefix or the suffix of half the shortest word's length. Words in
    a leaf pair are therefore joined on prefix or suffix, avoiding a cross join on large sets of anagrams.
    """
    tries = [_build_trie(side) for side in vectors]
    (left_trie, left_leaves), (right_trie, right_leaves) = tries[0], tries[-1]
    right_offset = len(words) - len(right_leaves)
    affix_length = pc.min(pc.utf8_length(words)).as_py() // 2
    prefixes, suffixes = (
        pc.utf8_slice_codeunits(strings, 0, affix_length)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
        * len(words)
        for strings in (words, pc.utf8_reverse(words))
    )
    leaf_index = _KeyIndex(left_leaves)
    prefix_index, suffix_index = (
        _KeyIndex(affixes[right_offset:] + right_leaves, right_offset)
        for affixes in (prefixes, suffixes)
    )

    for left_leaf, right_leaf in _find_close_leaf_pairs(left_trie, right_trie):
        for leaf, word_idx in leaf_index.join(right_leaf, left_leaf):
            for index, affixes in ((prefix_index, prefixes), (suffix_index, suffixes)):
                for left, right in index.join(word_idx, affixes[word_idx] + leaf):
                    is_new = (affixes is prefixes) | (prefixes[left] != prefixes[right])
                    if len(tries) == 1:
                        is_new &= (left < right) | (
                            left_leaves[left] != left_leaves[right]
                        )
                    yield left[is_new], right[is_new]


def _verify_candidates(words: pa.Array, candidates: Pairs) -> Pairs:
    """Yield pairs of distinct words whose common prefix and suffix cover all but at most one code point of each."""
    chars, lengths = code_points(words)
    word_offsets = offsets(lengths)

    def common_affix_length(
        left: np.ndarray, right: np.ndarray, max_length: np.ndarray, direction: int
    ) -> np.ndarray:
        pair_idx = parent_indices(max_length)
        position = concat_ranges(np.zeros_like(max_length), max_length)
        is_equal = (
            chars[left[pair_idx] + direction * position]
            == chars[right[pair_idx] + direction * position]
        )
        return np.minimum.reduceat(
            np.where(is_equal, max_length[pair_idx], position), offsets(max_length)[:-1]
        )

    for left_batch, right_batch in candidates:
        for chunk in chunk_slices(lengths[left_batch], _BATCH_SIZE):
            left, right = left_batch[chunk], right_batch[chunk]
            shorter = np.minimum(lengths[left], lengths[right])
            longer = np.maximum(lengths[left], lengths[right])
            prefix_length = common_affix_length(
                word_offsets[left], word_offsets[right], shorter, 1
            )
            suffix_length = common_affix_length(
                word_offsets[left + 1] - 1, word_offsets[right + 1] - 1, shorter, -1
            )
            is_match = np.minimum(prefix_length + suffix_length, shorter) >= longer - 1
            yield left[is_match], right[is_match]


def _search_node_pair(meeting: pa.Table) -> pa.Table:
    """Return each matched word's match count and most frequent match, within one node or across two."""
    sides = [members.values for members in meeting["members"]]
    members = pa.Table.from_struct_array(pa.concat_arrays(sides))
    words = members["word"].combine_chunks()
    frequency_order = pc.sort_indices(
        members, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    rank = np.argsort(frequency_order)
    match_counts = np.zeros(len(words), np.int64)
    best_rank = np.full(len(words), len(words))
    for left, right in _verify_candidates(
        words,
        _generate_candidate_pairs(words, [side.field("vector") for side in sides]),
    ):
        for word_idx, other_idx in ((left, right), (right, left)):
            np.add.at(match_counts, word_idx, 1)
            np.minimum.at(best_rank, word_idx, rank[other_idx])
    matched_idx = np.flatnonzero(match_counts)
    best_matches = members.take(frequency_order[best_rank[matched_idx]])
    return pa.table(
        {
            "word": words.take(matched_idx),
            "n_near": match_counts[matched_idx],
            "near": best_matches["word"],
            "near_n": best_matches["n"],
        }
    )


def _node_id_sql(depth: int | str) -> str:
    """Return SQL for a word's node id at `depth`. Beyond the last count, oversized leaves are split by hash bits."""
    return f"left(IF({depth} <= {NUM_LETTER_GROUPS}, vector, vector || lpad(bin(xxhash64(word)), 64, '0')), {depth})"


def _expand_node_pairs(pairs: DataFrame, children: DataFrame, depth: int) -> DataFrame:
    """Expand node pairs by one level, keeping those within the edit budget. Nodes without `children` carry over."""
    for side in ("left", "right"):
        child_digits = children.selectExpr(
            f"left(node, {depth - 1}) AS {side}", f"int(right(node, 1)) AS {side}_digit"
        )
        pairs = with_columns(
            pairs.join(child_digits, side, "left"),
            **{side: f"concat_ws('', {side}, {side}_digit)"},
        )
    step = (
        f"zeroifnull(pmod(right_digit - left_digit, {_RADIX}))"
        if depth <= NUM_LETTER_GROUPS
        else "0"
    )
    cost_cases = " ".join(
        f"WHEN {step} THEN {cost}" for step, cost in _STEP_COSTS.items()
    )
    within_budget = with_columns(pairs, cost=f"CASE {step} {cost_cases} END").where(
        "left <= right AND spent & cost = 0"
    )
    return settle(within_budget.selectExpr("left", "right", "spent | cost AS spent"))


def _partition_trie(words: DataFrame, max_node_letters: int) -> tuple[DataFrame, int]:
    """Split nodes until each fits in a task. Return the node pairs (`left` <= `right`) and the maximum depth."""
    pairs, remaining_words = None, words
    for depth in count():
        is_oversized = expr(
            f"sum(length(word)) > {max_node_letters} AND count(*) > 1 AS crowded"
        )
        nodes = settle(
            remaining_words.groupBy(expr(f"{_node_id_sql(depth)} AS node")).agg(
                is_oversized
            )
        )
        pairs = (
            _expand_node_pairs(pairs, nodes, depth)
            if depth
            else with_columns(nodes, left="node", right="node", spent="0")
        )
        oversized_nodes = nodes.where("crowded")
        if oversized_nodes.isEmpty():
            return pairs, depth
        remaining_words = with_columns(words, node=_node_id_sql(depth)).join(
            oversized_nodes, "node", "left_semi"
        )


def find_similar_words(
    words: DataFrame, max_node_letters: int = MAX_NODE_LETTERS
) -> DataFrame:
    """Find words at edit distance 1 in a materialized table of distinct, non-empty `word` values and counts `n`.

    Returns one row per word and node pair in which it has matches: the match count (`n_near`) and the most
    frequent match (`near`, ties broken lexicographically) with its count `near_n`. Word pairs are never
    shuffled, and a task holds at most two nodes of `max_node_letters` letters at a time.
    """
    words = settle(
        words.withColumn(
            "vector", _frequency_vector("word", _assign_letter_groups(words))
        )
    )
    pairs, max_depth = _partition_trie(words, max_node_letters)
    word_paths = with_columns(
        with_columns(words, depth=f"explode(sequence(0, {max_depth}))"),
        node=_node_id_sql("depth"),
    )
    assigned_words = word_paths.join(
        pairs.where("left = right").selectExpr("left AS node"), "node", "left_semi"
    )
    nodes = assigned_words.groupBy("node").agg(
        sort_array(collect_list(struct("vector", "word", "n"))).alias("members")
    )
    # Avoid a broadcast join: the member arrays make `nodes` far larger than its row count suggests.
    sides = with_columns(pairs, node="explode(array_distinct(array(left, right)))")
    pair_members = join_lookup(sides.hint("merge"), nodes, ["node"])
    pair_members = pair_members.repartition(
        get_shuffle_partitions(words.sparkSession), "left", "right"
    )
    return pair_members.groupBy("left", "right").applyInArrow(
        _search_node_pair, "word STRING, n_near LONG, near STRING, near_n LONG"
    )
