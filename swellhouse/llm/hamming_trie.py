"""Self-join of 64-bit fingerprints by Hamming distance, using a binary trie.

Two copies of the trie are traversed in lockstep from their roots. Each node pair tracks the Hamming
distance between its prefixes and is pruned once that exceeds the maximum distance. Spark expands the
top levels of the trie with joins on a table of node pairs, until every node is small enough for a
task. Each remaining pair is then traversed to the last bit within a single task.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, sort_array

from swellhouse.llm.arrays import UnionFind
from swellhouse.llm.corpus import settle
from swellhouse.operators.frames import with_columns, join_lookup
from swellhouse.session import get_shuffle_partitions

MAX_LEAF_ROWS = 32_768

_BITS = 64
_BITS_PER_JOIN = 4
_PAIRS_PER_BATCH = 1 << 18
_NO_CHILD = -1


def _build_trie(values: np.ndarray) -> list[np.ndarray]:
    """Build a trie from sorted distinct values, as one child table per depth. Leaves are indices into `values`."""
    levels = []
    nodes = np.zeros(len(values), np.int32)
    for shift in reversed(range(_BITS)):
        prefixes = values >> shift
        children = np.concatenate([[0], np.cumsum(prefixes[1:] != prefixes[:-1])])
        child_table = np.full((2, nodes[-1] + 1), _NO_CHILD, np.int32)
        child_table[prefixes & 1, nodes] = children
        levels.append(child_table)
        nodes = children
    return levels


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs from two sorted arrays within `max_distance` bits, in bounded batches."""
    left_trie = _build_trie(left)
    right_trie = _build_trie(right)
    stack = [(0, np.zeros((3, 1), np.int32))]
    while stack:
        depth, (left_nodes, right_nodes, distances) = stack.pop()
        if depth == _BITS:
            yield left_nodes, right_nodes
            continue
        left_children = left_trie[depth].take(left_nodes, axis=1)
        right_children = right_trie[depth].take(right_nodes, axis=1)
        may_differ = distances < max_distance
        child_pairs = []
        for left_bit, right_bit in product((0, 1), repeat=2):
            both_exist = (left_children[left_bit] != _NO_CHILD) & (
                right_children[right_bit] != _NO_CHILD
            )
            valid = np.flatnonzero(
                both_exist if left_bit == right_bit else both_exist & may_differ
            )
            child_pairs.append(
                [
                    left_children[left_bit][valid],
                    right_children[right_bit][valid],
                    distances[valid] + (left_bit ^ right_bit),
                ]
            )
        pairs = np.hstack(child_pairs)
        stack += [
            (depth + 1, pairs[:, start : start + _PAIRS_PER_BATCH])
            for start in range(0, pairs.shape[1], _PAIRS_PER_BATCH)
        ]


def _spanning_forest(leaves: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the close pairs between two leaves or within one: at most one edge per fingerprint."""
    leaf_fingerprints = [members.values.to_numpy() for members in leaves["members"]]
    values = np.concatenate(leaf_fingerprints)
    components = UnionFind(len(values))
    for left, right in find_close_pairs(
        leaf_fingerprints[0], leaf_fingerprints[-1], max_distance
    ):
        components.link(left, right + len(values) - len(leaf_fingerprints[-1]))
    roots = values[components.roots()]
    return pa.table(
        {"source": values[values != roots], "target": roots[values != roots]}
    )


def _partition_trie(
    fingerprints: DataFrame, max_distance: int, leaf_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `node` of each distinct fingerprint, and the node pairs (`left` <= `right`) within `max_distance`.

    A node's id is its zero-padded prefix; `mask` selects the prefix bits.
    A node with at most `leaf_rows` rows is not split and passes to the next level as its own only child.
    """
    members = settle(with_columns(fingerprints.distinct(), node="0L", mask="0L"))
    pairs = members.limit(1).selectExpr("node AS left", "node AS right")
    for depth in range(_BITS_PER_JOIN, _BITS + 1, _BITS_PER_JOIN):
        oversized_nodes = (
            members.groupBy("node")
            .agg(count("*").alias("crowd"))
            .filter(col("crowd") > leaf_rows)
        )
        if oversized_nodes.isEmpty():
            break
        mask_expr = f"IF(crowd IS NULL, mask, shiftleft(-1L, {_BITS - depth}))"
        members = with_columns(
            join_lookup(members, oversized_nodes, ["node"], "left"),
            parent="node",
            mask=mask_expr,
        )
        members = settle(
            members.selectExpr(
                "fingerprint", "fingerprint & mask AS node", "mask", "parent"
            )
        )
        children = members.select("parent", "node", "mask").distinct()
        for side in ("left", "right"):
            side_children = children.selectExpr(
                f"parent AS {side}", f"node AS {side}_child", f"mask AS {side}_mask"
            )
            pairs = pairs.join(side_children, side)
        within_distance = f"bit_count((left_child ^ right_child) & left_mask & right_mask) <= {max_distance}"
        pairs = pairs.filter(f"left_child <= right_child AND {within_distance}")
        pairs = settle(pairs.selectExpr("left_child AS left", "right_child AS right"))
    return members, pairs


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, leaf_rows: int = MAX_LEAF_ROWS
) -> DataFrame:
    """Return edges (`source`, `target`) with the same connected components as all pairs within `max_distance` bits.

    The input has a single `fingerprint` column and is deduplicated first. Each task handles at most two
    nodes of `leaf_rows` rows at a time and returns a forest, so dense clusters never emit all their pairs.
    """
    members, pairs = _partition_trie(fingerprints, max_distance, leaf_rows)
    leaves = members.groupBy("node").agg(
        sort_array(collect_list("fingerprint")).alias("members")
    )
    paired_leaves = join_lookup(
        with_columns(pairs, node="explode(array_distinct(array(left, right)))"),
        leaves,
        ["node"],
    )
    paired_leaves = paired_leaves.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "left", "right"
    )
    by_pair = paired_leaves.groupBy("left", "right")
    return by_pair.applyInArrow(
        lambda pair: _spanning_forest(pair, max_distance), "source LONG, target LONG"
    )
