"""Build a prefix trie of conversations using vertical bitmaps.

Conversations are sharded by id range. Each shard builds an inverted index from (position, turn) to
a bitset of the conversations with that turn at that position. A depth-first search intersects each
node's bitset with these postings to find its children, their popcounts and the conversations ending there.

A node's 128-bit hash is the XOR of the (position, turn) hashes on its path. It is identical across
shards, so Spark can aggregate partial nodes by hash. This limits skew: a prefix shared by a third of
all conversations yields one small partial node per shard. Very long conversations are split into
segments, each resuming the search at the node where the previous one stopped. Texts are hashed on read.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    explode,
    expr,
    lead,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from swellhouse.llm.arrays import offsets, chunk_slices
from swellhouse.llm.corpus import sanitize_text, settle
from swellhouse.operators.frames import with_columns, union_all
from swellhouse.operators.series import (
    SeriesMax,
    Next,
    Previous,
    Series,
    SumAfter,
    SumBefore,
    get_max_group_size,
)

SHARD_TURNS = 1 << 14
SEGMENT_TURNS = 1 << 12

NODE_KEY = ["conv_id", "depth"]

_PARTIAL_NODE_SCHEMA = pa.schema(
    dict.fromkeys(("high", "low", "depth", "length", "first", "popcount"), pa.int64())
    | dict.fromkeys(("members", "ends"), pa.list_(pa.int64()))
)
_DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)
        for chunk in batched(rows, SHARD_TURNS)
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by `depth` and the minimum `conv_id` of their members."""

    nodes: DataFrame
    """One row per node: `parent_conv_id`, member count `n_convs`, `n_children`, subtree leaf count `n_leaves`,
    code points saved by prefix sharing in the subtree (`saved_tokens`), and conversations ending here (`n_ends`)."""
    ends: DataFrame
    """The `conv_ids` ending at each node, as ascending lists of bounded size with non-overlapping ranges."""

    def with_last_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the `role` and `text` of their last turn (null for the root)."""
        return self.nodes.join(
            _assign_depths(_hash_turns(turns))[0].select(*NODE_KEY, "role", "text"),
            NODE_KEY,
            "left",
        )

    def end_digests(self) -> DataFrame:
        """Compute `ends_sha256` per terminal node from the ascending, comma-joined ids that end there.

        The id lists are hashed incrementally, so no task holds all of a node's ids in memory.
        """

        def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            rows = (
                row
                for batch in batches
                for row in zip(*batch.to_pydict().values(), strict=True)
            )
            for node_key, node_rows in groupby(rows, key=lambda row: row[:2]):
                digest = sha256(next(node_rows)[-1].encode())
                for *_, ids in node_rows:
                    digest.update(f",{ids}".encode())
                yield *node_key, digest.hexdigest()

        sorted_ends = self.ends.repartition(*NODE_KEY).sortWithinPartitions(
            *NODE_KEY, col("conv_ids")[0]
        )
        id_lists = sorted_ends.selectExpr(
            *NODE_KEY, "array_join(CAST(conv_ids AS ARRAY<STRING>), ',') AS ids"
        )
        return id_lists.mapInArrow(
            lambda batches: _to_record_batches(iter_digests(batches), _DIGEST_SCHEMA),
            from_arrow_schema(_DIGEST_SCHEMA),
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
    stretch_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build a trie of all distinct conversation prefixes in `turns` (`conv_id`, `turn`, `role`, `text`).

    The root has depth 0 and no text. `conversations` may supply additional `conv_id` values, which end at
    the root if they have no turns. The two size limits bound task memory and do not affect the result.

    Turns are ordered by `turn`, nulls first. Ties are broken by a hash of role and text so that identical
    conversations sort identically. Duplicate rows count as additional turns. A null role or text is treated
    as empty, texts are never truncated, rows with a null `conv_id` are dropped, and other columns are ignored.
    If there are no conversations, the trie has no nodes, not even a root.
    """
    hashed_turns = settle(_hash_turns(turns).drop("role", "text"))
    turns_with_depth, max_group_size = _assign_depths(hashed_turns, conversations)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(
                batch["turns"].value_lengths().to_numpy(), shard_turns
            )
        )
        return _to_record_batches(
            (partial_node for shard in shards for partial_node in _search_shard(shard)),
            _PARTIAL_NODE_SCHEMA,
        )

    sort_cols = ("stretch", "conv_id")
    segments = (
        _split_into_segments(turns_with_depth, stretch_turns)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    partial_nodes = _with_node_totals(
        settle(
            segments.mapInArrow(
                search_partition, from_arrow_schema(_PARTIAL_NODE_SCHEMA)
            )
        )
    )
    ends = partial_nodes.where("size(ends) > 0").selectExpr(
        *NODE_KEY, "ends AS conv_ids"
    )
    return PrefixTrie(_aggregate_subtrees(partial_nodes, max_group_size), ends)


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Sanitize each turn and add its `length` and the `high` and `low` halves of its hash."""
    role = sanitize_text("role").alias("role")
    text = sanitize_text("text").alias("text")
    sanitized = turns.select(col("conv_id").cast("long"), "turn", role, text).where(
        "conv_id IS NOT NULL"
    )
    return with_columns(
        sanitized,
        is_turn="true",
        length="bigint(length(text))",
        high="xxhash64(role, text)",
        low="xxhash64(1, text, role)",
    )


def _assign_depths(
    hashed_turns: DataFrame, conversations: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Return the turns with their `depth`, plus a depth-0 root row per conversation, and the maximum group size."""
    ids = union_all(
        df.select(col("conv_id").cast("long"))
        for df in (hashed_turns, conversations)
        if df is not None
    )
    roots = with_columns(
        ids.dropna().distinct(), is_turn="false", length="0L", high="0L", low="0L"
    )
    series = Series(
        ["conv_id"],
        ["is_turn", "turn", "high", "low"],
        get_max_group_size(hashed_turns, ["conv_id"]) + 1,
    )
    return (
        series.scan(union_all([hashed_turns, roots]), depth=SumBefore("1L")),
        series.longest,
    )


def _split_into_segments(turns_with_depth: DataFrame, stretch_turns: int) -> DataFrame:
    """Return one row per conversation segment (`stretch`) with its `turns`, parent node hash and `is_last` flag."""
    hash_cols = ("high", "low")
    rehashed = with_columns(
        turns_with_depth, **{name: f"xxhash64(depth, {name})" for name in hash_cols}
    )
    segments = rehashed.groupBy(
        "conv_id", expr(f"depth DIV {stretch_turns} AS stretch")
    ).agg(
        sort_array(collect_list(struct("depth", *hash_cols, "length"))).alias("turns"),
        *(bit_xor(name).alias(name) for name in hash_cols),
    )
    running_window = Window.partitionBy("conv_id").orderBy("stretch")
    parent_hash = {
        name: bit_xor(name).over(running_window).bitwiseXOR(col(name))
        for name in hash_cols
    }
    return segments.withColumns(
        {**parent_hash, "is_last": lead("stretch").over(running_window).isNull()}
    )


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        lowest_bit = bitset & -bitset
        yield lowest_bit.bit_length() - 1
        bitset ^= lowest_bit


def _search_shard(shard: pa.RecordBatch) -> Iterator[tuple]:
    """Yield a `_PARTIAL_NODE_SCHEMA` row per node the shard's segments reach. Bit `i` of a bitset is shard row `i`."""
    ids, highs, lows, is_last = (
        shard[name].to_pylist() for name in ("conv_id", "high", "low", "is_last")
    )
    flat_turns = list(
        zip(
            *(
                field.to_numpy().tolist()
                for field in shard["turns"].flatten().flatten()
            ),
            strict=True,
        )
    )
    turns = [
        flat_turns[start:end]
        for start, end in pairwise(offsets(shard["turns"].value_lengths().to_numpy()))
    ]

    postings = defaultdict(int)
    rows_by_parent = defaultdict(int)
    rows_by_last_position = defaultdict(int)
    for row, segment_turns in enumerate(turns):
        bit = 1 << row
        rows_by_parent[highs[row], lows[row]] |= bit
        rows_by_last_position[len(segment_turns) - 1] |= bit
        for position, turn in enumerate(segment_turns):
            postings[position, turn] |= bit

    # Each stack entry is (parent hash, next position, members not yet assigned to a child).
    stack = [
        (parent_hash, 0, members) for parent_hash, members in rows_by_parent.items()
    ]
    while stack:
        parent_hash, position, unassigned = stack.pop()
        depth, high, low, length = turn = turns[next(_iter_set_bits(unassigned))][
            position
        ]
        child_hash, child_bits = (
            parent_hash[0] ^ high,
            parent_hash[1] ^ low,
        ), unassigned & postings[position, turn]
        finished, members = child_bits & rows_by_last_position[position], [
            ids[row] for row in _iter_set_bits(child_bits)
        ]
        ends = [ids[row] for row in _iter_set_bits(finished) if is_last[row]]
        yield *child_hash, depth, length, members[
            0
        ], child_bits.bit_count(), members, ends
        if siblings := unassigned ^ child_bits:
            stack.append((parent_hash, position, siblings))
        if continuing := child_bits ^ finished:
            stack.append((child_hash, position + 1, continuing))


def _with_node_totals(partial_nodes: DataFrame) -> DataFrame:
    """Add node-level `conv_id`, `n_convs` and `n_ends`. Only counts are shuffled by node, never the id lists."""
    node_window = Window.partitionBy("high", "low")
    totals = with_columns(partial_nodes, n_ends="size(ends)").select(
        "first",
        "depth",
        F.min("first").over(node_window).alias("conv_id"),
        F.sum("popcount").over(node_window).alias("n_convs"),
        F.sum("n_ends").over(node_window).alias("n_ends"),
    )
    return settle(
        partial_nodes.drop("high", "low", "popcount")
        .join(totals.hint("merge"), ["first", "depth"])
        .drop("first")
    )


def _aggregate_subtrees(partial_nodes: DataFrame, max_group_size: int) -> DataFrame:
    """Compute each node's subtree totals in a single pass, regardless of trie depth.

    A subtree is the union of its members' remaining paths, so each member contributes from its own path: a
    child or leaf where it has the minimum id, and otherwise the turn's length, since that turn is shared.
    """
    node_members = with_columns(
        partial_nodes.select(
            *NODE_KEY, "length", "n_convs", "n_ends", explode("members").alias("member")
        ),
        saved="IF(member = conv_id, 0, length)",
    )
    node_members = Series(["member"], ["depth"], max_group_size).scan(
        node_members,
        parent_conv_id=Previous("conv_id"),
        child_conv_id=Next("conv_id"),
        leads_leaf=SeriesMax("member = conv_id AND n_ends = n_convs"),
        saved_below=SumAfter("saved"),
    )
    return node_members.groupBy(*NODE_KEY, "parent_conv_id", "n_convs").agg(
        expr("count_if(child_conv_id = member) AS n_children"),
        expr("count_if(leads_leaf) AS n_leaves"),
        expr("sum(saved + saved_below) AS saved_tokens"),
        expr("max(n_ends) AS n_ends"),
    )
