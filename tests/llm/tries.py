"""Reference implementation of the conversation prefix trie."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from hashlib import sha256


def reference_trie(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Build the expected trie report rows from each conversation's (role, text) turns."""
    conv_ids_by_node = defaultdict(list)
    child_stats_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)

    rows = []
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, child_stats = conv_ids_by_node[node], child_stats_by_node[node]
        leaf_count = sum(count for count, _ in child_stats) or 1
        saved_chars = sum(chars for _, chars in child_stats) + (
            (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
        )
        terminal_ids = [
            conv_id for conv_id in conv_ids if len(conversations[conv_id]) == len(node)
        ]
        digest = sha256(",".join(map(str, terminal_ids)).encode()).hexdigest()
        parent_id = conv_ids_by_node[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                len(conv_ids),
                len(child_stats),
                leaf_count,
                saved_chars,
                digest,
                len(terminal_ids),
            )
        )
        child_stats_by_node[node[:-1]].append((leaf_count, saved_chars))
    return sorted(rows)
