"""Pure-Python reference implementation of spelling variant grouping."""

from collections import defaultdict
from collections.abc import Mapping


def reference_spelling_groups(
    counts: Mapping[str, int],
    min_length: int = 7,
    min_count: int = 2,
    min_count_ratio: int = 10,
) -> list:
    word_counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in word_counts:
        for i in range(len(word)):
            deletion_index[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), variants in deletion_index.items():
        for word in variants:
            neighbors[word] |= variants - {word}
            if prefix + suffix in word_counts:
                neighbors[word].add(prefix + suffix)
                neighbors[prefix + suffix].add(word)

    top_neighbors = {
        word: min(others, key=lambda other: (-word_counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: other
        for word, other in top_neighbors.items()
        if word_counts[other] >= min_count_ratio * word_counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            word_counts.get(corrections.get(word)),
        )
        for word, n in word_counts.items()
    )
