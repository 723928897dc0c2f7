"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
EMBEDDINGS_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>, label INT"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "row key_id key_text tag word size origin fingerprint group id vector block lines kept dropped result a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold_case(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "an",
        "Bel",
        "cor",
        "dé",
        "en",
        "fu",
        "gri",
        "ho",
        "ing",
        "ju",
        "ka",
        "lo",
        "mü",
        "ne",
        "波",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    records = [
        (doc_id, text, None, *(source or ["web"]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "One"),
    (904, "\nTwo  WORDS\t"),
    (905, "É İ  x\x1c \x00 \x85 🌊🌊 ▁under <|endoftext|> it's  \n\n 12345"),
    (906, random_text(906, 60)),
    (906, random_text(906, 60)),
    (907, random_text(907, 50)),
    (907, random_text(1907, 50)),
    (None, random_text(908, 40)),
    (None, random_text(909, 40)),
    (-1, "x" * 3000),
    (2**62, random_text(910, 30_000)),
]


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, even if they contain nulls."""
    return sorted(map(tuple, rows), key=repr)
