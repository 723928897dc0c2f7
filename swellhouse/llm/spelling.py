"""Group rare spelling variants under much more frequent words at edit distance 1."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    when,
)

from swellhouse.llm.corpus import sanitize_text, settle
from swellhouse.llm.frequency_trie import MAX_NODE_LETTERS, find_similar_words
from swellhouse.operators.frames import with_columns, union_all

# Matches ASCII and Latin-1 letters.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

MIN_LENGTH = 7


def extract_words(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    letter_pattern: str = LETTER_PATTERN,
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` letters, with A-Z lower-cased.

    Texts are never truncated, and null or empty texts produce no words. Duplicate rows are each
    processed, and other columns are ignored.
    """
    matches = regexp_extract_all(
        sanitize_text(), lit(f"{letter_pattern}{{{max(min_length, 1)},}}"), 0
    )
    ascii_lower_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    return documents.select("doc_id", explode(matches).alias("run")).selectExpr(
        "doc_id",
        f"IF(length(run) = octet_length(run), lower(run), {ascii_lower_expr}) AS word",
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    dominance: float = 10,
    node_letters: int = MAX_NODE_LETTERS,
) -> DataFrame:
    """Group spelling variants among `word` values with at least `min_length` code points and `min_count` occurrences.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution. A word's
    `form` is its most frequent neighbour, with ties broken by code point order, or null if no neighbour is at
    least `dominance` times as frequent. Following `form` links transitively gives the `root`, which identifies the group.

    Returns one row per word: `word`, `form`, `root`, its count `n`, its neighbour count `n_near`, and `form_n`.
    Words may be arbitrarily long and contain any characters. Null words, empty words and other columns are
    ignored. Each duplicate row counts as an occurrence, and empty input produces an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be commoner than its variants, or two words could be each other's form."
        )
    eligible = occurrences.select(sanitize_text("word").alias("word")).filter(
        length("word") >= max(min_length, 1)
    )
    word_counts = settle(
        eligible.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    merged = (
        union_all([word_counts, find_similar_words(word_counts, node_letters)])
        .groupBy("word")
        .agg(
            expr("max(n) AS n"),
            expr("zeroifnull(sum(n_near)) AS n_near"),
            expr(
                "min(struct(-near_n, near, near_n)) FILTER (WHERE near IS NOT NULL) AS best"
            ),
        )
    )
    thresholded = with_columns(
        merged, best=when(col("best.near_n") >= dominance * col("n"), col("best"))
    )
    variants = settle(
        thresholded.selectExpr(
            "word", "best.near AS form", "n", "n_near", "best.near_n AS form_n"
        )
    )
    return variants.join(_resolve_roots(variants), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` with a `form` by pointer jumping, doubling the distance covered each iteration."""
    roots = variants.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = roots.selectExpr("word AS root", "root AS further")
        if roots.join(next_hops, "root", "left_semi").isEmpty():
            return roots
        roots = settle(
            roots.join(next_hops, "root", "left").selectExpr(
                "word", "coalesce(further, root) AS root"
            )
        )
