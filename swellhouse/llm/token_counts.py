"""Per-document token counts for a unigram tokenizer, computed without materializing the tokens.

A pre-token is a word with a leading space, and its tokens are its most probable segmentation. The best
score of a prefix does not depend on its suffix, so the distinct pre-tokens are inserted into a trie and
the Viterbi forward step runs once per trie node instead of once per byte of the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from swellhouse.llm.arrays import iter_batch_chunks, offsets
from swellhouse.llm.corpus import sanitize_text, settle
from swellhouse.llm.vocabulary import NOWHERE, ROOT, Vocabulary, encode_word_bytes
from swellhouse.llm.word_tables import count_words, sum_word_measures
from swellhouse.session import get_shuffle_partitions


def _iter_trie_levels(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Build a trie from sorted pre-tokens, one level at a time.

    For each level, yields the nodes' parents and bytes, the indices of words ending there, and their terminal nodes.
    """
    data, lengths = encode_word_bytes(words)
    starts = offsets(lengths)
    active_indices = np.arange(len(words))
    nodes = np.zeros(len(words), np.int64)
    for depth in range(lengths.max()):
        arcs = nodes << 8 | data[starts[active_indices] + depth]
        is_new = np.concatenate([[True], arcs[1:] != arcs[:-1]])
        nodes = np.cumsum(is_new) - 1
        is_terminal = lengths[active_indices] == depth + 1
        yield arcs[is_new] >> 8, arcs[is_new] & 0xFF, active_indices[
            is_terminal
        ], nodes[is_terminal]
        active_indices = active_indices[~is_terminal]
        nodes = nodes[~is_terminal]


def best_segmentations(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of each word's best segmentation. Ties favor the shorter last piece.

    The state arrays have one row per trie node and one column per partially matched piece, latest start first.
    They hold the piece's node in the vocabulary trie, and the best score and token count at its start.
    """
    piece_scores = np.append(vocabulary.scores, -np.inf)
    states = np.array([[ROOT]])
    scores = np.array([[0.0]])
    counts = np.array([[0]])
    terminal_counts = np.zeros(len(words), np.int64)
    terminal_scores = np.zeros(len(words))
    for parents, node_bytes, word_indices, terminals in _iter_trie_levels(words):
        states = states[parents]
        scores = scores[parents]
        counts = counts[parents]
        node, column = np.nonzero(states != NOWHERE)
        states[node, column] = vocabulary.step(states[node, column], node_bytes[node])

        candidate_scores = scores + piece_scores[vocabulary.piece_at(states)]
        best_indices = np.arange(len(parents)), candidate_scores.argmax(axis=1)
        node_scores = candidate_scores[best_indices]
        node_counts = counts[best_indices] + 1
        terminal_counts[word_indices], terminal_scores[word_indices] = (
            node_counts[terminals],
            node_scores[terminals],
        )

        is_active = (states != NOWHERE).any(axis=0)
        states = np.column_stack([np.full(len(parents), ROOT), states[:, is_active]])
        scores = np.column_stack([node_scores, scores[:, is_active]])
        counts = np.column_stack([node_counts, counts[:, is_active]])
    return terminal_counts, terminal_scores


def build_pre_token_table(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `word` in the corpus with its `occurrences`, `n_tokens` and `log_probability`.

    Words are range-partitioned and sorted so that each task processes whole subtrees of the trie.
    """

    def segment_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches, "word"):
            counts, scores = best_segmentations(vocabulary, chunk["word"])
            yield chunk.append_column("n_tokens", pa.array(counts)).append_column(
                "log_probability", pa.array(scores)
            )

    words_df = count_words(
        documents_df.select(sanitize_text().alias("text"), lit(True).alias("counted"))
    )
    sorted_df = words_df.repartitionByRange(
        get_shuffle_partitions(documents_df.sparkSession), "word"
    ).sortWithinPartitions("word")
    return settle(
        sorted_df.mapInArrow(
            segment_words,
            "word STRING, occurrences LONG, n_tokens LONG, log_probability DOUBLE",
        )
    )


def count_tokens(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and the tokens' `log_probability` (natural log) for each input row.

    Whitespace only separates words, and out-of-vocabulary characters count as one token per byte. Null
    or empty text has no tokens. Null ids and duplicate rows get no special handling, and other columns
    are ignored. Texts are never truncated, and empty input produces empty output.
    """
    texts_df = documents_df.select(
        col("doc_id").alias("tag"), sanitize_text().alias("text")
    )
    totals_df = sum_word_measures(
        texts_df,
        build_pre_token_table(documents_df, vocabulary),
        ["n_tokens", "log_probability"],
    )
    return totals_df.selectExpr(
        "tag AS doc_id", "n_words", "bigint(n_tokens) AS n_tokens", "log_probability"
    )
