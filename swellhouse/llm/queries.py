"""Queries that run the operators with production parameters on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from swellhouse.llm import byte_bpe, lattice_lm, mixing, simhash, toxicity
from swellhouse.llm.conversation_trie import NODE_KEY, PrefixTrie
from swellhouse.llm.corpus import use_small_arrow_batches
from swellhouse.llm.embedding_dedup import find_near_duplicate_vectors
from swellhouse.llm.language_id import fit_language_model, identify_language
from swellhouse.llm.line_dedup import boilerplate_report
from swellhouse.llm.prefix_forest import SearchConfig, nearest_neighbours
from swellhouse.llm.substring_dedup import remove_repeated_substrings
from swellhouse.llm.token_counts import count_tokens
from swellhouse.llm.vocabulary import PIECE_MODEL, Vocabulary, get_tokenizer_path
from swellhouse.operators.frames import repartition_for_parsing

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_CONFIG = mixing.MixConfig(volume=1.5, max_epochs=2)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_arrow_batches(spark)
    return repartition_for_parsing(_read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _load_vocabulary(tokenizer_dir: str | None) -> Vocabulary:
    return Vocabulary.from_sentencepiece(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels in `data_dir`, holding out 25%."""
    train_labels = _read_table(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    return toxicity.fit_toxicity(
        _read_table(spark, data_dir, "documents"), train_labels
    )


def plan_standard_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mixing.plan_mix(
        documents, mixing.build_cyclic_weights(documents, SOURCE_WEIGHTS), MIX_CONFIG
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, kept: Sequence[str] = ()
) -> DataFrame:
    """Return each row's `token_ids`, token count, and SHA-256 digests of the ids and the decoded text."""
    tokenizer = byte_bpe.ByteBpe.from_file(
        get_tokenizer_path(byte_bpe.RANKS_FILE, tokenizer_dir)
    )
    return documents.select(
        "doc_id", *kept, byte_bpe.round_trip("text", tokenizer).alias("trip")
    ).selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) AS n_tokens",
        "sha2(trip.packed, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
        "trip.ids AS token_ids",
        *kept,
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with a digest of the conversations that end at it."""
    nodes = trie.nodes.join(trie.end_digests(), NODE_KEY, "left")
    digest = "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256"
    return nodes.selectExpr(*trie.nodes.drop("n_ends").columns, digest, "n_ends")


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a subword model trained on 90% of the documents."""
    return lattice_lm.score_documents(
        _read_documents(spark, data_dir),
        _load_vocabulary(tokenizer_dir),
        _in_fold(0, 10),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text, for verifying the BPE round trip."""
    return tokenize_documents(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments in the standard mix."""
    return plan_standard_mix(_read_documents(spark, data_dir)).summary()


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(
        _read_documents(spark, data_dir), _load_vocabulary(tokenizer_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the clauses that contributed to it."""
    result = toxicity.toxicity("text", toxicity_model(spark, data_dir))
    scored = _read_documents(spark, data_dir).select(
        "doc_id", _in_fold(2, 4).alias("held_out"), result.alias("verdict")
    )
    predicted = (
        (col("verdict.score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", "held_out", "verdict.score", predicted, "verdict.clauses"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and return each document's word counts and a digest of the remaining text."""
    cleaned = remove_repeated_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and report which lines were removed."""
    return boilerplate_report(_read_documents(spark, data_dir).select("doc_id", "text"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and are connected by cosine similarities of at least 0.93."""
    return find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours in the full table for each embedding whose id is divisible by 50."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"), embeddings, SearchConfig(count=5)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group at a maximum Hamming distance of 2."""
    groups = simhash.near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    held_out = _in_fold(0, 5)
    documents = _read_documents(spark, data_dir)
    model = fit_language_model(
        _read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = documents.select(
        "doc_id",
        held_out.alias("held_out"),
        identify_language("text", model).alias("guess"),
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "guess.language AS lang_pred",
        "guess.score",
        "guess.accepted",
    )
