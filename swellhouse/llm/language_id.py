"""Language identification from averaged embeddings of hashed subwords (Joulin et al., 2017).

Subwords are the character n-grams (n = 1 to 4) of a lower-cased word, including its boundaries. Each is
hashed to a row of an embedding table. A text is represented by the mean of its subword embeddings, and
a linear softmax classifier predicts the language from that mean.

Training uses stochastic gradient descent with parameter mixing (McDonald et al., 2010): in every epoch
each shard of the examples starts from the same model, and Spark averages their updates. A holdout set
then calibrates the softmax temperature by text length, so that a score is the probability that the
prediction is correct and low-confidence predictions can be rejected at a known risk.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    expr,
    isnotnull,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

from swellhouse.llm.arrays import (
    to_list_array,
    iter_batch_chunks,
    code_points,
    parent_indices,
    split_words,
    iter_text_chunks,
)
from swellhouse.llm.corpus import WORD, sanitize_text, settle
from swellhouse.operators.frames import (
    cached,
    with_columns,
    with_columns_evaluated_once,
)
from swellhouse.operators.keyed import deduplicate_by_key, get_top_n_per_key
from swellhouse.session import get_shuffle_partitions

UNDETERMINED = "und"

# Excerpt lengths in words. Each sampled text is augmented with excerpts, since short texts are hardest to classify.
_EXCERPT_WORDS = (1, 2, 3, 6, 20)
_HOLDOUT_INTERVAL = 5

# Search grid for a model's `sharpness` and `half_length`.
_TEMPERATURE_GRID = list(
    product(2 ** np.arange(-2, 5, 0.25), [0.0, *2.0 ** np.arange(1, 10)])
)

_WORD_SEPARATOR_PATTERN = r"(?:^|[^\pL\pM])\PL*"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a language identification model."""

    max_texts: int = 2000
    """Maximum number of distinct texts per language, sampled by hash."""
    buckets: int = 1 << 17
    dimensions: int = 16
    epochs: int = 4
    learning_rate: float = 0.2
    shard_texts: int = 1000
    """Approximate number of texts per training shard."""
    seed: int = 0


def _hash_subwords(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every subword in `texts`."""
    words = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WORD_SEPARATOR_PATTERN, " "
    )
    chars, lengths = code_points(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    text_idx = parent_indices(lengths)
    is_letter = chars != ord(" ")
    within_word_masks = (
        is_letter,
        is_letter[:-1] | is_letter[1:],
        is_letter[1:-1],
        is_letter[1:-2] & is_letter[2:-1],
    )

    hashes = np.ones(len(chars) + 1, np.uint64)
    subwords = []
    for offset, mask in enumerate(within_word_masks):
        hashes = (hashes[:-1] ^ chars[offset:]) * _HASH_MULTIPLIER
        subwords.append(
            [
                text_idx[: len(mask)][mask],
                ((hashes[mask] >> 32) * num_buckets >> 32).astype(np.int64),
            ]
        )
    return tuple(np.hstack(subwords))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _calibrated_log_probs(
    logits: np.ndarray, subword_counts: np.ndarray, sharpness: float, half_length: float
) -> np.ndarray:
    """Return log-probabilities, scaling down the logits of short texts because a mean of few embeddings is noisy."""
    return _log_softmax(
        logits
        * (sharpness * subword_counts / np.maximum(subword_counts + half_length, 1))[
            :, None
        ]
    )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A classifier with one embedding per bucket and one row of softmax weights per language, regardless of corpus size."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    """The inverse temperature for a very long text."""
    half_length: float = 0.0
    """The number of subwords at which the inverse temperature is half of `sharpness`."""

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language logits and subword count. Every distinct word is embedded only once."""
        words, word_counts = split_words(texts)
        words, text_idx = words.dictionary_encode(), parent_indices(word_counts)
        word_ids, (
            subword_word_ids,
            buckets,
        ) = words.indices.to_numpy(), _hash_subwords(
            words.dictionary, len(self.embeddings)
        )

        def sum_per_text(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(
                text_idx,
                np.bincount(subword_word_ids, values, len(words.dictionary))[word_ids],
                len(texts),
            )

        subword_counts = sum_per_text(None)
        embedding_sums = np.column_stack(
            [sum_per_text(dimension.take(buckets)) for dimension in self.embeddings.T]
        )
        return (
            embedding_sums / np.maximum(subword_counts, 1)[:, None] @ self.weights.T,
            subword_counts,
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its calibrated probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        logits, subword_counts = self.logits(texts)
        probs = np.exp(
            _calibrated_log_probs(
                logits, subword_counts, self.sharpness, self.half_length
            )
        )
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        return np.where(subword_counts > 0, predictions, UNDETERMINED), np.where(
            subword_counts > 0, probs.max(axis=1), 0.0
        )


def identify_language(
    text: Column | str, model: LanguageModel, max_risk: float = 0.1
) -> Column:
    """Return a struct of the predicted `language`, its calibrated probability `score`, and an `accepted` flag.

    A prediction is rejected if its error probability exceeds `max_risk`, e.g. for a word shared by several
    languages or a script not seen in training. Ties go to the language that sorts first. The result is
    `und` with score 0 if the text is null, empty or has no letters, or if the model has no languages.
    Texts are never truncated. The result depends only on the text, so duplicate rows get the same score,
    other columns cannot conflict, and empty input produces empty output.
    """

    @arrow_udf("STRUCT<language: STRING, score: DOUBLE, accepted: BOOLEAN>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (chunk for texts in batches for chunk in iter_text_chunks(texts)):
            language, score = model.predict(chunk)
            fields = [
                pa.array(language, pa.string()),
                pa.array(score),
                pa.array(1 - score <= max_risk),
            ]
            yield pa.StructArray.from_arrays(fields, ["language", "score", "accepted"])

    return identify(sanitize_text(text))


def fit_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, using at most `config.max_texts` texts per language.

    A fifth of the sample is held out for calibration. Rows with a null language or without letters are
    ignored, as are all other columns; texts are deduplicated per language. Without usable rows the
    model has no languages. The sample does not depend on row order or partitioning.
    """
    labelled = documents.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    labelled = with_columns(
        labelled.filter(isnotnull("lang") & col("text").rlike(r"\p{L}")),
        lot=shiftrightunsigned(xxhash64(lit(config.seed), "text"), 11) / 2**53,
    )
    text_counts = dict(
        sorted(labelled.groupBy("lang").agg(approx_count_distinct("lot")).collect())
    )
    weights = np.random.default_rng(config.seed).standard_normal(
        (len(text_counts), config.dimensions), np.float32
    )
    # Initialise embeddings to zero so that subwords not seen in training do not favour any language.
    model = LanguageModel(
        tuple(text_counts),
        np.zeros((config.buckets, config.dimensions), np.float32),
        weights,
    )
    if not text_counts:
        return model

    sample = _sample_per_language(labelled, text_counts, config.max_texts)
    num_shards = math.ceil(sample.count() / config.shard_texts)
    sample = with_columns(
        sample,
        shard=f"pmod(xxhash64(lot), {num_shards})",
        held_back=f"rank % {_HOLDOUT_INTERVAL} = 0",
    )
    sharded = sample.repartition(
        get_shuffle_partitions(documents.sparkSession), "shard"
    ).sortWithinPartitions("shard")
    examples = _with_excerpts(sharded)
    train_features = (
        examples.filter("NOT held_back")
        .withColumn("bag", _bag_of_subwords("text", config.buckets))
        .drop("text")
    )
    with cached(train_features):
        for epoch in range(config.epochs):
            model = _train_averaged_epoch(
                model,
                train_features,
                num_shards,
                config.learning_rate * (1 - epoch / config.epochs),
                epoch,
            )
    return _calibrate_temperature(model, examples.filter("held_back"))


def _sample_per_language(
    labelled: DataFrame, text_counts: dict[str, int], max_texts: int
) -> DataFrame:
    """Sample each language's distinct texts with the lowest hash (`lot`), adding their `rank` and numeric `label`.

    Rows are pre-filtered by a hash threshold, which keeps the shuffle small even for the largest language.
    """
    thresholds = [(1.25 * max_texts + 50) / count for count in text_counts.values()]
    indexed = with_columns(
        labelled,
        label=array_position(lit(list(text_counts)), col("lang")).cast("int") - 1,
    )
    candidates = indexed.filter(col("lot") <= lit(thresholds)[col("label")]).drop(
        "lang"
    )
    return settle(
        get_top_n_per_key(
            deduplicate_by_key(candidates, ["label", "lot"]),
            ["label"],
            ["lot"],
            max_texts,
            "rank",
        )
    )


def _with_excerpts(sample: DataFrame) -> DataFrame:
    """Explode each text into the full text and excerpts at hash-based offsets, each with a hashed sort key `order`."""
    excerpt_exprs = ", ".join(
        f"array_join(slice(words, 1 + pmod(hash(lot, {length}), size(words)), {length}), ' ')"
        for length in _EXCERPT_WORDS
    )
    tokenized = with_columns_evaluated_once(
        sample, words=regexp_extract_all("text", lit(WORD), 0)
    )
    examples = tokenized.selectExpr(
        "shard",
        "held_back",
        "label",
        "lot",
        f"explode(array(text, {excerpt_exprs})) AS text",
    )
    return with_columns(examples, order="xxhash64(lot, label, length(text))").drop(
        "lot"
    )


def _bag_of_subwords(text: str, num_buckets: int) -> Column:
    """Return a struct of a text's distinct subword `buckets` and their relative frequencies (`shares`)."""

    @arrow_udf("STRUCT<buckets: ARRAY<INT>, shares: ARRAY<FLOAT>>")
    def bag_of_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (chunk for texts in batches for chunk in iter_text_chunks(texts)):
            text_idx, buckets = _hash_subwords(chunk, num_buckets)
            flat_indices, counts = np.unique(
                text_idx * num_buckets + buckets, return_counts=True
            )
            frequencies = counts / np.bincount(text_idx)[flat_indices // num_buckets]
            bag_sizes = np.bincount(flat_indices // num_buckets, minlength=len(chunk))
            fields = [
                to_list_array((flat_indices % num_buckets).astype(np.int32), bag_sizes),
                to_list_array(frequencies.astype(np.float32), bag_sizes),
            ]
            yield pa.StructArray.from_arrays(fields, ["buckets", "shares"])

    return bag_of_subwords(text)


def _run_sgd(
    parameters: np.ndarray,
    num_languages: int,
    shard: pa.Table,
    learning_rate: float,
    epoch: int,
) -> np.ndarray:
    """Run one SGD step on the cross-entropy loss of each example in a shard and return the updated parameters."""
    parameters, shard = parameters.copy(), shard.sort_by("order")
    weights = parameters[:num_languages]
    embeddings = parameters[num_languages:]
    labels, (all_buckets, all_frequencies) = shard["label"].to_numpy(), (
        field.to_numpy() for field in shard["bag"].flatten()
    )
    for example_idx in np.random.default_rng(epoch).permutation(len(labels)):
        buckets = all_buckets[example_idx]
        frequencies = all_frequencies[example_idx]
        if len(buckets):
            subword_embeddings = embeddings[buckets]
            mean_embedding = frequencies @ subword_embeddings
            error = np.exp(_log_softmax(weights @ mean_embedding))
            error[labels[example_idx]] -= 1
            # Divide by the L2 norm; otherwise a long text's many small frequencies would barely update its mean embedding.
            embeddings[buckets] = subword_embeddings - np.outer(
                frequencies,
                learning_rate / np.linalg.norm(frequencies) * error @ weights,
            )
            weights -= learning_rate * np.outer(error, mean_embedding)
    return parameters


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per shard. The partition must be sorted by `shard`."""
    shard_batches = (
        batch.filter(pc.equal(batch["shard"], shard))
        for batch in batches
        for shard in batch["shard"].unique()
    )
    return (
        pa.Table.from_batches(list(group))
        for _, group in groupby(
            shard_batches, key=lambda batch: batch["shard"][0].as_py()
        )
    )


def _train_averaged_epoch(
    model: LanguageModel,
    train_features: DataFrame,
    num_shards: int,
    learning_rate: float,
    epoch: int,
) -> LanguageModel:
    """Train each shard for one epoch and average the updates. Examples are not shuffled; only summed updates reach the driver."""
    initial_params = np.vstack([model.weights, model.embeddings])
    num_languages = len(model.languages)
    delta_columns = [
        f"change_{dimension}" for dimension in range(initial_params.shape[1])
    ]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            deltas = (
                _run_sgd(initial_params, num_languages, shard, learning_rate, epoch)
                - initial_params
            )
            updated_rows = np.flatnonzero(deltas.any(axis=1))
            yield pa.record_batch(
                [updated_rows, *deltas[updated_rows].T], ["row", *delta_columns]
            )

    deltas = train_features.mapInArrow(
        train_partition,
        ", ".join(["row LONG", *(f"{name} FLOAT" for name in delta_columns)]),
    )
    total_deltas = settle(
        deltas.groupBy("row").agg(
            *(F.sum(name).cast("float").alias(name) for name in delta_columns)
        )
    )
    updated_rows, *delta_sums = (
        column.to_numpy() for column in total_deltas.toArrow().columns
    )
    averaged_params = initial_params.copy()
    averaged_params[updated_rows] += np.column_stack(delta_sums) / num_shards
    return replace(
        model,
        weights=averaged_params[:num_languages],
        embeddings=np.asfortranarray(averaged_params[num_languages:]),
    )


def _calibrate_temperature(model: LanguageModel, holdout: DataFrame) -> LanguageModel:
    """Return the model with the temperature that maximises the holdout likelihood, found by grid search.

    A weak prior keeps `sharpness` near 1 when the examples are too few or too easy to classify.
    """

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches):
            logits_and_counts, label_idx = model.logits(chunk["text"]), (
                np.arange(len(chunk)),
                chunk["label"].to_numpy(),
            )
            losses = [
                -_calibrated_log_probs(*logits_and_counts, *temperature)[
                    label_idx
                ].sum()
                for temperature in _TEMPERATURE_GRID
            ]
            yield pa.record_batch(
                [*np.transpose(_TEMPERATURE_GRID), losses],
                ["sharpness", "half_length", "loss"],
            )

    partial_losses = holdout.select("label", "text").mapInArrow(
        compute_losses, "sharpness DOUBLE, half_length DOUBLE, loss DOUBLE"
    )
    total_losses = partial_losses.groupBy("sharpness", "half_length").agg(
        expr("sum(loss) + pow(ln(sharpness), 2) / 2 AS loss")
    )
    best = total_losses.orderBy(F.round("loss", 6), "sharpness", "half_length").first()
    return (
        replace(model, sharpness=best.sharpness, half_length=best.half_length)
        if best
        else model
    )
