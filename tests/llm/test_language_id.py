import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import explode, lit, rand

from swellhouse.llm import language_id, queries
from swellhouse.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_language,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns

# Synthetic languages. The first two share most of their syllables to make short texts ambiguous.
SYLLABLES = {
    "north": ["ka", "lo", "mi", "ten", "su", "var"],
    "south": ["ka", "lo", "mi", "ten", "su", "éo"],
    "east": ["波", "海", "風", "岸"],
}
SMALL_TRAINING_CONFIG = TrainingConfig(buckets=1 << 14, shard_texts=400)


def random_sentence(language: str, n_words: int, rng: random.Random) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_corpus(spark, seed: int, texts_per_language: int, lengths: range):
    rng = random.Random(seed)
    rows = [
        (lang, random_sentence(lang, rng.choice(lengths), rng))
        for lang in SYLLABLES
        for _ in range(texts_per_language)
    ]
    return spark.createDataFrame(rows, "lang STRING, text STRING").coalesce(3)


def predict_languages(df, model, **options):
    return df.select(
        "lang", identify_language("text", model, **options).alias("it")
    ).select("lang", "it.*")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_corpus(spark, 1, 500, range(1, 60)), SMALL_TRAINING_CONFIG
    )


def reference_logits(model, text: str) -> tuple[np.ndarray, int]:
    """Return the logits and subword count by explicitly looking up and averaging the subword embeddings."""
    words = [f" {word} " for word in regex.findall(r"\p{L}[\p{L}\p{M}]*", text.lower())]
    subwords = [
        word[start : start + size]
        for word in words
        for size in (1, 2, 3, 4)
        for start in range(len(word) - size + 1)
    ]
    vectors = []
    for subword in filter(str.strip, subwords):
        hash_value = 1
        for character in subword:
            hash_value = (hash_value ^ ord(character)) * 0x9E3779B97F4A7C15 % 2**64
        vectors.append(
            model.embeddings[(hash_value >> 32) * len(model.embeddings) >> 32]
        )
    return model.weights @ np.sum(vectors or [np.zeros(16)], axis=0, dtype=float) / max(
        len(vectors), 1
    ), len(vectors)


def test_logits_equal_weights_times_mean_subword_embedding(model):
    texts = [
        "Kalo, ÉO-mi42ten",
        "",
        "a",
        "波海 ka ka\tka\n",
        "12 ?!",
        "éo ́",
        "su" * 500,
    ]
    logits, subword_counts = model.logits(pa.array(texts))
    expected = [reference_logits(model, text) for text in texts]
    np.testing.assert_allclose(logits, [row for row, _ in expected], atol=1e-9)
    assert subword_counts.tolist() == [count for _, count in expected]


def test_scores_are_calibrated_and_accepted_predictions_respect_max_risk(spark, model):
    for lengths in (range(1, 3), range(3, 12)):
        predictions = predict_languages(
            make_corpus(spark, 2, 1000, lengths), model, max_risk=0.05
        ).toPandas()
        is_correct = predictions.lang == predictions.language
        assert predictions.score.mean() == pytest.approx(is_correct.mean(), abs=0.03)
        assert (
            is_correct[predictions.accepted].mean()
            >= 0.95
            > is_correct[~predictions.accepted].mean()
        )
    predictions = predict_languages(
        make_corpus(spark, 3, 100, range(80, 90)), model
    ).toPandas()
    assert (
        predictions.lang == predictions.language
    ).all() and predictions.accepted.all()


def test_rejects_unknown_script(spark, model):
    cyrillic_df = documents(
        spark, [(1, "Волны сегодня высокие и ветер дует с берега " * 20)]
    )
    (prediction,) = predict_languages(cyrillic_df, model).collect()
    assert prediction.language in SYLLABLES and not prediction.accepted


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = "kavar " * 1000 + "miéo " * 1_000_000
    df = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 🌊"), (2, mixed_language_text)]
        )
    )
    actual = df.select("doc_id", identify_language("text", model)).collect()
    predictions_by_id = {doc_id: tuple(prediction) for doc_id, prediction in actual}
    assert len(actual) == len(EDGE_CASE_ROWS) + 2
    assert {
        doc_id
        for doc_id, prediction in predictions_by_id.items()
        if prediction == ("und", 0.0, False)
    } == {1, 900, 901, 902}
    assert all(
        1 / 3 <= prediction.score <= 1
        for _, prediction in actual
        if prediction.language != "und"
    )
    assert predictions_by_id[2][0] == "south"
    assert (
        len({tuple(prediction) for doc_id, prediction in actual if doc_id == 906}) == 1
    )
    assert predict_languages(documents(spark, []), model).isEmpty()


def test_ties_resolve_to_first_language():
    uniform_model = language_id.LanguageModel(
        ("aa", "bb"), np.zeros((8, 2)), np.ones((2, 2))
    )
    language, score = uniform_model.predict(pa.array(["word"]))
    assert (language.tolist(), score.tolist()) == (["aa"], [0.5])


def test_training_sample_is_bounded_and_ignores_duplicates_nulls_and_partitioning(
    spark,
):
    config = TrainingConfig(max_texts=40, buckets=1 << 10, epochs=1)
    rare_df = spark.createDataFrame([("rare", "zzz qqq")], "lang STRING, text STRING")
    clean_df = make_corpus(spark, 4, 300, range(5, 9)).union(rare_df)
    invalid_df = spark.createDataFrame(
        [(None, "kalo"), ("digits", "123"), ("nothing", None)], clean_df.schema
    )
    noisy_df = with_conflicting_columns(
        clean_df.union(invalid_df).withColumn("copy", explode(lit([1, 2, 3])))
    ).repartition(5)
    clean_model = fit_language_model(clean_df, config)
    noisy_model = fit_language_model(noisy_df, config)
    assert (
        clean_model.languages
        == noisy_model.languages
        == ("east", "north", "rare", "south")
    )
    np.testing.assert_allclose(
        clean_model.embeddings, noisy_model.embeddings, atol=1e-6
    )

    keyed_df = clean_df.withColumn("lot", rand(1))
    sample_df = language_id._sample_per_language(
        keyed_df, {"east": 300, "north": 300, "rare": 1, "south": 300}, 40
    )
    assert sorted(map(tuple, sample_df.groupBy("label").count().collect())) == [
        (0, 40),
        (1, 40),
        (2, 1),
        (3, 40),
    ]


def test_model_trained_without_labels_predicts_undetermined(spark):
    unlabelled_df = documents(spark, [(1, "kalo mi")])
    for train_df in (unlabelled_df, unlabelled_df.limit(0)):
        assert predict_languages(
            unlabelled_df, fit_language_model(train_df, SMALL_TRAINING_CONFIG)
        ).first()[1:] == ("und", 0.0, False)


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.language_predictions(spark, data_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert len(predictions) == labels_df.count()
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.98
    assert held_out.accepted.mean() >= 0.95
