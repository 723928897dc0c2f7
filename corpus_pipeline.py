"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last
preserve the input columns, including any extra ones. Empty input produces empty output, and texts are
never truncated. Each operator documents how it handles nulls, empty texts, ties and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from swellhouse.llm import line_dedup, mixing, queries, simhash, toxicity
from swellhouse.llm.corpus import settle, use_small_arrow_batches
from swellhouse.operators.frames import repartition_for_parsing
from swellhouse.storage.scratch import run_with_scratch_cleanup

# Hamming distance between the SimHash fingerprints of texts that share about 85% of their shingles.
NEAR_DUPLICATE_MAX_BITS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below the toxicity threshold, using a model trained on the labels in `sf_dir`."""
    use_small_arrow_batches(spark)
    prediction = toxicity.toxicity("text", queries.toxicity_model(spark, sf_dir))
    return repartition_for_parsing(docs).filter(prediction.score < toxicity.THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate from all but the first document that contains it, and recompute `n_chars`.

    Keeping the first occurrence prevents an article with many near-duplicates from being removed entirely.
    Those near-duplicates also keep their lines, so the next stage can still detect them.
    """
    cleaned = line_dedup.drop_boilerplate(
        repartition_for_parsing(docs),
        keep_first=True,
        copy_bits=NEAR_DUPLICATE_MAX_BITS,
    )
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping one document per near-duplicate group."""
    use_small_arrow_batches(spark)
    return simhash.drop_near_duplicates(
        repartition_for_parsing(docs), shingle_words=3, max_distance=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents into shuffled shards according to the source mix. Upsampled copies keep their id."""
    return queries.plan_standard_mix(repartition_for_parsing(docs)).documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, including round-trip verification digests and its `shard` and `position` in the mix."""
    use_small_arrow_batches(spark)
    return queries.tokenize_documents(
        mixing.with_shard_positions(docs), kept=["shard", "position"]
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet to the shared directory.

    A stage's intermediate files are deleted as soon as its output is written.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = run_with_scratch_cleanup(
            spark, partial(stage, spark, docs, sf_dir), settle
        )
    return docs
