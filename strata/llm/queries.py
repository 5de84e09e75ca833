"""The corpus operators with production settings over the tables of one folder."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language, licenses, mixing, packing, quality, ranking, secrets, sharding, simhash, toxicity, vectors, whitening
from strata.llm.common import in_remainder

TOKENIZER = "word_bpe_49k.json"
VOCABULARY = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard(table(spark, folder, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document tokenized and packed into sequences of at most 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_path())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a network trained on three quarters of the labelled ones."""
    docs, labels, held_out = table(spark, folder, "documents"), table(spark, folder, "labels"), in_remainder("doc_id", 2)
    model = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by machines trained on three quarters of those that name theirs."""
    docs, held_out = table(spark, folder, "documents"), in_remainder("doc_id", 2)
    model = language.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.language(model)(F.col("text")).alias("told")).select("doc_id", "held_out", "told.*")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.93 or more."""
    return vectors.near_vectors(table(spark, folder, "embeddings"), 0.93)


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the training mix takes and when, in training order."""
    return mixing.in_training_order(mixing.plan(table(spark, folder, "documents")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the calibrated rules keep it."""
    judged = quality.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", *[f"m.{c}" for c in quality.MEASURES.names[:5]], "base_failed", "kept")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranking.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 16 largest whitened components."""
    return whitening.whiten(table(spark, folder, "embeddings"), 16)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    return secrets.scan_secrets(table(spark, folder, "documents"), tokenizer_path(VOCABULARY))
