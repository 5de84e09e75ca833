"""From crawled documents to packed training sequences.

Each stage takes (spark, docs, folder), where docs is what the stage before it kept, and returns a DataFrame. ``run``
writes each result to the shared folder before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession

from strata.llm import language, mixing, packing, quality, simhash
from strata.llm.common import as_written, written
from strata.llm.queries import table, tokenizer_path


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any language."""
    return language.keep_known(docs, language.train(docs))


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, table(spark, folder, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first(docs, shingle=4, distance=4)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their weights, in training order."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the token stream into sequences of at most 4096 tokens, in the order in which ``docs`` was written."""
    return packing.pack(as_written(docs), tokenizer_path())


STAGES = [
    ("language identification", in_known_language),
    ("quality rules", of_good_quality),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed_to_weights),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "pipeline")
    return docs
