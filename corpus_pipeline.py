"""Turn raw documents into a training mix, one stage after the other.

Each stage takes the documents that the one before it kept, written as Parquet and
read again, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import decontamination, jaccard, language, mixing, secrets
from shelfwise.session import new_work_dir


def known_language(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear."""
    return language.accepted_languages(documents, language.train_dictionaries(documents))


def without_copies(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.distinct_documents(documents)


def without_leaks(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of the benchmark."""
    return decontamination.clean_documents(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secrets.redact_secrets(documents)


def mixed(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes words from, and how many words."""
    return mixing.mixed_documents(documents, mixing.cycled_weights(documents, (5, 2, 1)))


STAGES = [
    ("language", known_language),
    ("near_copies", without_copies),
    ("benchmark", without_leaks),
    ("secrets", without_secrets),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents of ``sf_dir``."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "pipeline")
    for number, (name, stage) in enumerate(STAGES):
        result = stage(spark, documents, sf_dir)
        result.write.parquet(f"{folder}/{number}-{name}")
        documents = spark.read.parquet(f"{folder}/{number}-{name}")
    return documents
