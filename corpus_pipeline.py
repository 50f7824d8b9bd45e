"""Cleaning a corpus for training: toxic texts, near copies, leaked benchmark
items and credentials go, then sources are mixed to their weights.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), works on
all documents that the step before kept, and returns a DataFrame with the same
columns; the last one adds how often the mix takes each document.
``run`` writes every step's result before the next one reads it, so a lost
executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, mixing, ngram_join, secrets, toxicity
from starmart.sources.tables import read_table
from starmart.sources.workspace import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is scored as toxic go."""
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels"), F.lit(True))
    return docs.where(toxicity.toxicity(model, docs["text"]) < 0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays."""
    return ngram_join.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Credentials in the texts are replaced by a mark; all documents stay."""
    found = secrets.find_secrets(docs)
    clean = found.withColumn("text", secrets.redacted(found["text"], found["secrets"]))
    return clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How often the final mix takes each document: sources weigh 1, 2, 3 in turn."""
    return mixing.mix_sources(docs, mixing.cycled_weights(docs, [1, 2, 3]))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``folder`` and return the mix."""
    docs, workspace = read_table(spark, folder, "documents"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{workspace}/{name}.parquet")
        docs = read_table(spark, workspace, name)
    return docs
