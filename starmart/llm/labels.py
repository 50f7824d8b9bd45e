"""Labelled documents to learn a classifier from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column | str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text. NULL without an id."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents for which ``usable``
    holds on ``labels``, picked by a hash of their ids. A document labelled
    more than once takes the highest label; NULL labels don't count."""
    picked = (
        labels.where(usable & F.col(label).isNotNull() & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_labelled")).agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_labelled"), "_labelled").limit(most)
    )
    # At most ``most`` rows of two numbers, so they can be sent to every task.
    return (
        docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
        .join(F.broadcast(picked), F.col("_key") == F.col("_labelled"))
        .groupBy("_key").agg(F.min_by(F.struct("text", F.col("_label").alias("label")), F.xxhash64("text")).alias("row"))
        .select("row.*")
    )
