"""The corpus operators applied to the standard tables of a corpus folder.

Each function takes a session and the folder that holds ``documents``,
``labels``, ``benchmark`` and ``embeddings`` as Parquet tables, and returns
the operator's whole result in compact columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import alignment, decontamination, embeddings, hard_negatives, licenses, mixing, ngram_join, passages, quality, secrets, suffix_tree, token_counts, toxicity
from starmart.llm.labels import fold
from starmart.sources.tables import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the whole corpus takes, with
    sources weighted 1, 2, 3 in turn and none repeated more than three times."""
    docs = read_table(spark, folder, "documents")
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs, [1, 2, 3]))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials: counts, all spans, and a digest of
    the spans of the three basic kinds for comparing runs."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    basic = ["assign", "access", "hex"]

    def of(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        *[F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(listed(of(basic)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    leaks = decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select(F.col("key").alias("doc_id"), F.col("item").alias("item_id"), "start", "length", "similarity")


def _scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return (
        docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic. A quarter of the ids is never learned from."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 4) == 2
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels"), ~held_out)
    return _scored(docs, toxicity.toxicity(model, docs["text"]), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text. A fifth of the ids is never learned from."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 5) == 0
    model = quality.learn_quality(docs, read_table(spark, folder, "labels"), ~held_out)
    return _scored(docs, quality.quality(model, docs["text"]), held_out)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: each one's number of links and its group."""
    joined = ngram_join.join_similar(read_table(spark, folder, "documents"))
    return joined.select(F.col("key").alias("doc_id"), F.col("group_id").alias("class_id"), "n_links", F.col("first").alias("kept"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all vectors of a label: each one's number of links and its component."""
    linked = embeddings.link_embeddings(read_table(spark, folder, "embeddings"))
    return linked.select("vec_id", "n_links", F.col("group_id").alias("component_id"), F.col("first").alias("kept"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a model of the corpus, beside a
    plain word-frequency model. A seventh of the ids is never learned from."""
    docs, held_out = read_table(spark, folder, "documents"), F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    model = suffix_tree.learn(docs.where(~held_out).select("text"))
    scored = suffix_tree.score(docs, model, [docs["doc_id"], held_out.alias("held_out")])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    found = passages.find_repeats(read_table(spark, folder, "documents"))
    return found.withColumnsRenamed({"doc": "doc_id", "other": "other_doc_id", "start": "start_word", "end": "end_word"})


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry a notice of which licence family."""
    docs = read_table(spark, folder, "documents")
    found = licenses.find_licenses(docs, licenses.learn_licenses(docs))
    return found.select(F.col("key").alias("doc_id"), "place", "family", "chance", "match", "notice")


def _vocabulary(name: str) -> str:
    """A public tokenizer's file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model match in
    each document, with a digest of the groups for comparing runs."""
    aligned = alignment.align_tokens(read_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def token_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a
    context of 512 tokens."""
    docs = read_table(spark, folder, "documents")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(docs["text"], _vocabulary("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def hard_negative_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector. The label of every seventh
    vector moves on by one first, so that positives are not all near copies."""
    vectors = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
