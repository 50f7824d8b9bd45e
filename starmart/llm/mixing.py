"""Mixing sources of a corpus to target weights.

Every source has a weight and a size in words. The mix holds a given number of
words, shared by weight, but repeats no source more than ``max_epochs`` times:
sources that would exceed it are clamped there, and what they cannot take is
shared among the others by weight, until no source is above its limit. A
source's documents are then taken whole as often as its target allows, and a
seeded sample of them once more for the remaining fraction.

Documents fall into ``BUCKETS`` seeded hash buckets per source, and the sample
is a run of whole buckets. So only one sum per bucket is ever brought
together, however large a source is, and the words taken miss the target by at
most half a bucket (half a document, in sources with few documents).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.documents import WORD, text_of
from starmart.operators.materialize import materialize
from starmart.operators.ranking import global_rank

BUCKETS = 1024


def cycled_weights(docs: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """(source, weight): sources in code point order, NULL last, take the given weights in turn."""
    names = docs.select(F.col(source).alias("source")).distinct()
    ranked = global_rank(names, "source", "place", descending=False, nulls_first=False)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.select("source", F.get(turn, ((F.col("place") - 1) % len(weights)).cast("int")).alias("weight"))


def fill_targets(sources: DataFrame, words: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, weight, source_size): ``words`` shared by
    weight, none above ``max_epochs`` times its source's size. Only sums come
    to the driver, so there may be any number of sources."""
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) >= limit
        state = sources.agg(
            F.count_if(over).alias("clamped"),
            F.sum(F.when(over, limit).otherwise(0.0)).alias("held"),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("free"),
        ).first()
        if state["clamped"] == clamped or not state["free"]:
            break
        clamped, level = state["clamped"], (words - state["held"]) / state["free"]
    if not state["free"]:
        return sources.withColumn("target", F.when(F.col("weight") > 0, limit).otherwise(0.0))
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``docs`` with the columns size (words in the text), source_size, target
    (words wanted from the source), copies (times the mix holds the document)
    and taken (size * copies). Existing columns of these names are replaced.

    ``weights`` has one row (source, weight) per source; a source without one
    has weight 0. ``share`` is the size of the mix relative to the corpus.
    NULL sources are a source of their own, and NULL or blank texts have size 0. Copies
    of one row (same id, source and text) are taken equally often. The same
    input and seed give the same mix. No documents give no rows.
    """
    sized = docs.drop("size", "source_size", "target", "copies", "taken").withColumns({
        "size": F.regexp_count(text_of(docs, text), F.lit(WORD)).cast("long"),
        "_bucket": F.pmod(F.xxhash64(F.lit(seed), docs[key], docs[text]), F.lit(BUCKETS)),
    })
    buckets = materialize(
        sized.groupBy(F.col(source).alias("source"), F.col("_bucket").alias("bucket")).agg(F.sum("size").alias("words"))
    )
    totals = buckets.groupBy(F.col("source").alias("of")).agg(F.sum("words").alias("source_size"))
    sources = materialize(
        totals.join(weights, totals["of"].eqNullSafe(weights["source"]), "left")
        .select("of", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    )
    words = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = fill_targets(sources, words, max_epochs)

    plan = buckets.join(targets, buckets["source"].eqNullSafe(targets["of"])).select(
        "source", "bucket", "source_size", "target", _copies().alias("copies")
    )
    same = sized[source].eqNullSafe(plan["source"]) & (sized["_bucket"] == plan["bucket"])
    return (
        sized.join(plan, same)
        .drop(plan["source"], plan["bucket"], sized["_bucket"])
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def _copies() -> Column:
    """Times a bucket is taken: the whole epochs, and once more while the
    middle of the bucket lies below the remaining fraction of the source."""
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rest = F.col("target") - F.floor(epochs) * F.col("source_size")
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    more = (rest > 0) & (F.col("words") > 0) & (up_to - F.col("words") / 2 <= rest)
    return F.floor(epochs) + more.cast("long")
