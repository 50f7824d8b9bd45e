"""Finding benchmark items that leaked into a corpus.

Documents are compared with each benchmark item in windows of the item's own
length in words. Windows and items get a SimHash fingerprint of their words.
The 64 bits are cut into five blocks. Two fingerprints that differ in at most 19
bits differ in at most three bits of one block, so each item is listed under all
values within three bits of each of its blocks, and a join on the blocks finds
every window within the radius. The pairs found are then verified on their exact
five-word shingles, each weighted by how often it occurs.

Only windows that can pass the verification are fingerprinted. A window as
similar as ``threshold`` misses less than ``1 - threshold`` of an item's
shingles, so it holds one of any ``1 - threshold`` of them plus one. Each item
is looked up by that many of its shingles, those that fewest items share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.documents import SPACE, match_rows, row_key, text_of
from starmart.operators.materialize import materialize

SHINGLE_WORDS = 5
RADIUS, BLOCKS = 19, 5


def _words(text: Column) -> Column:
    trimmed = F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def _shingle(word: Column, words: Column, at: Column) -> Column:
    """Hash of the run of five words that starts with ``word``, the one at ``at``."""
    return F.xxhash64(word, *[F.get(words, at + i) for i in range(1, SHINGLE_WORDS)])


def _shingles(words: str) -> Column:
    """Hashes of all runs of five words in order; a shorter text has one run, an empty one none."""
    w = F.col(words)
    runs = F.transform(w, lambda x, i: _shingle(x, w, i))
    return F.slice(runs, 1, F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.least(F.size(w), F.lit(1))))


def _simhash(words: str) -> Column:
    """Bit ``b`` is set if it is set in the hashes of more than half of the words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def with_bit(bits: Column, b: Column) -> Column:
        votes = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return bits.bitwiseOR(F.when(votes * 2 > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def _cuts() -> list[tuple[int, int]]:
    """(lowest bit, width) of each block."""
    cuts = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into blocks of nearly equal width."""
    return F.array(*[F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1)) for low, width in _cuts()])


def _near_blocks(fingerprint: Column, radius: int) -> Column:
    """For each block, all values that a fingerprint within ``radius`` may have in its closest block."""
    def near(block: Column, width: int) -> Column:
        changes = F.filter(F.sequence(F.lit(0).cast("long"), F.lit((1 << width) - 1).cast("long")), lambda m: F.bit_count(m) <= radius // BLOCKS)
        return F.transform(changes, lambda m: block.bitwiseXOR(m))

    return F.array(*[near(_blocks(fingerprint)[i], width) for i, (_, width) in enumerate(_cuts())])


def _common(a: str, b: str) -> Column:
    """Shingles that two lists share, counted as often as both hold them."""
    times = lambda of, x: F.size(F.filter(of, lambda y: y == x))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))


def _anchored_windows(docs: DataFrame, items: DataFrame, threshold: float, key: str, text: str) -> DataFrame:
    """(key, text_hash, windows): places (start, length) in each document that hold an item's rare shingles where the item has them."""
    shingles = items.select("item", "length", F.size("shingles").alias("n"), F.posexplode("shingles").alias("offset", "shingle"))
    rare = Window.partitionBy("item").orderBy("sharing", "shingle", "offset")
    sharing = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("sharing"))
    anchors = materialize(
        shingles.join(sharing, "shingle")
        .withColumn("place", F.row_number().over(rare))
        .where(F.col("place") <= F.floor(F.col("n") * F.lit(1 - threshold) + F.lit(1e-9)) + 1)
        .select("shingle", "offset", "length").distinct()
    )
    split = docs.select(*row_key(docs, key, text), _words(text_of(docs, text)).alias("words"))
    # One row per word: Spark compiles this, unlike the function that makes a list of shingles.
    places = (
        split.select("key", "text_hash", "words", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
        .where(F.col("at") <= F.greatest(F.col("size") - SHINGLE_WORDS, F.lit(0)))
        .select("key", "text_hash", "size", "at", _shingle(F.col("word"), F.col("words"), F.col("at")).alias("shingle"))
    )
    last = F.greatest(F.col("size") - F.col("length"), F.lit(0))
    start = F.greatest(F.least(F.col("at") - F.col("offset"), last), F.lit(0))
    return (
        places.join(anchors, "shingle")
        .select("key", "text_hash", F.struct(start.alias("start"), "length").alias("window"))
        .groupBy("key", "text_hash")
        .agg(F.collect_set("window").alias("windows"))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    radius: int = RADIUS,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row (key, text_hash, item, start, length, similarity) per document
    window that is at least ``threshold`` similar to a benchmark item.

    ``start`` and ``length`` count words, from 0. Similarity is the weighted
    Jaccard similarity of five-word shingles, upper and lower case alike. NULL
    and blank texts and items match nothing. Copies of one document row are
    reported once. A document shorter than an item is compared as a whole.
    """
    items = materialize(
        benchmark.select(F.col(item).alias("item"), _words(text_of(benchmark, item_text)).alias("words"))
        .distinct().where(F.size("words") > 0)
        .select("item", F.xxhash64("item", "words").alias("item_row"), F.size("words").alias("length"), _shingles("words").alias("shingles"), _simhash("words").alias("fingerprint"))
    )
    places = _anchored_windows(docs, items, threshold, key, text).withColumnsRenamed({"key": "_key", "text_hash": "_hash"})
    suspects = docs.select(docs[key].alias("key"), F.xxhash64(text_of(docs, text)).alias("text_hash"), text_of(docs, text).alias("body"))
    same = suspects["key"].eqNullSafe(places["_key"]) & (suspects["text_hash"] == places["_hash"])
    windows = (
        suspects.join(places, same)
        .dropDuplicates(["key", "text_hash"])
        .select("key", "text_hash", _words(F.col("body")).alias("all_words"), "windows")
        .select("key", "text_hash", "all_words", F.explode("windows").alias("window"))
        .select("key", "text_hash", "window.*", F.slice("all_words", F.col("window.start") + 1, F.col("window.length")).alias("words"))
        .select("key", "text_hash", "start", "length", _shingles("words").alias("shingles"), _simhash("words").alias("fingerprint"))
    )
    left = windows.select("*", F.posexplode(_blocks(F.col("fingerprint"))).alias("block", "bits"))
    listed = items.select(
        "item_row", "length", F.col("fingerprint").alias("item_fingerprint"),
        F.posexplode(_near_blocks(F.col("fingerprint"), radius)).alias("block", "values"),
    ).select("item_row", "length", "item_fingerprint", "block", F.explode("values").alias("bits"))
    differing = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    # A pair that is close in several blocks is taken at the first of them.
    first_block = F.array_position(F.transform(_blocks(differing), lambda b: F.bit_count(b) <= radius // BLOCKS), True) == F.col("block") + 1
    common = F.col("common")
    return (
        left.join(listed, ["length", "block", "bits"])
        .where(first_block & (F.bit_count(differing) <= radius))
        .select("key", "text_hash", "start", "length", "shingles", "item_row")
        .join(items.select("item_row", "item", F.col("shingles").alias("item_shingles")), "item_row")
        .withColumn("common", _common("shingles", "item_shingles"))
        .withColumn("similarity", common / (F.size("shingles") + F.size("item_shingles") - common))
        .where(F.col("similarity") >= threshold)
        .select("key", "text_hash", "item", "start", "length", "similarity")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    leaks = find_leaks(docs, benchmark, key=key, text=text, **options).select("key", "text_hash").distinct()
    return match_rows(docs, leaks, "left_anti", key, text)
