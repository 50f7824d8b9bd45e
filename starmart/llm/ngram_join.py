"""Joining documents on the Jaccard similarity of their word n-grams.

MinHash signatures are cut into as many bands as the wanted recall takes. The
documents are shuffled on the hash of each band, and those that agree in one
are candidates. Candidates are verified on their full sets of n-grams, in
tiles, so the result holds every candidate pair's exact decision. Copies of a
text are collapsed before and count as linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.documents import match_rows, row_key, text_of
from starmart.llm.links import FOUND, connected_components, found_table, in_tile_pairs, summarise, with_groups
from starmart.llm.minhash import band_hashes, choose_bands
from starmart.llm.tokens import mix, shingles, split_words
from starmart.operators.materialize import materialize

BAND_ROWS = 5
TILE_ROWS = 512
TILE_SHINGLES = 250_000
_FEW = 32


def _signatures(size: int, bands: int):
    def signatures(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """(node, runs, bands) of every text; NULL for texts without words. Texts of the same words have one node."""
        for column in columns:
            node, count = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
            hashes = np.zeros((len(column), bands), np.int64)
            for _, words in split_words(iter([column])):
                runs, bounds = shingles(words.hashes, words.bounds, size)
                rows = np.flatnonzero(np.diff(bounds))
                bounds = np.append(bounds[rows], len(runs))
                if len(rows):
                    place = np.arange(len(runs)) - np.repeat(bounds[:-1], np.diff(bounds))
                    whole = np.add.reduceat(mix(runs + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), bounds[:-1])
                    node[words.first + rows] = mix(whole).view(np.int64)
                    count[words.first + rows] = np.diff(bounds)
                    hashes[words.first + rows] = band_hashes(runs, bounds, bands, BAND_ROWS).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * bands, pa.int32()), pa.array(hashes.ravel()))
            yield pa.StructArray.from_arrays([pa.array(node, mask=count == 0), pa.array(count), lists], ["node", "runs", "bands"])

    return F.arrow_udf(signatures, "struct<node:long,runs:long,bands:array<long>>")


def similar_sets(runs: np.ndarray, bounds: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of texts, given by their shingles, have a Jaccard similarity of at least ``threshold``."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = np.lexsort((owner, runs))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    runs, owner = runs[new], owner[new]
    size = np.bincount(owner, minlength=n)
    starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
    held = np.diff(np.append(starts, len(runs)))
    common = np.zeros((n, n))
    # Shingles that few texts share: every pair of them is counted. Others: a matrix product.
    for times in range(2, _FEW + 1):
        texts = owner[starts[held == times][:, None] + np.arange(times)]
        for gap in range(1, times):
            pairs = texts[:, :-gap] * n + texts[:, gap:]
            common += np.bincount(pairs.ravel(), minlength=n * n).reshape(n, n) if pairs.size else 0
    common += common.T
    often = np.flatnonzero(held > _FEW)
    for i in range(0, len(often), 4096):
        part = often[i:i + 4096]
        column = np.repeat(np.arange(len(part)), held[part])
        at = np.repeat(starts[part] - np.concatenate([[0], np.cumsum(held[part])[:-1]]), held[part]) + np.arange(len(column))
        holds = np.zeros((n, len(part)), np.float32)
        holds[owner[at], column] = 1
        common += holds @ holds.T
    return common >= threshold * (size[:, None] + size - common) - 1e-9


def join_similar(
    docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.9999, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row (key, text_hash, n_links, group_id, first) per document: how many
    others share at least ``threshold`` of their ``size``-word n-grams with it, and
    the smallest key reachable by such links. Upper and lower case are alike.

    ``recall`` is the chance to find a pair exactly at the threshold; more similar
    pairs are found more surely. Texts of fewer words have one n-gram of all their
    words. NULL and blank texts are linked with nothing. Repeated rows are copies
    of each other.
    """
    bands = choose_bands(threshold, recall, BAND_ROWS)
    signed = docs.select(*row_key(docs, key, text), _signatures(size, bands)(text_of(docs, text)).alias("s"))
    signed = materialize(signed.select("key", "text_hash", "s.*"))
    texts = materialize(
        signed.where("node is not null").groupBy("node")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("text_hash").alias("text_hash"), F.any_value("runs").alias("runs"), F.any_value("bands").alias("bands"))
    )
    banded = texts.select("node", F.explode("bands").alias("band"))
    leads = materialize(
        banded.groupBy(F.col("band").alias("of")).agg(F.min("node").alias("root"), F.count(F.lit(1)).alias("texts")).where("texts > 1").select("of", "root")
    )
    candidates = connected_components(banded.join(leads, F.col("band") == F.col("of")).select("node", "root"))
    together = candidates.unionAll(candidates.select(F.col("root").alias("node"), "root").distinct())
    members = materialize(texts.select("node", "copies", "runs", F.col("text_hash").alias("_hash")).join(together, "node"))
    bodies = docs.select(F.xxhash64(text_of(docs, text)).alias("text_hash"), text_of(docs, text).alias("body"))
    full = (
        bodies.join(members, F.col("text_hash") == F.col("_hash"))
        .groupBy("node").agg(*[F.first(c).alias(c) for c in ("copies", "runs", "root", "body")])
    )

    def verify(task: pa.Table) -> pa.Table:
        group, nodes, copies, side = (task[c].to_numpy() for c in ("root", "node", "copies", "side"))
        parts = []
        order = np.argsort(group, kind="stable")
        for of in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            found = [(w.hashes, np.diff(w.bounds)) for _, w in split_words(task["body"].take(pa.array(of)).chunks)]
            counts = np.concatenate([c for _, c in found])
            runs = shingles(np.concatenate([h for h, _ in found]), np.concatenate([[0], np.cumsum(counts)]), size)
            parts.append(summarise(similar_sets(*runs, threshold), nodes[of], copies[of], side[of]))
        return found_table(parts)

    tiles = in_tile_pairs(full, "root", F.col("runs"), TILE_SHINGLES, TILE_ROWS, narrow=members)
    found = tiles.groupBy("task").applyInArrow(verify, FOUND)
    # Rows without an id come last, so a group is named after one that has an id.
    rows = signed.select(F.struct(F.col("key").isNull().alias("no_key"), "key", "text_hash").alias("id"), "node")
    return with_groups(rows, found, "id").select("id.key", "id.text_hash", "n_links", F.col("group_id.key").alias("group_id"), "first")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without near copies: of each group of linked documents the
    one with the smallest id stays, unchanged. Texts without words all stay."""
    kept = join_similar(docs, key=key, text=text, **options).where("first").select("key", "text_hash").distinct()
    rows = match_rows(docs, kept, "left_semi", key, text)
    return rows.withColumn("_hash", F.xxhash64(text_of(rows, text))).dropDuplicates([key, "_hash"]).drop("_hash")
