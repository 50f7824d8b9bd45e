"""Mining hard negatives: rows of other labels that are nearly as close to an
anchor as its positives are.

Every vector is stored with a one-bit code: the signs of its components after a
fixed random rotation, and how well the code is aligned with the vector. Bit
counts then estimate an anchor's inner product with every row. What the code
misses is a vector of known length at a right angle to it, so by the
Cauchy-Schwarz inequality the estimate has a proven interval. Only rows whose
interval reaches into the wanted range, and above the best rows found so far,
are scored exactly, in integers.

Anchors and rows meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize

#: An anchor's rotated components are rounded to this many bits.
_PLANES = 6
ROWS, ANCHORS = 1 << 13, 1 << 12
CODED = "row long, id long, label long, anchor boolean, size int, vector binary, code binary, norm double, alignment double"


def rotation(size: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, norms, alignments) of integer vectors. A code is a row of bytes,
    a whole number of 8-byte words; an alignment is the cosine between code and vector."""
    turned = vectors.astype(float) @ rotation(vectors.shape[1])
    norms = np.linalg.norm(turned, axis=1)
    size = max(vectors.shape[1], 1)
    alignments = np.abs(turned).sum(1) / np.where(norms > 0, norms, 1) / size ** 0.5
    bits = np.packbits(turned >= 0, axis=1, bitorder="little")
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))), norms, np.minimum(alignments, 1)


class Block:
    """Rows of one block, and how each compares with an anchor."""

    def __init__(self, rows: pa.Table, size: int):
        self.ids, self.labels, self.norms, self.alignments = (rows[c].to_numpy() for c in ("id", "label", "norm", "alignment"))
        self.vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.int32).reshape(-1, size)
        self.codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(self.ids), -1)
        self.ones = np.bitwise_count(self.codes).sum(1, dtype=np.int64)
        self.rotation = rotation(size)

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(estimate, lowest, highest) inner product of ``anchor`` with every row."""
        turned = anchor.astype(float) @ self.rotation
        base = turned.min(initial=0)
        step = (turned.max(initial=0) - base) / (2 ** _PLANES - 1) or 1.0
        levels = np.rint((turned - base) / step).astype(np.uint8)
        total = np.zeros(len(self.ids))
        for k in range(_PLANES):
            plane = np.packbits(levels >> k & 1, bitorder="little")
            plane = np.pad(plane, (0, -len(plane) % 8)).view(np.uint64)
            total += np.bitwise_count(self.codes & plane).sum(1, dtype=np.int64) * 2.0 ** k
        rounded = base + levels * step
        root = max(len(turned), 1) ** 0.5
        along = (2 * (base * self.ones + step * total) - rounded.sum()) / root
        error = np.linalg.norm(turned - rounded)
        length = np.linalg.norm(turned)
        across = np.sqrt(np.maximum(length ** 2 - np.maximum(np.abs(along) - error, 0) ** 2, 0))
        middle = self.alignments * along
        # The last part covers the rounding of all the sums before.
        width = self.alignments * error + np.sqrt(1 - self.alignments ** 2) * across + 1e-6 * (length + 1)
        return self.norms * middle, self.norms * (middle - width) - 1e-6, self.norms * (middle + width) + 1e-6

    def search(self, anchor: np.ndarray, allowed: np.ndarray, ranges: list[tuple[int | None, int | None]], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each range (least, greatest score; None is open) the ``most``
        allowed rows with the highest scores within it, ties by smaller id, and
        their scores."""
        estimate, lowest, highest = self.bounds(anchor)
        known, scores = np.zeros(len(self.ids), bool), np.zeros(len(self.ids), np.int64)

        def score(rows: np.ndarray) -> np.ndarray:
            new = rows[~known[rows]]
            scores[new] = self.vectors[new].astype(np.int64) @ anchor.astype(np.int64)
            known[new] = True
            return scores[rows]

        for least, greatest in ranges:
            def within(rows: np.ndarray) -> np.ndarray:
                found = score(rows)
                keep = np.ones(len(rows), bool)
                if least is not None:
                    keep &= found >= least
                if greatest is not None:
                    keep &= found <= greatest
                return rows[keep]

            left = allowed.copy()
            if least is not None:
                left &= highest >= least
            if greatest is not None:
                left &= lowest <= greatest
            left = np.flatnonzero(left)
            if len(left) > 4 * most:
                # The most promising rows first: they set a floor for all others.
                aim = estimate[left] if greatest is None else -np.abs(estimate[left] - greatest)
                first = within(left[np.argpartition(-aim, 4 * most)[:4 * most]])
                if len(first) >= most:
                    left = left[highest[left] >= np.partition(scores[first], -most)[-most]]
            left = within(left)
            left = left[np.lexsort((self.ids[left], -scores[left]))[:most]]
            yield left, scores[left]


def _blocks(rows: DataFrame, name: str, most: int) -> DataFrame:
    """Per vector length, the number of blocks of about ``most`` rows."""
    return rows.groupBy(F.col("size").alias("_size")).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))


def _meet(anchors: DataFrame, rows: DataFrame, compare, out: str) -> DataFrame:
    """Apply ``compare(anchors, rows)`` to every pair of an anchor block and a
    row block of the same vector length."""
    blocks = materialize(_blocks(anchors, "_anchor_blocks", ANCHORS).join(_blocks(rows, "_row_blocks", ROWS), "_size"))

    def dealt(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        of = F.pmod(F.xxhash64(key), F.col(own))
        pair = [of, F.col("_with")] if own == "_anchor_blocks" else [F.col("_with"), of]
        return (
            side.join(blocks, side["size"] == blocks["_size"]).withColumn("_with", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .withColumn("task", F.concat_ws(":", *[c.cast("string") for c in (F.col("size"), *pair)]))
            .drop("_size", "_anchor_blocks", "_row_blocks", "_with")
        )

    left = dealt(anchors, "id", "_anchor_blocks", "_row_blocks").groupBy("task")
    return left.cogroup(dealt(rows, "row", "_row_blocks", "_anchor_blocks").groupBy("task")).applyInArrow(compare, out)


def _ranked(found: DataFrame, of: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*of).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    scale: float = 256, positives: int = 5, negatives: int = 10, least: int = 30, greatest: int = 90,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of such integers. For each row with ``is_anchor`` its ``positives``
    best other rows of the same label are found, and for each of them the
    ``negatives`` best rows of other labels that score between ``least`` and
    ``greatest`` percent of it. Ties go to the smaller key.

    Keys and labels are whole numbers. Rows with a NULL key or label, a NULL
    vector or any NULL or non-finite component take no part. Vectors of
    different lengths are never compared. Repeated rows count as often as they
    occur, but rows with the anchor's own key are never its partners. Of anchors
    with the same key one counts: the least by label and vector. Components are
    limited so that no score leaves the range of 64-bit integers.
    """
    value = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.when(finite, value).alias("vector"),
    ).where("id is not null and label is not null and vector is not null")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch["vector"].value_lengths(), np.int64)
            for size in np.unique(sizes):
                part = pa.Table.from_batches([batch]).take(np.flatnonzero(sizes == size)).combine_chunks()
                values = part["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, size)
                limit = min(2 ** 31 - 1, isqrt(2 ** 62 // max(int(size), 1)))
                whole = np.clip(np.floor(values * scale), -limit, limit).astype(np.int32)
                codes, norms, alignments = encode(whole)
                yield pa.RecordBatch.from_pydict({
                    **{c: part[c].combine_chunks() for c in ("row", "id", "label", "anchor")},
                    "size": np.full(len(whole), size, np.int32),
                    "vector": [v.tobytes() for v in whole], "code": [c.tobytes() for c in codes], "norm": norms, "alignment": alignments,
                })

    rows = materialize(usable.mapInArrow(code, CODED))
    own = rows.where("anchor").groupBy(F.col("id").alias("of")).agg(F.min(F.struct("label", "size", "vector")).alias("_a"))
    anchors = materialize(own.select(F.col("of").alias("id"), "_a.*"))
    rows = rows.drop("anchor")

    def closest(one: pa.Table, other: pa.Table) -> pa.Table:
        out = []
        if one.num_rows and other.num_rows:
            size = one["size"][0].as_py()
            block = Block(other, size)
            for a in one.to_pylist():
                allowed = (block.labels == a["label"]) & (block.ids != a["id"])
                (found, scores), = block.search(np.frombuffer(a["vector"], np.int32), allowed, [(None, None)], positives)
                out += [(a["id"], int(i), int(s)) for i, s in zip(block.ids[found], scores)]
        return pa.table(dict(zip(("anchor", "id", "score"), zip(*out))) if out else {"anchor": [], "id": [], "score": []}, pa.schema([(c, pa.int64()) for c in ("anchor", "id", "score")]))

    best = _ranked(_meet(anchors, rows, closest, "anchor long, id long, score long"), ["anchor"], positives)
    of_anchor = best.groupBy("anchor").agg(F.collect_list(F.struct("rank", "id", "score")).alias("positives"))
    aimed = materialize(anchors.join(of_anchor, F.col("id") == F.col("anchor")).drop("anchor"))

    names = ("anchor", "place", "positive", "positive_score", "id", "score")

    def hard(one: pa.Table, other: pa.Table) -> pa.Table:
        out = []
        if one.num_rows and other.num_rows:
            block = Block(other, one["size"][0].as_py())
            for a in one.to_pylist():
                # Scores from the least whole number in range to the greatest; a negative positive leaves none.
                ranges = [(-(-least * p["score"] // 100), greatest * p["score"] // 100) for p in a["positives"]]
                found = block.search(np.frombuffer(a["vector"], np.int32), block.labels != a["label"], ranges, negatives)
                for p, (rows_of, scores) in zip(a["positives"], found):
                    out += [(a["id"], p["rank"], p["id"], p["score"], int(i), int(s)) for i, s in zip(block.ids[rows_of], scores)]
        return pa.table(dict(zip(names, zip(*out))) if out else {c: [] for c in names}, pa.schema([(c, pa.int64()) for c in names]))

    found = _ranked(_meet(aimed, rows, hard, ", ".join(f"{c} long" for c in names)), ["anchor", "place"], negatives)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
