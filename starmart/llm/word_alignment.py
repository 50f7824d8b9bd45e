"""Aligning short stretches of words of two documents, many at once.

Only the blocks of words that a stretch lies in are taken from the texts. They
are joined with the stretches by a hash of document and block, so no text is
shuffled, and a document that many others are compared with is one row a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.bitmaps import bitmap, may_hold
from starmart.llm.tokens import mix, split_words
from starmart.operators.materialize import materialize

REACH = 64  # the most words of a stretch
BATCH = 2048
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _block(doc: np.ndarray, block: np.ndarray) -> np.ndarray:
    return mix(mix(doc.astype(np.int64).view(np.uint64) * _BASE) + block.astype(np.uint64))


def common_words(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each word of each row of ``own``, the place of its partner in the same row of ``other`` in a longest
    common subsequence, or -1. Zeros are no words. Of equally long ones, that with the last words is taken."""
    rows, size = own.shape
    best = np.zeros((size + 1, rows, size + 1), np.int16)
    for i in range(size):
        same = (own[:, i, None] == other) & (other != 0)
        best[i + 1, :, 1:] = np.maximum.accumulate(np.maximum(best[i, :, 1:], best[i, :, :-1] + same), axis=1)
    partner = np.full((rows, size), -1)
    row, i, j = np.arange(rows), np.full(rows, size), np.full(rows, size)
    while len(row):
        same = (own[row, i - 1] == other[row, j - 1]) & (own[row, i - 1] != 0)
        partner[row[same], i[same] - 1] = j[same] - 1
        up = ~same & (best[i - 1, row, j] == best[i, row, j])
        i, j = i - (same | up), j - ~up
        left = (i > 0) & (j > 0)
        row, i, j = row[left], i[left], j[left]
    return partner


def _padded(column: pa.Array, backwards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each row, aligned to the right, and how many there are. Some rows are turned round."""
    out, n = np.zeros((len(column), REACH), np.uint32), np.zeros(len(column), np.int64)
    for i, value in enumerate(column):
        words = np.frombuffer(value.as_py(), np.uint32)
        n[i] = len(words)
        out[i, REACH - len(words):] = words[::-1] if backwards[i] else words
    return out, n


def align_stretches(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """Runs of equal words within ``stretches``, in the same columns.

    ``docs`` has (doc, text). ``stretches`` has doc, start, end, other, other_start, other_end and a boolean
    ``backwards``: whether words near the start are preferred to those near the end. Places count
    words, and a stretch has at most ``REACH`` in each document. Other columns are kept.
    """
    key = F.arrow_udf(lambda doc, at: pa.array(_block(doc.to_numpy(), at.to_numpy() // REACH).view(np.int64)), "long")
    stretches = materialize(stretches.select("*", key("doc", "start").alias("own_block"), key("other", "other_start").alias("other_block")))
    wanted = bitmap(stretches.select("own_block").unionAll(stretches.select("other_block")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Wanted blocks, each with the words of the next one, so that every stretch lies in the block it starts in."""
        for batch in batches:
            for _, words in split_words(iter([batch["text"]])):
                n = np.diff(words.bounds)
                blocks = -(-n // REACH)
                text = np.repeat(np.arange(len(n)), blocks)
                number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                block = _block(batch["doc"].to_numpy()[words.first:words.first + len(n)][text], number)
                hashes = (words.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
                at = np.flatnonzero(may_hold(wanted, block))
                first = words.bounds[text[at]] + number[at] * REACH
                last = np.minimum(first + 2 * REACH, words.bounds[text[at] + 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[at].view(np.int64)), pa.array([hashes[a:b].tobytes() for a, b in zip(first, last)], pa.binary())], ["block", "words"])

    blocks = materialize(docs.mapInArrow(cut, "block long, words binary").groupBy("block").agg(F.max("words").alias("words")))

    def with_words(rows: DataFrame, side: str, start: str, end: str) -> DataFrame:
        inside = F.substring("words", (F.col(start) % REACH * 4 + 1).cast("int"), ((F.col(end) - F.col(start)) * 4).cast("int"))
        return rows.join(blocks, F.col(f"{side}_block") == F.col("block")).withColumn(f"{side}_words", inside).drop("block", "words", f"{side}_block")

    both = with_words(with_words(stretches, "own", "start", "end"), "other", "other_start", "other_end")
    kept = both.drop("own_words", "other_words")
    names = kept.columns

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, BATCH):
                batch = whole.slice(low, BATCH)
                backwards = batch["backwards"].to_numpy(zero_copy_only=False)
                (own, n_own), (other, n_other) = (_padded(batch[c], backwards) for c in ("own_words", "other_words"))
                partner = common_words(own, other)
                row, at = np.nonzero(partner >= 0)
                to = partner[row, at]
                at, to = at - (REACH - n_own[row]), to - (REACH - n_other[row])
                turned = backwards[row]
                at, to = np.where(turned, n_own[row] - 1 - at, at), np.where(turned, n_other[row] - 1 - to, to)
                order = np.lexsort((at, row))
                row, at, to = row[order], at[order], to[order]
                first = np.append(True, (np.diff(row) != 0) | (np.diff(at) != 1) | (np.diff(to) != 1))[:len(row)]
                size = np.diff(np.append(np.flatnonzero(first), len(row)))
                row, at, to = row[first], at[first], to[first]
                found = batch.select(names).take(pa.array(row))
                start, other_start = found["start"].to_numpy() + at, found["other_start"].to_numpy() + to
                new = {"start": start, "end": start + size, "other_start": other_start, "other_end": other_start + size}
                yield pa.RecordBatch.from_arrays([pa.array(new[c]) if c in new else found[c] for c in names], names)

    return both.mapInArrow(align, kept.schema)
