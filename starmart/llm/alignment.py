"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizations cover the same bytes. Where a token of each ends at the same
byte, both can be cut. Cuts are found by divide and conquer: a common end near
the middle of an interval is located by bisecting the other side's ends, and
both halves are searched in turn. Intervals without a cut are the groups of
tokens that belong together. All intervals of one depth are searched at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import ByteBpe
from starmart.operators.materialize import materialize
from starmart.sources.tables import read_table, table_path
from starmart.sources.workspace import new_workspace

#: Texts are aligned together up to about this many characters.
SLICE = 1 << 20
#: A space and all that follows, up to the next space after a visible character.
WORDS = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
_PROBES = 8
#: Pairs of tokens that make up at least this share of all links are looked up in
#: a table that every task holds. There can't be more of them than its inverse.
FREQUENT_SHARE = 2 ** -20


class Pieces:
    """A sentencepiece ``model`` whose tokens are told as the bytes they stand for."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.bytes_of = [
            bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = np.array([len(b) for b in self.bytes_of])
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("a piece holds a space after another character")
        word, followed = self._model.encode(["a", "a "])
        self._space = followed[len(word):]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Tokens of words that start with a space. The model adds that space by itself, but not to
        an empty text: a lone space, as at the end of a text, has the tokens that it has after a word."""
        found = self._model.encode([w[1:] for w in words], num_threads=1)
        return [self._space if w == " " else tokens for w, tokens in zip(words, found)]


def shared_cuts(a: np.ndarray, b: np.ndarray, intervals: np.ndarray) -> np.ndarray:
    """Rows (i, j), in order: token i of the first and token j of the second
    side end at the same byte. ``a`` and ``b`` hold the ends of all tokens in
    order. ``intervals`` has a row (first a, last a, first b, last b) for each
    text, whose last tokens end together."""
    found = [intervals[:, [1, 3]]]
    while len(intervals):
        # A side of a single token has no end inside the interval.
        intervals = intervals[(intervals[:, 0] < intervals[:, 1]) & (intervals[:, 2] < intervals[:, 3])]
        first, ends_inside = intervals[:, 0], intervals[:, 1] - intervals[:, 0]
        middle = first + ends_inside // 2
        at = np.full(len(intervals), -1)
        left = np.arange(len(intervals))
        for step in range(_PROBES):
            # The middle, the end before it, the one after it, and so on: every end once.
            probe = middle[left] + (step + 1) // 2 * (-1 if step % 2 else 1)
            hit = b[np.searchsorted(b, a[probe])] == a[probe]
            at[left[hit]] = probe[hit]
            left = left[~hit & (ends_inside[left] > step + 1)]
        for i in left:
            # No common end near the middle: bisect all ends of the interval and take the nearest.
            ends = a[first[i]:first[i] + ends_inside[i]]
            cuts = np.flatnonzero(b[np.searchsorted(b, ends)] == ends)
            if len(cuts):
                at[i] = first[i] + cuts[np.argmin(np.abs(cuts - len(ends) // 2))]
        split = at >= 0
        intervals, at = intervals[split], at[split]
        other = np.searchsorted(b, a[at])
        found.append(np.stack([at, other], 1))
        halves = [intervals[:, 0], at, intervals[:, 2], other, at + 1, intervals[:, 1], other + 1, intervals[:, 3]]
        intervals = np.stack(halves, 1).reshape(-1, 4)
    cuts = np.concatenate(found)
    return cuts[np.argsort(cuts[:, 0])]


def _written(a: np.ndarray, b: np.ndarray, cuts: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of ``a1,a2|b1;a3|b2,b3`` for all groups, and where each text's part
    ends. ``texts`` are the numbers of the texts' last groups."""
    size_a, size_b = (np.diff(cuts[:, k], prepend=-1) for k in (0, 1))
    n = len(a) + len(b)
    place_a = np.arange(len(a)) + np.repeat(cuts[:, 1] + 1 - size_b, size_a)
    place_b = np.arange(len(b)) + np.repeat(cuts[:, 0] + 1, size_b)
    ids, sign = np.empty(n, np.int32), np.full(n, ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    sign[place_a[cuts[:, 0]]], sign[place_b[cuts[:, 1]]] = ord("|"), ord(";")
    digits = len(str(int(ids.max(initial=0))))
    signs = np.empty((n, digits + 1), np.uint8)
    for k in range(digits - 1, -1, -1):
        rest = ids // 10
        signs[:, k] = ids - rest * 10 + ord("0")
        ids = rest
    signs[:, digits] = sign
    value = np.empty(n, np.int32)
    value[place_a], value[place_b] = a, b
    shown = np.ones(signs.shape, bool)
    for k in range(digits - 1):
        shown[:, k] = value >= 10 ** (digits - 1 - k)
    ends = np.cumsum(shown.sum(1))
    return signs[shown], ends[place_b[cuts[texts, 1]]]


def _linked(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all pairs of tokens that share bytes, and the byte at which each pair's common part ends."""
    size = int(ends_a[-1]) + 1 if len(ends_a) else 1
    in_a, in_b = np.zeros(size, bool), np.zeros(size, bool)
    in_a[ends_a], in_b[ends_b] = True, True
    ends = np.flatnonzero(in_a | in_b)
    at_a, at_b = in_a[ends], in_b[ends]
    return a[np.cumsum(at_a) - at_a], b[np.cumsum(at_b) - at_b], ends


class Aligned(NamedTuple):
    """Columns of aligned words or texts: the groups, how many tokens and groups
    there are, and the ids of all linked tokens, link by link."""

    groups: list[str]
    sizes: np.ndarray  # tokens of the first and of the second side, groups
    links_a: list[bytes]
    links_b: list[bytes]


def align_words(words: list[str], first: ByteBpe, second: Pieces) -> Aligned:
    """The alignment of distinct words that start with a space. A word has no
    groups where the pieces of ``second``, which adds that space itself, are not
    the word's own bytes."""
    pieces = second.encode(words)
    exact = [i for i, (w, b) in enumerate(zip(words, pieces)) if b"".join([second.bytes_of[t] for t in b]) == w.encode()]
    # Words that end in white space are encoded alone: the others don't depend on what follows.
    exact.sort(key=lambda i: words[i][-1].isspace())
    alone = next((k for k, i in enumerate(exact) if words[i][-1].isspace()), len(exact))
    parts = ["".join([words[i] for i in exact[:alone]]), *(words[i] for i in exact[alone:])]
    a = np.concatenate([first.encode(part) for part in parts])
    b = np.fromiter(chain.from_iterable(pieces[i] for i in exact), np.int32)
    ends_a, ends_b = np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b])

    out = Aligned([""] * len(words), np.zeros((len(words), 3), np.int64), [b""] * len(words), [b""] * len(words))
    if not exact:
        return out
    last_b = np.cumsum([len(pieces[i]) for i in exact]) - 1
    last_a = np.searchsorted(ends_a, ends_b[last_b])
    n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    cuts = shared_cuts(ends_a, ends_b, np.stack([last_a + 1 - n_a, last_a, last_b + 1 - n_b, last_b], 1))
    last_group = np.searchsorted(cuts[:, 0], last_a)
    out.sizes[exact] = np.stack([n_a, n_b, np.diff(last_group, prepend=-1)], 1)
    signs, written = _written(a, b, cuts, last_group)
    linked_a, linked_b, at = _linked(a, b, ends_a, ends_b)
    text, ids_a, ids_b = signs.tobytes().decode(), linked_a.astype("<u2").tobytes(), linked_b.astype("<u2").tobytes()
    sign = link = 0
    for i, to_sign, to_link in zip(exact, written.tolist(), (2 * np.searchsorted(at, ends_a[last_a]) + 2).tolist()):
        out.groups[i], out.links_a[i], out.links_b[i] = text[sign:to_sign - 1], ids_a[link:to_link], ids_b[link:to_link]
        sign, link = to_sign, to_link
    return out


def align_texts(texts: list[str], first: ByteBpe, second: Pieces) -> Aligned:
    """The alignment of each text with a space before it. A text that the second
    side does not give back byte for byte has no tokens; the first always does.

    No token of either side holds a space after a visible character. Both sides
    can always be cut there, so each distinct word is aligned once.
    """
    words = [WORDS.findall(" " + text) if text else [] for text in texts]
    place = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(words)))}
    of_word = align_words(list(place), first, second)
    known = of_word.sizes[:, 0] > 0
    out = Aligned([], np.zeros((len(texts), 3), np.int64), [], [])
    for i, own in enumerate(words):
        at = [place[word] for word in own]
        if not known[at].all():
            at = []
        out.groups.append(";".join([of_word.groups[k] for k in at]))
        out.links_a.append(b"".join([of_word.links_a[k] for k in at]))
        out.links_b.append(b"".join([of_word.links_b[k] for k in at]))
        out.sizes[i] = of_word.sizes[at].sum(0)
    return out


def align_tokens(docs: DataFrame, vocabulary: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (``key``, groups, n_a, n_b, n_groups, links_a, links_b) per document.

    ``vocabulary`` is a byte-level BPE's JSON file (side A), ``pieces`` a
    sentencepiece model (side B). Special strings in a text are ordinary text.
    ``groups`` lists the token ids of each group as ``a1,a2|b1;a3|b2,b3``: the
    smallest runs of tokens of both sides that cover the same bytes. ``links_a``
    and ``links_b`` hold the ids of each pair of tokens that share a byte, as
    two bytes each. NULL and empty texts, and texts that a side does not give
    back exactly, have no tokens. Repeated rows each give a row.
    """
    definition, model = Path(vocabulary).read_text(), Path(pieces).read_bytes()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteBpe(definition, special=False), Pieces(model)
        if max(len(first.bytes_of), len(second.bytes_of)) > 1 << 16:
            raise ValueError("token ids need more than two bytes")
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            parts = np.cumsum([len(t) for t in texts]) // SLICE
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(parts)) + 1):
                if len(rows):
                    found = align_texts(texts[rows[0]:rows[-1] + 1], first, second)
                    yield pa.RecordBatch.from_pydict({
                        "key": batch["key"].slice(rows[0], len(rows)), "groups": found.groups,
                        **dict(zip(("n_a", "n_b", "n_groups"), found.sizes.T.copy())), "links_a": found.links_a, "links_b": found.links_b,
                    })

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    out = f"key {kind}, groups string, n_a long, n_b long, n_groups long, links_a binary, links_b binary"
    return rows.mapInArrow(align, out).withColumnRenamed("key", key)


def _codes(links_a: pa.Array, links_b: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One number for each link of some texts, and the number of links of each
    of these texts: slice by slice, so that memory depends on the longest text
    only and not on how many a batch holds."""
    sizes = np.array([len(v) // 2 for v in links_a.to_pylist()], np.int64)
    for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE)) + 1):
        if len(rows):
            sides = [np.frombuffer(b"".join(c.slice(rows[0], len(rows)).to_pylist()), "<u2") for c in (links_a, links_b)]
            yield sides[0].astype(np.int64) << 16 | sides[1], sizes[rows]


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (from ``align_tokens``) with n_links, n_best and count_sum in
    place of the links. A pair's count is how many links of the whole table hold
    it. ``count_sum`` adds up the counts of a row's links. ``n_best`` tells how
    many links have the highest count of all pairs with the same B token.

    The links are stored once. The counts of frequent pairs go to every task;
    those of rare ones, each a tiny share of all links, are joined.
    """
    spark, folder = aligned.sparkSession, new_workspace(aligned.sparkSession, "alignment")
    numbered = aligned.withColumn("_row", F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").parquet(table_path(folder, "links"))
    stored = read_table(spark, folder, "links")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, _ in _codes(batch["links_a"], batch["links_b"]):
                pairs, n = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_pydict({"pair": pairs, "n": n})

    pairs = materialize(stored.select("links_a", "links_b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    # One row per B token: no more than its vocabulary has.
    highest = pairs.groupBy(F.col("pair").bitwiseAND(0xFFFF).alias("b")).agg(F.max("n").alias("most"))
    pairs = materialize(
        pairs.join(F.broadcast(highest), F.col("pair").bitwiseAND(0xFFFF) == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    )
    total = pairs.agg(F.sum("n")).first()[0] or 0
    frequent = pairs.where(F.col("n") >= total * FREQUENT_SHARE).sort("pair").toArrow()
    known, counts, best = (frequent[c].to_numpy() for c in ("pair", "n", "best"))

    kind = pa.struct([("links", pa.int64()), ("best", pa.int64()), ("counts", pa.int64()), ("rare", pa.list_(pa.int64()))])

    def sums_of(codes: np.ndarray, sizes: np.ndarray) -> pa.Array:
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
        there = known[place] == codes if len(known) else np.zeros(len(codes), bool)
        sums = [np.zeros(len(sizes), np.int64) for _ in range(2)]
        for total_of, value in zip(sums, (best, counts)):
            np.add.at(total_of, row[there], value[place[there]])
        rare = np.concatenate([[0], np.cumsum(np.bincount(row[~there], minlength=len(sizes)))])
        lists = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(codes[~there]))
        return pa.StructArray.from_arrays([pa.array(sizes), *map(pa.array, sums), lists], fields=list(kind))

    def add_up(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for links in columns:
            yield pa.concat_arrays([pa.array([], kind), *(sums_of(*part) for part in _codes(*links))])

    sums = F.arrow_udf(add_up, "struct<links:long,best:long,counts:long,rare:array<long>>")("links_a", "links_b")
    summed = materialize(stored.withColumn("_sums", sums).drop("links_a", "links_b"))
    rare = (
        summed.select("_row", F.explode("_sums.rare").alias("pair")).join(pairs, "pair")
        .groupBy("_row").agg(F.sum("best").alias("_best"), F.sum("n").alias("_counts"))
    )
    zero = F.lit(0).cast("long")
    return summed.join(rare, "_row", "left").select(
        *[c for c in aligned.columns if c not in ("links_a", "links_b")],
        F.col("_sums.links").alias("n_links"),
        (F.col("_sums.best") + F.coalesce("_best", zero)).alias("n_best"),
        (F.col("_sums.counts") + F.coalesce("_counts", zero)).alias("count_sum"),
    )
