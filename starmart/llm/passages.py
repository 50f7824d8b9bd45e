"""Finding passages that documents share, also with small changes.

Runs of eight words are hashed, and the lowest hash of every ten neighbouring
runs becomes a seed, so equal passages yield equal seeds wherever they stand.
Each seed is linked with its first occurrence in the corpus only, never with
every other one. So is each stretch of repeated seeds as long as the shortest
passage, because its parts may have occurred earlier in different documents. Per pair of documents, seeds that follow each other with
equal words between them merge into segments, and segments in the same order
in both documents are chained: a Fenwick tree finds for each the best chain to
continue, where words skipped in either document cost. The words between the
segments of a chain, and those before and after it, are then aligned one by one. The share
of equal words decides, and a chain with too few is split at its gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.bitmaps import bitmap, may_hold
from starmart.llm.documents import text_of
from starmart.llm.tokens import mix, shingles, split_words
from starmart.llm.word_alignment import REACH, align_stretches
from starmart.operators.materialize import free_finished, materialize

SEED_WORDS = 8
WINDOW = 10
GAP_COST = 0.2
EDGE_COST = 0.5
TASK_SEEDS = 200_000
FOUND = "doc long, start long, end long, other long, other_start long, other_end long, equal double"
PIECE = "doc long, other long, chain long, kind string, start long, end long, other_start long, other_end long"
_BASE = 0x9E3779B97F4A7C15


def _seeds(columns: Iterator[pa.Array], repeated: np.ndarray | None = None, shortest: int = 0) -> Iterator[pa.Array]:
    """(seed, at, next) per text: hash and place of each seed, and a hash of all words from it to the end of the next.
    With a bitmap of ``repeated`` seeds, stretches instead: hash, place and number of the words from a seed to
    the end of the first one that makes it ``shortest`` words, if all seeds in it may be repeated."""
    kind = pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32()), ("next", pa.int64())]))
    for column in columns:
        parts, counts = [], np.zeros(len(column), np.int64)
        for _, words in split_words(iter([column])):
            runs, bounds = shingles(words.hashes, words.bounds, SEED_WORDS)
            lowest = np.lib.stride_tricks.sliding_window_view(np.append(runs, np.full(WINDOW - 1, np.iinfo(np.uint64).max)), WINDOW).min(axis=1) if len(runs) else runs
            chosen = np.zeros(len(runs), bool)
            for back in range(min(WINDOW, len(runs))):
                chosen[back:] |= runs[back:] == lowest[:len(runs) - back]
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            chosen &= (np.diff(words.bounds) >= SEED_WORDS)[text] if len(text) else chosen
            at, owner = np.flatnonzero(chosen), text[chosen]
            place = at - bounds[owner]
            begin = words.bounds[owner] + place
            power = np.cumprod(np.append(np.uint64(1), np.full(len(words.hashes), _BASE, np.uint64)))
            sums = np.append(np.uint64(0), np.cumsum(words.hashes * power[:-1]))
            back = np.cumprod(np.append(np.uint64(1), np.full(len(words.hashes), pow(_BASE, -1, 1 << 64), np.uint64)))
            following = np.zeros(len(at), np.int64)
            same = owner[1:] == owner[:-1]
            end = begin[1:] + SEED_WORDS
            following[:-1][same] = mix((sums[end] - sums[begin[:-1]]) * back[begin[:-1]]).view(np.int64)[same]
            hashes = runs[chosen]
            if repeated is not None:
                last = np.searchsorted(begin, begin + shortest - SEED_WORDS)
                inside = last < len(begin)
                last = np.minimum(last, len(begin) - 1)
                other = np.append(0, np.cumsum(~may_hold(repeated, hashes)))
                inside &= (owner[last] == owner) & (other[last + 1] == other[:-1])
                end = begin[last] + SEED_WORDS
                hashes, following = mix((sums[end] - sums[begin]) * back[begin])[inside], (end - begin)[inside]
                place, owner = place[inside], owner[inside]
            parts.append((hashes.view(np.int64), place.astype(np.int32), following))
            counts[words.first:words.first + len(bounds) - 1] = np.bincount(owner, minlength=len(bounds) - 1)
        columns_ = [pa.array(np.concatenate([p[i] for p in parts])) if parts else pa.array([], t) for i, t in enumerate([pa.int64(), pa.int32(), pa.int64()])]
        values = pa.StructArray.from_arrays(columns_, ["seed", "at", "next"])
        yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values).cast(kind)


def segments(at: np.ndarray, other: np.ndarray, equal: np.ndarray) -> np.ndarray:
    """Rows (start, end, other start, other end) of seeds merged while the words up to the next one are the same in both."""
    joined = equal[:-1] & (np.diff(at) == np.diff(other))
    first = np.append(True, ~joined)
    last = np.append(~joined, True)
    return np.column_stack([at[first], at[last] + SEED_WORDS, other[first], other[last] + SEED_WORDS])


def merged(parts: np.ndarray) -> np.ndarray:
    """Segments that overlap at the same distance between both documents, made one."""
    apart = parts[:, 2] - parts[:, 0]
    order = np.lexsort((parts[:, 0], apart))
    parts, apart = parts[order], apart[order]
    offset = np.cumsum(np.append(0, np.diff(apart) != 0)) << 40
    reach = np.maximum.accumulate(parts[:, 1] + offset)
    first = np.flatnonzero(np.append(True, (parts[:, 0] + offset)[1:] > reach[:-1]))
    start, other = parts[first, 0], parts[first, 2]
    size = np.maximum.reduceat(parts[:, 1], first) - start
    return np.column_stack([start, start + size, other, other + size])


def chain(parts: np.ndarray) -> list[list[int]]:
    """Chains of segments that advance in both documents, best first. Each segment is in one chain."""
    size = parts[:, 1] - parts[:, 0]
    ends = np.unique(parts[:, 3])
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ends) + 1)
    score, before = np.zeros(len(parts)), np.full(len(parts), -1)
    by_end = list(np.argsort(parts[:, 1], kind="stable"))
    for i in np.argsort(parts[:, 0], kind="stable"):
        start, _, other, _ = parts[i]
        while by_end and parts[by_end[0], 1] <= start:  # those that ended can be continued from here
            j = by_end.pop(0)
            value, slot = (score[j] + GAP_COST * (parts[j, 1] + parts[j, 3]), j), int(np.searchsorted(ends, parts[j, 3])) + 1
            while slot < len(tree):
                tree[slot] = max(tree[slot], value)
                slot += slot & -slot
        slot, best = int(np.searchsorted(ends, other, "right")), (-np.inf, -1)
        while slot:
            best = max(best, tree[slot])
            slot -= slot & -slot
        gain = best[0] - GAP_COST * (start + other)
        score[i] = size[i] + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
    used, chains = np.zeros(len(parts), bool), []
    for i in np.argsort(-score, kind="stable"):
        path = []
        while i >= 0 and not used[i]:
            used[i] = True
            path.append(int(i))
            i = before[i]
        if path:
            chains.append(path[::-1])
    return chains


def passages_of(parts: np.ndarray, path: list[int], shortest: int, least_equal: float) -> list[tuple]:
    """(start, end, other start, other end, equal share) of the passages in a chain. One that has too
    few equal words is split at its largest gap, and both halves are tried again."""
    found, left = [], [parts[path]]
    while left:
        run = left.pop()
        start, end, from_, to = run[0, 0], run[-1, 1], run[0, 2], run[-1, 3]
        if end - start < shortest:
            continue
        equal = (run[:, 1] - run[:, 0]).sum() / max(end - start, to - from_)
        if equal >= least_equal:
            found.append((start, end, from_, to, equal))
        elif len(run) > 1:
            cut = int(np.argmax(np.maximum(run[1:, 0] - run[:-1, 1], run[1:, 2] - run[:-1, 3]))) + 1
            left += [run[cut:], run[:cut]]
    return found


def pieces_of(run: np.ndarray, shortest: int) -> list[tuple]:
    """(kind, start, end, other start, other end) of what is to do for a chain: a "whole" passage of equal words
    is found, and the "segment"s of any other are listed with the stretches "between", "before" and "after" them.
    A single seed is no passage."""
    size = int((run[:, 1] - run[:, 0]).sum())
    if len(run) == 1 and size >= shortest:
        return [("whole", *run[0])]
    if size <= SEED_WORDS:
        return []
    (start, _, from_, _), (_, end, _, to) = run[0], run[-1]
    between = [("between", a[1], b[0], a[3], b[2]) for a, b in zip(run, run[1:])]
    edges = [("before", max(0, start - REACH), start, max(0, from_ - REACH), from_), ("after", end, end + REACH, to, to + REACH)]
    return [("segment", *r) for r in run] + [g for g in between + edges if 0 < g[2] - g[1] <= REACH and 0 < g[4] - g[3] <= REACH]


def trimmed(run: np.ndarray, first: int, last: int) -> np.ndarray:
    """The segments ``first`` to ``last`` with those before and after them that are worth the words skipped on the way."""
    size = run[:, 1] - run[:, 0]
    cost = EDGE_COST * (run[1:, 0] - run[:-1, 1] + run[1:, 2] - run[:-1, 3])
    after = np.cumsum(np.append(0, size[last + 1:] - cost[last:]))
    before = np.cumsum(np.append(0, (size[:first] - cost[:first])[::-1]))
    return run[first - int(np.argmax(before)):last + 1 + int(np.argmax(after))]


def _per_pair(rows: DataFrame, tasks: int, find, schema: str) -> DataFrame:
    """Apply ``find`` to the rows of every pair of documents, many pairs in a task."""
    return rows.groupBy(F.pmod(F.xxhash64("doc", "other"), F.lit(tasks)).alias("task")).applyInArrow(find, schema)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    types = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    names = [c.split() for c in schema.split(", ")]
    return pa.table({name: pa.array([r[i] for r in rows], types[kind]) for i, (name, kind) in enumerate(names)})


def find_repeats(docs: DataFrame, least_words: int = 50, least_equal: float = 0.6, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc, start, end, other, other_start, other_end, equal) per passage
    of a document that an earlier one (smaller id) has too. Places count words.

    Every passage of more than ``least_words`` equal words is found. Its edges are known
    up to ``WINDOW - 1`` words at either end, so slightly shorter ones may be reported too. Of a
    passage with changes, at least ``least_equal`` of the words must be equal in order. It is found if it
    shares two seeds with the other document, so the more words are changed and the shorter it is,
    the likelier it is missed. It ends where more than ``REACH`` words hold no seed and too few equal words.
    Passages of one pair may overlap. Rows of one id are one document; ids are whole numbers. Rows without
    an id, and NULL or short texts, take no part.
    """
    def placed(*stretches) -> DataFrame:
        def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _seeds(columns, *stretches)

        found = F.explode(F.arrow_udf(find, "array<struct<seed:long,at:int,next:long>>")(text_of(docs, text)))
        return docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), found.alias("s")).select("doc", "s.*")

    seeds = placed()
    shortest = max(SEED_WORDS, least_words - 2 * (WINDOW - 1))

    def first_of(seeds: DataFrame) -> DataFrame:
        return (
            seeds.groupBy("seed").agg(F.min(F.struct("doc", "at", "next")).alias("first"), F.max("doc").alias("last")).where("first.doc < last")
            .select(F.col("seed").alias("of"), F.col("first.doc").alias("other"), F.col("first.at").alias("other_at"), F.col("first.next").alias("other_next"))
        )

    firsts = materialize(first_of(seeds))
    free_finished(docs.sparkSession)
    stretches = placed(bitmap(firsts.select("of")), shortest)
    linked = lambda seeds, firsts: seeds.join(firsts, F.col("seed") == F.col("of")).where("doc <> other")
    pairs = materialize(
        linked(seeds, firsts).select("doc", "at", "other", "other_at", (F.col("next") == F.col("other_next")).alias("same"), F.lit(SEED_WORDS).cast("long").alias("words"))
        .unionAll(linked(stretches, first_of(stretches)).select("doc", "at", "other", "other_at", F.lit(False), "next"))
    )
    free_finished(docs.sparkSession)
    tasks = max(1, -(-pairs.count() // TASK_SEEDS))

    def link(task: pa.Table) -> pa.Table:
        doc, at, other, other_at, same, words = (task[c].to_numpy() for c in ("doc", "at", "other", "other_at", "same", "words"))
        order = np.lexsort((other_at, at, other, doc))
        doc, at, other, other_at, same, words = (x[order] for x in (doc, at.astype(np.int64), other, other_at.astype(np.int64), same, words))
        cuts = np.flatnonzero((np.diff(doc) != 0) | (np.diff(other) != 0)) + 1
        found = []
        for low, high in zip(np.append(0, cuts), np.append(cuts, len(doc))):
            if low == high:
                continue
            here = np.arange(low, high)
            short, long = here[words[here] == SEED_WORDS], here[words[here] > SEED_WORDS]
            parts = np.column_stack([at[long], at[long] + words[long], other_at[long], other_at[long] + words[long]])
            if len(short):
                parts = np.concatenate([parts, segments(at[short], other_at[short], same[short])])
            parts = merged(parts)
            for number, path in enumerate([[0]] if len(parts) == 1 else chain(parts)):
                found += [(doc[low], other[low], number, *piece) for piece in pieces_of(parts[path], shortest)]
        return _table(found, PIECE)

    pieces = materialize(_per_pair(pairs, tasks, link, PIECE))
    whole, segment = F.col("kind") == "whole", F.col("kind") == "segment"
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), text_of(docs, text).alias("text"))
    aligned = align_stretches(texts, pieces.where(~whole & ~segment).withColumn("backwards", F.col("kind") == "after"))

    def judge(task: pa.Table) -> pa.Table:
        task = task.sort_by([(c, "ascending") for c in ("doc", "other", "chain", "start")])
        doc, other, number = (task[c].to_numpy() for c in ("doc", "other", "chain"))
        anchor = task["kind"].to_numpy() == "segment"
        parts = np.column_stack([task[c].to_numpy() for c in ("start", "end", "other_start", "other_end")])
        cuts = np.flatnonzero((np.diff(doc) != 0) | (np.diff(other) != 0) | (np.diff(number) != 0)) + 1
        found = []
        for low, high in zip(np.append(0, cuts), np.append(cuts, len(doc))):
            anchors = np.flatnonzero(anchor[low:high])
            run = trimmed(parts[low:high], anchors[0], anchors[-1])
            for start, end, from_, to, equal in passages_of(run, list(range(len(run))), shortest, least_equal):
                found.append((doc[low], start, end, other[low], from_, to, equal))
        return _table(found, FOUND)

    changed = _per_pair(pieces.where(segment).unionByName(aligned.drop("backwards")), tasks, judge, FOUND)
    names = [c.split()[0] for c in FOUND.split(", ")]
    return pieces.where(whole).withColumn("equal", F.lit(1.0)).select(names).unionAll(changed)
