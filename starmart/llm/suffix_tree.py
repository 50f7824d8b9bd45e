"""Scoring texts with a probabilistic suffix tree over words.

The tree holds contexts of one to three words. A context is kept if it is frequent
enough and its next words are distributed differently from those after the
same context without its first word (likelihood-ratio test). Each kept context
has its own next-word distribution, discounted and completed with that of its
parent. A word is scored in the state of the longest kept suffix of what
precedes it. At the root, all words of the corpus have their own probability, and words
never seen share one (Good-Turing).

The chance of a word after a context follows from the run of words alone, so
the log probability of a text is a sum of one weight for every run in it. The
weights are a stored table that grows with the corpus. Only those of runs that
make up at least one in ``COMMON`` of the corpus are sent to every task, so their
number is bounded. All others are looked up by a shuffle join, in which no key
is frequent. Bitmaps of fixed size spare runs that are in no table the shuffle;
when they fill up, more runs are shuffled, but none is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.bitmaps import bitmap, may_hold
from starmart.llm.documents import text_of
from starmart.llm.tokens import Lookup, Words, mix, split_words
from starmart.operators.materialize import free_finished, materialize

COMMON = 1 << 20
LONGEST = 3
BATCH_TOKENS = 1_000_000
COUNT_PARTS = 10
_END = np.uint64(0x5851F42D4C957F2D)
_NEXT = np.uint64(0xD1342543DE82EF95)


class Corpus(NamedTuple):
    """What was learned, in stored tables."""

    tokens: int
    distinct: int
    unseen: float  # probability that the next word is a new one
    counts: DataFrame  # (run, n) of every word of the corpus
    contexts: DataFrame  # (run, n, rest): kept contexts and the share each leaves to its parent
    followed: DataFrame  # (run, n, adds, weight): context and next word, and the probability it adds
    weights: DataFrame  # (run, n, known, plain, tree): what each word or run adds to the scores of a text


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after every text, and each token's place in its text."""
    tokens = np.insert(words.hashes, words.bounds[1:], _END)
    n = np.diff(words.bounds) + 1
    return tokens, np.arange(len(tokens)) - np.repeat(np.cumsum(n) - n, n)


def _longer(runs: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hashes of the runs that end at each token, from those one shorter that end before it."""
    out = np.zeros_like(runs)
    out[1:] = mix(runs[:-1] * _NEXT + tokens[1:])
    return out


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens and places of many texts at once, so that each run is counted in few rows."""
    held, size = [], 0
    for _, words in split_words(b.column(0) for b in batches):
        held.append(_tokens(words))
        size += len(held[-1][0])
        if size > BATCH_TOKENS:
            yield tuple(np.concatenate(x) for x in zip(*held))
            held, size = [], 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens, _ in _texts(batches):
        word, n = np.unique(tokens, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["run", "n"])


def _runs(tokens: np.ndarray, place: np.ndarray, often: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(length of the context, runs, runs one shorter, where a run ends) for runs of which all word pairs may be frequent."""
    runs, shorter = _longer(tokens, tokens), tokens
    pair = usable = (place > 0) if often is None else may_hold(often, runs) & (place > 0)
    for length in range(1, LONGEST + 1):
        yield length, runs, shorter, np.flatnonzero(usable)
        usable = pair & np.append(False, usable[:-1]) & (place > length)
        shorter, runs = runs, _longer(runs, tokens)


def _frequent(texts: DataFrame, least_count: int, often: np.ndarray | None = None) -> np.ndarray:
    """A bitmap of the frequent word pairs or, given that, of the frequent longer runs. Runs are
    told apart by 42 bits here, so a few others may pass."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, place in _texts(batches):
            found = [runs[at] for length, runs, _, at in _runs(tokens, place, often) if (length == 1) == (often is None)]
            run, n = np.unique(np.concatenate(found) >> np.uint64(32 - COUNT_PARTS), return_counts=True)
            cuts = np.searchsorted(run, np.arange((1 << COUNT_PARTS) + 1, dtype=np.uint64) << np.uint64(32))
            run, n = run.astype(np.uint32), n.astype(np.uint32)
            parts = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *[pa.array([x[cuts[p]:cuts[p + 1]].tobytes() for p in parts], pa.binary()) for x in (run, n)]], ["part", "runs", "n"])

    def add_up(part: pa.Table) -> pa.Table:
        run, n = (np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in part[c]]) for c in ("runs", "n"))
        run, of = np.unique(run, return_inverse=True)
        run = run[np.bincount(of, n) >= least_count].astype(np.uint64)
        high = np.uint64(part["part"][0].as_py() << 32)
        return pa.table({"run": pa.array(((run | high) << np.uint64(32 - COUNT_PARTS)).view(np.int64))})

    counted = texts.mapInArrow(count, "part int, runs binary, n binary")
    return bitmap(counted.groupBy("part").applyInArrow(add_up, "run long"))


def learn(texts: DataFrame, least_count: int = 16, least_gain: float = 30.0) -> Corpus:
    """Learn from the one column of ``texts``. A context counts if it and a next word occur
    at least ``least_count`` times, whatever the size of the corpus (16 times give a share to
    about a quarter), and is kept if its own distribution raises the
    log-likelihood of the corpus by ``least_gain``."""
    counts = materialize(texts.mapInArrow(_count_words, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")))
    tokens, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first()
    unseen = (once + 1) / (tokens + 2)
    pairs = _frequent(texts, least_count)
    free_finished(texts.sparkSession)
    longer = _frequent(texts, least_count, pairs)
    free_finished(texts.sparkSession)

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of two words or more that may be frequent."""
        for tokens, place in _texts(batches):
            for length, runs, shorter, at in _runs(tokens, place, pairs):
                if length > 1:
                    at = at[may_hold(longer, runs[at])]
                run, first, n = np.unique(runs[at], return_index=True, return_counts=True)
                at = at[first]
                columns = [run, shorter[at - 1], shorter[at]]
                yield pa.RecordBatch.from_arrays([*[pa.array(c.view(np.int64)) for c in columns], pa.array(n), pa.array(np.full(len(n), length))], ["run", "context", "parent", "n", "length"])

    found = materialize(
        texts.mapInArrow(count_runs, "run long, context long, parent long, n long, length long")
        .groupBy("run").agg(F.sum("n").alias("n"), *[F.any_value(c).alias(c) for c in ("context", "parent", "length")])
        .where(F.col("n") >= least_count)
    )
    free_finished(texts.sparkSession)
    total = float(max(tokens, 1))
    # A frequent run consists of frequent runs, so every context and parent is listed one level up.
    level = counts.where(F.col("n") >= least_count).select("run", "n", F.lit(total).alias("n_parent"), (F.col("n") / total * (1 - unseen)).alias("chance"))
    contexts, followed = [], []
    for length in range(1, LONGEST + 1):
        kept, level = _grow(found.where(F.col("length") == length), level, least_gain)
        contexts.append(kept)
        followed.append(level.where("adds is not null").select("run", "n", "adds", "weight"))
    contexts, followed = reduce(DataFrame.unionAll, contexts), reduce(DataFrame.unionAll, followed)
    zero = F.lit(0.0)
    weights = (
        counts.select("run", "n", F.lit(1).alias("known"), F.log10((F.col("n") + 1) / (total + distinct + 1)).alias("plain"), F.log10(F.col("n") / total * (1 - unseen)).alias("tree"))
        .unionAll(contexts.select("run", "n", F.lit(0), zero, F.log10("rest")))
        .unionAll(followed.select("run", "n", F.lit(0), zero, "weight"))
        .groupBy("run").agg(F.max("n").alias("n"), *[F.sum(c).alias(c) for c in ("known", "plain", "tree")])
    )
    weights = materialize(weights)
    free_finished(texts.sparkSession)
    return Corpus(tokens, distinct, unseen, counts, contexts, followed, weights)


def _grow(found: DataFrame, shorter: DataFrame, least_gain: float) -> tuple[DataFrame, DataFrame]:
    """The contexts to keep among those of ``found``, and its runs with the chance of their last word.
    ``shorter`` has the runs with one word less."""
    runs = found.join(shorter.select(F.col("run").alias("parent"), F.col("n").alias("n_parent"), F.col("chance").alias("chance_parent")), "parent")
    n, own, other = F.col("n"), F.col("own"), F.col("other")
    listed = runs.groupBy("context").agg(
        F.sum("n").alias("own"), F.sum("n_parent").alias("other"), F.count(F.lit(1)).alias("nexts"), F.sum(n * F.log(n / F.col("n_parent"))).alias("gain"),
    )
    of = listed.join(shorter.select(F.col("run").alias("context"), "n", F.col("n_parent").alias("wider")), "context")
    left, left_before = F.greatest(1 - own / n, F.lit(1e-12)), F.greatest(1 - other / F.col("wider"), F.lit(1e-12))
    gain = F.col("gain") + own * F.log(F.col("wider") / n) + n * left * F.log(left / left_before)
    kept = materialize(of.where(gain >= least_gain).select(F.col("context").alias("run"), "n", (1 - (own - 0.5 * F.col("nexts")) / n).alias("rest")))
    rest, before = F.col("rest"), F.col("chance_parent")
    adds = (n - 0.5) / F.col("n_context")
    chance = F.coalesce(before * rest + adds, before)
    grown = runs.join(kept.select(F.col("run").alias("context"), F.col("n").alias("n_context"), "rest"), "context", "left")
    return kept, materialize(grown.select("run", "n", "n_parent", chance.alias("chance"), adds.alias("adds"), F.log10(chance / before / rest).alias("weight")))


def _scores(model: Corpus):
    common = F.col("n") * COMMON >= model.tokens
    table = model.weights.where(common).orderBy(F.col("run") < 0, "run").toArrow()
    runs = table["run"].to_numpy().view(np.uint64)
    known, plain, tree = (table[c].to_numpy() for c in ("known", "plain", "tree"))
    others = bitmap(model.weights.where(~common & (F.col("known") == 0)).select("run"))

    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Per text: tokens, how many of them are common, the scores of the common words and runs, and the
        words and runs to look up."""
        sent = Lookup(runs)
        for column in columns:
            sums, rare, counts = np.zeros((4, len(column))), [np.zeros(0, np.uint64)], np.zeros(len(column), np.int64)
            for _, words in split_words(iter([column])):
                tokens, place = _tokens(words)
                text = words.first + np.cumsum(place == 0) - 1
                sums[0] += np.bincount(text, minlength=len(column))
                run, of, more = tokens, [], []
                for length in range(LONGEST + 1):
                    at, where = sent.find(run)
                    inside = place[at] >= length
                    at, where = at[inside], where[inside]
                    for i, values in enumerate((known, plain, tree) if length == 0 else (tree,)):
                        sums[i + 1 if length == 0 else 3] += np.bincount(text[at], values[where], len(column))
                    look_up = may_hold(others, run) & (place >= length) if length else np.ones(len(tokens), bool)
                    look_up[at] = False
                    of.append(text[look_up])
                    more.append(run[look_up])
                    run = _longer(run, tokens)
                of = np.concatenate(of)
                rare.append(np.concatenate(more)[np.argsort(of, kind="stable")])
                counts += np.bincount(of, minlength=len(column))
            listed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(np.concatenate(rare).view(np.int64)))
            yield pa.StructArray.from_arrays(
                [pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), pa.array(sums[2]), pa.array(sums[3]), listed],
                ["tokens", "common", "plain", "tree", "rare"],
            )

    return F.arrow_udf(scores, "struct<tokens:long,common:long,plain:double,tree:double,rare:array<long>>")


def score(docs: DataFrame, model: Corpus, keep: list[Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with n_tokens, n_known, base_score and score.

    Tokens are the words, ``A-Z`` in lower case, and one end per text; a NULL
    text is only an end. ``n_known`` of them occur in the corpus. ``base_score`` is the log10
    probability with add-one word frequencies, ``score`` that of the tree. Both take all
    words never seen as one symbol. Every row is scored, repeated rows and
    rows without an id too."""
    rows = docs.select(F.struct(*keep).alias("kept"), _scores(model)(text_of(docs, text)).alias("s"))
    rows = materialize(rows.select("kept", "s.*", F.monotonically_increasing_id().alias("row")))
    weights = model.weights.where(F.col("n") * COMMON < model.tokens).drop("n")
    rare = (
        rows.select("row", F.explode("rare").alias("run")).join(weights.withColumnsRenamed({"plain": "w_plain", "tree": "w_tree"}), "run")
        .groupBy(F.col("row").alias("of")).agg(F.sum("known").alias("known"), F.sum("w_plain").alias("more_plain"), F.sum("w_tree").alias("more_tree"))
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    n_known = plus("common", "known")
    new = F.col("tokens") - n_known
    return rows.join(rare, F.col("row") == F.col("of"), "left").select(
        "kept.*", F.col("tokens").alias("n_tokens"), n_known.alias("n_known"),
        (plus("plain", "more_plain") - new * math.log10(max(model.tokens, 1) + model.distinct + 1)).alias("base_score"),
        (plus("tree", "more_tree") + new * math.log10(model.unseen)).alias("score"),
    )
