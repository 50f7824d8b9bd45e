"""Finding credentials in whole texts.

A trigram index spares most texts the expensive patterns. Each rule's regular
expression is reduced to a Boolean trigram query: the texts that can match must
hold all trigrams of one of its literal branches. Posting lists (trigram,
document) are kept for exactly the trigrams some rule asks for, intersected per
branch, and only the documents left are searched with the pattern. A rule whose
pattern demands no trigram is searched for in every text. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

import itertools
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.documents import match_rows, row_key, text_of


class Rule(NamedTuple):
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters don't count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Whole runs only: the same matches as [0-9a-f]+ of 32 characters or more, found without listing short runs.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]
_MOST_BRANCHES = 64


def _runs(parsed) -> list[list[str]]:
    """The literal runs that a match of the pattern must hold, lower-cased: one
    list per way the pattern can branch."""
    branches = [[""]]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            more = [[chr(value).lower()]]
        elif name == "SUBPATTERN":
            more = _runs(value[3])
        elif name == "BRANCH":
            more = [run for option in value[1] for run in _runs(option)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            more = [[""], *_runs(value[2])]
        else:
            more = [["", ""]]  # anything may stand here: the run ends
        if len(branches) * len(more) > _MOST_BRANCHES:
            more = [["", ""]]
        branches = [[*a[:-1], a[-1] + b[0], *b[1:]] for a, b in itertools.product(branches, more)]
    return branches


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of lower-case trigrams; a text that matches ``pattern`` holds every
    trigram of one of the sets. Empty if some match needs no trigram."""
    found = [{run[i:i + 3] for run in runs for i in range(len(run) - 2)} for runs in _runs(re._parser.parse(pattern))]
    return [] if any(not branch for branch in found) else found


def trigram_postings(docs: DataFrame, trigrams: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(trigram, key, text_hash): the documents whose text holds each of the given trigrams, in either case."""
    low = docs.select(*row_key(docs, key, text), F.lower(text_of(docs, text)).alias("low"))
    held = F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams])
    return low.select(F.explode(F.array_compact(held)).alias("trigram"), "key", "text_hash")


def candidates(docs: DataFrame, rules: list[Rule], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text_hash, kinds): the rules whose trigram query each document satisfies."""
    queries = [
        (rule.kind, number, len(branch), trigram)
        for rule in rules
        for number, branch in enumerate(trigram_query(rule.pattern))
        for trigram in sorted(branch)
    ]
    asked = F.inline(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.lit(n).alias("branch"), F.lit(size).alias("needed"), F.lit(t).alias("asked"))
        for k, n, size, t in queries
    ]))
    # One row per trigram of a rule: as small as the list of rules.
    queries_table = docs.sparkSession.range(1).select(asked)
    postings = trigram_postings(docs, sorted({q[3] for q in queries}), key, text).distinct()
    return (
        postings.join(F.broadcast(queries_table), F.col("trigram") == F.col("asked"))
        .groupBy("key", "text_hash", "kind", "branch", "needed")
        .agg(F.count(F.lit(1)).alias("held"))
        .where("held = needed")
        .groupBy("key", "text_hash")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Every counted match as (start, order, end, kind). Positions are sums of the
    lengths of the pieces between matches and of the matches before."""
    pieces = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    rows = F.arrays_zip(pieces.alias("gap"), whole.alias("whole"), counted.alias("counted"))
    span = "array<struct<start:int,order:int,end:int,kind:string>>"

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["gap"])
        end = start + F.coalesce(F.length(row["whole"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        keep = F.length(row["counted"]) >= max(1, rule.least)
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], one)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))
    return F.when(F.size(whole) > 0, F.aggregate(rows, start, step)["spans"]).otherwise(F.array().cast(span))


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, order, end, kind), by start and
    then by the order of the rules. Positions count characters; ``end`` is exclusive.

    Matches of one rule don't overlap, those of different rules may. NULL and
    empty texts have none. Every row is kept, repeated rows and rows without an
    id included. An existing column ``secrets`` is replaced.
    """
    docs = docs.drop("secrets", "_kinds")
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    if indexed:
        found = candidates(docs, indexed, key, text).withColumnRenamed("kinds", "_kinds")
        docs = match_rows(docs, found, "left", key, text)
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    body = text_of(docs, text)
    spans = [
        F.when(F.array_contains("_kinds", rule.kind), _spans(body, rule, i)).otherwise(none)
        if rule in indexed
        else F.when(body.rlike(rule.pattern), _spans(body, rule, i)).otherwise(none)
        for i, rule in enumerate(rules)
    ]
    return docs.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("_kinds")


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every found span, overlapping ones as one, replaced by ``mark``."""

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    done = F.aggregate(secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    return F.when(F.size(secrets) == 0, text).otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
