"""Toxicity of whole texts by a factorization machine over hashed terms.

The terms of a text are its words and their first four and five bytes, which
catch inflected forms. Terms whose presence depends on the label (chi-square
test on a bounded labelled sample) get a weight and a short factor vector. The
score adds the weights of all terms present and the products of the factors
of all pairs, so that it can learn that two terms are worse, or more
harmless, together than their weights add up to.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.labels import labelled_sample
from starmart.llm.tokens import Lookup, split_words
from starmart.operators.materialize import materialize

PREFIXES = (4, 5)
FACTORS = 8


class ToxicityModel(NamedTuple):
    terms: np.ndarray  # sorted hashes of the terms that count
    weights: np.ndarray
    factors: np.ndarray
    bias: float


def _present(words, lookup: Lookup) -> tuple[np.ndarray, np.ndarray]:
    """Each (text, known term) of a slice once."""
    texts = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    width = max(1, len(lookup.table))
    pairs = [np.zeros(0, np.int64)]
    for hashes in (words.hashes, *words.prefixes):
        at, where = lookup.find(hashes)
        pairs.append(texts[at] * width + where)
    return np.divmod(np.unique(np.concatenate(pairs)), width)


def _machine(model: ToxicityModel, text: np.ndarray, term: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each text, and its summed factors."""
    sums = np.stack([np.bincount(text, model.factors[term, f], texts) for f in range(FACTORS)], axis=1)
    squares = np.bincount(text, (model.factors ** 2).sum(axis=1)[term], texts)
    return model.bias + np.bincount(text, model.weights[term], texts) + ((sums ** 2).sum(axis=1) - squares) / 2, sums


def _fit(text: np.ndarray, term: np.ndarray, labels: np.ndarray, terms: np.ndarray, rounds: int, penalty: float) -> ToxicityModel:
    """Full-batch Adam on the penalised log loss."""
    rng = np.random.default_rng(0)
    n, m = len(labels), len(terms)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    theta = np.concatenate([[np.log(share / (1 - share))], np.zeros(m), rng.normal(0, 0.01, m * FACTORS)])
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    as_model = lambda: ToxicityModel(terms, theta[1:m + 1], theta[m + 1:].reshape(m, FACTORS), float(theta[0]))
    for step in range(1, rounds + 1):
        model = as_model()
        odds, sums = _machine(model, text, term, n)
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / n
        per_term = np.bincount(term, error[text], m)
        pairwise = np.stack([np.bincount(term, (error[:, None] * sums)[text, f], m) for f in range(FACTORS)], axis=1)
        pairwise -= per_term[:, None] * model.factors
        slope = np.concatenate([[error.sum()], per_term, pairwise.ravel()])
        slope[1:] += penalty * theta[1:]
        mean += 0.1 * (slope - mean)
        spread += 0.001 * (slope ** 2 - spread)
        theta -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-9)
    return as_model()


def _constant(bias: float) -> ToxicityModel:
    return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, FACTORS)), bias)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column,
    most_documents: int = 20_000,
    least_chi_square: float = 25.0,
    rounds: int = 200,
    penalty: float = 1e-5,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Learn from at most ``most_documents`` labelled texts for which ``usable``
    holds on ``labels``. Near copies, recognised by their lowest word hashes,
    count once. Every term that depends on the label is kept; the sample bounds
    their number. Without usable labels every text gets the same score. If no
    term depends on the label, which is so for a few dozen texts, no text counts
    as toxic."""

    def all_terms(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parts, last = [], 0
        for number, words in split_words(columns, letters_only=True, prefixes=PREFIXES):
            if number != last and parts:
                yield pa.array(parts, pa.list_(pa.int64()))
                parts = []
            last = number
            for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                parts.append(np.unique(np.concatenate([h[a:b] for h in (words.hashes, *words.prefixes)])).view(np.int64))
        if parts:
            yield pa.array(parts, pa.list_(pa.int64()))

    terms_of = F.arrow_udf(all_terms, "array<long>")
    sample = labelled_sample(docs, labels, label, usable, most_documents, key, text).select("label", terms_of("text").alias("terms"))
    sample = materialize(
        sample.groupBy(F.slice("terms", 1, 4).alias("sketch")).agg(F.max_by(F.struct("label", "terms"), F.col("label")).alias("row")).select("row.*")
    )
    counts = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    positive, n = sum(c for value, c in counts.items() if value), sum(counts.values())
    if not 0 < positive < n:
        return _constant(4.0 if positive else -4.0)
    a, b = F.sum(F.col("label").cast("double")), F.count(F.lit(1)).cast("double")
    chi_square = n * (F.col("a") * n - F.col("b") * positive) ** 2 / (F.col("b") * (n - F.col("b")) * positive * (n - positive))
    chosen = (
        sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(a.alias("a"), b.alias("b"))
        .where((F.col("b") >= 3) & (F.col("b") < n))
        .withColumn("chi_square", chi_square).where(F.col("chi_square") >= least_chi_square)
    )
    terms = np.sort(np.array([r["term"] for r in chosen.select("term").collect()], np.int64).view(np.uint64))
    if not len(terms):
        return _constant(-4.0)

    def known_terms(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = Lookup(terms)
        for column in columns:
            bounds = column.offsets.to_numpy()
            at, where = lookup.find(column.values.to_numpy(zero_copy_only=False).view(np.uint64)[: bounds[-1]])
            yield pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds), pa.int32()), pa.array(where, pa.int32()))

    known = sample.select("label", F.arrow_udf(known_terms, "array<int>")("terms").alias("known")).collect()
    text_no = np.repeat(np.arange(len(known)), [len(r["known"]) for r in known])
    term_no = np.array([t for r in known for t in r["known"]], np.int64)
    return _fit(text_no, term_no, np.array([float(r["label"] > 0) for r in known]), terms, rounds, penalty)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic, from its whole content. NULL counts as empty."""

    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = Lookup(model.terms)
        for column in columns:
            out = np.zeros(len(column))
            for _, words in split_words(iter([column]), letters_only=True, prefixes=PREFIXES):
                n = len(words.bounds) - 1
                odds, _ = _machine(model, *_present(words, lookup), n)
                out[words.first:words.first + n] = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.array(out)

    return F.arrow_udf(scores, "double")(text)
