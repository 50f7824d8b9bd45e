"""Quality of whole texts by attention over their passages.

Only documents carry labels, though often a few passages decide. Every text is
cut into passages of 64 words. Each is encoded from its characters (shares of
letter cases, digits, each punctuation mark), its word lengths and how much of
it repeats earlier passages. A gated attention layer learns from the document
labels how much each passage counts, and the weighted mean of the encodings is
scored. Memory in a task depends on one text's passages, never on the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.labels import labelled_sample
from starmart.llm.tokens import Words, mix, shingles, split_words

PASSAGE_WORDS = 64
CLASSES = 38  # of characters: cases, digits, spaces, line ends, non-ASCII, and 32 punctuation marks
FEATURES = CLASSES + 4
ENCODED, GATES = 16, 8


def _character_classes() -> np.ndarray:
    kinds = np.full(256, 5)
    kinds[:33], kinds[9:14], kinds[127] = 3, 4, 3
    kinds[97:123], kinds[65:91], kinds[48:58] = 0, 1, 2
    marks = [i for i in range(33, 127) if not chr(i).isalnum()]
    kinds[marks] = np.arange(6, 6 + len(marks))
    return kinds


def passages(words: Words, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a slice, and each text's first passage. An
    empty text has one passage of zeros."""
    n = np.diff(words.bounds)
    count = np.maximum(1, -(-n // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(n)), count)
    number = np.arange(first[-1]) - first[text]
    opening = words.bounds[:-1][text] + number * PASSAGE_WORDS
    # Bytes up to a text's first word belong to its first passage.
    at = np.where(number == 0, words.offsets[:-1][text], np.append(words.starts, len(words.data))[opening])
    lengths = np.diff(np.append(at, len(words.data)))
    by_class = np.bincount(np.repeat(np.arange(len(text)) * CLASSES, lengths) + kinds[words.data], minlength=len(text) * CLASSES)
    shares = np.sqrt(by_class.reshape(-1, CLASSES) / np.maximum(lengths, 1)[:, None])

    of_word = np.repeat(np.arange(len(n)), n)
    passage = first[of_word] + (np.arange(len(of_word)) - words.bounds[of_word]) // PASSAGE_WORDS
    size = np.maximum(np.bincount(passage, minlength=len(text)), 1)
    letters = np.bincount(passage, words.ends - words.starts, len(text)) / size

    def repeated(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Share of each passage's runs that its text held before."""
        owner = np.repeat(np.arange(len(n)), np.diff(bounds))
        _, new = np.unique(mix(runs ^ (owner.astype(np.uint64) << np.uint64(32))), return_index=True)
        again = np.ones(len(runs), bool)
        again[new] = False
        inside = first[owner] + (np.arange(len(runs)) - bounds[owner]) // PASSAGE_WORDS
        return np.bincount(inside, again, len(text)) / size

    more = [letters / 10, repeated(words.hashes, words.bounds), repeated(*shingles(words.hashes, words.bounds, 3)), np.log1p(size) / 5]
    return np.column_stack([shares, *more]).astype(np.float32), first


def _forward(model: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Log odds of every text, with the values between for learning."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    h = np.tanh((x - model["mean"]) / model["spread"] @ model["encode"] + model["encode0"])
    t, s = np.tanh(h @ model["what"]), 1 / (1 + np.exp(-(h @ model["gate"])))
    energy = (t * s) @ model["attend"]
    power = np.exp(energy - np.maximum.reduceat(energy, first[:-1])[text])
    a = power / np.add.reduceat(power, first[:-1])[text]
    z = np.add.reduceat(a[:, None] * h, first[:-1])
    return {"text": text, "h": h, "t": t, "s": s, "a": a, "z": z, "odds": z @ model["score"] + model["score0"]}


def _slopes(model: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    v = _forward(model, x, first)
    text, h, t, s, a = (v[k] for k in ("text", "h", "t", "s", "a"))
    error = (1 / (1 + np.exp(-np.clip(v["odds"], -30, 30))) - labels) / len(labels)
    back = (error[:, None] * model["score"])[text]
    pull = a * (h * back).sum(axis=1)
    energy = pull - a * np.add.reduceat(pull, first[:-1])[text]
    both = energy[:, None] * model["attend"]
    what, gate = both * s * (1 - t ** 2), both * t * s * (1 - s)
    inner = (a[:, None] * back + what @ model["what"].T + gate @ model["gate"].T) * (1 - h ** 2)
    return {
        "encode": ((x - model["mean"]) / model["spread"]).T @ inner, "encode0": inner.sum(axis=0),
        "what": h.T @ what, "gate": h.T @ gate, "attend": (t * s).T @ energy,
        "score": v["z"].T @ error, "score0": error.sum(keepdims=True),
    }


def _fit(x: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int, penalty: float) -> dict[str, np.ndarray]:
    """Full-batch Adam on the penalised log loss."""
    rng = np.random.default_rng(0)
    shapes = {"encode": (FEATURES, ENCODED), "encode0": (ENCODED,), "what": (ENCODED, GATES), "gate": (ENCODED, GATES),
              "attend": (GATES,), "score": (ENCODED,), "score0": (1,)}
    model = {k: rng.normal(0, shape[0] ** -0.5, shape) * (not k.endswith("0")) for k, shape in shapes.items()}
    model |= {"mean": x.mean(axis=0), "spread": x.std(axis=0) + 0.02}
    mean, spread = ({k: np.zeros(shape) for k, shape in shapes.items()} for _ in range(2))
    for step in range(1, rounds + 1):
        for k, slope in _slopes(model, x, first, labels).items():
            slope = slope + penalty * model[k]
            mean[k] += 0.1 * (slope - mean[k])
            spread[k] += 0.001 * (slope ** 2 - spread[k])
            model[k] = model[k] - 0.02 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-9)
    return model


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column,
    most_documents: int = 5_000,
    longest_text: int = 200_000,
    rounds: int = 200,
    penalty: float = 1e-5,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
) -> dict[str, np.ndarray]:
    """Learn from at most ``most_documents`` labelled texts for which ``usable``
    holds on ``labels``; labelled texts above ``longest_text`` characters are
    scored but not learned from, so the sample's size is bounded. Without
    usable labels every text scores one half."""

    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = _character_classes()
        for column in columns:
            parts = []
            for _, words in split_words(iter([column])):
                x, first = passages(words, kinds)
                parts += [x[a:b].ravel() for a, b in zip(first[:-1], first[1:])]
            yield pa.array(parts, pa.list_(pa.float32()))

    short = docs.where(F.coalesce(F.length(text), F.lit(0)) <= longest_text)
    sample = labelled_sample(short, labels, label, usable, most_documents, key, text)
    rows = sample.select("label", F.arrow_udf(encoded, "array<float>")("text").alias("passages")).toArrow()
    if not len(rows):
        rows = pa.table({"label": pa.array([0, 1], pa.int32()), "passages": pa.array([[0.0] * FEATURES] * 2, pa.list_(pa.float32()))})
    lists = rows["passages"].combine_chunks()
    x = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
    first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy() // FEATURES)])
    return _fit(x, first, (rows["label"].to_numpy() > 0).astype(float), rounds, penalty)


def quality(model: dict[str, np.ndarray], text: Column) -> Column:
    """Probability that a text is good, from all its passages. NULL counts as empty."""

    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = _character_classes()
        for column in columns:
            out = np.zeros(len(column))
            for _, words in split_words(iter([column])):
                odds = _forward(model, *passages(words, kinds))["odds"]
                out[words.first:words.first + len(odds)] = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.array(out)

    return F.arrow_udf(scores, "double")(text)
