import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import quality, toxicity
from starmart.llm.labels import fold
from starmart.llm.tokens import split_words

# All texts and the insult "grobian" are made up for these tests.
ODD = [(None, None), (9001, None), (9002, ""), (9003, " \n"), (9004, "long words " * 60_000), (9005, "same"), (9005, "same")]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = []
    for i in range(800):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(5, 300))]
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        if toxic:
            words[rng.randrange(len(words))] = "Grobian" + rng.choice(["", "e", "isch!", "en"])
        if not good:
            at = rng.randrange(len(words))
            words[at:at + 40] = [w.upper() + "!!" for w in words[at:at + 40]] or ["X!!"]
        rows.append((i, " ".join(words), toxic, good))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows] + [(None, 1, 1), (5, None, None), (99_999, 1, 0)],
                                   "doc_id long, toxic int, quality int")
    return docs, labels


def held_out_accuracy(scored, labels, label):
    right = (F.col("score") >= 0.5).cast("int") == F.col(label)
    return scored.where(fold("doc_id", 4) == 2).join(labels.where(F.col(label).isNotNull()), "doc_id").agg(F.avg(right.cast("int"))).first()[0]


def test_toxicity_on_held_out_documents(labelled, corpus):
    docs, labels = labelled
    model = toxicity.learn_toxicity(docs, labels, fold("doc_id", 4) != 2)
    assert held_out_accuracy(docs.withColumn("score", toxicity.toxicity(model, docs["text"])), labels, "toxic") > 0.97
    odd = corpus(ODD)
    scores = [r.score for r in odd.withColumn("score", toxicity.toxicity(model, odd["text"])).collect()]
    assert len(scores) == len(ODD) and all(0 <= s < 0.3 for s in scores)


def test_quality_on_held_out_documents(labelled, corpus):
    docs, labels = labelled
    model = quality.learn_quality(docs, labels, fold("doc_id", 4) != 2)
    assert held_out_accuracy(docs.withColumn("score", quality.quality(model, docs["text"])), labels, "quality") > 0.95
    odd = corpus(ODD)
    scores = [r.score for r in odd.withColumn("score", quality.quality(model, odd["text"])).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_nothing_to_learn_from(labelled, corpus):
    docs, labels = labelled
    none = labels.limit(0)
    for learn, score in [(toxicity.learn_toxicity, toxicity.toxicity), (quality.learn_quality, quality.quality)]:
        model = learn(docs, none, F.lit(True))
        assert docs.limit(5).select(score(model, docs["text"]).alias("s")).distinct().count() >= 1
        empty = corpus([])
        assert empty.select(score(model, empty["text"])).count() == 0


def test_toxicity_from_a_few_labelled_texts(corpus, spark):
    docs = corpus([(i, f"grobian w{i}" if i % 2 else f"w{i}") for i in range(20)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels, F.lit(True))
    assert all(r.s < 0.3 for r in docs.select(toxicity.toxicity(model, docs["text"]).alias("s")).collect())


def test_toxicity_adds_up_all_pairs_of_terms(corpus):
    import pyarrow as pa

    rng = np.random.default_rng(2)
    terms = ["ab", "cd", "ef", "gh"]
    _, words = next(split_words(iter([pa.array([" ".join(terms)])]), letters_only=True))
    order = np.argsort(words.hashes)
    weights, factors = rng.normal(size=4), rng.normal(size=(4, toxicity.FACTORS))
    model = toxicity.ToxicityModel(words.hashes[order], weights[order], factors[order], -0.5)
    texts = ["", "ab", "AB cd ab", "gh, ef. xy cd", "ab cd ef gh"]
    got = [r.s for r in corpus(list(enumerate(texts))).select("doc_id", toxicity.toxicity(model, F.col("text")).alias("s")).orderBy("doc_id").collect()]
    for text, score in zip(texts, got):
        there = [i for i, t in enumerate(terms) if t in text.lower()]
        odds = -0.5 + sum(weights[i] for i in there) + sum(factors[i] @ factors[j] for i in there for j in there if i < j)
        assert score == pytest.approx(1 / (1 + np.exp(-odds)))


def test_slopes_are_the_derivatives_of_the_loss():
    import pyarrow as pa

    texts = ["ab cd EF!! gh " * n for n in (1, 40, 90)] + [""]
    _, words = next(split_words(iter([pa.array(texts)])))
    x, first = quality.passages(words, quality._character_classes())
    assert list(np.diff(first)) == [1, 3, 6, 1]
    labels = np.array([1.0, 0.0, 1.0, 0.0])
    model = quality._fit(x, first, labels, 3, 0.0)

    def loss(m):
        p = 1 / (1 + np.exp(-quality._forward(m, x, first)["odds"]))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in quality._slopes(model, x, first, labels).items():
        at = (0,) * model[name].ndim
        up, down = ({**model, name: model[name].copy()} for _ in range(2))
        up[name][at] += 1e-5
        down[name][at] -= 1e-5
        assert slope[at] == pytest.approx((loss(up) - loss(down)) / 2e-5, abs=1e-6), name
