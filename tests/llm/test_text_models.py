import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import licenses, passages, suffix_tree
from starmart.llm.word_alignment import common_words

ODD = [(None, None), (9001, None), (9002, ""), (9003, " \n"), (9004, "long words " * 60_000), (9005, "same"), (9005, "same")]


def test_suffix_tree_scores(spark, corpus):
    rng = random.Random(2)
    phrase = "over the hills and far away".split()
    texts = []
    for _ in range(400):
        words = [f"W{int(rng.paretovariate(0.7)) % 5000}" for _ in range(rng.randint(1, 80))]
        texts.append(" ".join(words + phrase * rng.randint(0, 2)))
    train, rest = texts[:300], texts[300:]
    counts = Counter(w for t in train for w in [*t.lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    model = suffix_tree.learn(spark.createDataFrame([(t,) for t in train], "text string"), least_count=math.ceil(1e-3 * n), least_gain=10)
    assert (model.tokens, model.distinct) == (n, v)
    docs = corpus(list(enumerate(rest)) + ODD)
    got = suffix_tree.score(docs, model, [docs["doc_id"], docs["text"]]).collect()
    assert len(got) == len(rest) + len(ODD)
    for r in got:
        tokens = [*(r.text or "").lower().split(), None]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        assert r.score < 0
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 1000]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_next_word_chances_sum_to_one(spark):
    texts = ["a b c a b d a b c", "b c a b c", "c a b c a d"] * 30
    model = suffix_tree.learn(spark.createDataFrame([(t,) for t in texts], "text string"), least_count=7, least_gain=1)
    assert model.contexts.count() > 2
    words = "a b c d unseen".split()
    table = spark.createDataFrame([(f"a b {w}",) for w in words] + [("a b",)], "text string")
    got = {r.text: r.score for r in suffix_tree.score(table, model, [table["text"]]).collect()}
    # Each text adds one word and an end to "a b": compare the chance of every next word through its own end.
    end = {w: _chance(model, ["a", "b", w], None) for w in words}
    before = math.log10(_chance(model, [], "a") * _chance(model, ["a"], "b"))
    total = sum(10 ** (got[f"a b {w}"] - before) / end[w] for w in words) + 10 ** (got["a b"] - before)
    assert total == pytest.approx(1, abs=1e-6)


def _chance(model, history, word):
    """The model's chance of ``word`` after ``history``, worked out one context at a time."""
    import pyarrow as pa

    from starmart.llm.tokens import split_words

    hashed = {}
    for w in [*history, word]:
        if w is None:
            hashed[w] = suffix_tree._END
        else:
            _, found = next(split_words(iter([pa.array([w])])))
            hashed[w] = found.hashes[0]
    table = lambda rows, value: {r.run % (1 << 64): r[value] for r in rows.collect()}
    frequency = table(model.counts, "n")
    count = frequency.get(int(hashed[word]), 0)
    chance = count / model.tokens * (1 - model.unseen) if count else model.unseen
    rest, adds = table(model.contexts, "rest"), table(model.followed, "adds")

    def run(words):
        out = hashed[words[0]]
        for w in words[1:]:
            out = suffix_tree._longer(np.array([out, 0], np.uint64), np.array([0, hashed[w]], np.uint64))[1]
        return int(out)

    for length in range(1, min(len(history), suffix_tree.LONGEST) + 1):
        context = history[-length:]
        chance = chance * rest.get(run(context), 1.0) + adds.get(run([*context, word]), 0.0)
    return chance


def test_contexts_count_in_a_corpus_of_any_size(spark, monkeypatch):
    phrase = spark.createDataFrame([("over the hills and far away",)] * 40, "text string")
    filler = spark.range(60).select(F.repeat(F.lit("long words "), 60_000).alias("text"))
    model = suffix_tree.learn(phrase.unionAll(filler))
    docs = spark.createDataFrame([("over the hills and far away",), ("away far and hills the over",), ("over the new hills",)], "text string")
    scores = lambda: {r.text: (r.n_known, r.base_score, r.score) for r in suffix_tree.score(docs, model, [docs["text"]]).collect()}
    sent = scores()
    known, base, tree = sent["over the hills and far away"]
    assert known == 7 and tree > 0.3 * base
    monkeypatch.setattr(suffix_tree, "COMMON", 4)  # now nearly all words and runs are looked up by a join
    joined = scores()
    assert all(joined[t] == pytest.approx(sent[t]) for t in sent)


def test_shared_passages(corpus):
    rng = random.Random(6)
    some = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    passage, changed = some(60), some(120)
    edited = changed[:40] + ["new", "words"] + changed[41:90] + changed[92:]
    texts = {1: some(50) + passage + some(20), 2: passage + some(300), 3: some(7) + [w.upper() for w in passage], 4: some(200), 5: some(10) + changed,
             6: edited + some(30), 7: some(40) + passage[:20], 8: some(3), 9: passage}
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(9, " ".join(passage))] + ODD
    found = passages.find_repeats(corpus(rows)).collect()
    assert {(r.doc, r.other) for r in found} == {(2, 1), (3, 1), (9, 1), (6, 5)}
    for r in found:
        if r.other == 1:
            own, other = texts[r.doc][r.start:r.end], texts[1][r.other_start:r.other_end]
            assert [w.lower() for w in own] == other and 50 <= r.other_start and r.other_end <= 110 and r.equal == 1
    assert passages.find_repeats(corpus([])).count() == 0


def test_passages_apart_are_both_found(corpus):
    rng = random.Random(8)
    some = lambda n: [f"w{rng.randint(0, 50_000)}" for _ in range(n)]
    one, two = some(200), some(200)
    found = passages.find_repeats(corpus([(i, " ".join(one + some(300) + two)) for i in (1, 2)])).collect()
    assert len(found) == 2 and all(r.equal == 1 and r.end - r.start > 180 for r in found)


def test_passage_whose_halves_occurred_earlier_apart(corpus):
    rng = random.Random(9)
    some = lambda n: [f"w{rng.randint(0, 50_000)}" for _ in range(n)]
    passage = some(60)
    texts = [some(20) + passage[:30] + some(20), some(9) + passage[30:] + some(30), some(40) + passage + some(5), some(3) + passage + some(50)]
    found = passages.find_repeats(corpus([(i, " ".join(t)) for i, t in enumerate(texts, 1)])).collect()
    assert {(r.doc, r.other) for r in found} == {(4, 3)}
    assert all(texts[3][r.start:r.end] == texts[2][r.other_start:r.other_end] for r in found)


def test_common_words_are_as_many_as_possible():
    rng = np.random.default_rng(3)
    own, other = (rng.integers(0, 5, (200, 9)).astype(np.uint32) for _ in range(2))
    for x, y, partner in zip(own, other, common_words(own, other)):
        best = np.zeros((10, 10), int)
        for i in range(9):
            for j in range(9):
                best[i + 1, j + 1] = best[i, j] + 1 if x[i] == y[j] != 0 else max(best[i, j + 1], best[i + 1, j])
        at = np.flatnonzero(partner >= 0)
        assert len(at) == best[-1, -1] and (x[at] == y[partner[at]]).all() and (np.diff(partner[at]) > 0).all()


def test_passages_with_one_word_in_ten_changed(corpus):
    rng = random.Random(12)
    some = lambda n: [f"w{rng.randint(0, 50_000)}" for _ in range(n)]
    texts, places = {}, {}
    for i in range(60):
        passage = some(120)
        copy = [w if rng.random() >= 0.1 else rng.choice(["", "new", "other words"]) for w in passage]
        copy = " ".join(copy).split()
        before = rng.randint(0, 200)
        texts[i], texts[100 + i] = some(70) + passage + some(30), some(before) + copy + some(90)
        places[100 + i] = (before, before + len(copy), i)
    found = passages.find_repeats(corpus([(i, " ".join(t)) for i, t in texts.items()])).collect()
    assert all(r.other == places[r.doc][2] for r in found)
    covered = {}
    for r in found:
        start, end, _ = places[r.doc]
        assert r.start >= start - 5 and r.end <= end + 5 and r.equal > 0.7
        covered[r.doc] = covered.get(r.doc, 0) + (r.end - r.start) / (end - start)
    assert sum(share > 0.9 for share in covered.values()) >= 0.9 * len(places)


def test_best_chain_equals_trying_all():
    rng = np.random.default_rng(1)
    for _ in range(30):
        at, other, size = (rng.integers(0, 60, 7), rng.integers(0, 60, 7), rng.integers(3, 9, 7))
        parts = np.column_stack([at, at + size, other, other + size])
        best = 0.0
        for mask in range(1, 1 << 7):
            path = sorted((i for i in range(7) if mask >> i & 1), key=lambda i: at[i])
            if all(parts[a, 1] <= parts[b, 0] and parts[a, 3] <= parts[b, 2] for a, b in zip(path, path[1:])):
                gaps = sum(parts[b, 0] - parts[a, 1] + parts[b, 2] - parts[a, 3] for a, b in zip(path, path[1:]))
                best = max(best, size[path].sum() - passages.GAP_COST * gaps)
        path = passages.chain(parts)[0]
        gaps = sum(parts[b, 0] - parts[a, 1] + parts[b, 2] - parts[a, 3] for a, b in zip(path, path[1:]))
        assert size[path].sum() - passages.GAP_COST * gaps == pytest.approx(best)


def test_license_notices(corpus):
    rng = random.Random(3)
    plain = [" ".join(rng.choice("the work of a public version is under review by many people".split()) for _ in range(30)) for _ in range(200)]
    notices = {1: ("Some text. This project is licensed under the Apache License, Version 2.0. More text.", "Apache"),
               2: ("Header\nreleased under the MIT license\nbody", "MIT"), 3: ("SPDX-License-Identifier: GPL-3.0-only", "GPL"),
               4: ("Photo licensed under CC BY-NC 4.0.", "CC")}
    clean = [(20, "He lost his driving license under the bridge."), (21, "The licensed dealer sold a version.")]
    docs = corpus([(i, t) for i, (t, _) in notices.items()] + clean + [(100 + i, t) for i, t in enumerate(plain)] + ODD)
    model = licenses.learn_licenses(docs)
    assert {(r.key, r.family) for r in licenses.find_licenses(docs, model).collect()} == {(i, f) for i, (_, f) in notices.items()}
    assert licenses.find_licenses(corpus([]), model).count() == 0


def test_license_notices_within_paragraphs(corpus):
    """All texts are made up for the test."""
    rng = random.Random(6)
    body = lambda n: " ".join(f"w{rng.randint(0, 300)}" for _ in range(n))
    mit = "Permission is hereby granted, free of charge, to any\n * person obtaining a copy\n * of this software and associated files"
    notices = [
        ("This project is licensed under the MIT license.", "MIT"), ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file", "Apache"),
        ("Licensed under the Apache\nLicense, Version 2.0", "Apache"), ("# Released under the\n# MIT License", "MIT"), ("Licensed under Apache 2.0", "Apache"), ("Apache License 2.0", "Apache"),
        ("/*\n * " + mit + "\n */", "MIT"), ("ISC License", "ISC"), ("// under the terms of the GNU Lesser General Public\n// License as published by the Free Software Foundation", "LGPL"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL"), ("SPDX-License-Identifier: GPL-3.0-only", "GPL"), ("Photo licensed under CC BY-NC 4.0.", "CC"),
    ]
    texts = [(i, notice, family) for i, (notice, family) in enumerate(notices)]
    texts += [(100 + i, f"{body(30)}\n\n{body(rng.randint(0, 70))} {notice} {body(rng.randint(0, 70))}", family) for i, (notice, family) in enumerate(notices * 3)]
    clean = ["He lost his driving license under the bridge.", "The licensed dealer sold a version.", "A general public meeting about the license of the pub", "MIT students hold a license", None, "", " \n\n "]
    docs = corpus([(i, t) for i, t, _ in texts] + [(1000 + i, t) for i, t in enumerate(clean)] + [(2000 + i, body(60)) for i in range(60)])
    model = licenses.learn_licenses(docs)
    found = {(r.key, r.family) for r in licenses.find_licenses(docs, model).collect()}
    expected = {(i, family) for i, _, family in texts}
    assert {(i, f) for i, f in expected if i < 100} <= found <= expected and len(found) >= 0.9 * len(expected), (sorted(expected - found), sorted(found - expected), model.least_chance)
    assert licenses.find_licenses(corpus([]), model).count() == 0
    assert licenses.find_licenses(docs, licenses.learn_licenses(corpus([]))).count() > 0


def test_licenses_are_learned_from_every_text(spark):
    docs = spark.range(7_000).select(F.concat(F.lit("a public meeting number "), F.col("id").cast("string")).alias("text"))
    speaking = spark.range(50).select(F.concat(F.lit("the permission of clerk "), F.col("id").cast("string")).alias("text"))
    # A text that speaks of permission gives that stretch and one from anywhere in it.
    assert licenses.learn_licenses(docs.unionAll(speaking)).stretches == 7_000 + 2 * 50
