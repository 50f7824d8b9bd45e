import random

from pyspark.sql import functions as F

from starmart.llm.decontamination import RADIUS, _blocks, _near_blocks, find_leaks, without_leaks


def shingles(words):
    return [tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))] if words else []


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    common = sum(min(a.count(x), b.count(x)) for x in set(a))
    return common / (len(a) + len(b) - common)


def test_finds_what_a_full_comparison_finds(spark, corpus):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [some(rng.choice([15, 30, 50])) for _ in range(12)] + [["same"] * 9]
    texts = []
    for i, item in enumerate(items * 3):
        passage = list(item)
        if i >= len(items):
            passage[rng.choice([0, len(passage) // 2, -1])] = "CHANGED"
        texts.append(some(rng.randint(0, 60)) + passage + some(rng.randint(0, 60)))
    texts += [some(100) for _ in range(10)] + [items[0], [], ["same"] * 30]
    docs = corpus([(i, " ".join(t).title()) for i, t in enumerate(texts)] + [(None, None), (0, " ".join(texts[0]).title())])
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(98, ""), (99, None)], "item_id long, text string")

    expected = set()
    for d, words in enumerate(texts):
        words = [w.lower() for w in words]
        for i, item in enumerate(items):
            starts = range(max(len(words) - len(item), 0) + 1)
            if words and any(similarity(words[s:s + len(item)], item) >= 0.8 for s in starts):
                expected.add((d, i))
    got = find_leaks(docs, benchmark)
    assert {(r.key, r.item) for r in got.collect()} == expected
    assert len(expected) > len(items)
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    leaked = {d for d, _ in expected}
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted([str(d) for d in range(len(texts)) if d not in leaked] + ["None"])


def test_empty_tables(spark, corpus):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(corpus([(1, "a b c d e f")]), none).count() == 0
    assert find_leaks(corpus([]), none).count() == 0
    assert without_leaks(corpus([(1, "a b c d e f")]), none).count() == 1


def test_blocks_list_every_fingerprint_within_the_radius(spark):
    rng = random.Random(3)
    pairs = []
    for distance in [0, 1, 3, 4, 10, 15, RADIUS, RADIUS] * 25:
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), distance):
            b ^= 1 << bit
        pairs.append([x - (1 << 64) if x >> 63 else x for x in (a, b)])
    rows = spark.createDataFrame(pairs, "a long, b long").select(
        F.zip_with(_blocks(F.col("a")), _near_blocks(F.col("b"), RADIUS), lambda block, near: F.array_contains(near, block)).alias("listed")
    )
    assert rows.where(~F.exists("listed", lambda x: x)).count() == 0
