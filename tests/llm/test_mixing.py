import random

import pytest

from starmart.llm.mixing import cycled_weights, mix_sources


def expected_targets(sizes, weights, cap=3.0):
    target, free, left = {}, dict(weights), float(sum(sizes.values()))
    while free:
        total = sum(free.values())
        over = [s for s, w in free.items() if w * left / total >= cap * sizes[s]]
        if not over:
            return target | {s: w * left / total for s, w in free.items()}
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
            del free[s]
    return target


def test_targets_and_taken_words(corpus):
    rng = random.Random(3)
    rows = []
    for source, n in [("b", 600), ("a", 5), ("é", 60), (None, 100), ("c", 1)]:
        rows += [(len(rows) + i, "word " * rng.randint(1, 30), source) for i in range(n)]
    docs = corpus(rows)
    got = mix_sources(docs, cycled_weights(docs, [1, 2, 3])).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    order = sorted((s for s in sizes if s), key=lambda s: s.encode()) + [None]
    targets = expected_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert r.taken == r["size"] * r.copies <= 3 * r["size"]
        taken[r.source] += r.taken
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 30
    again = mix_sources(docs.repartition(5), cycled_weights(docs, [1, 2, 3])).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)


def test_odd_rows(corpus):
    rows = [(None, "a b", None), (1, None, "x"), (1, "", "x"), (2, "a b c", "x"), (2, "a b c", "x"), (3, "w " * 100_000, "y")]
    docs = corpus(rows)
    got = mix_sources(docs, cycled_weights(docs, [1, 2, 3])).collect()
    assert sorted(r["size"] for r in got) == [0, 0, 2, 2, 2, 100_000]
    twins = [r.taken for r in got if r.doc_id == 2]
    assert twins[0] == twins[1]
    empty = corpus([])
    assert mix_sources(empty, cycled_weights(empty, [1, 2, 3])).count() == 0
