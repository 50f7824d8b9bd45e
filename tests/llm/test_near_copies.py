import random

import numpy as np
import pytest

from starmart.llm import links, ngram_join
from starmart.llm.embeddings import link_embeddings, near_pairs
from starmart.llm.minhash import choose_bands


def groups(nodes, edges):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(60)],
    [(0, i) for i in range(1, 80)] + [(200, i) for i in range(70, 90)],
    [(random.Random(i).randint(0, 150), random.Random(-i).randint(0, 150)) for i in range(1, 120)],
    [],
])
def test_connected_components(spark, edges):
    got = {r.node: r.root for r in links.connected_components(spark.createDataFrame(edges, "node long, root long")).collect()}
    expected = groups({n for e in edges for n in e}, edges)
    assert got == {n: r for n, r in expected.items() if n != r}


def test_quantised_products_decide_as_double_precision():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0, 0.1, 0.18, 0.2, 0.25)]) * 7
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = unit @ unit.T >= 0.98
    np.fill_diagonal(expected, False)
    assert (near_pairs(vectors, 0.98) == expected).all() and 0 < expected.sum() < expected.size / 4


def test_embeddings_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("starmart.llm.embeddings.TILE_ROWS", 20)  # several tiles a label
    rng = np.random.default_rng(4)
    base = rng.normal(size=(25, 8))
    rows = [(i, [float(x) for x in base[rng.integers(25)] + rng.normal(size=8) * 0.1], int(rng.integers(2))) for i in range(200)]
    rows += [(300 + i, rows[0][1], rows[0][2]) for i in range(5)]
    odd = [(400, None, 0), (401, [0.0] * 8, 0), (402, [float("nan")] * 8, 0), (403, [None] + [1.0] * 7, 0), (404, rows[0][1], None),
           (405, [float("inf")] * 8, 0), (406, [], 0), (407, rows[0][1][:3], 0), (408, None, None), (409, [0.0] * 8, 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: c for i, _, c in rows}
    edges = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    root = groups([r[0] for r in rows + odd], edges)
    degree = {n: sum(n in e for e in edges) for n in root}
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, node int, side string")
    got = link_embeddings(table).collect()
    assert {r.vec_id: (r.group_id, r.n_links, r.first) for r in got} == {n: (root[n], degree[n], root[n] == n) for n in root}
    assert len(got) == len(rows + odd)
    assert link_embeddings(table.limit(0)).count() == 0


def ngrams(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def near_texts():
    rng = random.Random(8)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randint(0, 999)}" for _ in range(rng.choice([3, 12, 60, 200]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(["NEW", "other", "w1"])
            texts.append(" ".join(copy))
    return texts + [texts[0].upper(), texts[1] + "\n"]


def test_documents_against_all_pairs(corpus, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 4)  # several tiles a group
    texts = near_texts() + [None, "", " \n", "long " * 50_000 + "end"]
    sets = [ngrams(t) for t in texts]
    n = len(texts)
    edges = [(a, b) for a in range(n) for b in range(a + 1, n) if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = groups(range(n), edges)
    docs = corpus(list(enumerate(texts)))
    got = {r.key: (r.group_id, r.n_links, r.first) for r in ngram_join.join_similar(docs).collect()}
    assert got == {i: (root[i], sum(i in e for e in edges), root[i] == i) for i in range(n)}
    assert len(edges) > 30


def test_one_of_each_group_stays(corpus):
    text = " ".join(f"w{i}" for i in range(50))
    docs = corpus([(3, text), (2, text + " more"), (2, text + " more"), (None, text), (7, "other text"), (8, None), (9, ""), (7, "third text")])
    kept = ngram_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [(2, text + " more"), (7, "other text"), (7, "third text")]
    assert kept.count() == 5
    assert ngram_join.one_of_each(corpus([])).count() == 0


def test_bands_reach_the_recall():
    for recall in (0.9, 0.9999):
        bands = choose_bands(0.8, recall, 5)
        assert 1 - (1 - 0.8 ** 5) ** bands >= recall > 1 - (1 - 0.8 ** 5) ** (bands - 1)
