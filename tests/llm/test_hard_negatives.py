import numpy as np
import pytest

from starmart.llm import hard_negatives
from starmart.llm.hard_negatives import Block, encode, mine_hard_negatives, rotation


def expected(rows, anchors):
    """Score every pair of the integer vectors."""
    rows = [(i, c, np.floor(np.array(v, np.float64) * 256).astype(object)) for i, v, c in rows]
    out = []
    for i, c, v in rows:
        if i not in anchors:
            continue
        scored = sorted((-int(v @ w), j, d) for j, d, w in rows if len(w) == len(v))
        for s, j, _ in [x for x in scored if x[2] == c and x[1] != i][:5]:
            close = [x for x in scored if x[2] != c and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            out += [(i, j, rank + 1, x[1], -s, -x[0]) for rank, x in enumerate(close)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(1 << 13, 1 << 12), (60, 3)])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[1])
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 24)) * 0.2
    rows = [(i, [float(np.float32(x)) for x in centres[rng.integers(6)] + rng.normal(size=24) * 0.1], int(rng.integers(3))) for i in range(500)]
    rows += [(600 + i, rows[10][1], rows[i][2]) for i in range(40)]  # ties
    rows += [(700, [0.5, -1.0], 0), (701, [0.5, -0.5], 0), (702, [0.5, -0.25], 1), (703, [0.0] * 24, 1), (704, [], 0)]
    odd = [(710, None, 0), (720, [float("nan")] * 24, 0), (730, [None] + [1.0] * 23, 0), (740, rows[0][1], None), (750, [float("inf")] * 24, 1)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, row int, task string")
    got = mine_hard_negatives(table, table["vec_id"] % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, range(0, 1000, 10))
    assert mine_hard_negatives(table.limit(0), table["vec_id"] % 10 == 0).count() == 0


def test_repeated_rows_and_huge_components(spark):
    rows = [(1, [1e30, 1.0], 0), (1, [1e30, 1.0], 0), (2, [1e30, 0.0], 0), (3, [3e6, 0.0], 1), (3, [3e6, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = mine_hard_negatives(table, table["vec_id"] == 1).collect()
    assert [(r.positive_id, r.rank, r.negative_id) for r in got] == [(2, 1, 3), (2, 2, 3)]


def test_every_score_lies_in_its_interval():
    rng = np.random.default_rng(1)
    for size in (3, 64, 100):
        vectors = (rng.normal(size=(300, size)) * rng.choice([1, 50, 5000], size=(300, 1))).astype(np.int32)
        codes, norms, alignments = encode(vectors)
        block = Block.__new__(Block)
        block.ids, block.norms, block.alignments = np.arange(300), norms, alignments
        block.codes = np.ascontiguousarray(codes).view(np.uint64)
        block.ones, block.rotation = np.bitwise_count(block.codes).sum(1, dtype=np.int64), rotation(size)
        for anchor in vectors[:40]:
            _, lowest, highest = block.bounds(anchor)
            scores = vectors.astype(np.int64) @ anchor.astype(np.int64)
            assert (lowest <= scores).all() and (scores <= highest).all()
