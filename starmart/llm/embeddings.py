"""Near-duplicate embeddings by quantised tile products.

Vectors are scaled to length one and rounded to 8-bit integers. A tile of
vectors is compared with another by one matrix product of these integers. The
rounding error of every vector is known, so the product gives a proven upper
bound of each cosine. Only the pairs whose bound reaches the threshold are
computed again in double precision, and that value decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.links import FOUND, found_table, in_tile_pairs, summarise, with_groups
from starmart.operators.materialize import materialize

TILE_ROWS = 1024
_PAIRS_AT_ONCE = 1 << 16


def near_pairs(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of the vectors (float64 rows, none zero) have a cosine of at least ``threshold``."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    scale = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - rounded * scale[:, None], axis=1)
    # Products of 8-bit integers summed in this type are exact.
    exact = np.float32 if vectors.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    product = rounded.astype(exact) @ rounded.astype(exact).T
    length = np.linalg.norm(rounded * scale[:, None], axis=1)
    bound = product * np.outer(scale, scale) + np.outer(error, length) + np.outer(length, error) + np.outer(error, error)
    a, b = np.nonzero(np.triu(bound >= threshold - 1e-9, 1))
    near = np.zeros(bound.shape, bool)
    for i in range(0, len(a), _PAIRS_AT_ONCE):
        x, y = a[i:i + _PAIRS_AT_ONCE], b[i:i + _PAIRS_AT_ONCE]
        near[x, y] = near[y, x] = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
    return near


def link_embeddings(
    vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row (key, n_links, group_id, first) per vector. Vectors are compared
    only with those of the same label, and linked from a cosine of
    ``threshold``. ``group_id`` is the smallest key reachable by links.

    NULL and zero vectors, vectors holding NULL, NaN or infinite components and vectors without
    a label are linked with nothing. Vectors of different lengths are never
    linked. Rows with the same label and vector are copies and compared once.
    """
    value = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(label).isNotNull() & finite & F.exists(value, lambda x: x != 0)
    rows = vectors.select(
        F.col(key).alias("id"), F.col(label).alias("label"), value.alias("vector"),
        F.when(usable, F.xxhash64(F.col(label), value)).alias("node"),
    )
    distinct = (
        rows.where("node is not null").groupBy("node")
        .agg(F.count(F.lit(1)).alias("copies"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector"))
        .withColumn("set", F.xxhash64("label", F.size("vector")))
    )
    distinct = materialize(distinct)

    def compare(task: pa.Table) -> pa.Table:
        sets, nodes, copies, side = (task[c].to_numpy() for c in ("set", "node", "copies", "side"))
        parts = []
        for one in np.unique(sets):
            of = np.flatnonzero(sets == one)
            values = task["vector"].take(pa.array(of)).combine_chunks().flatten().to_numpy(zero_copy_only=False)
            near = near_pairs(values.reshape(len(of), -1), threshold)
            parts.append(summarise(near, nodes[of], copies[of], side[of]))
        return found_table(parts)

    tiles = in_tile_pairs(distinct, "set", F.size("vector"), TILE_ROWS * 4096, TILE_ROWS)
    found = tiles.groupBy("task").applyInArrow(compare, FOUND)
    return with_groups(rows.select("id", "node"), found, "id").drop("node").withColumnRenamed("id", key)
