"""Groups of linked rows, without listing the links within a group.

Rows that are compared with each other form groups. A group is cut into tiles
of bounded size, and one task compares one pair of tiles. From it come only
each row's number of links and one edge per row to the lowest row it is
connected with, never the linked pairs themselves. Connected components are
then found over those edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.materialize import materialize

FOUND = "node long, links long, root long"


def in_tile_pairs(
    rows: DataFrame, group: str, load: Column, most_load: int, most_rows: int, narrow: DataFrame | None = None
) -> DataFrame:
    """``rows`` with ``task`` and ``side``: rows of one group meet in at least
    one task, and no task gets much more than two tiles. A tile holds about
    ``most_rows`` rows and a ``load`` of ``most_load``. Groups of one tile
    share tasks; a group of several has a task for each pair of its tiles,
    where ``side`` tells the tiles (0 and 1) apart. The groups are measured on
    ``narrow``, the same rows in fewer columns, if that is cheaper to read."""
    sizes = materialize(
        (rows if narrow is None else narrow).withColumn("_load", load).groupBy(F.col(group).alias("_group")).agg(F.sum("_load").alias("_loads"), F.count(F.lit(1)).alias("_rows"))
        .select("_group", F.greatest(F.ceil(F.col("_loads") / most_load), F.ceil(F.col("_rows") / most_rows), F.lit(1)).cast("int").alias("_tiles"), "_loads", "_rows")
    )
    small = sizes.where("_tiles = 1").agg(F.sum("_loads").alias("loads"), F.sum("_rows").alias("rows")).first()
    shared = max(1, -(-(small["loads"] or 0) // most_load), -(-(small["rows"] or 0) // most_rows))
    tile = F.pmod(F.xxhash64("node", F.lit(1)), F.col("_tiles"))
    other = F.col("_other")
    pair = F.concat_ws(":", F.col("_group").cast("string"), F.least("_tile", other).cast("string"), F.greatest("_tile", other).cast("string"))
    return (
        rows.join(sizes, rows[group] == sizes["_group"])
        .withColumn("_tile", tile)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
        .withColumn("task", F.when(F.col("_tiles") == 1, F.pmod(F.xxhash64("_group"), F.lit(shared)).cast("string")).otherwise(pair))
        .withColumn("side", F.when(F.col("_tile") > other, 1).when(F.col("_tile") < other, 0).otherwise(-1))
        .drop("_group", "_tiles", "_loads", "_rows", "_tile", "_other")
    )


def summarise(near: np.ndarray, nodes: np.ndarray, copies: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(nodes, links, roots) of one comparison. ``near`` tells which rows are
    linked. Between two tiles only links across count; links inside a tile
    belong to the task that compares the tile with itself (side -1)."""
    near = near & ((side[:, None] != side) | (side[:, None] == -1))
    np.fill_diagonal(near, False)
    lowest = nodes.copy()
    while True:
        reached = np.minimum(lowest, np.where(near, lowest, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        if (reached == lowest).all():
            return nodes, near @ copies, lowest
        lowest = reached


def found_table(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    columns = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(3)]
    return pa.table(dict(zip(("node", "links", "root"), (c.astype(np.int64) for c in columns))))


def with_groups(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Turn (key, node) into (key, node, n_links, group_id, first).

    Rows with the same node are copies and linked; NULL nodes are linked with
    nothing. ``found`` holds the links between nodes. ``group_id`` is the
    smallest key connected with a row. ``first`` marks the rows of the group
    that have this key."""
    found = materialize(found)
    roots = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (
        rows.where("node is not null").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min(key).alias("least"))
        .join(links, "node", "left").join(roots, "node", "left")
        .select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root"), "least")
    )
    nodes = materialize(nodes)
    groups = materialize(nodes.groupBy("root").agg(F.min("least").alias("group_id")))
    nodes = nodes.join(groups, "root").select(F.col("node").alias("_node"), "n_links", "group_id")
    return rows.join(nodes, F.col("node") == F.col("_node"), "left").select(
        key, "node", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("_node").isNull(), F.col(key)).otherwise(F.col("group_id")).alias("group_id"),
    ).withColumn("first", F.col(key).eqNullSafe(F.col("group_id")))
