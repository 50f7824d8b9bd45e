"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (node, root): the
    lowest node it is connected with. Lowest nodes have no row of their own.

    In every round each node keeps a link to its lowest neighbour below it,
    links its other neighbours below to that one, and all links follow their
    target's own link, until no link moves. Minima are stored before joining
    on them, so Spark can split the rows of a node with many edges.
    """
    pair = [F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")]
    edges = materialize(edges.where("node <> root").select(*pair).distinct())
    while True:
        least = materialize(edges.groupBy(F.col("node").alias("of")).agg(F.min("root").alias("least")))
        others = edges.join(least, F.col("node") == F.col("of")).where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"), F.lit(True).alias("moved"))
        links = others.unionAll(least.select("of", "least", F.lit(False)))
        on = least.select(F.col("of").alias("at"), F.col("least").alias("next"))
        edges = materialize(
            links.join(on, F.col("root") == F.col("at"), "left")
            .groupBy("node", F.coalesce("next", "root").alias("root")).agg(F.max(F.col("moved") | F.col("next").isNotNull()).alias("moved"))
        )
        if not edges.agg(F.max("moved")).first()[0]:
            return edges.select("node", "root")
