"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelime.llm.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected ``edges`` (a, b) with the smallest node it reaches.

    Returns (node, label), one row per node that has an edge.  Every round lets
    a node take the smallest label among its neighbours and then the label of
    that label, so even long chains settle in a logarithmic number of rounds.
    Both joins read stored tables, which lets adaptive execution split the
    rows of a node with very many neighbours.  Empty edges give no rows.
    """
    both = store(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = store(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        seen = (both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "label")
                .union(labels.select("node", "label")))
        near = store(seen.groupBy("node").agg(F.min("label").alias("label")), "labels")
        up = near.select(F.col("node").alias("label"), F.col("label").alias("_up"))
        jumped = store(near.join(up, "label").select("node", F.col("_up").alias("label")), "labels")
        # Labels only ever fall, so equal sums mean equal labels.
        total = F.sum(F.col("label").cast("decimal(38,0)"))
        if labels.agg(total).first()[0] == jumped.agg(total).first()[0]:
            return jumped
        labels = jumped
