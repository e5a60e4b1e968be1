"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookahead.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links(a, b)``; the label is the smallest node reachable.

    Each round a node takes the smallest label among its own and its
    neighbours', then the label of the node that this one names, so labels
    cross long chains in few rounds.  Every round is written to the shared
    folder.  A node with very many links is summed up by partial aggregation.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        stepped = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        named = labels.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        moved = stored(stepped.join(named, "label").select(
            "node", F.least("label", "hop").alias("label"), (F.least("label", "hop") < F.col("old")).alias("moved")), "labels")
        labels = moved.select("node", "label")
        if not moved.where("moved").limit(1).count():
            return labels
