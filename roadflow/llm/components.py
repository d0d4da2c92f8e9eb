"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of the undirected edges (a, b): root is the least node it can reach.

    Each round gives every node the least label among its neighbours and then
    its label's own label, so the distance covered grows with every round. A
    round's labels are written to the shared folder. Nodes without an edge are
    absent; repeated edges and loops change nothing; no edges give no rows.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    labels = written(labels, "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        jump = labels.select(F.col("node").alias("root"), F.col("root").alias("far"))
        closer = (
            labels.join(near, "node")
            .join(jump, "root")
            .select("node", F.least("root", "near", "far").alias("root"), (F.least("near", "far") < F.col("root")).alias("moved"))
        )
        closer = written(closer, "labels")
        labels = closer.select("node", "root")
        if not closer.filter("moved").limit(1).count():
            return labels
