"""Connected components of an edge list by iterated minimum-label propagation.

Every node starts with its own id as label; each round a node takes the
smallest label among itself and its neighbours, until no label changes.
Rounds grow with the graph's diameter, which is small for near-copy graphs.
Each round's labels are checkpointed to the shared checkpoint folder, so the
lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.session import checkpoint_root

# Rounds beyond this mean the graph is not the small-diameter graph this
# method is meant for; the job stops with an error rather than a partial answer.
MAX_ROUNDS = 1000


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node of an undirected edge list; the
    component id is the smallest node id in the component."""
    checkpoint_root(edges.sparkSession)
    both = (edges.select(F.col(src).alias("node"), F.col(dst).alias("other"))
            .unionByName(edges.select(F.col(dst).alias("node"), F.col(src).alias("other")))
            .distinct()
            .checkpoint())
    labels = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("label"))
    labels = labels.checkpoint()
    for _ in range(MAX_ROUNDS):
        spread = (both.join(labels.withColumnRenamed("node", "other").withColumnRenamed("label", "nl"), "other")
                  .groupBy("node").agg(F.min("nl").alias("nl")))
        updated = (labels.join(spread, "node", "left")
                   .select("node", F.least("label", F.coalesce("nl", "label")).alias("label"),
                           (F.col("nl") < F.col("label")).alias("_changed")))
        updated = updated.checkpoint()
        if updated.where(F.col("_changed")).limit(1).count() == 0:
            return updated.select("node", F.col("label").alias("component"))
        labels = updated.drop("_changed")
    raise RuntimeError("connected components did not converge")
