"""Connected components of an edge list, as iterated Spark joins and aggregations.

Every node starts with its own id as label.  Each round, (1) every node
takes the smallest label among itself and its neighbours, and (2) every node
jumps to the label of its label ("pointer jumping"), which halves path
lengths.  A round is two equi-joins and a grouped min, so it partitions by
node and tolerates hub nodes (the min is combined map-side).  Each node
carries its previous label through the round, so seeing whether anything
changed is a filter on the new labels.  Labels only ever decrease, so the
rounds end, and then every node holds the smallest id of its component.

Each round's labels are checkpointed to the session's checkpoint directory,
which cuts the lineage and lets a lost executor recompute from the last round
instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefuse.sources.workspace import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         src: str = "src", dst: str = "dst",
                         label: str = "component") -> DataFrame:
    """Label each node with the smallest node id in its component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (any
    direction; self-loops and repeats are fine).  Edge endpoints that are not
    listed in ``nodes`` are added as nodes.  Returns (``node``, ``label``).
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    e = e.checkpoint()
    labels = (e.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("l"))
              .select("n", F.least("n", "l").alias("l"))).checkpoint()
    changed = not labels.isEmpty()
    while changed:
        msgs = (e.join(labels, e["a"] == labels["n"])
                .select(F.col("b").alias("n"), "l", F.lit(None).cast(labels.schema["l"].dataType).alias("old")))
        spread = (labels.select("n", "l", F.col("l").alias("old")).unionByName(msgs)
                  .groupBy("n").agg(F.min("l").alias("l"), F.max("old").alias("old")))
        hop = labels.select(F.col("n").alias("_n2"), F.col("l").alias("_l2"))
        jumped = (spread.join(hop, spread["l"] == hop["_n2"], "left")
                  .select("n", F.least(F.col("l"), F.coalesce(F.col("_l2"), F.col("l"))).alias("l"), "old")
                  ).checkpoint()
        changed = not jumped.filter(F.col("l") != F.col("old")).isEmpty()
        labels = jumped.select("n", "l")
    alone = (nodes.select(F.col(node).alias("n")).filter(F.col("n").isNotNull()).distinct()
             .join(labels.select("n"), "n", "left_anti").select("n", F.col("n").alias("l")))
    return labels.unionByName(alone).select(F.col("n").alias(node), F.col("l").alias(label))
