"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts labelled with itself; each round
a node takes the smallest label among itself and its neighbours, then jumps to its label's own
label (label(label(v))), which halves path lengths.  Each round is a few joins and a grouped
``min`` (partial aggregation absorbs high-degree nodes; adaptive execution splits skewed join
keys); the driver only reads one number per round (labels that changed).  Labels are
checkpointed each round to the cluster's checkpoint folder, so lineage stays short and a lost
executor recomputes one round at most.

Edges are expected between *members* of a group, never all pairs: to link everything that
shares an attribute, link each member to the group's smallest member (``star_edges``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Edges (src, dst) linking every member of each group to the group's smallest member:
    one edge per membership, so a large group yields as many edges as it has members."""
    pairs = memberships.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct()
    leader = pairs.groupBy("g").agg(F.min("m").alias("leader"))
    return (pairs.join(leader, "g")
                 .where(F.col("m") != F.col("leader"))
                 .select(F.col("m").alias("src"), F.col("leader").alias("dst")))


def connected_components(edges: DataFrame, nodes: DataFrame | None = None,
                         *, max_rounds: int = 100, checkpoint: bool = True) -> DataFrame:
    """(node, component): component = smallest node of the node's connected component.

    ``edges`` has columns ``src`` and ``dst`` (any orderable type, same for both); ``nodes``
    (column ``node``) adds isolated nodes."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both, checkpoint)  # every round reads the edges again
    ends = both.select(F.col("src").alias("node"))
    if nodes is not None:
        ends = ends.unionByName(nodes.select("node"))
    labels = ends.distinct().withColumn("label", F.col("node"))
    labels = materialize(labels, checkpoint)
    for _ in range(max_rounds):
        # smallest neighbour label
        nbr = (both.join(labels.withColumnRenamed("node", "src"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("nl")))
        step = (labels.join(nbr, "node", "left")
                      .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        # pointer jumping: take the label of the label
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("ll"))
        jumped = (step.join(hop, "label", "left")
                      .select("node", F.least("label", F.coalesce("ll", "label")).alias("label")))
        jumped = materialize(jumped, checkpoint)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                         .where(F.col("label") != F.col("old")).count())
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    return labels.withColumnRenamed("label", "component")


def materialize(df: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Write the rows, as a round's labels, to the checkpoint folder (``spark.checkpoint.dir``) and read
    them back with the lineage cut; without a checkpoint folder, keep them in memory/disk."""
    if checkpoint and df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
