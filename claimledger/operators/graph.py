"""Connected components of a node and edge table by alternating star steps.

Every round rewires edges towards the smallest node known nearby: the *large
star* links each node's larger neighbours to the smallest one, the *small
star* does the same for the smaller neighbours and the node itself.  Paths
shorten with every round, so a chain of n nodes needs about log(n) rounds
instead of n.  Rounds go on until the edges no longer change, when each
component is a star around its smallest node.

A round is two aggregations with map-side combine and two joins; nothing but a
count and a checksum of the edges reaches the driver.  Edges are checkpointed
to the shared folder in every round, which cuts the lineage and keeps a lost
executor from costing more than one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimledger.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    least = least.select("src", F.least("src", "least").alias("least"))
    return both.join(least, "src").filter("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = down.groupBy("src").agg(F.min("dst").alias("least"))
    rest = down.join(least, "src").filter("dst != least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return least.select("src", F.col("least").alias("dst")).unionByName(rest)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and undirected ``edges(src, dst)`` to ``(node, component)``.

    ``component`` is the smallest node value of the component.  Nodes without
    an edge form components of their own; edges with a null end are ignored.
    """
    checkpoint_root(nodes.sparkSession)
    current = edges.select("src", "dst").filter("src != dst").distinct().checkpoint(eager=True)
    seen = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = _small_star(_large_star(current)).distinct().checkpoint(eager=True)
    roots = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return (
        nodes.select("node").distinct().join(roots, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
