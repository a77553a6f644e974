"""Where scam money goes: breadth-first reach over the transfer graph.

Each hop is one semi-join of the distinct transfer edges with the current
frontier, followed by an anti-join against everything already reached.
Edges and every frontier are checkpointed to the session's reliable
checkpoint folder, which cuts lineage between hops and lets a lost executor
recompute only the current hop.  Edges are dealt by sender once, so a hop
shuffles no more than its frontier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.common import every_part, partitioned_by_sender

DEFAULT_HOPS = 3


def transfer_edges(tx: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) pairs of records with a positive value."""
    moved = tx.where(
        (F.col("value") > 0) & F.col("from_address").isNotNull() & F.col("to_address").isNotNull()
    )
    return moved.select(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).distinct()


def reach(edges: DataFrame, start: DataFrame, max_hops: int = DEFAULT_HOPS) -> DataFrame:
    """Addresses reached from ``start`` (column ``address``) within
    ``max_hops`` edges, with the smallest hop count; start addresses are
    excluded."""
    edges = partitioned_by_sender(edges, "src", "dst")
    seen = start.select("address").distinct().withColumn("hops", F.lit(0)).checkpoint()
    frontier = seen.select("address")
    found = []
    for hop in range(1, max_hops + 1):
        step = edges.join(every_part(frontier.withColumnRenamed("address", "src")), ["src", "part"], "left_semi")
        reached = step.select(F.col("dst").alias("address")).distinct()
        new = reached.join(seen.select("address"), "address", "left_anti").withColumn("hops", F.lit(hop))
        new = new.checkpoint()
        found.append(new)
        seen = seen.unionByName(new)
        frontier = new.select("address")
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select("address", F.col("hops").cast("int").alias("hops")).orderBy("hops", "address")


def scam_fund_reach(tx: DataFrame, scams: DataFrame, max_hops: int = DEFAULT_HOPS) -> DataFrame:
    """Addresses reachable within ``max_hops`` transfers from reported scam
    addresses."""
    start = scams.select("address").distinct()
    return reach(transfer_edges(tx), start, max_hops)
