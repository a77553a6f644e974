"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def _pairs(frame: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """Columns ``u`` and ``v`` with a row for each pair of columns named, from one pass."""
    both = F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in columns])
    return frame.select(F.explode(both).alias("e")).select("e.u", "e.v")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that links reach.

    Only linked nodes have a row.  Every round hangs each node's neighbours on
    its smallest neighbour, larger ones first and then smaller ones, until all
    members of a component hang on its smallest one; the number of rounds
    grows with the logarithm of a component's size.  A node with many links is
    pre-aggregated, and joined by a skew-aware join.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u != v").distinct().checkpoint())
    before = None
    while True:
        size = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if size == before or size[0] == 0:
            return _pairs(edges, ("u", "v"), ("v", "v")).select(
                F.col("u").alias("node"), F.col("v").alias("component")).distinct()
        before = size
        for larger in (True, False):
            near = _pairs(edges, ("u", "v"), ("v", "u")) if larger else edges
            low = near.groupBy(F.col("u").alias("hub")).agg(F.min("v").alias("low"))
            low = low.select("hub", F.least("hub", "low").alias("low"))
            moved = near.join(low, F.col("u") == F.col("hub"))
            moved = _pairs(moved.where("v > u"), ("v", "low")) if larger else _pairs(moved, ("v", "low"), ("u", "low"))
            edges = moved.where("u != v").distinct()
        edges = edges.checkpoint()
