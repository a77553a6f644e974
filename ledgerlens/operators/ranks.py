"""Standing of addresses in the network of transactions (PageRank).

An address passes 85% of its score on to those it sent to, in equal shares, and all get the same on top.
What addresses without a recipient would pass on is spread evenly, so it only scales all scores:
scores are worked out without it and divided by their sum.

Only addresses that both receive and send are visited repeatedly.  Those that only send have a known score from
the start, and those that only receive get theirs in one last pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.common import computed_once, stored_by

DAMPING = 0.85

# Steps between two looks at how much scores still change.
STEPS = 4

# A sender with more links than this has them dealt to several partitions.
LINKS_PER_PART = 100_000


def transaction_links(tx: DataFrame) -> DataFrame:
    """Distinct pairs ``src`` and ``dst`` of different addresses with a transaction from one to the other."""
    return tx.where("from_address != to_address").select(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst")).distinct()


def _passed_on(scores: DataFrame, links: DataFrame) -> DataFrame:
    """``address`` and what it gets by each of the ``links`` from the ``scores`` of their senders."""
    senders = scores.select(F.col("address").alias("src"), "score", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return links.join(senders, ["src", "part"]).select(F.col("dst").alias("address"), (F.col("score") * F.col("share")).alias("score"))


def _with_own(received: DataFrame, own: DataFrame) -> DataFrame:
    """Scores received on top of each address's ``own`` score; ``own`` has a row for every address."""
    rows = own.unionByName(received.withColumn("parts", F.lit(None).cast("int")))
    return rows.groupBy("address").agg(F.sum("score").alias("score"), F.max("parts").alias("parts"))


def page_rank(links: DataFrame, tolerance: float = 0.0005, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """``address`` and ``score`` of every address in distinct ``links`` (``src``, ``dst``); scores add up to 1.

    Each score is within ``tolerance`` of the exact one, relative to it.  Scores start too low and only grow.  After n
    steps, what is still to come is at most n times the last growth relative to the score, so that
    product decides when to stop.
    """
    links = computed_once(links)
    ends = F.array(F.struct(F.col("src").alias("address"), F.lit(1).alias("sent"), F.lit(0).alias("received")),
                   F.struct(F.col("dst").alias("address"), F.lit(0).alias("sent"), F.lit(1).alias("received")))
    parts = F.greatest(F.lit(1), F.ceil(F.col("sent") / links_per_part)).cast("int")
    nodes = computed_once(links.select(F.inline(ends)).groupBy("address").agg(
        F.sum("sent").alias("sent"), F.max("received").alias("received")).withColumn("parts", parts))

    senders = nodes.where("sent > 0").select(F.col("address").alias("src"), "sent", "received", "parts")
    shared = computed_once(links.join(senders, "src").select(
        "src", "dst", "received", (F.lit(DAMPING) / F.col("sent")).alias("share"),
        F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part")))
    from_start = shared.where("received = 0").select(F.col("dst").alias("address"), F.col("share").alias("score"))
    own = computed_once(_with_own(from_start, nodes.select("address", F.lit(1.0).alias("score"), "parts")))

    # Addresses that receive and send, and the links among them.  These are joined before they are
    # dealt out, as only an adaptive plan splits the links to a very frequent recipient.
    inner = nodes.where("sent > 0 AND received = 1").select("address")
    among = computed_once(shared.where("received = 1").join(inner.withColumnRenamed("address", "dst"), "dst", "left_semi")
                          .select("src", "part", "dst", "share"))
    among = stored_by(among, "src", "part")
    own_inner = computed_once(own.join(inner, "address", "left_semi"))
    scores, steps, left = own_inner, 1, None
    while left is None or left > tolerance:
        later = computed_once(reduce(lambda now, _: _with_own(_passed_on(now, among), own_inner), range(STEPS), scores))
        growth = later.select("address", F.col("score").alias("later")).join(scores, "address").agg(
            F.max(F.col("later") / F.col("score") - 1)).first()[0]
        left = (growth or 0.0) * steps
        scores, steps = later, steps + STEPS

    whole = computed_once(_with_own(_passed_on(scores, shared.where("received = 1")), own))
    total = whole.agg(F.sum("score")).first()[0]
    return whole.select("address", (F.col("score") / F.lit(total).cast("double")).alias("score"))
