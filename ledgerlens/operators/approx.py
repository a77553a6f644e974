"""Estimates with stated error bounds, computed from mergeable sketches or
map-side combined counts so no group is ever gathered whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.contracts import SKETCH_PRECISION

# One percent of recipient records: the heavy-hitter threshold.
HEAVY_SHARE = 0.01


def _senders(precision: int) -> F.Column:
    """Estimated distinct senders; 0 for a group without any."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("from_address", F.lit(precision))), F.lit(0))


def approx_monthly_active_senders(tx: DataFrame, precision: int = SKETCH_PRECISION) -> DataFrame:
    """Estimated distinct senders per month; few senders are counted exactly,
    and the 5% bound is more than five standard errors otherwise."""
    dated = tx.where(F.col("month").isNotNull())
    return (
        dated.groupBy("month")
        .agg(_senders(precision).cast("double").alias("approx_senders"))
        .orderBy("month")
    )


def heavy_recipients(tx: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Recipients of at least ``min_share`` of all records with a recipient.

    Counts per recipient are combined map-side before the shuffle, so a hot
    address costs one partial row per partition.  The total is a scalar
    subquery summing the per-recipient counts, so the records are read once.
    Shares are exact, which satisfies any approximation bound.
    """
    rows = tx.where(F.col("to_address").isNotNull())
    per = rows.groupBy("to_address").agg(F.count(F.lit(1)).alias("c"))
    total = per.agg(F.sum("c").alias("n"))
    shares = per.select("to_address", (F.col("c") / total.scalar()).alias("approx_share"))
    return shares.where(F.col("approx_share") >= min_share).orderBy(F.desc("approx_share"), "to_address")
