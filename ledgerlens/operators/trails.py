"""What scams earned in each status, and where their money went over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import bounded_timestamp
from ledgerlens.operators.common import (
    checked_broadcast,
    computed_once,
    every_part,
    partitioned_by_sender,
    wei_sum,
)
from ledgerlens.sources.registry import scam_id

# What so many rounds found is kept apart before it is merged into one table.
ROUNDS_APART = 10


def status_periods(changes: DataFrame) -> DataFrame:
    """``scam_id``, ``starts_at``, ``ends_at`` and ``status`` of every period between
    two logged changes; of several changes in one second the greatest key counts."""
    logged = changes.select(scam_id("scam_id").alias("scam_id"), "changed_at", "status", "change_key").where(
        "scam_id IS NOT NULL AND changed_at IS NOT NULL AND status IS NOT NULL")
    single = logged.groupBy("scam_id", F.col("changed_at").alias("starts_at")).agg(F.max_by("status", "change_key").alias("status"))
    ordered = single.groupBy("scam_id").agg(F.array_sort(F.collect_list(F.struct("starts_at", "status"))).alias("log"))
    return ordered.select("scam_id", "log", F.posexplode("log").alias("i", "now")).select(
        "scam_id", "now.starts_at", F.get("log", F.col("i") + 1)["starts_at"].alias("ends_at"), "now.status")


def revenue_by_status_period(tx: DataFrame, scams: DataFrame, changes: DataFrame) -> DataFrame:
    """Payments and Wei that each scam received in each period of its status.

    Every period has a row, paid or not; what came before a scam's first change, or to
    a scam without changes, has a row without start and status, which ends with the first change.  A payment looks up its period
    in the scam's short list of starts, which travels with the scam's addresses.
    """
    periods = computed_once(status_periods(changes))
    starts = periods.groupBy("scam_id").agg(F.collect_list("starts_at").alias("starts"))
    keys = scams.where("address IS NOT NULL").select("address", F.col("id").alias("scam_id")).distinct()
    keys = checked_broadcast(keys.join(starts, "scam_id", "left"))
    paid = tx.where("value IS NOT NULL AND month IS NOT NULL AND to_address IS NOT NULL").select(
        "to_address", "value", "block_timestamp")
    begun = F.array_max(F.filter("starts", lambda at: at <= F.col("block_timestamp")))
    earned = (paid.join(keys, F.col("to_address") == F.col("address"))
              .groupBy("scam_id", begun.alias("starts_at"))
              .agg(F.count(F.lit(1)).alias("tx_count"), wei_sum("value").alias("total_wei"),
                   F.min(F.array_min("starts")).alias("first_change")))
    p, e = periods.alias("p"), earned.alias("e")
    same = (F.col("p.scam_id") == F.col("e.scam_id")) & F.col("p.starts_at").eqNullSafe(F.col("e.starts_at"))
    return p.join(e, same, "full").select(
        F.coalesce("p.scam_id", "e.scam_id").alias("scam_id"), "p.starts_at",
        F.when(F.col("p.scam_id").isNull(), F.col("first_change")).otherwise(F.col("p.ends_at")).alias("ends_at"), "p.status",
        F.coalesce("tx_count", F.lit(0)).alias("tx_count"),
        F.coalesce("total_wei", F.lit(0)).cast("decimal(38,0)").alias("total_wei"),
    )


def timed_transfers(*transactions: DataFrame) -> DataFrame:
    """Transfers of a positive value, added up per sender, recipient and second."""
    parts = [tx.select("from_address", "to_address", "value", bounded_timestamp("block_timestamp").alias("at"))
             for tx in transactions]
    moved = parts[0]
    for part in parts[1:]:
        moved = moved.unionAll(part)
    return (moved.where("value > 0 AND at IS NOT NULL AND from_address IS NOT NULL AND to_address IS NOT NULL")
            .groupBy("from_address", "to_address", "at").agg(F.count(F.lit(1)).alias("n"), wei_sum("value").alias("wei")))


def money_trail(transfers: DataFrame, sources: DataFrame) -> DataFrame:
    """Whom money from ``sources`` (column ``address``) can have reached, when first,
    and what they received by transfers that can have carried it.

    Money leaves a source at any time and an address it reached from then on.  Each
    round passes on the times that the round before made earlier, until none
    changes; only those addresses are joined with the transfers, which are dealt by sender once.
    """
    transfers = partitioned_by_sender(transfers, "from_address", "to_address")
    start = computed_once(sources.where("address IS NOT NULL").select("address").distinct().withColumn("since", F.lit(-1).cast("long")))

    def sent_by(known: DataFrame) -> DataFrame:
        senders = every_part(known).select(F.col("address").alias("from_address"), "part", "since")
        return transfers.join(senders, ["from_address", "part"]).where("at >= since")

    rounds, fresh = [start], start
    while not fresh.isEmpty():
        arrived = sent_by(fresh).groupBy(F.col("to_address").alias("reached")).agg(F.min("at").alias("first"))
        earlier = arrived.join(_earliest(rounds), F.col("reached") == F.col("address"), "left").where("since IS NULL OR first < since")
        fresh = computed_once(earlier.select(F.col("reached").alias("address"), F.col("first").alias("since")))
        rounds.append(fresh)
        if len(rounds) > ROUNDS_APART:
            rounds = [computed_once(_earliest(rounds))]
    return (sent_by(_earliest(rounds)).groupBy(F.col("to_address").alias("address"))
            .agg(F.min("at").alias("reached_at"), F.sum("n").cast("long").alias("tx_count"), wei_sum("wei").alias("total_wei"))
            .join(start.select("address"), "address", "left_anti"))


def _earliest(rounds: list[DataFrame]) -> DataFrame:
    """When money first reached each address, from what several rounds found."""
    known = rounds[0]
    for found in rounds[1:]:
        known = known.unionAll(found)
    return known.groupBy("address").agg(F.min("since").alias("since"))
