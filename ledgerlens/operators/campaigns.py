"""Campaigns: reported scams that are linked by the addresses they list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import WEI_TYPE
from ledgerlens.operators.common import checked_broadcast, computed_once, wei_sum
from ledgerlens.operators.components import connected_components


def campaign_members(scams: DataFrame) -> DataFrame:
    """``campaign_id``, ``scam_id`` and ``address`` of every scam's distinct addresses.

    Scams that list one address are linked to the smallest of them, not to each other, so an address
    that many scams share costs one link a scam.
    """
    listed = computed_once(scams.where("id IS NOT NULL AND address != ''").select(F.col("id").alias("scam_id"), "address").distinct())
    first = listed.groupBy("address").agg(F.min("scam_id").alias("first_id"))
    linked = connected_components(listed.join(first, "address"), "scam_id", "first_id").withColumnRenamed("node", "scam_id")
    return listed.join(linked, "scam_id", "left").select(
        F.coalesce("component", "scam_id").alias("campaign_id"), "scam_id", "address")


def scam_campaigns(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Each campaign's scams and number of addresses, and the payments and Wei these received.

    A campaign is named by its smallest scam id; scams that share an address, directly or through others,
    are in one.  A payment counts once, however many scams list its recipient.
    """
    members = computed_once(campaign_members(scams))
    wallets = checked_broadcast(members.select("campaign_id", "address").distinct())
    paid = tx.where("value IS NOT NULL AND month IS NOT NULL AND to_address IS NOT NULL").select("to_address", "value")
    earned = (paid.join(wallets, F.col("to_address") == F.col("address")).groupBy("campaign_id")
              .agg(F.count(F.lit(1)).alias("tx_count"), wei_sum("value").alias("total_wei")))
    campaigns = members.groupBy("campaign_id").agg(
        F.array_sort(F.collect_set("scam_id")).alias("scam_ids"), F.count_distinct("address").alias("addresses"))
    return campaigns.join(earned, "campaign_id", "left").select(
        "campaign_id", "scam_ids", "addresses", F.coalesce("tx_count", F.lit(0)).alias("tx_count"),
        F.when(F.col("tx_count").isNull(), F.lit(0)).otherwise(F.col("total_wei")).cast(WEI_TYPE).alias("total_wei"))
