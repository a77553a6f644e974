"""Whether the exports of transactions, blocks and receipts agree with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.common import latest_records


def export_consistency_check(tx: DataFrame, blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per transaction ``hash`` and ``issue`` between the last records of a transaction, its block and its receipt.

    Issues: ``no_block``, ``block_differs`` (hash or time), ``no_receipt``, ``receipt_differs`` (block or place in it),
    ``gas_exceeded`` (more used than supplied) and ``no_transaction`` (a receipt alone).  A null or invalid cell
    differs from nothing.  Transactions and receipts meet by hash, and their few cells then the blocks by number.
    """
    sent = latest_records(tx, "hash", "block_number", "transaction_index", "gas", "block_hash", "block_timestamp")
    sent = sent.withColumn("is_sent", F.lit(True))
    receipt = latest_records(receipts, "transaction_hash", "block_number", "transaction_index", "gas_used").select(
        F.col("transaction_hash").alias("hash"), F.col("block_number").alias("r_block"),
        F.col("transaction_index").alias("r_index"), "gas_used", F.lit(True).alias("has_receipt"))
    block = latest_records(blocks, "number", "hash", "timestamp").select(
        F.col("number").alias("block_number"), F.col("hash").alias("b_hash"), F.col("timestamp").alias("b_time"),
        F.lit(True).alias("has_block"))
    whole = sent.join(receipt, "hash", "full").join(block, "block_number", "left")
    is_sent, has_block, has_receipt = (F.col(c).isNotNull() for c in ("is_sent", "has_block", "has_receipt"))
    found = {
        "no_block": is_sent & ~has_block,
        "block_differs": (F.col("b_hash") != F.col("block_hash")) | (F.col("b_time") != F.col("block_timestamp")),
        "no_receipt": is_sent & ~has_receipt,
        "receipt_differs": (F.col("r_block") != F.col("block_number")) | (F.col("r_index") != F.col("transaction_index")),
        "gas_exceeded": F.col("gas_used") > F.col("gas"),
        "no_transaction": ~is_sent,
    }
    issues = F.array_compact(F.array(*[F.when(test, F.lit(issue)) for issue, test in found.items()]))
    return whole.select("hash", F.explode(issues).alias("issue"))
