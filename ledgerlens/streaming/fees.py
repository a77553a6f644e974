"""Keep the fees paid per month current from streams of transactions and receipts.

Both streams feed one table with a row per transaction hash: the latest copy
of the transaction and of its receipt, whichever has arrived.  After each
micro-batch the totals change by what its hashes paid now, less what they paid
before.  Both are kept as appended changes (``sources.changes``), so a batch writes
only its own rows, and one that is replayed counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import WEI_TYPE
from ledgerlens.operators.common import checked_broadcast, wei_sum
from ledgerlens.sources.changes import append_changes, read_changes
from ledgerlens.sources.exports import parse_receipts, parse_transactions
from ledgerlens.streaming.jobs import StreamSpec, read_line_stream


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hash").agg(F.max("tx").alias("tx"), F.max("receipt").alias("receipt"))


def _records(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """One kind of row for both exports: the other side's struct is null."""
    tx = F.struct("src_file", "line_no", "month", "gas_price")
    receipt = F.struct("src_file", "line_no", "gas_used")
    kinds = "struct<src_file:string,line_no:bigint,month:date,gas_price:decimal(38,0)>", "struct<src_file:string,line_no:bigint,gas_used:bigint>"
    return transactions.select("hash", tx.cast(kinds[0]).alias("tx"), F.lit(None).cast(kinds[1]).alias("receipt")).unionAll(
        receipts.select("transaction_hash", F.lit(None).cast(kinds[0]), receipt.cast(kinds[1]))).where("hash IS NOT NULL")


def _totals(rows: DataFrame, sign: int) -> DataFrame:
    fee = F.try_multiply(F.col("tx.gas_price"), F.col("receipt.gas_used").cast(WEI_TYPE)).cast(WEI_TYPE)
    paid = rows.select(F.col("tx.month").alias("month"), fee.alias("fee")).where("month IS NOT NULL AND fee IS NOT NULL")
    return paid.select("month", F.lit(sign).cast("long").alias("tx_count"), (F.col("fee") * sign).cast(WEI_TYPE).alias("fees_wei"))


def _add(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month").agg(F.sum("tx_count").alias("tx_count"), wei_sum("fees_wei").alias("fees_wei"))


def start_fees_paid(spark: SparkSession, transactions: StreamSpec, receipts: StreamSpec, available_now: bool = True):
    """Progress and sink are those of ``transactions``."""
    spec = transactions
    records = _records(parse_transactions(read_line_stream(spark, transactions)), parse_receipts(read_line_stream(spark, receipts)))

    def commit(batch: DataFrame, batch_id: int) -> None:
        hashes = f"{spec.sink_dir}/transactions"
        changed = _latest(batch).persist()
        try:
            append_changes(changed, hashes, batch_id)
            before = read_changes(batch.sparkSession, hashes, below=batch_id)
            change = changed
            if before is not None:
                # One read of the earlier rows serves both sums.
                before = _latest(before.join(checked_broadcast(changed.select("hash")), "hash", "left_semi")).persist()
                change = _latest(before.unionByName(changed))
            change = _totals(change, 1) if before is None else _totals(change, 1).unionAll(_totals(before, -1))
            append_changes(_add(change), f"{spec.sink_dir}/totals", batch_id)
            if before is not None:
                before.unpersist()
        finally:
            changed.unpersist()

    writer = records.writeStream.option("checkpointLocation", spec.checkpoint_dir).foreachBatch(commit)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_fees_paid(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current totals: ``month``, ``tx_count`` and ``fees_wei``."""
    return _add(read_changes(spark, f"{sink_dir}/totals")).where("tx_count > 0")
