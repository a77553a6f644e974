"""Streaming jobs run over a tables folder: the transaction lines are read
as a stream, processed until nothing is left, and the sink table returned.

Each run keeps its checkpoint and sink in a new folder below the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import load
from ledgerlens.session import shared_dir, table_path
from ledgerlens.streaming.fees import read_fees_paid, start_fees_paid
from ledgerlens.streaming.jobs import (
    StreamSpec,
    read_latest_copies,
    read_monthly_counts,
    read_scam_revenue,
    run_to_completion,
    start_dedup_ingest,
    start_monthly_counts,
    start_scam_revenue,
)


def _spec(spark: SparkSession, tables_dir: str, name: str, lines: str = load.TX_LINES) -> StreamSpec:
    """Stream a table of export lines, whether it is one file or a folder of
    part files: a stream reads folders or patterns, and the pattern matches both."""
    base = shared_dir(spark, name)
    table = table_path(tables_dir, lines)
    return StreamSpec(source_dir=f"{table[:-1]}[{table[-1]}]", checkpoint_dir=f"{base}/checkpoint", sink_dir=f"{base}/sink")


def streaming_monthly_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly transaction counts kept current from streamed export lines."""
    spec = _spec(spark, tables_dir, "streaming_monthly_transaction_count")
    run_to_completion(start_monthly_counts(spark, spec))
    return read_monthly_counts(spark, spec.sink_dir).orderBy("month")


def streaming_scam_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly scam revenue per category kept current from streamed lines."""
    spec = _spec(spark, tables_dir, "streaming_scam_revenue")
    run_to_completion(start_scam_revenue(spark, spec, load.scams(spark, tables_dir)))
    return read_scam_revenue(spark, spec.sink_dir).orderBy("month", "category")


def streaming_dedup_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash-keyed transaction table upserted from streamed lines."""
    spec = _spec(spark, tables_dir, "streaming_dedup_ingest")
    run_to_completion(start_dedup_ingest(spark, spec))
    return read_latest_copies(spark, spec.sink_dir).drop("line_no")


def streaming_fees_paid_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fees really paid per month, kept current from streamed transactions and receipts."""
    name = "streaming_fees_paid_monthly"
    spec = _spec(spark, tables_dir, name)
    run_to_completion(start_fees_paid(spark, spec, _spec(spark, tables_dir, name, load.RECEIPT_LINES)))
    return read_fees_paid(spark, spec.sink_dir).orderBy("month")
