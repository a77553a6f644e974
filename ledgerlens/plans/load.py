"""Typed views over a folder of export tables.

A tables folder holds ``tx_lines``, ``block_lines`` and ``contract_lines``
(one row per physical export line) and ``scam_registry`` (one row per
registry entry), each as Parquet.  These helpers parse them on the fly; for
repeated analysis, ``plans.ingest`` writes the typed tables once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import table_path
from ledgerlens.sources.exports import parse_blocks, parse_contracts, parse_receipts, parse_transactions
from ledgerlens.sources.lines import read_line_table
from ledgerlens.sources.registry import read_registry_table, scam_rows

TX_LINES = "tx_lines"
BLOCK_LINES = "block_lines"
CONTRACT_LINES = "contract_lines"
SCAM_REGISTRY = "scam_registry"
RECEIPT_LINES = "receipt_lines"
WATCHED_TX_LINES = "watched_tx_lines"
SCAM_FILE_LINES = "scam_file_lines"
SCAM_STATUS_CHANGES = "scam_status_changes"


def lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_line_table(spark, table_path(tables_dir, name))


def transactions(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    return parse_transactions(lines(spark, tables_dir, TX_LINES), keep)


def blocks(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    return parse_blocks(lines(spark, tables_dir, BLOCK_LINES), keep)


def contracts(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    return parse_contracts(lines(spark, tables_dir, CONTRACT_LINES), keep)


def receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_receipts(lines(spark, tables_dir, RECEIPT_LINES))


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_registry_table(spark, table_path(tables_dir, SCAM_REGISTRY))


def scams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened registry rows with an integer scam id."""
    return scam_rows(registry(spark, tables_dir))
