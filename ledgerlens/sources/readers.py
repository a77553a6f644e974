"""One-call readers for each export, from raw CSV folders or line tables.

``fmt="csv"`` reads raw export files (one line per physical line, numbered
per file); ``fmt="lines"`` reads an existing Parquet line table.  Both return
typed records by the same reading rules (``sources.exports``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.exports import parse_blocks, parse_contracts, parse_transactions
from ledgerlens.sources.lines import read_export_files, read_line_table
from ledgerlens.sources.registry import read_flat_scams_csv


def _lines(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return read_export_files(spark, path, base=path)
    if fmt == "lines":
        return read_line_table(spark, path)
    raise ValueError(f"unknown format {fmt!r}; use 'csv' or 'lines'")


def read_transactions(spark: SparkSession, path: str, quoted: bool = True, fmt: str = "csv") -> DataFrame:
    """Typed transaction records with their UTC month."""
    return parse_transactions(_lines(spark, path, fmt), quoted=quoted)


def read_blocks(spark: SparkSession, path: str, quoted: bool = True, fmt: str = "csv") -> DataFrame:
    """Typed block records with their UTC month."""
    return parse_blocks(_lines(spark, path, fmt), quoted=quoted)


def read_contracts(spark: SparkSession, path: str, quoted: bool = True, fmt: str = "csv") -> DataFrame:
    """Typed contract records."""
    return parse_contracts(_lines(spark, path, fmt), quoted=quoted)


def read_scams(spark: SparkSession, path: str) -> DataFrame:
    """Flat scam rows from a headerless 8-field CSV folder."""
    return read_flat_scams_csv(spark, path)
