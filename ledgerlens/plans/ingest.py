"""Ingest jobs: parse raw export lines into typed tables and quarantine the
lines that are not records.

``write_ingested`` persists typed records (transactions and blocks
partitioned by month) together with a quarantine folder of rejected lines.
Readers take the newest run, so a rerun over the same input never duplicates
rows; the ``ingest_*`` jobs run it and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import load
from ledgerlens.plans.sql_tables import BLOCKS_CTE, CONTRACTS_CTE, TX_CTE, cells_of, with_tables
from ledgerlens.session import shared_dir
from ledgerlens.sources.exports import (
    BLOCKS,
    CONTRACTS,
    TRANSACTIONS,
    ExportSpec,
    parse_blocks,
    parse_contracts,
    parse_transactions,
    rejected_lines,
)
from ledgerlens.sources.lines import read_export_files
from ledgerlens.sources.registry import FLAT_FIELDS, parse_scam_lines, rejected_scam_lines
from ledgerlens.sources.sinks import latest_run, new_run, write_result

_PARSERS = {
    TRANSACTIONS.export: parse_transactions,
    BLOCKS.export: parse_blocks,
    CONTRACTS.export: parse_contracts,
}


def _ingest(spark: SparkSession, tables_dir: str, table: str, spec: ExportSpec, out_dir: str | None) -> DataFrame:
    target = out_dir or shared_dir(spark, f"ingest_{spec.export}")
    write_ingested(load.lines(spark, tables_dir, table), spec, f"{target}/typed", f"{target}/quarantine")
    return read_ingested(spark, f"{target}/typed")


def ingest_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed transaction records with their source line and UTC month,
    written partitioned by month (rejected lines to a quarantine folder)
    below ``out_dir`` and read back."""
    return _ingest(spark, tables_dir, load.TX_LINES, TRANSACTIONS, out_dir)


def ingest_blocks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed block records with their source line and UTC month, written
    partitioned by month (rejected lines quarantined) and read back."""
    return _ingest(spark, tables_dir, load.BLOCK_LINES, BLOCKS, out_dir)


def ingest_contracts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed contract records (quoted signature lists stay whole), written
    with rejected lines quarantined, and read back."""
    return _ingest(spark, tables_dir, load.CONTRACT_LINES, CONTRACTS, out_dir)


def ingest_scam_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed records of the flat scam file, written with all other lines
    quarantined, and read back."""
    target = out_dir or shared_dir(spark, "ingest_scam_file")
    lines = load.lines(spark, tables_dir, load.SCAM_FILE_LINES)
    write_result(rejected_scam_lines(lines), f"{target}/quarantine", "parquet")
    return spark.read.parquet(write_result(parse_scam_lines(lines), f"{target}/typed", "parquet"))


def load_raw_transactions(spark: SparkSession, files: str, out_dir: str | None = None) -> DataFrame:
    """Typed transaction records of raw CSV files of any size, each with its
    file and line number, written by month and read back."""
    target = out_dir or shared_dir(spark, "load_raw_transactions")
    write_ingested(read_export_files(spark, files, files), TRANSACTIONS, f"{target}/typed", f"{target}/quarantine")
    return read_ingested(spark, f"{target}/typed")


def write_ingested(lines: DataFrame, spec: ExportSpec, out_dir: str, quarantine_dir: str,
                   max_records_per_file: int = 5_000_000) -> None:
    """Write typed records to ``out_dir`` and rejected lines (with a reason)
    to ``quarantine_dir``, each as a new run.

    Records with a month are written partitioned by month.  Input splits
    already follow the monthly export files, so each task sorts its own rows
    by month and writes one file per month it holds: no shuffle, and no task
    receives a whole hot month.
    """
    typed = _PARSERS[spec.export](lines)
    by_month = "month" in typed.columns
    writer = (typed.sortWithinPartitions("month") if by_month else typed).write.option("maxRecordsPerFile", max_records_per_file)
    if by_month:
        writer = writer.partitionBy("month")
    write_result(rejected_lines(lines, spec), quarantine_dir, "parquet")
    writer.parquet(new_run(out_dir))


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed table that ``write_ingested`` last wrote; month partitions prune
    filters on month."""
    df = spark.read.parquet(latest_run(spark, out_dir))
    if "month" in df.columns:
        df = df.withColumn("month", F.col("month").cast("date"))
    return df


def _columns(spec: ExportSpec, month: bool) -> str:
    cols = ["src_file", "line_no", *spec.fields] + (["month"] if month else [])
    return ", ".join(cols)


INGEST_TRANSACTIONS_SQL = (
    with_tables(TX_CTE) + f"SELECT {_columns(TRANSACTIONS, True)} FROM tx\n"
)

INGEST_BLOCKS_SQL = (
    with_tables(BLOCKS_CTE) + f"SELECT {_columns(BLOCKS, True)} FROM blocks\n"
)

INGEST_CONTRACTS_SQL = (
    with_tables(CONTRACTS_CTE) + f"SELECT {_columns(CONTRACTS, False)} FROM contracts\n"
)

_FLAT_CELLS = ", ".join(f"{cells_of(i)} AS {name}" for i, name in enumerate(FLAT_FIELDS) if i)

INGEST_SCAM_FILE_SQL = with_tables(cells_of("scam_file_lines")) + f"""
SELECT src_file, line_no, TRY_CAST(c[1] AS BIGINT) AS id, {_FLAT_CELLS} FROM cells
WHERE len(c) = {len(FLAT_FIELDS)} AND regexp_full_match(c[1], '[0-9]+') AND TRY_CAST(c[1] AS BIGINT) IS NOT NULL
"""
