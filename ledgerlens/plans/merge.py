"""Upsert export lines into keyed tables, safely re-runnable.

``upsert_transactions`` keeps one row per transaction hash (the latest copy
wins, ``copies`` counts every record); ``upsert_contract_dimension`` keeps one
row per contract address.  Each run reduces the lines it finds new to a row per key and appends
these rows; reading the table merges the rows of all runs.  With them a run
stores the last line number of each export file, and the next one takes only
the lines after it: running the merge again on the same input writes nothing,
and lines added to a file, or new files, count exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.common import checked_broadcast
from ledgerlens.operators.contracts import (
    contract_dimension_state,
    dimension_view,
    merge_contract_dimension,
)
from ledgerlens.operators.quality import latest_copy_state, merge_latest
from ledgerlens.sources.changes import append_changes, batches, read_changes
from ledgerlens.sources.exports import parse_contracts, parse_transactions

Step = Callable[[DataFrame], DataFrame]


def _upsert(spark: SparkSession, lines: DataFrame, table_dir: str, to_state: Step, merge: Step) -> DataFrame:
    rows, ends_dir = f"{table_dir}/rows", f"{table_dir}/merged"
    batch = max(batches(spark, rows), default=-1) + 1
    # Only file names and line numbers are read to find new lines.
    ends = lines.groupBy("src_file").agg(F.max("line_no").alias("line_no"))
    merged = read_changes(spark, ends_dir, below=batch)
    if merged is not None:
        merged = checked_broadcast(merged.groupBy("src_file").agg(F.max("line_no").alias("merged_to")))
        new = F.col("merged_to").isNull() | (F.col("line_no") > F.col("merged_to"))
        ends = ends.join(merged, "src_file", "left").where(new).select("src_file", "line_no")
        lines = lines.join(merged, "src_file", "left").where(new).select("src_file", "line_no", "line")
    if merged is None or not ends.isEmpty():
        # A run that failed after storing the ends alone has the same number, so its ends are read back,
        # and lines that arrived since wait for the next run.
        append_changes(ends, ends_dir, batch)
        upto = read_changes(spark, ends_dir).where(F.col("batch") == batch).select("src_file", F.col("line_no").alias("upto"))
        lines = lines.join(checked_broadcast(upto), "src_file").where("line_no <= upto").drop("upto")
        append_changes(to_state(lines), rows, batch)
    return merge(read_changes(spark, rows).drop("batch"))


def upsert_transactions(spark: SparkSession, lines: DataFrame, table_dir: str) -> DataFrame:
    """Merge transaction export lines into the hash-keyed table at
    ``table_dir`` and return the table."""
    return _upsert(spark, lines, table_dir, lambda ls: latest_copy_state(parse_transactions(ls)), merge_latest).drop("line_no")


def upsert_contract_dimension(spark: SparkSession, lines: DataFrame, table_dir: str) -> DataFrame:
    """Merge contract export lines into the address-keyed dimension at
    ``table_dir`` and return its published columns."""
    return dimension_view(_upsert(
        spark, lines, table_dir,
        lambda ls: contract_dimension_state(parse_contracts(ls, keep=("src_file", "line_no", "line"))),
        merge_contract_dimension,
    ))
