"""How often jobs read their tables, from the records that Spark's event log says were read.

Plans can't tell: they miss scans inside subqueries and the sampling before a sort.
"""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from conftest import data_dir
from ledgerlens.plans import load, models
from ledgerlens.sources.lines import read_export_files


def _records_read(spark) -> int:
    """Records that all tasks so far have read from files."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    folder = spark.conf.get("spark.eventLog.dir").removeprefix("file:")
    total = 0
    for log in Path(folder).rglob("*"):
        for line in log.open() if log.is_file() and not log.name.startswith(".") else ():
            if '"SparkListenerTaskEnd"' in line:
                total += ((json.loads(line).get("Task Metrics") or {}).get("Input Metrics") or {}).get("Records Read", 0)
    return total


def test_classifier_reads_transactions_once(spark):
    folder = data_dir("sf0.01")
    lines = load.lines(spark, folder, load.TX_LINES).count()
    before = _records_read(spark)
    models.scam_recipient_classifier(spark, folder).collect()
    # The registry and the fit's cached blocks count, too, but are far smaller.
    assert lines <= _records_read(spark) - before < 1.5 * lines


def test_lines_of_raw_files_are_counted_once(spark, tmp_path):
    """One read of the files, one of the stored lines to count them, and one for each use of the table."""
    lines = 20_000
    spark.range(lines).selectExpr("'line ' || id AS value").repartition(3).write.text(f"{tmp_path}/files")
    before = _records_read(spark)
    table = read_export_files(spark, f"{tmp_path}/files")
    for _ in range(2):
        assert table.agg({"line_no": "sum", "line": "max"}).collect()
    # The sizes of the files' splits are a few rows.
    assert 4 * lines <= _records_read(spark) - before < 4.1 * lines
