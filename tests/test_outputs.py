"""Writing results: ingest with quarantine, result reload, and the
hash-keyed merge."""

from __future__ import annotations

import os

from conftest import data_dir
from ledgerlens.plans import activity, ingest, load, reports
from ledgerlens.sources.exports import TRANSACTIONS, rejected_lines
from ledgerlens.sources.sinks import latest_run, reload_result, write_result


def test_ingest_writes_partitions_and_quarantine_and_rerun_replaces(spark, scratch):
    tables = data_dir("sf0.001")
    lines = load.lines(spark, tables, load.TX_LINES)
    out, bad = os.path.join(scratch, "tx"), os.path.join(scratch, "bad")
    for _ in range(2):
        ingest.write_ingested(lines, TRANSACTIONS, out, bad)
    typed = ingest.read_ingested(spark, out)
    assert typed.count() == load.transactions(spark, tables).count()
    assert all(any(part.startswith("month=") for part in os.listdir(os.path.join(out, run))) for run in os.listdir(out))
    quarantined = spark.read.parquet(latest_run(spark, bad))
    assert quarantined.count() == rejected_lines(lines, TRANSACTIONS).count()
    assert typed.count() + quarantined.count() == lines.count()
    assert set(quarantined.columns) == {"src_file", "line_no", "line", "reason"}


def test_result_reload_is_exact_and_repeatable(spark, scratch):
    tables = data_dir("sf0.001")
    path = os.path.join(scratch, "monthly")
    first = reports.result_export_reload(spark, tables, path).collect()
    second = reports.result_export_reload(spark, tables, path).collect()
    want = activity.monthly_transaction_count(spark, tables).collect()
    assert first == want and second == want


def test_rerun_replaces_a_result_and_removes_nothing(spark, scratch):
    kept = os.path.join(scratch, "notes.txt")
    with open(kept, "w") as f:
        f.write("not the job's")
    first = write_result(spark.range(3), scratch, "parquet")
    write_result(spark.range(5), scratch, "parquet")
    os.makedirs(os.path.join(scratch, "run=9999999999999999999"))  # a run that never finished
    assert reload_result(spark, scratch, "id long", "parquet").count() == 5
    assert spark.read.parquet(first).count() == 3
    assert os.path.exists(kept)


def test_changes_are_merged_when_read_and_replays_count_once(spark, scratch):
    from pyspark.sql import functions as F

    from ledgerlens.sources.changes import append_changes, newest, read_changes

    assert read_changes(spark, scratch) is None
    for batch, start, value in ((0, 0, "a"), (1, 5, "b"), (1, 5, "replayed"), (10, 7, "c")):
        append_changes(spark.range(start, start + 10).withColumn("value", F.lit(value)), scratch, batch)
    os.makedirs(os.path.join(scratch, "batch=11", "run=1"))  # a batch that was never finished
    changes = read_changes(spark, scratch)
    assert changes.count() == 30 and read_changes(spark, scratch, below=10).count() == 20
    found = {row.id: row.value for row in newest(changes, "id").collect()}
    assert found == {i: "a" if i < 5 else "b" if i < 7 else "c" for i in range(17)}
