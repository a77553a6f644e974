"""Streaming jobs: lines arrive as several files in any order, the query is
stopped part way and restarted from its checkpoint, and the final sink
equals the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.operators import activity, scams
from ledgerlens.plans import load
from ledgerlens.streaming.jobs import (
    StreamSpec,
    read_monthly_counts,
    read_scam_revenue,
    run_to_completion,
    start_monthly_counts,
    start_scam_revenue,
)


def _split_lines(spark, tables, landing, first_half: bool):
    """Write the transaction lines as one file per export file, newest
    files first, into ``landing``; half of them, or the rest."""
    lines = load.lines(spark, tables, load.TX_LINES)
    files = sorted((r.src_file for r in lines.select("src_file").distinct().collect()), reverse=True)
    half = len(files) // 2
    chosen = files[:half] if first_half else files[half:]
    for i, f in enumerate(chosen):
        part = lines.where(F.col("src_file") == f).coalesce(1)
        part.write.mode("overwrite").parquet(os.path.join(landing, f"{'a' if first_half else 'b'}{i:03d}"))


def _run_twice(spark, tmp_path, start, read, tables):
    landing = str(tmp_path / "landing")
    spec = StreamSpec(
        source_dir=landing, checkpoint_dir=str(tmp_path / "ckpt"), sink_dir=str(tmp_path / "sink"),
        file_glob="*.parquet", max_files_per_trigger=3,
    )
    os.makedirs(landing)
    _split_lines(spark, tables, landing, True)
    reader_spec = StreamSpec(**{**spec.__dict__, "source_dir": landing + "/*"})
    run_to_completion(start(spark, reader_spec))
    _split_lines(spark, tables, landing, False)
    run_to_completion(start(spark, reader_spec))
    return read(spark, spec.sink_dir)


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_monthly_counts_survive_restart(spark, tmp_path):
    tables = data_dir("sf0.001")
    sink = _run_twice(spark, tmp_path, start_monthly_counts, read_monthly_counts, tables)
    _same(sink.select("month", "tx_count"), activity.monthly_transaction_count(load.transactions(spark, tables)))


def test_scam_revenue_survives_restart(spark, tmp_path):
    tables = data_dir("sf0.01")
    scam_rows = load.scams(spark, tables)
    sink = _run_twice(spark, tmp_path, lambda s, spec: start_scam_revenue(s, spec, scam_rows), read_scam_revenue, tables)
    want = scams.monthly_scam_revenue(load.transactions(spark, tables), scam_rows)
    _same(sink.select("month", "category", "total_wei"), want)


def test_streaming_job_reads_a_folder_table(spark, tmp_path):
    from ledgerlens.plans import streaming as streaming_jobs

    tables = data_dir("sf0.001")
    folder = tmp_path / "tables"
    load.lines(spark, tables, load.TX_LINES).repartition(3).write.parquet(str(folder / "tx_lines.parquet"))
    got = streaming_jobs.streaming_monthly_transaction_count(spark, str(folder))
    _same(got, activity.monthly_transaction_count(load.transactions(spark, tables)))
