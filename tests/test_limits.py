"""Extreme cells, cut lines, partly merged files and split files, all made up
for the tests except where a table is read."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from builders import contract_lines, lines_df, tx_lines
from conftest import data_dir
from ledgerlens.operators import activity, approx, contracts, models
from ledgerlens.plans import load
from ledgerlens.operators.common import checked_broadcast, measured_size
from ledgerlens.plans.merge import upsert_contract_dimension, upsert_transactions
from ledgerlens.sources.exports import (
    CONTRACT_FIELDS,
    CONTRACTS,
    classify_lines,
    parse_contracts,
    parse_transactions,
)
from ledgerlens.sources.lines import read_export_files
from ledgerlens.sources.registry import read_flat_scams_csv

LARGEST = 2**63 - 1


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("table,upsert,once", [
    (load.CONTRACT_LINES, upsert_contract_dimension,
     lambda ls: contracts.contract_dimension(parse_contracts(ls, keep=("src_file", "line_no", "line")))),
])
def test_lines_added_to_merged_files_count(spark, scratch, table, upsert, once):
    lines = load.lines(spark, data_dir("odd"), table)
    upsert(spark, lines.where("line_no <= 5"), scratch)
    whole = upsert(spark, lines, scratch)
    assert _rows(whole) == _rows(once(lines))
    written = os.listdir(f"{scratch}/rows")
    assert _rows(upsert(spark, lines, scratch)) == _rows(whole)
    assert os.listdir(f"{scratch}/rows") == written


def test_small_update_writes_only_its_own_rows(spark, scratch):
    records = [dict(hash=f"0x{i}", value=i, block_timestamp=1514764800) for i in range(200)]
    upsert_transactions(spark, tx_lines(spark, records), scratch)
    before = {p: p.stat().st_mtime_ns for p in Path(scratch, "rows").rglob("*.parquet")}
    late = tx_lines(spark, [dict(hash="0x7", value=1, block_timestamp=1514764800)]).withColumn("src_file", F.lit("later.csv"))
    table = upsert_transactions(spark, late, scratch)
    after = {p: p.stat().st_mtime_ns for p in Path(scratch, "rows").rglob("*.parquet")}
    assert before.items() <= after.items()
    assert spark.read.parquet(*[str(p) for p in after.keys() - before.keys()]).count() == 1
    assert table.count() == 200
    assert table.where("copies = 2").select("hash", "src_file").collect() == [("0x7", "later.csv")]


def test_streaming_jobs_read_a_folder_by_uri(spark, tmp_path):
    from ledgerlens.plans import streaming

    tables = data_dir("sf0.001")
    load.lines(spark, tables, load.TX_LINES).repartition(3).write.parquet(f"{tmp_path}/tx_lines.parquet")
    got = streaming.streaming_monthly_transaction_count(spark, f"file://{tmp_path}")
    assert got.collect() == activity.monthly_transaction_count(load.transactions(spark, tables)).collect()


def test_line_numbers_across_splits(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    texts = {"a.csv": [f"{i},{'x' * (i % 90)}" for i in range(3000)], "b.csv": ["", "only\r", ""]}
    for name, lines in texts.items():
        Path(folder, name).write_text("\n".join(lines) + "\n", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = read_export_files(spark, folder, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == sorted(
        (name, i + 1, line.rstrip("\r")) for name, lines in texts.items() for i, line in enumerate(lines))


def test_line_cut_inside_a_quoted_list(spark):
    cut = [f'0xc1,0x6080,"{",".join(f"0x{i:08x}" for i in range(n))}' for n in (1, 4, 6, 8)]
    lines = lines_df(spark, [",".join(CONTRACT_FIELDS), *cut])
    assert [r.reason for r in classify_lines(lines, CONTRACTS).orderBy("line_no").collect()] == ["header"] + ["too_few_fields"] * 4


def test_flat_scam_rows_of_another_width_are_left_out(spark, scratch):
    Path(scratch, "scams.csv").write_text(
        '1,"Bonus, Secure",u,ETH,Phishing,,0xa,Active\n2,Bonus, Secure,u,ETH,Phishing,,0xb,Active\n3,short\n\n')
    found = read_flat_scams_csv(spark, scratch)
    assert _rows(found) == [(1, "Bonus, Secure", "u", "ETH", "Phishing", "", "0xa", "Active")]
    assert found.count() == 1


def test_a_table_of_long_arrays_is_not_broadcast(spark):
    wide = spark.range(100).select("id", F.array_repeat(F.repeat(F.lit("x"), 1000), 500).alias("texts"))
    rows, size = measured_size(wide)
    assert rows == 100 and 50_000_000 < size < 55_000_000
    nested = wide.select("id", F.create_map(F.lit("k"), F.struct("texts", F.lit(None).cast("array<int>").alias("none"))).alias("m"))
    assert size < measured_size(nested)[1] < 56_000_000
    for small in (wide, nested):
        assert checked_broadcast(small, max_bytes=40_000_000) is small
    assert measured_size(spark.range(0)) == (0, 0)


def test_file_names_that_look_like_numbers_stay_as_they_are(spark, scratch):
    for name in ("007", "1e3"):
        Path(scratch, f"src_file={name}").mkdir()
        Path(scratch, f"src_file={name}", "part.txt").write_text("a\nb\n")
    assert _rows(read_export_files(spark, scratch)) == [("007", 1, "a"), ("007", 2, "b"), ("1e3", 1, "a"), ("1e3", 2, "b")]


def test_largest_gas_is_summed(spark):
    tx = parse_transactions(tx_lines(spark, [
        dict(hash=f"0x{i}", to_address=to, value=value, gas=gas, block_number=1, block_timestamp=1514764800)
        for i, (to, value, gas) in enumerate([("0xa", 5, LARGEST), ("0xa", 5, LARGEST), ("0xb", 30, 100), ("0xc", 20, 50)])]))
    known = parse_contracts(contract_lines(spark, [dict(address=a, block_number=1) for a in ("0xa", "0xb", "0xc")]))
    mean = (2 * LARGEST + 150) / 4
    assert [tuple(r) for r in contracts.top_contracts_gas_vs_average(tx, known).collect()] == [
        ("0xb", 30, 100.0, mean, False), ("0xc", 20, 50.0, mean, False), ("0xa", 10, float(LARGEST), mean, True)]
    # Hand-computed: all but one mean are near 0 beside 2**63, and Wei are 10, 30 and 20.
    found = [v for v in contracts.contract_gas_value_correlation(tx, known).first() if isinstance(v, float)]
    assert found == [pytest.approx(-0.8660254)]


def test_no_forecast_without_records(spark):
    none = activity.monthly_transaction_count(parse_transactions(tx_lines(spark, [])))
    assert models.monthly_activity_forecast(none).count() == 0


def test_few_senders_are_counted_exactly(spark):
    calls = spark.range(40_000).select(
        F.concat(F.lit("c"), F.col("id") % 4000).alias("to_address"), F.concat(F.lit("s"), "id").alias("from_address"),
        F.lit("2018-01-01").cast("date").alias("month"))
    known = spark.range(4000).select(F.concat(F.lit("c"), "id").alias("address"))
    assert contracts.approx_distinct_senders_per_contract(calls, known).where("approx_senders != 10").count() == 0
    assert approx.approx_monthly_active_senders(calls.limit(7)).first().approx_senders == 7
