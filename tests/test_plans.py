"""Physical plans: no Python evaluation, filters and column pruning reach the
scan, the scam dimension is broadcast, and top-k avoids a full sort."""

from __future__ import annotations

from conftest import data_dir
from ledgerlens.operators import ranks
from ledgerlens.operators.common import computed_once, stored_by
from ledgerlens.plans import activity, quality, scams


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_the_line_column(spark):
    plan = _plan(activity.monthly_transaction_count(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan


def test_scam_join_is_broadcast(spark):
    plan = _plan(scams.monthly_scam_revenue(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_duplicates_are_dealt_out_twice(spark):
    """By line and file, then by hash."""
    assert _final_plan(quality.duplicate_transaction_report(spark, data_dir("sf0.01"))).count("Exchange hashpartitioning") == 2


def test_broadcast_only_within_measured_limits(spark):
    from ledgerlens.operators.common import checked_broadcast, measured_size

    df = spark.createDataFrame([("0xab", "Phishing"), ("0xcd", None)], "address string, category string")
    rows, size = measured_size(df)
    assert rows == 2 and size >= 4 * (4 + 8 + 4)
    big = spark.range(10).selectExpr("id", "repeat('x', 100) AS s")
    small_side = spark.range(5).selectExpr("id")
    assert "BroadcastHashJoin" in _plan(small_side.join(checked_broadcast(big, max_bytes=10**9), "id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(small_side.join(checked_broadcast(big, max_bytes=100), "id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan.split("Initial Plan")[-1]


def test_stored_links_stay_in_place(spark):
    """A step of the address ranks shuffles scores only, not the links they are passed on by."""
    links = stored_by(spark.range(100).selectExpr(
        "string(id) AS src", "string(id % 7) AS dst", "0.5D AS share", "int(id % 3) AS part"), "src", "part")
    scores = computed_once(spark.range(100).selectExpr("string(id) AS address", "1.0D AS score", "int(id % 2 + 1) AS parts"))
    plan = _plan(ranks._passed_on(scores, links))
    assert plan.count("Exchange") <= 1, plan
