"""Laws that tie the results together, checked on the copy of the tables
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.operators import activity, contracts, scams
from ledgerlens.plans import load
from ledgerlens.sources.exports import BLOCKS, CONTRACTS, TRANSACTIONS, classify_lines


@pytest.fixture(scope="module")
def tables(spark):
    d = data_dir("odd")
    return load.transactions(spark, d), load.contracts(spark, d), load.blocks(spark, d), load.scams(spark, d), d


def _one(df):
    return df.collect()[0][0]


def test_monthly_counts_sum_to_dated_records(tables):
    tx = tables[0]
    total = _one(activity.monthly_transaction_count(tx).agg(F.sum("tx_count")))
    assert total == tx.where(F.col("month").isNotNull()).count()
    daily = activity.daily_transaction_count(tx).groupBy(F.trunc("day", "MM").alias("month")).agg(F.sum("tx_count").alias("n"))
    monthly = {r.month: r.tx_count for r in activity.monthly_transaction_count(tx).collect()}
    assert {r.month: r.n for r in daily.collect()} == monthly


def test_value_totals_agree_with_means(tables):
    tx = tables[0]
    means = {r.month: r.avg_value_wei for r in activity.monthly_average_value(tx).collect()}
    for r in activity.monthly_value_totals(tx).collect():
        assert float(r.total_wei) / r.tx_count == pytest.approx(means[r.month], rel=1e-12)


def test_active_and_new_addresses(tables):
    tx = tables[0]
    for r in activity.monthly_active_addresses(tx).collect():
        assert max(r.senders, r.recipients) <= r.addresses <= r.senders + r.recipients
    dated = tx.where(F.col("month").isNotNull())
    everyone = dated.select(F.col("from_address").alias("a")).union(dated.select("to_address")).where(F.col("a").isNotNull()).distinct().count()
    assert _one(activity.new_addresses_per_month(tx).agg(F.sum("new_addresses"))) == everyone


def test_scam_variants_bound_each_other(tables):
    tx, _, _, reg, _ = tables
    exact = {(r.month, r.category): r.total_wei for r in scams.monthly_scam_revenue(tx, reg).collect()}
    loose = {(r.month, r.category): r.total_wei for r in scams.monthly_scam_revenue_case_insensitive(tx, reg).collect()}
    heavy = {(r.month, r.category): r.total_wei for r in scams.monthly_scam_revenue_per_listing(tx, reg).collect()}
    for key, v in exact.items():
        assert loose[key] >= v and heavy[key] >= v
    by_cat = {}
    for (_, c), v in exact.items():
        by_cat[c] = by_cat.get(c, 0) + v
    totals = {r.category: r.total_wei for r in scams.scam_category_totals(scams.monthly_scam_revenue(tx, reg)).collect()}
    assert totals == by_cat


def test_contract_monthly_value_reproduces_top_totals(tables):
    tx, cons, _, _, _ = tables
    per = contracts.contract_monthly_value(tx, cons).groupBy("address").agg(F.sum("total_wei").alias("t"))
    dated = tx.where(F.col("month").isNotNull())
    top = {r.address: r.total_wei for r in contracts.top_contracts_by_value(dated, cons).collect()}
    got = {r.address: r.t for r in per.collect()}
    for a, v in top.items():
        assert got[a] == v


def test_records_plus_rejects_are_all_lines(spark, tables):
    d = tables[4]
    for name, spec in ((load.TX_LINES, TRANSACTIONS), (load.BLOCK_LINES, BLOCKS), (load.CONTRACT_LINES, CONTRACTS)):
        lines = load.lines(spark, d, name)
        c = classify_lines(lines, spec)
        assert c.where(F.col("reason").isNull()).count() + c.where(F.col("reason").isNotNull()).count() == lines.count()


def test_results_do_not_depend_on_partitioning(spark, tables):
    tx, cons, _, reg, _ = tables
    spread = tx.repartition(7, "src_file")
    assert sorted(map(tuple, scams.monthly_scam_revenue(spread, reg).collect())) == sorted(
        map(tuple, scams.monthly_scam_revenue(tx, reg).collect()))
    assert contracts.top_contracts_by_value(spread, cons).collect() == contracts.top_contracts_by_value(tx, cons).collect()
