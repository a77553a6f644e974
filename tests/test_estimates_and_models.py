"""Estimates stay inside their stated error against exact counts computed
by brute force; models are checked on held-out data and basic laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.operators import activity, approx, contracts, models
from ledgerlens.plans import load


def test_approx_senders_within_five_percent(spark):
    tx = load.transactions(spark, data_dir("sf0.01"))
    exact = {r.month: r.senders for r in activity.monthly_active_addresses(tx).collect()}
    est = {r.month: r.approx_senders for r in approx.approx_monthly_active_senders(tx).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_approx_distinct_senders_per_contract(spark):
    tables = data_dir("sf0.01")
    tx, cons = load.transactions(spark, tables), load.contracts(spark, tables)
    calls = tx.where(F.col("from_address").isNotNull()).join(cons.select(F.col("address").alias("to_address")).distinct(), "to_address")
    exact = {r.to_address: r.n for r in calls.groupBy("to_address").agg(F.countDistinct("from_address").alias("n")).collect()}
    est = {r.address: r.approx_senders for r in contracts.approx_distinct_senders_per_contract(tx, cons).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[a] - n) <= 0.05 * n for a, n in exact.items())


def test_heavy_recipients_against_brute_force(spark):
    tx = load.transactions(spark, data_dir("sf0.01"))
    to = [r.to_address for r in tx.select("to_address").collect() if r.to_address is not None]
    counts = {}
    for a in to:
        counts[a] = counts.get(a, 0) + 1
    got = {r.to_address: r.approx_share for r in approx.heavy_recipients(tx).collect()}
    for a, c in counts.items():
        share = c / len(to)
        if share >= 0.01:
            assert abs(got[a] - share) <= 0.05 * share
        if share < 0.009:
            assert a not in got


def test_forecast_months_follow_the_data(spark):
    tx = load.transactions(spark, data_dir("sf0.01"))
    counts = activity.monthly_transaction_count(tx)
    last = counts.agg(F.max("month")).collect()[0][0]
    rows = models.monthly_activity_forecast(counts, 6).collect()
    assert len(rows) == 6 and all(r.forecast_tx_count >= 0 for r in rows)
    assert rows[0].month > last and (rows[0].month.year * 12 + rows[0].month.month) == last.year * 12 + last.month + 1


def test_classifier_beats_chance_on_held_out_addresses(spark):
    tables = data_dir("sf0.1")
    scored = models.scam_recipient_classifier(load.transactions(spark, tables), load.scams(spark, tables))
    rows = scored.where(F.col("split") == "test").select("label", "score").collect()
    pos = [r.score for r in rows if r.label == 1.0]
    neg = [r.score for r in rows if r.label == 0.0]
    assert pos and neg
    # Area under the ROC curve by brute force over all pairs of this small held-out set.
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.6
