"""The hand-computed ledger: a few transactions, contracts, blocks and scams
whose results were worked out by hand, including the duplicate-weighting
variants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import block_lines, contract_lines, registry_df, tx_lines
from ledgerlens.operators import activity, contracts, scams
from ledgerlens.sources.exports import parse_blocks, parse_contracts, parse_transactions
from ledgerlens.sources.registry import scam_rows

BIG = "10000000000000000001"
# Last second of 2017, first second of 2018, first second of February 2018 (UTC).
T0, T1, T2 = 1514764799, 1514764800, 1517443200


@pytest.fixture(scope="module")
def ledger(spark):
    tx = parse_transactions(tx_lines(spark, [
        dict(hash="0x01", block_number=1, to_address="0xa", value=BIG, gas=21000, gas_price=10, block_timestamp=T0),
        dict(hash="0x02", block_number=2, to_address="0xa", value=BIG, gas=41000, gas_price=30, block_timestamp=T1),
        dict(hash="0x03", block_number=2, to_address="0xb", value=5, gas=101000, gas_price=20, block_timestamp=T1),
        dict(hash="0x04", block_number=3, to_address=None, value=0, gas=90000, gas_price=40, block_timestamp=T2),
        dict(hash="0x05", block_number=3, to_address="0xc", value=8, gas=21000, gas_price=60, block_timestamp=T2),
    ]))
    cons = parse_contracts(contract_lines(spark, [dict(address=a) for a in ("0xa", "0xa", "0xb", "0xd")]))
    blks = parse_blocks(block_lines(spark, [
        dict(number=1, miner="0x1", size=500, timestamp=T0),
        dict(number=2, miner="0x1", size=200, timestamp=T1),
        dict(number=3, miner="0x2", size=700, timestamp=T2),
        dict(number=4, miner="0x3", size="0x1f4", timestamp=T2),
    ]))
    reg = scam_rows(registry_df(spark, [
        dict(entry_key="1", id="1", category="Phishing", addresses=["0xb"], status="Active"),
        dict(entry_key="2", id="2", category="Phishing", addresses=["0xb"], status="Offline"),
        dict(entry_key="3", id="3", category="Scam", addresses=["0xc"], status="Offline"),
    ]))
    return tx, cons, blks, reg


def rows(df):
    return [tuple(r) for r in df.collect()]


D = dt.date


def test_top_contracts_exact_above_64_bits(ledger):
    tx, cons, _, _ = ledger
    assert rows(contracts.top_contracts_by_value(tx, cons)) == [
        ("0xa", Decimal("20000000000000000002")), ("0xb", Decimal(5))]
    weighted = rows(contracts.top_contracts_per_listing(tx, cons))
    assert weighted == [("0xa", Decimal("20000000000000000002"))] * 2 + [("0xb", Decimal(5))]


def test_scam_revenue(ledger):
    tx, _, _, reg = ledger
    assert rows(scams.top_scams_by_value(tx, reg)) == [
        (3, "Scamming", Decimal(8)), (1, "Phishing", Decimal(5)), (2, "Phishing", Decimal(5))]
    assert rows(scams.monthly_scam_revenue(tx, reg)) == [
        (D(2018, 1, 1), "Phishing", Decimal(5)), (D(2018, 2, 1), "Scamming", Decimal(8))]
    assert rows(scams.monthly_scam_revenue_per_listing(tx, reg)) == [
        (D(2018, 1, 1), "Phishing", Decimal(10)), (D(2018, 2, 1), "Scamming", Decimal(8))]
    totals = rows(scams.scam_category_totals(scams.monthly_scam_revenue(tx, reg)))
    assert totals == [("Scamming", Decimal(8)), ("Phishing", Decimal(5))]


def test_contract_gas(ledger):
    tx, cons, _, _ = ledger
    assert rows(contracts.monthly_average_contract_gas(tx, cons)) == [
        (D(2017, 12, 1), 21000.0), (D(2018, 1, 1), 71000.0)]
    assert rows(contracts.monthly_average_contract_gas_per_listing(tx, cons)) == [
        (D(2017, 12, 1), 21000.0), (D(2018, 1, 1), 61000.0)]


def test_month_ignores_session_time_zone(spark, ledger):
    tx, _, _, _ = ledger
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        months = [r[0] for r in rows(activity.monthly_transaction_count(tx))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert months == [D(2017, 12, 1), D(2018, 1, 1), D(2018, 2, 1)]


def test_dedupe_switch(ledger):
    tx, cons, _, reg = ledger
    assert rows(contracts.top_contracts_by_value(tx, cons, dedupe=False)) == rows(
        contracts.top_contracts_per_listing(tx, cons))
    assert rows(scams.monthly_scam_revenue(tx, reg, dedupe=False)) == [
        (D(2018, 1, 1), "Phishing", Decimal(10)), (D(2018, 2, 1), "Scamming", Decimal(8))]
    assert rows(scams.top_scams_by_value(tx, reg, dedupe=False)) == rows(scams.top_scams_by_value(tx, reg))
    assert rows(contracts.monthly_average_contract_gas(tx, cons, dedupe=False)) == [
        (D(2017, 12, 1), 21000.0), (D(2018, 1, 1), 61000.0)]


def test_sender_retention(spark):
    tx = parse_transactions(tx_lines(spark, [
        dict(hash=f"0x{i}", from_address=a, block_timestamp=at)
        for i, (a, at) in enumerate([("a", T0), ("a", T0), ("b", T0), ("a", T2), ("c", T1), (None, T1), ("c", T2), ("d", None)])]))
    assert rows(activity.sender_retention_monthly(tx)) == [
        (D(2017, 12, 1), D(2017, 12, 1), 2, 2, 1.0), (D(2017, 12, 1), D(2018, 2, 1), 2, 1, 0.5),
        (D(2018, 1, 1), D(2018, 1, 1), 1, 1, 1.0), (D(2018, 1, 1), D(2018, 2, 1), 1, 1, 1.0)]
