"""Money trails against a walk over all transfers, and hand-computed results
of status periods and of the fact table.  All addresses and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from builders import block_lines, contract_lines, lines_df, registry_df, tx_lines
from ledgerlens.operators import scams, trails
from ledgerlens.sources.exports import parse_blocks, parse_contracts, parse_receipts, parse_transactions
from ledgerlens.sources.registry import scam_rows

T0, T1, T2 = 1514764799, 1514764800, 1517443200  # the last second of 2017, and the first of January and February 2018
DEC, JAN, FEB = (dt.date(2017, 12, 1), dt.date(2018, 1, 1), dt.date(2018, 2, 1))


def plain_trail(moves: list[tuple[str, str, int, int]], sources: set[str]) -> dict[str, tuple[int, int, int]]:
    since = dict.fromkeys(sources, -1)
    changed = True
    while changed:
        changed = False
        for sender, to, at, value in moves:
            if value > 0 and sender in since and at >= since[sender] and at < since.get(to, at + 1):
                since[to], changed = at, True
    found = defaultdict(list)
    for sender, to, at, value in moves:
        if value > 0 and at >= since.get(sender, at + 1) and to not in sources:
            found[to].append((at, value))
    return {to: (min(at for at, _ in own), len(own), sum(value for _, value in own)) for to, own in found.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_money_trail(spark, seed):
    rng = random.Random(seed)
    # A chain longer than the rounds that are kept apart, and random transfers around it.
    moves = [(f"c{i}", f"c{i + 1}", 100 + i, 1) for i in range(14)]
    moves += [(f"c{rng.randrange(20)}", f"c{rng.randrange(20)}", rng.randrange(200), rng.randrange(3)) for _ in range(25)]
    moves += moves[-3:]
    tx = parse_transactions(tx_lines(spark, [
        dict(hash=f"0x{i}", from_address=a, to_address=b, value=value, block_timestamp=at) for i, (a, b, at, value) in enumerate(moves)]))
    found = trails.money_trail(trails.timed_transfers(tx), spark.createDataFrame([("c0",), ("c7",), ("c0",), (None,)], "address string"))
    assert {r.address: (r.reached_at, r.tx_count, int(r.total_wei)) for r in found.collect()} == plain_trail(moves, {"c0", "c7"})


def test_status_periods(spark):
    tx = parse_transactions(tx_lines(spark, [
        dict(hash=f"0x{at}{to}", to_address=to, value=value, block_timestamp=at)
        for to, at, value in (("0xa", 50, 1), ("0xa", 99, 2), ("0xa", 100, 4), ("0xa", 250, 8), ("0xb", 7, 16), ("0xc", 7, 32))]))
    listed = scam_rows(registry_df(spark, [dict(entry_key=i, id=i, addresses=[a]) for i, a in (("1", "0xa"), ("2", "0xb"), ("3", "0xd"))]))
    changes = spark.createDataFrame(
        [("k1", "1", 100, "Active"), ("k3", "1", 200, "Offline"), ("k2", "1", 200, "Active"), ("k4", "3", 5, "Offline"), ("k5", "x", 5, "Offline")],
        "change_key string, scam_id string, changed_at long, status string")
    found = trails.revenue_by_status_period(tx, listed, changes).collect()
    assert sorted(((*row[:5], int(row.total_wei)) for row in found), key=repr) == sorted([
        (1, None, 100, None, 2, 3), (1, 100, 200, "Active", 1, 4), (1, 200, None, "Offline", 1, 8),
        (2, None, None, None, 1, 16), (3, 5, None, "Offline", 0, 0)], key=repr)


@pytest.fixture(scope="module")
def ledger(spark):
    """Two calls of contract 0xc, one of them exported twice, and a payment to a scam."""
    records = [dict(hash="0x1", from_address="0xs", to_address="0xc", value=5, gas_price=10, block_number=1, block_timestamp=T0),
               dict(hash="0x2", from_address="0xs", to_address="0xc", value=5, gas_price=20, block_number=2, block_timestamp=T1),
               dict(hash="0x2", from_address="0xs", to_address="0xc", value=5, gas_price=30, block_number=2, block_timestamp=T1),
               dict(hash="0x3", from_address="0xs", to_address="0xp", value=7, gas_price=40, block_number=3, block_timestamp=T2)]
    receipts = ["0x1,0,1,100,100,,1", "0x2,0,2,300,300,,1", "0x2,0,2,500,500,,1"]
    contracts = [dict(address="0xc", bytecode="0x" + "60" * 9, function_sighashes="0xaa", block_number=1), dict(address="0xd", bytecode="0x", block_number=3)]
    mined = [dict(number=n, miner=m, gas_limit=1000, gas_used=used, timestamp=at)
             for n, m, used, at in ((1, "0xm", 100, T0), (2, "0xm", 500, T1), (3, "0xn", 1000, T2))]
    return (parse_transactions(tx_lines(spark, records)), parse_receipts(lines_df(spark, receipts)),
            parse_contracts(contract_lines(spark, contracts)), parse_blocks(block_lines(spark, mined)),
            scam_rows(registry_df(spark, [dict(entry_key=k, id="9", category=c, status="Active", addresses=["0xp"])
                                          for k, c in (("a", "Scam"), ("b", "Phishing"))])))
