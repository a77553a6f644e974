"""Breadth-first reach over transfers, checked against a brute-force walk on
a small graph the test builds (chains, a cycle, a self-transfer and a
zero-value edge).  Addresses are made up for the test."""

from __future__ import annotations

from builders import registry_df, tx_lines
from ledgerlens.operators.graph import scam_fund_reach
from ledgerlens.sources.exports import parse_transactions
from ledgerlens.sources.registry import scam_rows

EDGES = [
    ("s1", "a", 5), ("a", "b", 1), ("b", "c", 2), ("c", "d", 3), ("d", "e", 1),
    ("s2", "b", 1), ("b", "s1", 4), ("a", "a", 1), ("s1", "z", 0), ("c", "a", 7),
    ("x", "y", 9),
]


def _brute_force(starts, edges, hops):
    out = {}
    frontier = set(starts)
    seen = set(starts)
    for h in range(1, hops + 1):
        nxt = {d for s, d, v in edges if s in frontier and v > 0} - seen
        for a in nxt:
            out[a] = h
        seen |= nxt
        frontier = nxt
    return out


def test_reach_matches_brute_force(spark):
    tx = parse_transactions(tx_lines(spark, [
        dict(hash=f"0x{i}", from_address=s, to_address=d, value=v, block_timestamp=1514764800)
        for i, (s, d, v) in enumerate(EDGES)
    ]))
    scams = scam_rows(registry_df(spark, [
        dict(entry_key="1", id="1", category="Phishing", addresses=["s1", "s2"]),
        dict(entry_key="2", id="x", category="Phishing", addresses=["x"]),
    ]))
    got = {r.address: r.hops for r in scam_fund_reach(tx, scams, 3).collect()}
    assert got == _brute_force({"s1", "s2"}, EDGES, 3)
    assert got == {"a": 1, "b": 1, "c": 2, "d": 3}
