"""Address ranks against the solved equations, and hand-computed balances, export issues and
campaigns.  All addresses and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import block_lines, lines_df, registry_df, tx_lines
from ledgerlens.operators import campaigns, consistency, ranks
from ledgerlens.plans import load
from ledgerlens.sources.exports import parse_blocks, parse_receipts, parse_transactions
from ledgerlens.sources.registry import scam_rows

DEC, JAN = dt.date(2017, 12, 1), dt.date(2018, 1, 1)
T0, T1 = 1514764799, 1514764800  # the last second of December 2017 and the first of January 2018


def solved_ranks(links: set[tuple[str, str]]) -> dict[str, float]:
    names = sorted({a for link in links for a in link})
    place = {a: i for i, a in enumerate(names)}
    moves = np.zeros((len(names), len(names)))
    for src, dst in links:
        moves[place[dst], place[src]] = 1
    leaving = moves.sum(axis=0)
    moves = np.where(leaving > 0, moves / np.maximum(leaving, 1), 1 / len(names))
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, scores))


def check_ranks(found, links):
    exact, scores = solved_ranks(links), {r.address: r.score for r in found.collect()}
    assert scores.keys() == exact.keys()
    assert max(abs(scores[a] / exact[a] - 1) for a in exact) < 0.001
    assert sum(scores.values()) == pytest.approx(1)
    unreached = {scores[a] for a in exact.keys() - {dst for _, dst in links}}
    assert unreached <= {min(scores.values())}


@pytest.mark.parametrize("shape", ["ring", "hub", "no way back", "random"])
def test_page_rank(spark, shape):
    rng = random.Random(3)
    links = {
        # Two addresses that only pay each other keep what they get, which takes the most steps.
        "ring": {("a", "b"), ("b", "a")} | {(f"s{i}", "a") for i in range(40)},
        "hub": {("hub", f"n{i}") for i in range(30)} | {(f"n{i}", "hub") for i in range(20)},
        "no way back": {("a", "b"), ("b", "c"), ("d", "c")},
        "random": {(f"n{rng.randrange(60)}", f"m{rng.randrange(9)}") for _ in range(50)}
        | {(f"m{a}", f"n{b}") for a, b in ((rng.randrange(9), rng.randrange(60)) for _ in range(50))},
    }[shape]
    check_ranks(ranks.page_rank(spark.createDataFrame(sorted(links), "src string, dst string"), links_per_part=7), links)


def test_page_rank_of_transactions(spark, small_dir):
    links = ranks.transaction_links(load.transactions(spark, small_dir))
    check_ranks(ranks.page_rank(links), {tuple(r) for r in links.collect()})
    assert ranks.page_rank(links.limit(0)).collect() == []


def test_export_issues(spark):
    def sent(h, **cells):
        return dict(dict(hash=h, block_number=1, block_hash="0xb", block_timestamp=T0, transaction_index=0, gas=10), **cells)

    tx = parse_transactions(tx_lines(spark, [
        sent("fine"), sent("empty", block_hash=None, block_timestamp="-1", transaction_index=None, gas=None),
        sent("lost", block_number=9), sent("nowhere", block_number=None), sent("late", block_timestamp=T1),
        sent("all", block_hash="0xc", transaction_index=4, gas=1), sent("alone"), sent("twice", gas=1), sent("twice")]))
    receipts = parse_receipts(lines_df(spark, [f"{h},0,1,5,5,,1" for h in ("fine", "empty", "late", "all", "twice", "stray")]
                                       + ["lost,0,9,5,5,,1", "nowhere,0,1,5,5,,1"]))
    mined = parse_blocks(block_lines(spark, [dict(number=1, hash="0xb", timestamp=T0)]))
    found = consistency.export_consistency_check(tx, mined, receipts).collect()
    assert sorted(map(tuple, found)) == sorted([
        ("lost", "no_block"), ("nowhere", "no_block"), ("late", "block_differs"), ("all", "block_differs"),
        ("all", "receipt_differs"), ("all", "gas_exceeded"), ("alone", "no_receipt"), ("stray", "no_transaction")])


def test_campaigns(spark):
    listed = [("9", ["p", "q"]), ("4", ["q", "r", "r"]), ("6", ["r"]), ("5", ["s", ""]), ("7", ["", None]), ("x", ["s", "p"]), ("8", ["S"])]
    entries = [dict(entry_key=f"{i}", id=k, addresses=a) for i, (k, a) in enumerate(listed + listed[:2])]
    tx = parse_transactions(tx_lines(spark, [
        dict(hash=f"0x{i}", to_address=to, value=value, block_timestamp=at)
        for i, (to, value, at) in enumerate([("q", 1, T0), ("q", 1, T0), ("p", 4, T1), ("s", 8, T1), ("r", 16, None), ("r", None, T0)])]))
    found = campaigns.scam_campaigns(tx, scam_rows(registry_df(spark, entries))).orderBy("campaign_id")
    assert [tuple(r) for r in found.withColumn("total_wei", F.col("total_wei").cast("long")).collect()] == [
        (4, [4, 6, 9], 3, 3, 6), (5, [5], 1, 1, 8), (8, [8], 1, 0, 0)]
