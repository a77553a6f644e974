"""Flattening the scam registry, its flat CSV round trip and its JSON
document form.  Names, URLs and addresses are made up for the tests."""

from __future__ import annotations

import json
import os

from builders import registry_df
from ledgerlens.operators import scams
from ledgerlens.sources.registry import (
    flatten_scams,
    read_flat_scams_csv,
    read_registry_document,
    write_flat_scams_csv,
)

ENTRIES = [
    dict(entry_key="1", id="1", name="Bonus, Secure Service", url="https://a.example/x,y", coin="ETH",
         category="Scam", subcategory=None, addresses=["0xAb", "0xab", "0xab"], status="Offline"),
    dict(entry_key="site.example", id="1", name="Bonus, Secure Service", url="https://a.example/x,y",
         coin="ETH", category="Scam", subcategory=None, addresses=["0xAb", "0xab", "0xab"], status="Offline"),
    dict(entry_key="2", id="2x", name="n", category="Phishing", addresses=["0xcd"], status="Active"),
    dict(entry_key="3", id="3", name=None, category=None, addresses=[], status=None),
    dict(entry_key="4", id="4", name="q", category="Phishing", subcategory="Wallet", addresses=None),
]


def test_flatten(spark):
    flat = flatten_scams(registry_df(spark, ENTRIES))
    rows = flat.collect()
    assert len(rows) == 7
    first = [r for r in rows if r.id == 1]
    assert len(first) == 6 and {r.category for r in first} == {"Scamming"}
    assert {r.subcategory for r in first} == {""}
    assert [r.id for r in rows if r.address == "0xcd"] == [None]


def test_csv_round_trip_keeps_commas(spark, scratch):
    flat = flatten_scams(registry_df(spark, ENTRIES))
    path = os.path.join(scratch, "flat")
    write_flat_scams_csv(flat, path)
    back = read_flat_scams_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, flat.collect()), key=repr)


def test_csv_round_trip_of_any_text(spark, scratch):
    """A made-up text for every way in which a cell could break a CSV file."""
    texts = [None, "", " a ", "a\nb", "a\r\nb", "\r", "\n", ",", '"', '""', 'a"b', '"a,b"\n"c"', "a\\", '\\"', "#a", "é\u2028", "\\N", "null"]
    entries = [dict(entry_key=f"{i}-{j}", id=str(100 * i + j), name=name, url=url, category="Phishing", subcategory=url, addresses=[name])
               for i, name in enumerate(texts) for j, url in enumerate(texts)]
    flat = flatten_scams(registry_df(spark, entries))
    write_flat_scams_csv(flat, scratch)
    back = read_flat_scams_csv(spark, scratch)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, flat.collect()), key=repr)
    assert back.count() == len(entries)


def test_json_document(spark, scratch):
    doc = {"result": {e["entry_key"]: {k: v for k, v in e.items() if k != "entry_key"} for e in ENTRIES}}
    path = os.path.join(scratch, "scams.json")
    with open(path, "w") as f:
        json.dump(doc, f, indent=2)
    entries = read_registry_document(spark, path)
    assert entries.count() == len(ENTRIES)
    assert flatten_scams(entries).count() == 7


def test_quality_report(spark):
    report = {r.issue: r.entries for r in scams.scam_registry_quality_report(registry_df(spark, ENTRIES)).collect()}
    assert report == {
        "duplicate_record": 2, "id_not_integer": 1, "legacy_category": 2, "missing_subcategory": 4,
        "mixed_case_address": 2, "no_addresses": 2, "repeated_address": 2,
    }
