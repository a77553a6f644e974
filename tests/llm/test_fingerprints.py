"""Threshold-scaled fingerprints, against the exact sets of word shingles."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints

from .odd_documents import prose


def shingles(text: str | None) -> set[str]:
    words = (text or "").lower().split()
    return {" ".join(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def compare(spark, *pairs: tuple[str | None, str | None]) -> list[float]:
    frame = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, a string, b string")
    frame = fingerprints.with_sketch(fingerprints.with_sketch(frame, "a", "x"), "b", "y")
    return [row[0] for row in frame.orderBy("i").select(fingerprints.containment(F.col("x"), F.col("y"))).collect()]


def test_short_texts_are_compared_exactly(spark):
    text = "one two three four five six seven eight"
    pairs = [(text, text), (text, "one two three four five six other words"), (text, "nothing in common at all here"),
             ("A b", "a\n b "), ("a b", "b a"), (None, ""), (None, text), (text, None), ("", " ")]
    assert compare(spark, *pairs) == [1.0, 0.5, 0.0, 1.0, 0.0, 1.0, 0.0, 0.0, 1.0]


def test_containment_of_unequal_texts(spark):
    whole = prose(1, 20_000)
    part = " ".join(whole.split()[5_000: 6_000])
    mixed = part + " " + prose(2, 1_000)
    found = compare(spark, (part, whole), (whole, part), (mixed, whole), (prose(3, 1_000), whole))
    exact = [len(shingles(a) & shingles(b)) / len(shingles(a)) for a, b in ((part, whole), (whole, part), (mixed, whole))]
    assert found[0] == 1.0 and found[3] == 0.0
    assert found[1] == pytest.approx(exact[1], abs=0.02) and found[2] == pytest.approx(exact[2], abs=0.1)


def test_merged_sketches_are_those_of_all_parts(spark):
    parts = [prose(i, size) for i, size in enumerate((3, 8, 40, 3_000))]
    frame = fingerprints.with_sketch(spark.createDataFrame([(p,) for p in parts], "text string"), "text", "sketch").cache()
    for chosen in (parts, parts[:2], parts[:1]):
        row = frame.where(F.col("text").isin(chosen)).agg(F.collect_list("sketch").alias("all")).select(
            "all", fingerprints.merged(F.col("all")).alias("merged")).first()
        every = sorted({value for sketch in row["all"] for value in sketch})
        low = [value for value in every if value < 2**63 // fingerprints.SCALE]
        assert row["merged"] == (low if len(low) >= fingerprints.LEAST else every[: fingerprints.LEAST])


def test_plan_runs_no_python(documents):
    versions = documents.select("*", F.col("text").alias("edited_text"), F.lit("other").alias("next_text"))
    plan = fingerprints.compare_versions(versions)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_odd_rows(documents, empty):
    versions = documents.select("*", F.concat("text", F.lit(" more")).alias("edited_text"), F.lit(None).alias("next_text"))
    found = fingerprints.compare_versions(versions).collect()
    texts = {row.doc_id: row.text or "" for row in documents.collect()}
    assert len(found) == documents.count()
    by_text: dict[str, set[str]] = {}
    for row in found:
        text = texts[row.doc_id]
        by_text.setdefault(text, set()).add(row.fingerprint)
        assert row.n_chars == len(text) and row.near_next == float(not text.split())
        if row.doc_id:
            assert row.edited_sha256 == hashlib.sha256((text + " more").encode()).hexdigest()
        assert 0 <= row.near_edited <= 1
    assert all(len(own) == 1 for own in by_text.values())
    assert fingerprints.compare_versions(versions.limit(0)).count() == fingerprints.fingerprint_documents(empty).count() == 0
