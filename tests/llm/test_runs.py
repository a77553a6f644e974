"""Runs of repeated words, against a search that tries every period."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.runs import all_runs, collapse_runs, find_runs, run_report
from ledgerlens.llm.suffix_tree import CommonPrefixes
from ledgerlens.llm.text import text_slices


def plain_runs(words: list, periods: int, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // periods + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, periods * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_common_prefixes():
    rng = np.random.default_rng(3)
    for _ in range(200):
        numbers = rng.integers(0, rng.integers(1, 5), rng.integers(1, 30))
        common, size = CommonPrefixes(numbers), len(numbers)
        pairs = np.array([(a, b) for a in range(size + 1) for b in range(size + 1) if a != b])
        expected = [next((k for k in range(size) if max(a, b) + k >= size or numbers[a + k] != numbers[b + k]), size) for a, b in pairs]
        assert common(pairs[:, 0], pairs[:, 1]).tolist() == expected


def test_all_runs_of_short_sequences():
    rng = random.Random(1)
    for _ in range(2000):
        size, kinds = rng.randint(1, 40), rng.randint(1, 4)
        numbers = [rng.randrange(kinds) for _ in range(size)]
        if rng.random() < 0.5:
            begin, period = rng.randrange(size), rng.randint(1, 6)
            numbers[begin:] = [numbers[begin: begin + period][i % min(period, size - begin)] for i in range(size - begin)]
        ranks = np.unique(numbers, return_inverse=True)[1]
        assert [tuple(run) for run in all_runs(ranks).tolist()] == plain_runs(numbers, 2, 2)


def test_long_runs_of_whole_texts():
    rng = random.Random(2)
    for _ in range(200):
        texts = []
        for _ in range(rng.randint(1, 20)):
            words = []
            for _ in range(rng.randint(0, 6)):
                unit = [f"w{rng.randrange(rng.choice([2, 5, 30]))}" for _ in range(rng.randint(1, 7))]
                words += unit * rng.choice([1, 1, 3, 4, 5, 9]) + unit[: rng.randint(0, len(unit))]
            texts.append(words)
        for _, slice_of in text_slices(pa.array([" ".join(words) for words in texts])):
            found = find_runs(slice_of)
            assert [[tuple(run) for run in found[i].tolist()] if i in found else [] for i in range(len(texts))] == [
                plain_runs(words, 4, 6) for words in texts]


@pytest.mark.parametrize("text, runs, collapsed", [
    (None, [], ""),
    (" \n", [], ""),
    ("a a a a a", [], "a a a a a"),  # five words are too few
    ("b a a a a\ta  a", [(1, 6, 1)], "b a"),
    ("x one two one two one two one two one y", [(1, 9, 2)], "x one two y"),
])
def test_collapsed_text(spark, text, runs, collapsed):
    row = collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert ([tuple(run) for run in row.runs], row.collapsed) == (runs, collapsed)


def test_odd_rows(documents, empty):
    rows = {row.doc_id: row.text for row in documents.collect()}
    report = run_report(documents).collect()
    assert len(report) == documents.count() and run_report(empty).count() == 0
    for row in report:
        runs = plain_runs((rows[row.doc_id] or "").split()[:2000], 4, 6)
        longest = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *longest)
        assert row.exponent_milli == (1000 * row.length // row.period if runs else None)
