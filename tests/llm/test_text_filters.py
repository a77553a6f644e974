"""Rule statistics, isolation forest, discriminant and toxicity chain."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import frames, quality, rules, toxicity
from ledgerlens.llm.rule_stats import STATISTICS, rule_statistics
from ledgerlens.llm.text import text_slices

WORD = r"[^\x20\x09-\x0D]+"


def plain_statistics(text: str | None) -> list[int]:
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(tuple(words[i: i + 3]) for i in range(len(words) - 2))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i: i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


@pytest.mark.parametrize("slice_bytes", [50, 1 << 20])
def test_statistics_equal_plain_counts(slice_bytes):
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab \n\té*\r|") for _ in range(rng.randint(0, 80))) for _ in range(1500)]
    texts += [None, "", "\n\n", " \x0b\x0c", "a a a a", "名 前 名 前 名 前"]
    found = []
    for _, part in text_slices(pa.array(texts), max_bytes=slice_bytes):
        stats = rule_statistics(part)
        found += np.stack([stats[name] for name in STATISTICS], 1).tolist()
    assert found == [plain_statistics(text) for text in texts]


def test_rules_on_odd_rows(spark, documents, labels, empty):
    fitted = rules.fit_quality_rules(documents, labels)
    judged = rules.judge_documents(documents, fitted).collect()
    text = {row.doc_id: row.text for row in documents.collect()}
    assert len(judged) == documents.count()
    for row in judged:
        words, *_, repeated = plain_statistics(text[row.doc_id])
        assert row.base_failed == (words < 50 or 100 * repeated > 50 * words)
        assert not (row.base_failed and row.kept)
        if not row.base_failed:
            assert row.kept == ("***" not in text[row.doc_id])
    kept = rules.keep_good_documents(documents, fitted)
    assert kept.schema == documents.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in judged if r.kept)
    assert rules.judge_documents(empty, fitted).count() == 0
    alone = rules.fit_quality_rules(empty, labels)
    assert all(r.kept != r.base_failed for r in rules.judge_documents(documents, alone).collect())


def test_forest_sets_unknown_values_apart():
    rng = np.random.default_rng(0)
    usual = np.stack([rng.normal(5, 1, 500), np.zeros(500)], 1)
    forest = rules.grow_forest(usual, np.array([0.0, 0.0]), np.array([10.0, 3.0]))
    paths = forest.path_length(np.array([[5.0, 0.0], [5.0, 2.5], [9.9, 0.0]]))
    assert paths[0] > 1.5 * paths[1] and paths[0] > 1.5 * paths[2]


def test_threshold_lies_in_the_gap():
    paths, good = np.array([3.0, 4.0, 8.0, 9.0]), np.array([False, False, True, True])
    assert rules.best_threshold(paths, good) == 6
    assert rules.best_threshold(paths, ~np.zeros(4, bool)) == -np.inf
    assert rules.best_threshold(np.full(4, 5.0), good) == -np.inf


def test_quality_on_odd_rows(documents, labels, empty):
    fitted = quality.fit_quality_classifier(documents, labels)
    scored = quality.score_documents(documents, fitted).collect()
    assert len(scored) == documents.count()
    assert all(0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3) for row in scored)
    kept = quality.keep_good_documents(documents, fitted)
    assert kept.schema == documents.schema
    assert quality.score_documents(empty, fitted).count() == 0
    unfitted = quality.fit_quality_classifier(empty, labels)
    assert {row.score for row in quality.score_documents(documents, unfitted).collect()} == {0.5}


def test_discriminant_equals_gaussian_densities():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(0, 1, (200, 3)), rng.normal(1, 0.3, (300, 3))])
    good = np.arange(500) >= 200
    model = quality.QuadraticDiscriminant.fit(x, good, shrinkage=0.2)
    z = (x - x.mean(0)) / (x.std(0) + 1e-6)
    density = []
    for own in (z[~good], z[good]):
        cov = np.cov(own.T, bias=True)
        cov = 0.8 * cov + 0.2 * np.trace(cov) / 3 * np.eye(3)
        d = z - own.mean(0)
        density.append(len(own) * np.exp(-0.5 * np.einsum("ij,jk,ik->i", d, np.linalg.inv(cov), d)) / np.sqrt(np.linalg.det(cov)))
    assert np.allclose(model.score(x), density[1] / (density[0] + density[1]))


def test_a_repeated_id_counts_once_in_the_sample(spark):
    docs = spark.range(300).selectExpr("greatest(id - 200, 0) AS doc_id", "concat('text ', id) AS text")
    marks = spark.range(50).selectExpr("id AS doc_id", "id % 2 AS good")
    sample = frames.labelled_texts(docs, marks, "good").collect()
    assert len(sample) == 50 and sum(row.label for row in sample) == 25


def test_toxicity_on_odd_rows(documents, labels, empty):
    fitted = toxicity.fit_toxicity(documents, labels)
    judged = toxicity.judge_toxicity(documents, fitted)
    assert judged.columns == ["doc_id", "toxic", "severe_probability", "toxic_probability"]
    assert judged.count() == documents.count()
    assert toxicity.judge_toxicity(empty, fitted).count() == 0
    unfitted = toxicity.fit_toxicity(empty, labels)
    assert not toxicity.judge_toxicity(documents, unfitted).where("toxic").count()


def test_stems_that_differ_by_chance_are_left_out():
    """Stem 0 marks half of the toxic texts; the others are as frequent everywhere, give or take chance."""
    rng = np.random.default_rng(5)
    toxic, other = (dict(enumerate(rng.binomial(rows, 0.05, 5000).tolist())) for rows in (200, 1800))
    toxic[0], other[0] = 100, 2
    chosen = toxicity.choose_stems(toxic, other, 200, 1800)
    assert 0 in chosen and len(chosen) <= 2
    assert not len(toxicity.choose_stems({1: 10, 2: 12}, {1: 90, 2: 110}, 200, 1800))


def test_terms_with_equal_counts_are_all_learnt(spark):
    """Made-up terms, each in as many toxic texts as the others and in no other text."""
    terms = ["bab", "cec", "did", "fof", "gug"]
    texts = [(i, f"some plain words {terms[i % 5] if i < 100 else 'here'}", int(i < 100)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    fitted = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([*enumerate(f"some plain words {term}" for term in terms), (9, "some plain words here")],
                                "doc_id long, text string")
    assert {r.doc_id for r in toxicity.judge_toxicity(new, fitted).where("toxic").collect()} == set(range(5))
    assert len(fitted.stems) == 5


def test_an_earlier_category_changes_the_verdict():
    """The second category holds in a middle range, which no linear model of the input finds alone."""
    value = np.linspace(-3, 3, 600)
    x = np.column_stack([value, np.ones(600)])
    first, second = value > 1, np.abs(value) < 1
    chain = toxicity.ClassifierChain.fit(x, np.stack([first, second], 1).astype(float))
    verdict = chain.predict(x)[:, -1] >= 0.5
    assert np.mean(verdict == second) > 0.95
    chain.weights[1] = np.concatenate(([0.0], chain.weights[1][1:]))
    assert np.mean((chain.predict(x)[:, -1] >= 0.5) != verdict) > 0.2


def test_very_frequent_stems_count_alike_in_fit_and_score():
    counts, words = np.array([[255, 1], [5000, 1]]), np.array([9000, 9000])
    first, second = toxicity.features(counts, words)
    assert (first == second).all()


def test_toxicity_needs_a_stem_that_tells(spark):
    texts = [(i, "the same words for all") for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    marks = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    assert not toxicity.judge_toxicity(docs, toxicity.fit_toxicity(docs, marks)).where("toxic").count()


def test_chain_passes_probabilities_on():
    """The second category is a function of the first one, which it sees."""
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(size=(2000, 4)), np.ones(2000)])
    first = (x[:, 0] + x[:, 1] > 0).astype(float)
    chain = toxicity.ClassifierChain.fit(x, np.stack([first, first], 1))
    assert [len(w) for w in chain.weights] == [5, 6]
    assert chain.weights[1][0] > 1
    assert ((chain.predict(x) > 0.5) == first[:, None].astype(bool)).mean() > 0.97


def _held_out(frame, labels, column):
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    rows = frame.join(labels.select("doc_id", F.col(column).alias("truth")), "doc_id").where(fold == 0).collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    return rows


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, marks = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    seen = marks.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)

    rows = _held_out(quality.score_documents(docs, quality.fit_quality_classifier(docs, seen)), marks, "quality")
    assert np.mean([row.predicted == row.truth for row in rows]) > 0.97

    rows = _held_out(toxicity.judge_toxicity(docs, toxicity.fit_toxicity(docs, seen)), marks, "toxic")
    assert np.mean([row.toxic for row in rows if row.truth]) > 0.92
    assert np.mean([row.toxic for row in rows if not row.truth]) < 0.005

    rows = [r for r in _held_out(rules.judge_documents(docs, rules.fit_quality_rules(docs, seen)), marks, "quality") if not r.base_failed]
    assert np.mean([row.kept for row in rows if row.truth]) > 0.98
    assert np.mean([row.kept for row in rows if not row.truth]) < 0.15
