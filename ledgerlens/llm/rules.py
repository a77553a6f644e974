"""Quality rules: fixed limits, then an isolation forest over rule statistics.

Fixed limits reject texts that are too short or mostly repeat themselves.
Other junk differs from source to source, so no limit is written down for it.
Trees of random splits are grown over the statistics of documents that people
marked as good; a document that few splits set apart is unlike them.  The
path length below which a document is rejected comes from labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.frames import MAX_LABELLED, keep_rows, labelled_texts, text_columns
from ledgerlens.llm.rule_stats import STATISTICS, rule_statistics
from ledgerlens.llm.text import text_slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

TREES = 100
TREE_ROWS = 256
TREE_DEPTH = 10

# Rejecting a good document costs as much as keeping this many bad ones.
GOOD_WEIGHT = 5


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text."""
    parts = [np.empty((0, len(STATISTICS)), np.int64)]
    for _, texts in text_slices(column):
        found = rule_statistics(texts)
        parts.append(np.stack([found[name] for name in STATISTICS], 1))
    return np.concatenate(parts)


def failed_limits(stats: np.ndarray) -> np.ndarray:
    words, repeated = stats[:, 0], stats[:, 4]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def features(stats: np.ndarray) -> np.ndarray:
    """Statistics freed of the text's length, which is a feature of its own."""
    words, characters, symbols, lines, repeated = stats.astype(float).T
    n = np.maximum(words, 1)
    return np.stack([np.log1p(words), characters / n, np.log1p(symbols / n), lines / n, repeated / n], 1)


def _mean_path(rows: int) -> float:
    """Mean depth at which random splits would separate this many more rows."""
    return 0.0 if rows <= 1 else 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


@dataclass
class IsolationForest:
    """Trees as flat arrays; a leaf leads to itself."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    above: np.ndarray
    path: np.ndarray
    depth: int

    def path_length(self, x: np.ndarray) -> np.ndarray:
        """Mean number of splits that separate each row of ``x``; few mean an anomaly."""
        rows = np.arange(len(x))
        total = np.zeros(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] < self.cut[node], self.below[node], self.above[node])
            total += self.path[node]
        return total / len(self.roots)


def grow_forest(x: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 0, trees: int = TREES,
                tree_rows: int = TREE_ROWS, depth: int = TREE_DEPTH) -> IsolationForest:
    """Random splits of samples of ``x`` within the box from ``low`` to ``high``.

    Cuts are drawn from the whole box, not from the sample's own range: values
    that no good document has, such as any symbols at all, are then set apart.
    """
    rng = np.random.default_rng(seed)
    nodes: list[list[float]] = []  # feature, cut, below, above, path

    def grow(rows: np.ndarray, low: np.ndarray, high: np.ndarray, level: int) -> int:
        at = len(nodes)
        nodes.append([0, np.inf, at, at, level + _mean_path(len(rows))])
        wide = np.flatnonzero(high > low)
        if level < depth and len(rows) > 1 and len(wide):
            f = rng.choice(wide)
            cut = rng.uniform(low[f], high[f])
            left_high, right_low = high.copy(), low.copy()
            left_high[f] = right_low[f] = cut
            under = rows[:, f] < cut
            nodes[at][:2] = f, cut
            nodes[at][2] = grow(rows[under], low, left_high, level + 1)
            nodes[at][3] = grow(rows[~under], right_low, high, level + 1)
        return at

    roots = [grow(x[rng.choice(len(x), min(tree_rows, len(x)), replace=False)], low, high, 0) for _ in range(trees)]
    feature, cut, below, above, path = np.array(nodes).T
    return IsolationForest(np.array(roots), feature.astype(int), cut, below.astype(int), above.astype(int), path, depth)


def best_threshold(paths: np.ndarray, good: np.ndarray, good_weight: float = GOOD_WEIGHT) -> float:
    """The cheapest path length to reject below; the middle of the gap it falls in."""
    order = np.argsort(paths, kind="stable")
    paths, good = paths[order], good[order]
    lost = np.concatenate(([0], np.cumsum(good)))
    kept = np.concatenate(([0], np.cumsum(~good)))
    cost = good_weight * lost + kept[-1] - kept
    edges = np.concatenate(([-np.inf], paths, [np.inf]))
    possible = edges[:-1] < edges[1:]  # equal paths stand or fall together
    at = int(np.argmin(np.where(possible, cost, np.inf)))
    if at == 0:
        return -np.inf
    return float(edges[at] + edges[at + 1]) / 2 if at < len(paths) else np.inf


@dataclass
class QualityRules:
    """The fixed limits with a fitted forest, or alone where nothing could be fitted."""

    forest: IsolationForest | None = None
    threshold: float = -np.inf

    def judge(self, column: pa.Array) -> dict[str, np.ndarray]:
        stats = statistics(column)
        failed = failed_limits(stats)
        path = self.forest.path_length(features(stats)) if self.forest else np.zeros(len(stats))
        found = {name: stats[:, i] for i, name in enumerate(STATISTICS)}
        return found | {"base_failed": failed, "kept": ~failed & (path >= self.threshold), "path_length": path}


def fit_quality_rules(documents: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
                      text: str = "text", max_labelled: int = MAX_LABELLED, seed: int = 0) -> QualityRules:
    """Grow the forest on good labelled documents and calibrate its threshold.

    At most ``max_labelled`` labelled documents are used; those that fail the
    fixed limits need no forest.  With fewer than two good ones the fixed
    limits stand alone.
    """
    sample = labelled_texts(documents, labels, label, id_column, text, max_labelled)
    names = [f"s{i}" for i in range(len(STATISTICS))]
    rows = text_columns(sample, ["label"], "text", dict.fromkeys(names, "long"),
                        lambda column: dict(zip(names, statistics(column).T, strict=True))).toPandas()
    # Sorted, as the order in which rows arrive isn't fixed.
    rows = rows.sort_values(["label", *names])
    stats, good = rows[names].to_numpy(np.int64), rows["label"].to_numpy() == 1
    left = ~failed_limits(stats)
    if (good & left).sum() < 2:
        return QualityRules()
    x = features(stats)
    forest = grow_forest(x[good & left], x.min(0), x.max(0), seed)
    return QualityRules(forest, best_threshold(forest.path_length(x[left]), good[left]))


def judge_documents(documents: DataFrame, rules: QualityRules, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics and verdict of every document.

    Returns the id, the rule statistics, ``base_failed`` (a fixed limit is
    broken), ``kept`` and ``path_length``.  A null or empty text has zeros and
    is not kept; repeated rows are judged alike.
    """
    types = dict.fromkeys(STATISTICS, "long") | {"base_failed": "boolean", "kept": "boolean", "path_length": "double"}
    return text_columns(documents, [id_column], text, types, rules.judge)


def keep_good_documents(documents: DataFrame, rules: QualityRules, text: str = "text") -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    return keep_rows(documents, text, lambda column: rules.judge(column)["kept"])
