"""Quality classifier: a regularised quadratic discriminant over document statistics.

Good and bad documents each get a Gaussian over transformed statistics of
their texts.  Covariances are shrunk towards a multiple of the identity, so
that statistics which hardly vary among good documents neither break nor
dominate the score.  A document's score is its probability of being good, from
the difference of both Mahalanobis log-densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.frames import MAX_LABELLED, keep_rows, labelled_texts, text_columns
from ledgerlens.llm.rule_stats import mark_repeats, repeated_words
from ledgerlens.llm.text import Texts, mix, text_slices

SHRINKAGE = 0.05
# Documents at or above this score count as good: losing a good one costs more than keeping a bad one.
GOOD_SCORE = 0.3

_UPPER, _LETTER, _SYMBOL, _STOP = np.zeros((4, 256), bool)
_UPPER[ord("A"): ord("Z") + 1] = True
_LETTER[ord("A"): ord("Z") + 1] = _LETTER[ord("a"): ord("z") + 1] = _LETTER[128:] = True
_SYMBOL[list(b"#*$%&|<>=+~^_{}[]\\/@")] = True
_STOP[list(b".!?")] = True

FEATURES = 8


def describe(texts: Texts) -> np.ndarray:
    """``FEATURES`` transformed statistics per text; shares are taken on a log scale."""
    data, words = texts.data, texts.n_words
    n = np.maximum(words, 1)
    own = mix(texts.text_of_word.astype(np.uint64)) ^ texts.word_hashes
    _, seen = mark_repeats(own)
    twin = np.zeros(len(own), bool)
    twin[1:] = own[1:] == own[:-1]
    shares = [
        texts.per_text(_SYMBOL[data]) / n,
        texts.per_text(_STOP[data]) / n,
        texts.per_text(_UPPER[data]) / np.maximum(texts.per_text(_LETTER[data]), 1),
        repeated_words(texts) / n,
        texts.per_text_words(seen) / n,
        texts.per_text_words(twin) / n,
    ]
    characters = texts.per_text_words(texts.ends - texts.starts)
    return np.stack([np.log1p(words), np.log1p(characters / n), *(np.log1p(10 * share) for share in shares)], 1)


def features(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.empty((0, FEATURES)), *(describe(texts) for _, texts in text_slices(column))])


@dataclass
class QuadraticDiscriminant:
    """Two Gaussians as means and Cholesky factors of their inverse covariances."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, good: np.ndarray, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
        centre, scale = x.mean(0), x.std(0) + 1e-6
        z = (x - centre) / scale
        means, whiten, offsets = [], [], []
        for own in (z[~good], z[good]):
            spread = np.cov(own.T, bias=True)
            spread = (1 - shrinkage) * spread + shrinkage * max(np.trace(spread) / len(spread), 1e-3) * np.eye(len(spread))
            factor = np.linalg.cholesky(spread)
            means.append(own.mean(0))
            whiten.append(np.linalg.inv(factor))
            offsets.append(np.log(len(own) / len(z)) - np.log(np.diag(factor)).sum())
        return cls(centre, scale, np.array(means), np.array(whiten), np.array(offsets))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row is good."""
        z = (x - self.centre) / self.scale
        bad, good = (offset - 0.5 * (((z - mean) @ factor.T) ** 2).sum(1)
                     for mean, factor, offset in zip(self.means, self.whiten, self.offsets, strict=True))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


@dataclass
class QualityClassifier:
    """``model`` is None where the labels don't hold both kinds; every score is then 0.5."""

    model: QuadraticDiscriminant | None = None

    def score(self, column: pa.Array) -> np.ndarray:
        return self.model.score(features(column)) if self.model else np.full(len(column), 0.5)


def fit_quality_classifier(documents: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
                           text: str = "text", max_labelled: int = MAX_LABELLED,
                           shrinkage: float = SHRINKAGE) -> QualityClassifier:
    """Fit on at most ``max_labelled`` of the given labels.

    Only the text is an input.  Two documents of each kind are needed.
    """
    sample = labelled_texts(documents, labels, label, id_column, text, max_labelled)
    names = [f"f{i}" for i in range(FEATURES)]
    rows = text_columns(sample, ["label"], "text", dict.fromkeys(names, "double"),
                        lambda column: dict(zip(names, features(column).T, strict=True))).toPandas()
    rows = rows.sort_values(["label", *names])
    good = rows["label"].to_numpy() == 1
    if min(good.sum(), (~good).sum()) < 2:
        return QualityClassifier()
    return QualityClassifier(QuadraticDiscriminant.fit(rows[names].to_numpy(float), good, shrinkage))


def score_documents(documents: DataFrame, classifier: QualityClassifier, id_column: str = "doc_id",
                    text: str = "text", good_score: float = GOOD_SCORE) -> DataFrame:
    """The id, ``score`` (0 to 1, higher is better) and ``predicted`` (1: good) of
    every document.  A null text is scored as an empty one."""

    def compute(column: pa.Array) -> dict[str, np.ndarray]:
        score = classifier.score(column)
        return {"score": score, "predicted": (score >= good_score).astype(np.int32)}

    return text_columns(documents, [id_column], text, {"score": "double", "predicted": "integer"}, compute)


def keep_good_documents(documents: DataFrame, classifier: QualityClassifier, text: str = "text",
                        good_score: float = GOOD_SCORE) -> DataFrame:
    """The documents that the classifier takes for good, with all their columns."""
    return keep_rows(documents, text, lambda column: classifier.score(column) >= good_score)
