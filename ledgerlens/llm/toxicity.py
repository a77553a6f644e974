"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other, and each model also sees the
probabilities of those before it.  While fitting, these come from models that
haven't seen the row, as they will when new documents are scored.

The models count stems: whole words and their beginnings, so that endings
don't hide a term.  The stems are those whose document frequency differs most
between toxic and other labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import MAX_LABELLED, labelled_texts, ship_package, text_columns
from ledgerlens.llm.text import LOWER, Texts, mix, text_slices
from ledgerlens.session import ensure_checkpoint_dir

# In the order in which they are predicted; the last one is the verdict.
CATEGORIES = ("severe", "toxic")

# Bytes of the word beginnings that are looked at, besides whole words.
STEM_BYTES = (4, 5, 6, 7, 8)
STEMS = 256
MIN_TOXIC_DOCUMENTS = 5

# Further occurrences of a stem tell nothing more; a count fits into a byte.
MOST_COUNTED = 255

FOLDS = 5
RIDGE = 0.3
TOXIC_PROBABILITY = 0.5

# Letters in lower case, and a space for every byte that isn't part of one.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[ord("a"): ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A"): ord("Z") + 1] = LOWER[ord("A"): ord("Z") + 1]
_LETTERS[128:] = np.arange(128, 256)


def stems(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of every stem, and the number of words of each text."""
    words = Texts(_LETTERS[texts.data], texts.offsets)
    owner, found = [words.text_of_word], [mix(words.word_hashes)]
    for size in STEM_BYTES:
        long = np.flatnonzero(words.ends - words.starts >= size)
        owner.append(words.text_of_word[long])
        found.append(words.range_hashes(words.starts[long], words.starts[long] + size))
    return np.concatenate(owner), np.concatenate(found), words.n_words


def _document_frequency(sample: DataFrame, known: np.ndarray | None = None) -> tuple[dict[int, int], dict[int, int]]:
    """In how many texts each stem occurs, and a hash of the set of their ``row`` numbers; only ``known`` stems, if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.empty((2, 0), np.uint64)]
            rows = mix(batch.column(1).to_numpy().astype(np.uint64) + np.uint64(1))
            for span, texts in text_slices(batch.column(0)):
                owner, found, _ = stems(texts)
                if known is not None:
                    wanted = np.isin(found, known)
                    owner, found = owner[wanted], found[wanted]
                found, owner = np.unique(np.stack([found, owner.astype(np.uint64)]), axis=1)
                parts.append(np.stack([found, rows[span][owner.astype(np.int64)]]))
            every, rows = np.concatenate(parts, axis=1)
            order = np.argsort(every, kind="stable")
            found, heads, n = np.unique(every[order], return_index=True, return_counts=True)
            texts_of = np.bitwise_xor.reduceat(rows[order], heads) if len(heads) else rows
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n), pa.array(texts_of.view(np.int64))],
                                             names=["stem", "n", "texts"])

    counted = (sample.select("text", "row").mapInArrow(run, "stem long, n long, texts long")
               .groupBy("stem").agg(F.sum("n").alias("n"), F.bit_xor("texts").alias("texts")))
    rows = counted.where(F.col("n") >= (MIN_TOXIC_DOCUMENTS if known is None else 1)).toPandas()
    found = rows["stem"].to_numpy(np.int64).view(np.uint64).tolist()
    return dict(zip(found, rows["n"].tolist(), strict=True)), dict(zip(found, rows["texts"].tolist(), strict=True))


def choose_stems(toxic: dict[int, int], other: dict[int, int], toxic_rows: int, other_rows: int,
                 most: int = STEMS, texts_of: dict[int, tuple[int, int]] | None = None) -> np.ndarray:
    """The stems that tell most about toxicity, by likelihood ratio.

    Among many stems some differ by chance; the more are looked at, the larger
    the ratio that one needs.  Of stems that occur in the same texts, mostly
    beginnings of one word, one is enough; ``texts_of`` has hashes of each stem's
    toxic and other texts.
    """
    found = np.array(sorted(toxic), np.uint64)
    a = np.array([toxic[stem] for stem in found.tolist()], float)
    b = np.array([other.get(stem, 0) for stem in found.tolist()], float)
    share = (a + b) / (toxic_rows + other_rows)
    gain = np.zeros(len(found))
    for seen, rows in ((a, toxic_rows), (b, other_rows)):
        for part, expected in ((seen, rows * share), (rows - seen, rows * (1 - share))):
            gain += part * np.log(np.where(part > 0, part, 1) / np.where(part > 0, expected, 1))
    gain[a * other_rows <= b * toxic_rows] = 0
    single = np.arange(len(found))
    if texts_of:
        _, single = np.unique([texts_of[stem] for stem in found.tolist()], axis=0, return_index=True)
    single = single[gain[single] > np.log(len(found))] if len(found) else single
    return np.sort(found[single[np.argsort(-gain[single], kind="stable")[:most]]])


def stem_counts(column: pa.Array, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of each chosen stem, and words, per text."""
    counts, words = [np.empty((0, len(chosen)), np.int64)], [np.empty(0, np.int64)]
    for _, texts in text_slices(column):
        owner, found, n = stems(texts)
        at = np.minimum(np.searchsorted(chosen, found), max(len(chosen) - 1, 0))
        hit = chosen[at] == found if len(chosen) else np.zeros(len(found), bool)
        flat = np.bincount(owner[hit] * len(chosen) + at[hit], minlength=len(texts) * len(chosen))
        counts.append(flat.reshape(len(texts), len(chosen)))
        words.append(n)
    return np.concatenate(counts), np.concatenate(words)


def features(counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Counts on a log scale, then how much of the text they make up, its length and a constant."""
    counts = np.minimum(counts, MOST_COUNTED).astype(float)
    share = counts.max(1, initial=0) / np.maximum(words, 1)
    return np.column_stack([np.log1p(counts), np.log1p(100 * share), np.log1p(words) / 10, np.ones(len(counts))])


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = RIDGE, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = probability(x, weights)
        slope = x.T @ (p - y) + penalty * weights
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights -= change
        if np.abs(change).max() < 1e-4:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


@dataclass
class ClassifierChain:
    """Weights per category; each model has one more input than the one before."""

    weights: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray, seed: int = 0) -> ClassifierChain:
        """``labels`` has a column per category."""
        fold = np.random.default_rng(seed).permutation(len(x)) % FOLDS
        weights = []
        for y in labels.T:
            weights.append(fit_linear(x, y))
            unseen = np.empty(len(x))
            for own in range(FOLDS):
                unseen[fold == own] = probability(x[fold == own], fit_linear(x[fold != own], y[fold != own]))
            x = np.column_stack([unseen, x])
        return cls(weights)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """A probability per row and category."""
        found = []
        for weights in self.weights:
            found.append(probability(x, weights))
            x = np.column_stack([found[-1], x])
        return np.stack(found, 1)


@dataclass
class ToxicityClassifier:
    """``chain`` is None where the labels don't hold both toxic and other documents,
    or no stem tells them apart; nothing is toxic then."""

    stems: np.ndarray
    chain: ClassifierChain | None = None

    def predict(self, column: pa.Array) -> np.ndarray:
        if self.chain is None:
            return np.zeros((len(column), len(CATEGORIES)))
        return self.chain.predict(features(*stem_counts(column, self.stems)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", id_column: str = "doc_id",
                 text: str = "text", max_labelled: int = MAX_LABELLED) -> ToxicityClassifier:
    """Fit on at most ``max_labelled`` labelled documents.

    Labels only say whether a document is toxic.  The half of the toxic ones
    with the largest share of toxic stems makes up the category ``severe``, whose
    probability the model of ``toxic`` sees.  Of documents that share an id one counts.
    """
    spark = documents.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    sample = labelled_texts(documents, labels, label, id_column, text, max_labelled)
    sample = sample.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    size = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if min(size.get(0, 0), size.get(1, 0)) < FOLDS:
        return ToxicityClassifier(np.empty(0, np.uint64))
    toxic, in_toxic = _document_frequency(sample.where("label = 1"))
    other, in_other = _document_frequency(sample.where("label = 0"), np.array(sorted(toxic), np.uint64))
    texts_of = {stem: (own, in_other.get(stem, 0)) for stem, own in in_toxic.items()}
    chosen = choose_stems(toxic, other, size[1], size[0], texts_of=texts_of)
    if not len(chosen):
        return ToxicityClassifier(chosen)

    def compute(column: pa.Array) -> dict[str, np.ndarray]:
        counts, words = stem_counts(column, chosen)
        return {"counts": [row.tobytes() for row in np.minimum(counts, MOST_COUNTED).astype(np.uint8)], "words": words}

    rows = text_columns(sample, ["label"], "text", {"counts": "binary", "words": "long"}, compute).toPandas()
    rows = rows.sort_values(["label", "words", "counts"])
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint8).reshape(len(rows), len(chosen))
    x, y = features(counts, rows["words"].to_numpy()), rows["label"].to_numpy() == 1
    share = counts.sum(1) / np.maximum(rows["words"].to_numpy(), 1)
    severe = y & (share > np.median(share[y]))
    return ToxicityClassifier(chosen, ClassifierChain.fit(x, np.stack([severe, y], 1).astype(float)))


def judge_toxicity(documents: DataFrame, classifier: ToxicityClassifier, id_column: str = "doc_id", text: str = "text",
                   limit: float = TOXIC_PROBABILITY) -> DataFrame:
    """The id, ``toxic`` (its probability is at least ``limit``) and each category's
    probability for every document, repeated rows included.  A null text is an empty one."""

    def compute(column: pa.Array) -> dict[str, np.ndarray]:
        found = classifier.predict(column)
        return {"toxic": found[:, -1] >= limit} | {f"{name}_probability": found[:, i] for i, name in enumerate(CATEGORIES)}

    types = {"toxic": "boolean"} | {f"{name}_probability": "double" for name in CATEGORIES}
    return text_columns(documents, [id_column], text, types, compute)
