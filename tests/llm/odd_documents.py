"""Documents with every kind of odd row, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Extra columns are named like those that operators add.
DOCUMENTS = ("doc_id long, text string, lang string, source string, size long, label int, fingerprint string, "
             "component_id long, row string, place long, copies long, score double, shard long")
LABELS = "doc_id long, quality int, toxic int, text string"


def prose(seed: int, words: int = 120) -> str:
    """Made-up sentences; few words repeat in the same order."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ta", "re", "mi", "lo", "sen", "dor", "ka", "pu", "é"]) for _ in range(rng.randint(1, 4)))
    return " ".join(word() + rng.choice(["", "", "", ",", ".\n"]) for _ in range(words))


def texts() -> list[str | None]:
    junk = [" ".join(w + "***" for w in prose(900 + i).split()) for i in range(12)]
    good = [prose(i, 60 + 7 * i) for i in range(40)]
    copies = [good[3]] * 5 + [good[4] + " addendum"]
    return [None, "", "  \n\t ", "one", "same same same " * 40, "x" * 5000, prose(7, 9000), *good, *copies, *junk]


def documents(spark: SparkSession) -> DataFrame:
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}") for i, t in enumerate(texts())]
    rows += [rows[9], rows[9]]  # repeated rows
    return spark.createDataFrame([(*row, 1, 2, "f", 3, "r", 4, 5, 0.5, 6) for row in rows], DOCUMENTS)


def labels(spark: SparkSession) -> DataFrame:
    rows = [(i, None if i == 8 else int("***" not in t), int(i % 4 == 0), "extra")
            for i, t in enumerate(texts()) if t and len(t.split()) > 50]
    return spark.createDataFrame([*rows, (None, 1, 1, None), (99999, 0, 1, None), rows[2]], LABELS)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS)
