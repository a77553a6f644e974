"""Run array code over a text column, and gather bounded samples of labelled texts."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.text import text_slices

# Labelled rows that a model is fitted on, at most.
MAX_LABELLED = 20_000

ArrayCode = Callable[[pa.Array], dict[str, np.ndarray]]


_PACKAGE = Path(__file__).resolve().parent.parent


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package however the session was started.

    The package's source goes to every executor once, as ``--py-files`` would
    send it; a package that was itself sent that way is there already.
    """
    context = spark.sparkContext
    if not _PACKAGE.is_dir() or any(f"/{_PACKAGE.name}.zip" in str(f) for f in context.listFiles):
        return
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix=f"{_PACKAGE.name}-")), f"{_PACKAGE.name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(_PACKAGE.rglob("*.py")):
            out.write(source, source.relative_to(_PACKAGE.parent))
    context.addPyFile(archive)


def text_columns(frame: DataFrame, keep: list[str], text: str, types: dict[str, str], compute: ArrayCode) -> DataFrame:
    """Columns ``keep`` of every row with new columns that ``compute`` derives from
    its text.  ``types`` names the new columns and their types, in order."""
    ship_package(frame.sparkSession)
    position = keep.index(text) if text in keep else len(keep)
    source = frame.select(*[F.col(f"`{c}`") for c in keep], *[F.col(f"`{text}`")] * (text not in keep))
    schema = StructType(source.schema.fields[: len(keep)])
    for name, kind in types.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = compute(batch.column(position))
                columns = [*batch.columns[: len(keep)], *(pa.array(made[name]) for name in types)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)


def keep_rows(frame: DataFrame, text: str, decide: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, whose text ``decide`` marks true."""
    ship_package(frame.sparkSession)
    position = frame.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(decide(batch.column(position))))

    return frame.mapInArrow(run, frame.schema)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, id_column: str = "doc_id",
                   text: str = "text", max_rows: int = MAX_LABELLED) -> DataFrame:
    """Columns ``text`` and ``label`` (0 or 1) of at most ``max_rows`` labelled documents.

    The sample takes the smallest hashes of the id, so it is random but the
    same on every run.  Labels other than 0 and 1 and null ids don't count.
    Of documents that share an id, one counts.  The bound makes the labels small
    enough to broadcast, so only texts of the sample are shuffled, and each task
    sends one for an id at most.
    """
    key, value = F.col(f"`{id_column}`"), F.col(f"`{label}`").cast("int")
    chosen = (labels.where(value.isin(0, 1) & key.isNotNull())
              .select(key.alias("labelled id"), value.alias("label"))
              .orderBy(F.xxhash64("labelled id"), "labelled id", "label").limit(max_rows)
              .dropDuplicates(["labelled id"]))
    return (documents.select(key.alias("own id"), F.col(f"`{text}`").cast("string").alias("text"))
            .join(F.broadcast(chosen), F.col("own id") == F.col("labelled id"))
            .groupBy("labelled id", "label").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
            .select("text", "label"))


def word_counts(column: pa.Array) -> np.ndarray:
    """Words per text; none in a null or empty one."""
    return np.concatenate([np.empty(0, np.int64), *(texts.n_words for _, texts in text_slices(column))])
