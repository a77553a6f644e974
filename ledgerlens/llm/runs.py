"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of words in which every word equals the one ``period``
words before it, and which can't be extended.  Every run starts a Lyndon word
of its period's length somewhere, in one of two orders of the words, and it is the
longest one there.  So the longest Lyndon word at every position gives the
candidates, and how far its period goes on to the right and to the left tell
suffix trees of the words and of their reversal.

A run of four periods or more has, after its first period, only words that were
seen at most a period before.  Stretches that hold no such words are passed over, which
leaves most texts without a tree to build.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ledgerlens.llm.frames import ship_package
from ledgerlens.llm.suffix_tree import CommonPrefixes
from ledgerlens.llm.text import Texts, mix, text_slices

# A run has so many words at least, and repeats its period so many times.
LEAST_WORDS = 6
LEAST_PERIODS = 4

RUNS_TYPE = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each position the next one with a smaller rank, or the end."""
    found, waiting = np.full(len(rank), len(rank)), []
    for at, own in enumerate(rank):
        while waiting and rank[waiting[-1]] > own:
            found[waiting.pop()] = at
        waiting.append(at)
    return found


def all_runs(numbers: np.ndarray) -> np.ndarray:
    """Start, length and period of every run that holds its period twice, by start and period."""
    size = len(numbers)
    ahead, behind = CommonPrefixes(numbers), CommonPrefixes(numbers[::-1])
    rank, at = ahead.rank, np.arange(size)
    candidates = []
    # The end of the text is smaller than every word in the first order, and larger in the second.
    for order, ends_word in ((rank[:size], True), (-rank[:size], False)):
        end = _next_smaller(order.tolist())
        own = at if ends_word else at[end < size]
        candidates.append(np.stack([own, end[own]]))
    start, end = np.concatenate(candidates, axis=1)
    period = end - start
    more = np.where(end < size, ahead(start, np.minimum(end, size)), 0)
    # The word before position i is at size - i in the reversal.
    before = np.where(start > 0, behind(size - start, size - end), 0)
    start, length = start - before, before + period + more
    own = length >= 2 * period
    return np.unique(np.stack([start, period, length], 1)[own], axis=0)[:, [0, 2, 1]]


def _possible(words: np.ndarray, text_of_word: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words, apart from each other, outside of which no run of ``LEAST_PERIODS`` lies."""
    key = mix(words ^ mix(text_of_word.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order[1:]] == key[order[:-1]]) + 1
    at, gap = order[again], order[again] - order[again - 1]
    sort = np.argsort(at)
    at, gap = at[sort], gap[sort]
    while len(at):
        # Neighbouring words of one text that were seen before, and the longest period they allow.
        heads = np.flatnonzero(np.concatenate(([True], (np.diff(at) > 1) | (np.diff(text_of_word[at]) > 0))))
        size = np.diff(np.append(heads, len(at)))
        longest = size // (LEAST_PERIODS - 1)
        longest[size + longest < LEAST_WORDS] = 0
        keep = gap <= np.repeat(longest, size)
        if keep.all():
            found: list[tuple[int, int]] = []
            starts = np.maximum(at[heads] - longest, first[text_of_word[at[heads]]])
            for start, end in zip(starts.tolist(), (at[heads] + size).tolist(), strict=True):
                if found and start < found[-1][1]:
                    start, _ = found.pop()
                found.append((start, end))
            return found
        at, gap = at[keep], gap[keep]
    return []


def find_runs(texts: Texts) -> dict[int, np.ndarray]:
    """Start, length and period of every run of each text that has one, by start and period.

    Only runs of ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods or more count.
    """
    found: dict[int, list[np.ndarray]] = {}
    for start, end in _possible(texts.word_hashes, texts.text_of_word, texts.first):
        runs = all_runs(np.unique(texts.word_hashes[start:end], return_inverse=True)[1])
        runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
        text = int(texts.text_of_word[start])
        runs[:, 0] += start - texts.first[text]
        if len(runs):
            found.setdefault(text, []).append(runs)
    return {text: np.concatenate(runs) for text, runs in found.items()}


def _collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run repeats: of each run only the first period stays."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _judge(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    column = column.cast(pa.large_binary()).fill_null(b"")
    sizes, rows, texts_out = np.zeros(len(column) + 1, np.int64), [np.empty((0, 3), np.int64)], []
    for span, texts in text_slices(column):
        runs = find_runs(texts)
        for i, text in enumerate(column[span]):
            words = text.as_py().split()  # splits bytes at ASCII white space
            if i in runs:
                sizes[span.start + i + 1] = len(runs[i])
                rows.append(runs[i])
                words = _collapsed(words, runs[i])
            texts_out.append(b" ".join(words))
    every = np.concatenate(rows)
    structs = pa.StructArray.from_arrays([pa.array(every[:, i]) for i in range(3)], names=["start", "length", "period"])
    return (pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), structs),
            pa.array(texts_out, pa.binary()).cast(pa.string()))


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``id_column``, ``runs`` and ``collapsed`` for every row, repeated ones included.

    ``runs`` has the first word's number (from 0), the number of words and the period
    of each run, ordered by start and period.  ``collapsed`` has the words, joined by
    one space, without what runs repeat.  A null text has no words.
    """
    ship_package(documents.sparkSession)
    source = documents.select(F.col(f"`{id_column}`"), F.col(f"`{text}`").cast("string"))
    schema = StructType(source.schema.fields[:1]).add("runs", RUNS_TYPE).add("collapsed", "string")

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *_judge(batch.column(1))], names=schema.names)

    return source.mapInArrow(run, schema)


def run_report(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row the number of runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run has most words; of equals, the first and then that of the shortest period.
    ``exponent_milli`` tells how often it holds its period, in thousandths.  Without a run its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")
    found = collapse_runs(documents, id_column, text).select("*", longest.alias("longest"), F.size("runs").cast("long").alias("n_runs"))
    period = -F.col("longest.shorter")
    return found.select(
        F.col(f"`{id_column}`"), "n_runs", (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        period.alias("period"), F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.concat(listed, F.when(F.col("n_runs") > 0, "\n").otherwise("")).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
