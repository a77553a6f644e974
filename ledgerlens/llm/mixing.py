"""Mix sources to target weights by fitting each source's word budget.

Each source gets a share of the mix by its weight, but no more than a few
copies of itself.  Whole copies come first.  What is left of the budget is
spent on single documents: they are counted by exact length, every length
gives its share, and a bounded knapsack over the counts that remain fits the
last words, exactly where some choice of documents can.  Which documents of a
length are taken follows from a seeded hash of their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import ship_package, text_columns, word_counts
from ledgerlens.llm.ordering import numbered
from ledgerlens.operators.common import checked_broadcast
from ledgerlens.session import ensure_checkpoint_dir, shared_dir

MAX_COPIES = 3
SEED = 17

# Words of a source's budget that the knapsack fits with documents of up to this length.
KNAPSACK_WORDS = 16_384
# Longer documents are fitted first, to so many times the length of the longest one.
LONG_FITTED = 8
# Different sums that the knapsack tells apart, at most.
KNAPSACK_SUMS = 1 << 20
# Documents of one source and length that are put in order together, about.
RANKED_TOGETHER = 2_000


def knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size to take so that they fill ``budget`` as far as possible.

    Every sum that some choice of the items so far adds up to is kept with the
    item that reached it first.  Counts are split into powers of two, so each
    item adds its size once to all sums.  Above ``KNAPSACK_SUMS``, one sum stands
    for others close to it.
    """
    taken = np.zeros(len(sizes), np.int64)
    if budget <= 0:
        return taken
    unit = 1 + budget // KNAPSACK_SUMS
    sums = np.full(budget // unit + 1, -1)
    first = np.zeros(len(sums), np.int32)
    sums[0] = 0
    items = [(0, 0)]  # index of the size, number of documents
    for i in np.flatnonzero((sizes > 0) & (sizes <= budget) & (counts > 0)):
        left, many = min(int(counts[i]), budget // int(sizes[i])), 1
        while left and sums[-1] < 0:
            many = min(many, left)
            more = sums[sums >= 0] + many * int(sizes[i])
            more = more[more <= budget]
            more = more[sums[more // unit] < 0]
            sums[more // unit] = more
            first[more // unit] = len(items)
            items.append((i, many))
            left, many = left - many, 2 * many
    total = int(sums.max())
    while total:
        i, many = items[first[total // unit]]
        taken[i] += many
        total -= many * int(sizes[i])
    return taken


def _fill(sizes: np.ndarray, counts: np.ndarray, budget: int, fitted: int) -> np.ndarray:
    """How many documents of each length to take for ``budget`` words in all.

    All but the last ``fitted`` words are spread over the lengths in proportion
    to the words they hold, longest first, each passing on what it can't fill.
    """
    words = int((sizes * counts).sum())
    if words <= budget:
        return counts.copy()
    taken = np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    spread = budget - min(budget, fitted)
    held = used = 0
    for i in order:
        if sizes[i] > 0 and spread:
            held += int(sizes[i] * counts[i])
            taken[i] = min(int(counts[i]), max(0, (spread * held // words - used) // int(sizes[i])))
            used += int(taken[i] * sizes[i])
    taken[order] += knapsack(sizes[order], (counts - taken)[order], budget - used)
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for ``budget`` words in all.

    Long documents come first, as only shorter ones can fill the gaps they
    leave.  They get their share of the budget, or more where all shorter
    documents together can't fill the rest.
    """
    taken = np.zeros(len(sizes), np.int64)
    long = sizes > KNAPSACK_WORDS
    if long.any():
        words, longest = sizes * counts, int(sizes[long].max())
        share = budget * int(words[long].sum()) // int(words.sum())
        for most in (share, min(budget, share + longest)):
            taken[long] = _fill(sizes[long], counts[long], most, LONG_FITTED * longest)
            if budget - int((sizes * taken).sum()) <= int(words[~long].sum()):
                break
    left = budget - int((sizes * taken).sum())
    taken[~long] = _fill(sizes[~long], counts[~long], left, KNAPSACK_WORDS)
    return taken


def source_targets(totals: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target``, each source's words in the mix, to ``source``, ``source_size`` and ``weight``.

    The mix is as large as all sources together.  Sources share it by weight;
    what one can't use within ``max_copies`` of itself the others share again.
    """
    most = F.col("source_size") * max_copies
    full: Column = F.lit(False)
    before, rate = -1, 0.0
    while True:
        row = totals.agg(F.sum("source_size"), F.sum(F.when(full, most).otherwise(0)),
                         F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.count(F.when(full, 1))).first()
        if row[3] == before or not row[2]:
            return totals.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(rate)))
        before, rate = row[3], (row[0] - row[1]) / row[2]
        full = most <= F.col("weight") * F.lit(rate)


def _placed(sized: DataFrame, often: DataFrame, seed: int) -> DataFrame:
    """Add ``place``, a random number from 0 to 2**62, to rows with an ``id`` and a ``number`` of their own.

    It depends on the id, and among rows that share one on their numbers in its lowest
    bits.  Rows with an id that very many share (``often``) are spread by their numbers alone.
    """
    low = F.lit((1 << 24) - 1)
    of_id = F.xxhash64(F.lit(seed), F.col("id").cast("string"))
    of_row = F.xxhash64(F.lit(seed), "number")
    place = F.when(F.col("shared").isNotNull(), of_row).otherwise(of_id.bitwiseAND(F.bitwise_not(low)).bitwiseOR(of_row.bitwiseAND(low)))
    return (sized.join(often, F.col("id").eqNullSafe(F.col("often id")), "left")
            .withColumn("place", F.shiftrightunsigned(place, 2)).drop("often id", "shared"))


def _sized(documents: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Documents with ``id``, ``source``, ``number`` and ``text`` with their size and place, without the text; and the ids that very many share."""
    sized = text_columns(documents, ["id", "source", "number"], "text", {"size": "long"},
                         lambda column: {"size": word_counts(column)}).checkpoint()
    often = sized.groupBy(F.col("id").alias("often id")).agg(F.count(F.lit(1)).alias("shared"))
    often = checked_broadcast(often.where(F.col("shared") > RANKED_TOGETHER).checkpoint())
    return _placed(sized, often, seed), often


def plan_mix(sized: DataFrame, max_copies: int = MAX_COPIES) -> tuple[DataFrame, DataFrame]:
    """Targets per source, and per source and size how often each document is taken.

    ``sized`` has ``source``, ``size`` and ``place`` of every document.  Sources in
    order of their names, null last, weigh 1, 2, 3 and so on in turn.  In the
    second table a document is taken ``copies`` times, and once more if its
    place is at most ``last_place``.
    """
    ship_package(sized.sparkSession)
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("documents")).checkpoint()
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    totals = numbered(totals, [F.asc_nulls_last("source")]).select(
        "source", "source_size", (F.col("position") % 3 + 1).alias("weight")).checkpoint()
    targets = source_targets(totals, max_copies).checkpoint()

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        sizes, counts = rows["size"].to_numpy(), rows["documents"].to_numpy()
        left, taken = round(rows["target"].iloc[0]), np.zeros(len(rows), np.int64)
        # A further copy only where the documents can't fill the budget at one copy less.
        for _ in range(max_copies):
            more = counts if (sizes * counts).sum() <= left else fit_budget(sizes, counts, left)
            taken += more
            left -= int((sizes * more).sum())
        return rows[["source", "size", "documents"]].assign(copies=taken // counts, extra=taken % counts)

    same_source = F.col("source").eqNullSafe(F.col("of"))
    fitted = (counts.join(checked_broadcast(targets.withColumnRenamed("source", "of")), same_source).drop("of")
              .groupBy("source").applyInPandas(fit, "source string, size long, documents long, copies long, extra long")
              .checkpoint())

    # Find the place of the last document taken of each length.  Many of one
    # length are first counted by ranges of places, and only the range that
    # holds the last one is put in order.
    key = ["source", "size"]
    some = fitted.where("extra > 0").select(
        F.struct(F.col("source").isNull().alias("none"), *key).alias("group"), "extra",
        F.ceil(F.col("documents") / RANKED_TOGETHER).cast("long").alias("ranges"))
    grouped = sized.select(F.struct(F.col("source").isNull().alias("none"), *key).alias("of"), "place")
    match = (F.col("of.none") == F.col("group.none")) & F.col("of.source").eqNullSafe(F.col("group.source")) & (
        F.col("of.size") == F.col("group.size"))
    places = grouped.join(some, match).select(
        "group", "extra", "place", F.shiftright(F.shiftright("place", 31) * F.col("ranges"), 31).alias("range"))
    upto = Window.partitionBy("group").orderBy("range")
    ranges = (places.groupBy("group", "extra", "range").count()
              .withColumn("rank", F.col("extra") - F.sum("count").over(upto) + F.col("count"))
              .where("rank > 0 AND rank <= count").select("group", "range", "rank"))
    ranked = F.row_number().over(Window.partitionBy("group").orderBy("place"))
    last = (places.join(ranges, ["group", "range"]).withColumn("own", ranked).where("own = rank")
            .select(F.col("group.source").alias("of"), F.col("group.size").alias("length"), F.col("place").alias("found")))
    plan = fitted.join(last, same_source & (F.col("size") == F.col("length")), "left").select(
        "source", "size", "copies",
        F.coalesce("found", F.lit(-1)).alias("last_place"))
    return targets, plan.checkpoint()


def _with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, how often the mix takes each document."""
    plan = plan.select(F.col("source").alias("of"), F.col("size").alias("length"), F.col("copies").alias("whole"), "last_place")
    match = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))
    once_more = (F.col("place") <= F.col("last_place")).cast("long")
    return (sized.join(checked_broadcast(plan), match)
            .withColumn("copies", F.when(F.col("size") > 0, F.col("whole") + once_more).otherwise(0))
            .drop("of", "length", "whole", "last_place"))


def mix_report(documents: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
               max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """What the mix takes of every document.

    Returns the id, ``size`` (words; 0 for a null text), ``source_size``, ``target``
    and ``taken`` (words, repeats counted).  Documents without words are never
    taken.  Rows that share an id are documents of their own; which of them are taken can
    depend on how the input is partitioned.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    read = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{source}`").cast("string").alias("source"),
                            F.monotonically_increasing_id().alias("number"), F.col(f"`{text}`").alias("text"))
    sized, _ = _sized(read, seed)
    targets, plan = plan_mix(sized, max_copies)
    targets = targets.withColumnRenamed("source", "of")
    return (_with_copies(sized, plan).join(checked_broadcast(targets), F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_column), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mix_documents(documents: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
                  max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """The mix itself: documents with all their columns, repeated as often as they are taken.

    Documents are read twice, so they are first stored with a number for each row.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    stored = shared_dir(spark, "mixed_documents")
    documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                     F.monotonically_increasing_id().alias("number")).write.parquet(stored)
    packed = spark.read.parquet(stored).select(
        "row", "number", F.col("row").getField(id_column).alias("id"), F.col("row").getField(source).cast("string").alias("source"),
        F.col("row").getField(text).alias("text"))
    sized, often = _sized(packed, seed)
    _, plan = plan_mix(sized, max_copies)
    whole = text_columns(packed, ["row", "id", "source", "number"], "text", {"size": "long"}, lambda column: {"size": word_counts(column)})
    taken = _with_copies(_placed(whole, often, seed), plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
