"""Best-fit packing of documents into training sequences of several lengths.

Documents are laid end to end in sequences that may have any of the permitted
lengths.  Each piece goes into the open sequence that it fills best; where none
has room, a new one is opened, of the length that costs least for each token that this piece
and those still to be placed would put there.  In the end every sequence is
cut down to the shortest length that holds its contents.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.byte_pairs import count_tokens
from ledgerlens.llm.frames import ship_package, text_columns, word_counts
from ledgerlens.session import ensure_checkpoint_dir

CAPACITIES = (1024, 2048, 4096, 8192)
# What a sequence costs besides its length.
SEQUENCE_COST = 16

# Pieces packed together; each shard leaves some sequences partly filled.
SHARD_PIECES = 20_000


class Remaining:
    """Pieces that are still to be placed, by length; bit ``n`` of ``present`` says whether there are any of length ``n``."""

    def __init__(self, lengths: list[int]):
        self.count = Counter(lengths)
        self.present = sum(1 << length for length in self.count)

    def remove(self, length: int) -> None:
        self.count[length] -= 1
        if not self.count[length]:
            self.present ^= 1 << length

    def filled(self, space: int) -> int:
        """How much of some space they would fill, always the longest that fits first."""
        left, below = space, space
        while fits := self.present & ((2 << min(left, below)) - 1):
            length = fits.bit_length() - 1
            left -= length * min(self.count[length], left // length)
            below = length - 1
        return space - left


def cheapest_capacity(length: int, remaining: Remaining, capacities: tuple[int, ...], sequence_cost: int) -> int:
    """The size at which a new sequence costs least for each token it would hold."""
    best = None
    for capacity in capacities:
        if capacity >= length:
            held = length + remaining.filled(capacity - length)
            final = next(c for c in capacities if c >= held)
            cost = (final + sequence_cost) / held, capacity
            best = cost if best is None else min(best, cost)
    return best[1]


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...], sequence_cost: int = SEQUENCE_COST) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, given in order.

    A piece that no open sequence has room for opens one of the size that is cheapest
    for it and the pieces after it.  Bit ``r`` of ``room`` says whether a sequence has ``r`` tokens
    left, so the tightest fit is the lowest bit from the piece's length up.
    """
    room, with_room = 0, {}
    left: list[int] = []
    size: list[int] = []
    where, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    remaining = Remaining(lengths.tolist())
    for i, length in enumerate(lengths.tolist()):
        remaining.remove(length)
        fits = room >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            at = with_room[space].pop()
            if not with_room[space]:
                room ^= 1 << space
        else:
            at, space = len(left), cheapest_capacity(length, remaining, capacities, sequence_cost)
            left.append(space)
            size.append(space)
        where[i], offset[i] = at, size[at] - space
        left[at] = space = space - length
        if space:
            with_room.setdefault(space, []).append(at)
            room |= 1 << space
    return where, offset


def pack(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES,
         sequence_cost: int = SEQUENCE_COST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset and final sequence length of every piece."""
    where, offset = best_fit(lengths, capacities, sequence_cost)
    sizes = np.array(capacities)
    final = sizes[np.searchsorted(sizes, np.bincount(where, lengths).astype(np.int64))]
    return where, offset, final[where]


def pack_lengths(items: DataFrame, capacities: tuple[int, ...] = CAPACITIES, sequence_cost: int = SEQUENCE_COST,
                 shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Pack rows of ``id`` and ``length`` (1 or more).

    Returns a row per piece: ``id``, ``start`` and ``length`` of the piece within
    its document, ``sequence_id``, ``capacity`` of that sequence and the piece's
    ``offset`` in it.  Only a document longer than the largest capacity has more
    than one piece.  Pieces are dealt to shards at random, so no id or length
    makes one large.
    """
    spark = items.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    capacities = tuple(sorted(set(capacities)))
    most = capacities[-1]
    last = F.floor((F.col("length") - 1) / most).cast("int")
    pieces = items.select("id", "length", F.explode(F.sequence(F.lit(0), last)).alias("piece")).select(
        "id", (F.col("piece").cast("long") * most).alias("start"),
        F.least(F.lit(most), F.col("length") - F.col("piece").cast("long") * most).alias("length"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    shards = -(-pieces.count() // shard_pieces) or 1

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "row"], ascending=[False, True])
        where, offset, capacity = pack(rows["length"].to_numpy(), capacities, sequence_cost)
        sequence = rows["shard"].to_numpy() * (1 << 32) + where
        return rows[["id", "start", "length"]].assign(sequence_id=sequence, capacity=capacity, offset=offset)

    kind = items.schema["id"].dataType.simpleString()
    return (pieces.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards))).groupBy("shard")
            .applyInPandas(fill, f"id {kind}, start long, length long, sequence_id long, capacity long, offset long"))


def pack_documents(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                   capacities: tuple[int, ...] = CAPACITIES, sequence_cost: int = SEQUENCE_COST,
                   tokenizer: str | None = None) -> DataFrame:
    """Pack documents by their number of tokens and one end mark each.

    ``tokenizer`` is the path of a tokenizer file that every worker can open; without
    one, words count.  See ``pack_lengths`` for the columns.  A null or empty text takes the
    place of its end mark; every repeated row is packed.
    """
    if tokenizer is None:
        sized = text_columns(documents, [id_column], text, {"length of text": "long"},
                             lambda column: {"length of text": word_counts(column) + 1}).toDF("id", "length")
    else:
        counted = count_tokens(documents, tokenizer, id_column=id_column, text=text)
        sized = counted.select(F.col(f"`{id_column}`").alias("id"), (F.col("n_tokens") + 1).alias("length"))
    return pack_lengths(sized, capacities, sequence_cost).withColumnRenamed("id", id_column)
