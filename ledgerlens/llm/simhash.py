"""SimHash near-duplicates through a hierarchical index in Gray order.

A document's fingerprint has each bit that is set in over half the hashes of
its word shingles.  Documents whose fingerprints differ in few bits are near
copies, and so are those that a chain of near copies connects.

Finding close fingerprints takes two steps.  If two 64-bit fingerprints differ
in at most ``d`` bits and are cut into ``b > d`` blocks, at least ``b - d``
blocks are equal; sending each fingerprint to one unit of work for every
choice of ``b - d`` blocks therefore brings all close pairs together.  Within
a unit, fingerprints sorted by Gray rank have neighbours with many bits in
common.  Runs of neighbours become nodes that hold their shared bits once, and
a search adds up differences from the top and drops a whole node as soon as it
exceeds ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import array_components
from ledgerlens.llm.frames import ArrayCode, ship_package, text_columns
from ledgerlens.operators.components import connected_components
from ledgerlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# A unit of work gets this many fingerprints on average where they are random ...
UNIT_MEAN = 256
# ... and one that gets more than this is dealt out in pairs of smaller parts.
UNIT_LIMIT = 100_000

# Children of an index node, and pairs of query and node looked at together.
FANOUT = 8
SEARCH_PAIRS = 4_000_000

_BYTE_BITS = np.uint64(0x0101010101010101)
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the 64-bit hashes."""
    found = 0
    blocks = np.arange(0, len(hashes), 255)
    for bit in range(8 if len(hashes) else 0):
        # Eight counters in the bytes of each number; 255 hashes can't overflow them.
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _BYTE_BITS, blocks)
        counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        found |= sum(1 << (8 * i + bit) for i in range(8) if 2 * counts[i] > len(hashes))
    return found


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: A-Z in lower case, words joined by single spaces,
    shingles hashed by XXH64 with seed 42.  A text without words has zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    shingles = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    return majority_bits(np.array([digest(joined[a:b], 42) for a, b in shingles], np.uint64))


def _fingerprint_column(shingle_words: int) -> tuple[dict[str, str], ArrayCode]:
    def compute(column: pa.Array) -> dict[str, np.ndarray]:
        texts = column.cast(pa.large_binary())
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return {"fingerprint": found.view(np.int64)}

    return {"fingerprint": "long"}, compute


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The id and ``fingerprint`` (its 64 bits as a signed long) of every document."""
    return text_columns(documents, [id_column], text, *_fingerprint_column(shingle_words))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Fingerprints of many units, each a tree of runs in Gray order.

    Level 0 holds the fingerprints; a node above holds the bits on which its
    run agrees, less those that its parent holds for it.
    """

    def __init__(self, unit: np.ndarray, codes: np.ndarray):
        self.order = np.lexsort((gray_rank(codes), unit))
        unit, self.codes = unit[self.order], codes[self.order]
        shared, pattern = [np.full(len(codes), _FULL)], [self.codes]
        self.first: list[np.ndarray] = []  # of each node's children; one more entry than nodes
        parents = []
        while len(unit) > 1 and (unit[1:] == unit[:-1]).any() or not self.first:
            begins = np.flatnonzero(np.concatenate(([True], unit[1:] != unit[:-1])))
            place = np.arange(len(unit)) - np.repeat(begins, np.diff(np.append(begins, len(unit))))
            heads = np.flatnonzero(place % FANOUT == 0)
            ones = np.bitwise_and.reduceat(pattern[-1] & shared[-1], heads)
            zeros = np.bitwise_and.reduceat(~pattern[-1] & shared[-1], heads)
            self.first.append(np.append(heads, len(unit)))
            parents.append(np.repeat(np.arange(len(heads)), np.diff(self.first[-1])))
            pattern.append(ones)
            shared.append(ones | zeros)
            unit = unit[heads]
        self.pattern = pattern
        self.own = [bits & ~above[up] for bits, above, up in zip(shared, shared[1:], parents, strict=False)] + [shared[-1]]
        self.parents = parents
        # Each unit has a single node at the top.
        self.top = np.arange(len(codes))
        for up in parents:
            self.top = up[self.top]
        self.unit_size = np.bincount(self.top)[self.top] if len(codes) else self.top

    def _uniform(self, label: np.ndarray) -> list[np.ndarray]:
        """Per level and node, the component that all its fingerprints have, or -1."""
        levels = [label]
        for first in self.first:
            low = np.minimum.reduceat(levels[-1], first[:-1])
            high = np.maximum.reduceat(levels[-1], first[:-1])
            levels.append(np.where(low == high, low, -1))
        return levels

    def _search(self, queries: np.ndarray, label: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a fingerprint near it that have different components."""
        uniform = self._uniform(label)
        q, node, apart = queries, self.top[queries], np.zeros(len(queries), np.int64)
        for level in range(len(self.first), -1, -1):
            apart = apart + np.bitwise_count((self.codes[q] ^ self.pattern[level][node]) & self.own[level][node])
            open_ = (apart <= distance) & (uniform[level][node] != label[q])
            q, node, apart = q[open_], node[open_], apart[open_]
            if level:
                first = self.first[level - 1]
                n = first[node + 1] - first[node]
                child = np.repeat(first[node] - np.cumsum(n) + n, n) + np.arange(n.sum())
                q, node, apart = np.repeat(q, n), child, np.repeat(apart, n)
        return q, node

    def components(self, distance: int) -> np.ndarray:
        """For each fingerprint given, the index of one that stands for all it is connected to."""
        label = np.arange(len(self.codes))
        # Neighbours in Gray order are often near, which spares the search much of a large group.
        left = np.flatnonzero((self.top[1:] == self.top[:-1])
                              & (np.bitwise_count(self.codes[1:] ^ self.codes[:-1]) <= distance))
        label = array_components(label, left, left + 1)
        cuts = np.searchsorted(np.cumsum(self.unit_size), np.arange(0, self.unit_size.sum() + 1, SEARCH_PAIRS), "right")
        for begin, end in zip(cuts, np.append(cuts[1:], len(label)), strict=True):
            if begin < end:
                label = array_components(label, *self._search(np.arange(begin, end), label, distance))
        found = np.empty(len(label), np.int64)
        found[self.order] = self.order[label]
        return found


def _block_masks(blocks: int, distance: int) -> list[int]:
    """A mask for every choice of the blocks that are equal."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(block, blocks - distance)]


def _blocks_for(rows: int, distance: int) -> int:
    """The fewest blocks that leave ``UNIT_MEAN`` random fingerprints to a unit."""
    blocks = distance + 1
    while blocks < 64 and rows > UNIT_MEAN << (64 * (blocks - distance) // blocks) and comb(blocks + 1, distance) <= 500:
        blocks += 1
    return blocks


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(points: DataFrame, distance: int = MAX_DISTANCE, unit_limit: int = UNIT_LIMIT) -> DataFrame:
    """Links ``a``-``b`` that connect all ids whose fingerprints are near.

    ``points`` has distinct columns ``fingerprint`` and ``id``.  Not every near
    pair is listed, only as many as keep its ends connected: at most one per
    fingerprint and unit of work.  A unit above ``unit_limit`` is cut into parts, and
    every two parts meet in a unit of their own.
    """
    spark = points.sparkSession
    ship_package(spark)
    masks = _block_masks(_blocks_for(points.count(), distance), distance)
    units = points.select("id", "fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))) for i, mask in enumerate(masks)
    ])).alias("unit"))
    # At most rows / unit_limit units are large, so this table is small enough to broadcast.
    large = (units.groupBy(F.col("unit").alias("large unit")).count().where(F.col("count") > unit_limit)
             .select("large unit", F.ceil(F.col("count") / unit_limit).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    units = (units.join(F.broadcast(large), F.col("unit") == F.col("large unit"), "left")
             .withColumn("part", part)
             .withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0)))
                                            .otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))
             .select(F.when(F.col("parts").isNull(), F.col("unit"))
                     .otherwise(F.xxhash64("unit", F.least("part", "other"), F.greatest("part", "other"))).alias("unit"),
                     "fingerprint", "id"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit, codes, ids in _whole_units(batches):
            index = GrayIndex(unit, codes.view(np.uint64))
            root = index.components(distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(link, "a long, b long")


def _whole_units(batches: Iterator[pa.RecordBatch], rows: int = 200_000) -> Iterator[list[np.ndarray]]:
    """Columns of some ``rows`` rows at a time, never parting the rows of a unit."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if batch.num_rows:
            held.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            if sum(len(columns[0]) for columns in held) >= rows:
                whole = [np.concatenate(columns) for columns in zip(*held, strict=True)]
                cut = int(np.searchsorted(whole[0], whole[0][-1]))
                held = [[column[cut:] for column in whole]]
                if cut:
                    yield [column[:cut] for column in whole]
    if held:
        yield [np.concatenate(columns) for columns in zip(*held, strict=True)]


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    unit_limit: int = UNIT_LIMIT) -> DataFrame:
    """Every document's id, ``fingerprint`` as 16 hexadecimal digits and ``component_id``,
    the smallest id among the documents it is connected to, itself included.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows stay and share a component.  A document without an id links
    nothing and has no component.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    own = fingerprints(documents, id_column, text, shingle_words).toDF("id", "fingerprint").checkpoint()
    points = own.groupBy("fingerprint").agg(F.min("id").alias("id")).where("id IS NOT NULL").checkpoint()
    merged = connected_components(near_links(points, distance, unit_limit))
    named = points.join(merged, F.col("id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("code"), F.coalesce("component", "id").alias("component_id"))
    return own.join(named, F.col("fingerprint") == F.col("code"), "left").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of every group of near copies, with all its columns.

    Groups follow from fingerprints alone, so rows without an id or with one that other
    texts share are documents like any other.  Of a group the document with the smallest id stays
    (null last), and of several with that id the one whose text has the smallest hash.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    key = [F.col(f"`{id_column}`").alias("id"), F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("text hash")]
    read = documents.select(*key, F.col(f"`{text}`").alias("text"))
    own = text_columns(read, ["id", "text hash"], "text", *_fingerprint_column(shingle_words)).checkpoint()
    codes = own.select("fingerprint", F.col("fingerprint").alias("id")).distinct().checkpoint()
    merged = connected_components(near_links(codes, distance))
    document = F.struct(F.col("id").isNull().alias("none"), "id", "text hash")
    first = own.groupBy("fingerprint").agg(F.min(document).alias("first"))  # exact copies go before anything is joined
    stay = (first.join(merged, F.col("fingerprint") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "fingerprint").alias("group")).agg(F.min("first").alias("first"))
            .select(F.col("first.none").alias("stay none"), F.col("first.id").alias("stay id"), F.col("first.text hash").alias("stay hash")))
    # Ids that are null compare by a stand-in and their flag, so all keys are plain ones.
    none = key[0].isNull()
    one = documents.withColumns({"own none": none, "own id": F.coalesce(key[0], F.lit(0)), "own hash": key[1]}).dropDuplicates(
        ["own none", "own id", "own hash"])
    same = ((F.col("own none") == F.col("stay none")) & (F.col("own id") == F.coalesce("stay id", F.lit(0)))
            & (F.col("own hash") == F.col("stay hash")))
    return one.join(stay, same, "left_semi").drop("own none", "own id", "own hash")
