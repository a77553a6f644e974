"""Interpolated modified Kneser-Ney language model over sequences of three words.

Counting, merging and scoring are spread over Spark tasks.  Tasks count words,
word pairs and triples of their texts and send sorted blocks to the shards that own
the hashes; a shard adds them up and stores one sorted array in the shared
folder.  These are then joined to a few large ones, since every look-up visits each file.
Scoring tasks map these into memory, so a worker holds only the pages it reads,
however large the model is.

Texts are sequences of words in lower case (A-Z) that end in an end mark.  The
first word follows an end mark, and that a start mark.  A triple is a pair of
overlapping pairs, so it is stored by their places as a pair is by its words'.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.arrays import (
    HashArray,
    add_up,
    file_system,
    pack_counts,
    pack_sorted,
    unpack_counts,
    unpack_sorted,
)
from ledgerlens.llm.frames import ship_package, text_columns
from ledgerlens.llm.text import Texts, mix, text_slices, unmix
from ledgerlens.session import shared_dir

END = mix(np.array([0x656E64], np.uint64))[0]

# Distinct entries that a task gathers before it sends them, and that a shard should own.
HELD_ENTRIES = 4_000_000
SHARD_ENTRIES = 2_000_000
# Blocks for shards that a task packs at a time.
SENT_BLOCKS = 8
# Files of an array that is looked up, unless they would hold more entries than this.
FILES = 16
FILE_ENTRIES = 1 << 28

_BLOCK = "shard long, hashes binary, counts binary"
_WORD_BITS = np.uint64(32)
# The pair of the start mark, which no word has the place of, and the end mark.
_START = np.uint64(0xFFFFFFFF)
# What is told about a link is its entry's place times this, and which column of ``links`` it counts in.
_KINDS = 8


def tokens(texts: Texts) -> np.ndarray:
    """Hashes of all words of consecutive texts, with an end mark after each text."""
    found = np.full(len(texts.starts) + len(texts), END)
    found[np.arange(len(texts.starts)) + texts.text_of_word] = texts.word_hashes
    return found


def _after(sequence: np.ndarray, first: int) -> np.ndarray:
    return np.concatenate((np.array([first], sequence.dtype), sequence[:-1]))


def discounts(times: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many entries
    have counts 1 to 4.  Half the count where there are too few to tell."""
    n1, n2, n3, n4 = (float(n) for n in times[:4])
    found = np.array([0, 0.5, 1, 1.5])
    if n1 and n2 and n3:
        y = n1 / (n1 + 2 * n2)
        exact = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
        found = np.where((exact > 0) & (exact < [1, 1, 2, 3]), exact, found)
    return found


def _blocks(keys: np.ndarray, counts: np.ndarray, owner: np.ndarray) -> Iterator[dict]:
    """Blocks for the shards that own ``keys``; keys ascend within each."""
    if not len(keys):
        return
    order = np.argsort(owner, kind="stable")
    heads = np.flatnonzero(np.diff(owner[order], prepend=-1))
    for begin, end in zip(heads, np.append(heads[1:], len(order)), strict=True):
        own = order[begin:end]
        yield {"shard": int(owner[own[0]]), "hashes": pack_sorted(keys[own]), "counts": pack_counts(counts[own])}


def _count(documents: DataFrame, text: str, keys_of: Callable[[Texts], np.ndarray],
           owner_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Count the keys of all texts, added up within each task as far as they fit."""
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0

        def sent() -> Iterator[pa.RecordBatch]:
            keys, counts = (np.concatenate(part) for part in zip(*held, strict=True))
            held.clear()  # before memory is taken for sorting
            keys, counts = add_up(keys, counts)
            blocks = _blocks(keys, counts, owner_of(keys))
            while some := list(islice(blocks, SENT_BLOCKS)):
                yield pa.RecordBatch.from_pylist(some, _block_schema())

        for batch in batches:
            for _, texts in text_slices(batch.column(0), lower=True):
                held.append(np.unique(keys_of(texts), return_counts=True))
                size += len(held[-1][0])
                if size >= HELD_ENTRIES:
                    yield from sent()
                    size = 0
        if held:
            yield from sent()

    return documents.select(text).mapInArrow(run, _BLOCK)


def _block_schema() -> pa.Schema:
    return pa.schema([("shard", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary())])


def _merged(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes = [unpack_sorted(b.as_py()) for b in blocks["hashes"]]
    return add_up(np.concatenate(hashes), np.concatenate([unpack_counts(b.as_py()) for b in blocks["counts"]]))


def _shards(entries: int, most: int) -> int:
    """The power of two of shards that keeps each of them to ``most`` entries."""
    return 1 << max(0, -(-entries // most) - 1).bit_length()


@dataclass
class KneserNey:
    """A fitted model.

    ``words``, ``pairs`` and ``triples`` have the table ``count``.  The first two also have
    ``links``: how many different words come before an entry, and how many come after
    it once, twice and more often.  For words these are told by how many different words
    come before the pair, and a last column has the sum of that.  ``word_times`` has how
    many words follow one, two or more different words.
    """

    words: HashArray
    pairs: HashArray
    triples: HashArray
    train_tokens: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_times: np.ndarray

    def score(self, texts: Texts) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probabilities by word counts and by the model."""
        sequence = np.concatenate(([END], tokens(texts)))
        # What depends on a single word or pair is worked out once for all its occurrences.
        word, place, count, links = self.words.find_distinct(sequence, count=1, links=5)
        kinds = int(self.words.begins[-1]) + 1  # of words, with the unknown one
        count = count[:, 0]
        base = np.log10((count + 0.5) / (self.train_tokens + 0.5 * kinds))

        # Words alone: by how many words they follow; the discount is shared by all words.
        pair_kinds = max(int(self.pairs.begins[-1]) - 1, 0)  # without the start
        before = links[:, 0]
        spare = self.word_discounts[1:] @ self.word_times / pair_kinds if pair_kinds else 1.0
        alone = (before - self.word_discounts[np.minimum(before, 3)]) / max(pair_kinds, 1) + spare / kinds
        after_total = np.maximum(links[:, 4], 1)
        after_spare = np.where(place >= 0, links[:, 1:4] @ self.pair_discounts[1:] / after_total, 1.0)
        place, last, word = place[word], word[:-1], word[1:]

        # After a known word: by how many words the pair follows; the discount is shared as words alone are.
        own, pair, times, pair_links = self.pairs.find_distinct(mix(with_start(place, self.words)), count=1, links=4)
        total = np.maximum(times[:, 0], 1)
        pair_spare = pair_links[:, 1:] @ self.triple_discounts[1:] / total
        pair = pair[own]
        pair[:-1][(place[:-1] < 0) | (place[1:] < 0)] = -1
        before = np.where(pair[:-1] >= 0, pair_links[own[:-1], 0], 0)
        after_word = (before - self.pair_discounts[np.minimum(before, 3)]) / after_total[last] + after_spare[last] * alone[word]

        # After a known pair: by the triple's count; the discount is shared as words after one word are.
        context = contexts(texts)
        left, right = pair[context], pair[:-1]
        triple = np.zeros(len(right), np.int64)
        known = np.flatnonzero((left >= 0) & (right >= 0))
        triple[known] = self.triples.find(mix(pair_codes(left[known], right[known])), count=1)[1][:, 0]
        context = own[context]
        spare = np.where(left >= 0, pair_spare[context], 1.0)
        total = np.where(left >= 0, total[context], 1)
        score = np.log10((triple - self.triple_discounts[np.minimum(triple, 3)]) / total + spare * after_word)

        begins = texts.first[:-1] + np.arange(len(texts))
        return {
            "n_tokens": texts.n_words + 1,
            "n_known": np.add.reduceat((count > 0)[word].astype(np.int64), begins),
            "base_score": np.add.reduceat(base[word], begins),
            "score": np.add.reduceat(score, begins),
        }


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.uint64) << _WORD_BITS) | right.astype(np.uint64)


def _halves(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (codes >> _WORD_BITS).astype(np.int64), (codes & np.uint64(0xFFFFFFFF)).astype(np.int64)


def with_start(place: np.ndarray, words: HashArray) -> np.ndarray:
    """Codes of the pairs of consecutive words, and last that of the start and end marks."""
    end, = words.find(np.array([END]))
    return np.append(pair_codes(place[:-1], place[1:]), pair_codes(np.array([_START]), end))


def contexts(texts: Texts) -> np.ndarray:
    """Which pair comes before each token: the one that ends there, or the start (the last) for a text's first token."""
    size = len(texts.starts) + len(texts)
    found = np.arange(-1, size - 1)
    found[texts.first[:-1] + np.arange(len(texts))] = size
    return found


def _links(left: np.ndarray, right: np.ndarray, count: np.ndarray, of: HashArray, totals: bool = False) -> list[dict]:
    """Tell the shards of ``of`` how many links each entry begins and ends."""
    kinds = [(right, 0, np.ones_like(count)), (left, np.minimum(count, 3), np.ones_like(count)), *[(left, 4, count)] * totals]
    keys, many = add_up(np.concatenate([places * _KINDS + kind for places, kind, _ in kinds]),
                        np.concatenate([own for *_, own in kinds]))
    return list(_blocks(keys.astype(np.uint64), many, np.searchsorted(of.begins, keys // _KINDS, "right") - 1))


def _added_links(blocks: pa.Table, of: HashArray, shard: int, kinds: int) -> np.ndarray:
    links = np.zeros((of.sizes[shard], kinds), np.int64)
    for row in blocks.to_pylist():
        places, kind = np.divmod(unpack_sorted(row["hashes"]).astype(np.int64), _KINDS)
        links[places - of.begins[shard], kind] += unpack_counts(row["counts"])
    return links


def _times(count: np.ndarray) -> np.ndarray:
    """How many entries there are, and how many have counts 1 to 4."""
    return np.array([len(count), *np.bincount(np.minimum(count, 5), minlength=6)[1:5]])


def _fit_words(documents: DataFrame, text: str, folder: str) -> tuple[HashArray, int]:
    """Count words; the hash's top bits choose one of about as many shards as the input has parts."""
    shards = 1 << max(0, documents.rdd.getNumPartitions() - 1).bit_length()

    def store(blocks: pa.Table) -> pa.Table:
        shard = blocks["shard"][0].as_py()
        hashes, count = _merged(blocks)
        HashArray.store(folder, shard, shards, hashes=hashes, count=count)
        return pa.table({"shard": [shard], "size": [len(hashes)], "total": [int(count.sum())]})

    rows = (_count(documents, text, tokens, lambda keys: HashArray.shard_of(keys, shards))
            .groupBy("shard").applyInArrow(store, "shard long, size long, total long").collect())
    sizes = {row.shard: row.size for row in rows}
    words = HashArray(folder, [sizes.get(shard, 0) for shard in range(shards)])
    if words.begins[-1] >> 32:
        raise ValueError(f"{words.begins[-1]} different words; a model holds 2**32")
    return words, sum(row.total for row in rows)


def _join(spark: SparkSession, shards: HashArray, folder: str, *tables: str, hashes: bool = True) -> HashArray:
    """Join the shards' files to a few in another folder, and return what reads these."""
    files = min(len(shards.sizes), max(FILES, _shards(int(shards.begins[-1]), FILE_ENTRIES)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                if hashes:
                    shards.join_hashes(folder, file, files)
                for name in tables:
                    shards.join_table(folder, file, files, name)
            yield batch.rename_columns(["file"])

    # Not foreach(), which would start Python workers beside those that count.
    spark.range(0, files, 1, files).mapInArrow(join, "file long").collect()
    return HashArray(folder, np.add.reduceat(shards.sizes, np.arange(0, len(shards.sizes), len(shards.sizes) // files)).tolist())


def fit_kneser_ney(documents: DataFrame, text: str = "text") -> KneserNey:
    """Count all given texts; null texts are empty ones, and repeated rows count each time.

    There may be up to 2**32 different words, and as many different pairs; more end the fit with an error.
    Without any text every word is unknown and has probability 1.
    """
    # Counts are stored as they are found, so what a job shuffled may go when it ends.
    cleanup, spark = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", documents.sparkSession
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")
    try:
        return _fit(documents, text)
    finally:
        spark.conf.set(cleanup, before)


def _fit(documents: DataFrame, text: str) -> KneserNey:
    spark = documents.sparkSession
    folder = shared_dir(spark, "kneser_ney")

    def joined(name: str, parts: HashArray, *tables: str, hashes: bool = True) -> HashArray:
        found = _join(spark, parts, f"{folder}/{name}", *tables, hashes=hashes)
        system, path = file_system(f"{folder}/shards/{name}")
        system.delete_dir_contents(path, missing_dir_ok=True)
        return found

    word_shards, total = _fit_words(documents, text, f"{folder}/shards/words")
    words = joined("words", word_shards, "count")
    shards = _shards(total, SHARD_ENTRIES)

    def codes_of(texts: Texts) -> np.ndarray:
        place, = words.find(np.concatenate(([END], tokens(texts))))
        return with_start(place, words)

    def pairs_of(texts: Texts) -> np.ndarray:
        codes = codes_of(texts)
        return np.concatenate((codes, np.repeat(codes[-1:], len(texts) - 1)))  # a start for each text

    def store_counts(name: str, blocks: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
        shard = blocks["shard"][0].as_py()
        codes, count = _merged(blocks)
        hashes = mix(codes)
        order = np.argsort(hashes)
        HashArray.store(f"{folder}/shards/{name}", shard, shards, hashes=hashes[order], count=count[order])
        return shard, codes, count

    def store_pairs(blocks: pa.Table) -> pa.Table:
        shard, codes, _ = store_counts("pairs", blocks)
        return pa.table({"shard": [shard], "size": [len(codes)]})

    def owner_of(codes: np.ndarray) -> np.ndarray:
        return HashArray.shard_of(mix(codes), shards)

    stored = _count(documents, text, pairs_of, owner_of).groupBy("shard").applyInArrow(store_pairs, "shard long, size long")
    sizes = {row.shard: row.size for row in stored.collect()}
    pair_shards = HashArray(f"{folder}/shards/pairs", [sizes.get(shard, 0) for shard in range(shards)])
    if pair_shards.begins[-1] >> 32:
        raise ValueError(f"{pair_shards.begins[-1]} different word pairs; a model holds 2**32")
    pairs = joined("pairs", pair_shards, "count")

    def triples_of(texts: Texts) -> np.ndarray:
        place, = pairs.find(mix(codes_of(texts)))
        return pair_codes(place[contexts(texts)], place[:-1])

    def store_triples(blocks: pa.Table) -> pa.Table:
        """Store a shard's triples, and tell the pairs' shards about them."""
        shard, codes, count = store_counts("triples", blocks)
        left, right = _halves(codes)
        times = {"shard": -1 - 2 * shard, "hashes": b"", "counts": pack_counts(_times(count))}
        return pa.Table.from_pylist([times, *_links(left, right, count, pair_shards)], _block_schema())

    def link_pairs(blocks: pa.Table) -> pa.Table:
        """Add up what is told about a shard of pairs, and tell the words' shards; pass on sizes."""
        shard = blocks["shard"][0].as_py()
        if shard < 0:
            return blocks
        links = _added_links(blocks, pair_shards, shard, 4)
        HashArray.store(pair_shards.folder, shard, shards, links=links)
        follows = links[:, 0] > 0  # all but the start
        left, right = _halves(unmix(pairs.hashes_between(*pair_shards.begins[shard: shard + 2])[follows]))
        count = links[follows, 0]
        times = {"shard": -2 - 2 * shard, "hashes": b"", "counts": pack_counts(_times(count))}
        return pa.Table.from_pylist([times, *_links(left, right, count, word_shards, totals=True)], _block_schema())

    def link_words(blocks: pa.Table) -> pa.Table:
        """Add up what is told about a shard of words; pass on sizes."""
        shard = blocks["shard"][0].as_py()
        if shard < 0:
            times = unpack_counts(blocks["counts"][0].as_py())
        else:
            links = _added_links(blocks, word_shards, shard, 5)
            HashArray.store(word_shards.folder, shard, len(word_shards.sizes), links=links)
            times = np.bincount(np.minimum(links[:, 0], 5), minlength=6)[1:]
        return pa.table({"shard": [shard], "times": [times.tolist()]})

    rows = (_count(documents, text, triples_of, owner_of)
            .groupBy("shard").applyInArrow(store_triples, _BLOCK)
            .groupBy("shard").applyInArrow(link_pairs, _BLOCK)
            .groupBy("shard").applyInArrow(link_words, "shard long, times array<long>").collect())
    times = {row.shard: np.array(row.times) for row in rows}
    none = np.zeros(5, np.int64)
    of_triples, of_pairs = ([times.get(first - 2 * shard, none) for shard in range(shards)] for first in (-1, -2))
    of_words = sum((own for shard, own in times.items() if shard >= 0), none)
    triples = joined("triples", HashArray(f"{folder}/shards/triples", [int(own[0]) for own in of_triples]), "count")
    joined("pairs", pair_shards, "links", hashes=False)
    joined("words", word_shards, "links", hashes=False)
    return KneserNey(words, pairs, triples, total,
                     discounts(sum(of_triples)[1:]), discounts(sum(of_pairs)[1:]), discounts(of_words),
                     np.array([*of_words[:2], of_words[2:].sum()]))


def score_documents(documents: DataFrame, model: KneserNey, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text.

    Returns the id, ``n_tokens`` (words and the end mark), ``n_known`` (tokens that
    the training texts hold), ``train_tokens``, ``base_score`` (by smoothed word counts)
    and ``score`` (by the model).  A null text is an empty one.  The perplexity
    is ``10 ** (-score / n_tokens)``.
    """

    def compute(column: pa.Array) -> dict[str, np.ndarray]:
        parts = [model.score(texts) for _, texts in text_slices(column, lower=True)]
        found = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
        return found | {"train_tokens": np.full(len(column), model.train_tokens)}

    return text_columns(documents, [id_column], text, {
        "n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}, compute)
