"""Token counts, near-duplicates, mixing, packing, language model, chats and vector search."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import byte_pairs, chats, kneser_ney, mixing, packing, simhash, top_k
from ledgerlens.operators.components import connected_components

from .odd_documents import prose

WORD = r"[^\x20\x09-\x0D]+"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_tokenizer(spark, documents, empty, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    exact, own = Tokenizer.from_file(path), byte_pairs.TokenCounter(path)
    rng = random.Random(5)
    odd = ["".join(chr(rng.choice([rng.randint(0, 0x24F), rng.randint(0x300, 0x5FF), 0x1F600, 32, 39, 115, 10]))
                   for _ in range(rng.randint(1, 50))) for _ in range(1000)]
    odd += ["a<|endoftext|>B <|startoftext|>", "ΟΔΟΣ 'LL", "é é", "a" * 3000, "½ ² 12 一二"]
    assert [own.count(text) for text in odd] == [len(exact.encode(text, add_special_tokens=False).ids) for text in odd]

    counted = {row.doc_id: row for row in byte_pairs.count_tokens(documents, path).collect()}
    for row in documents.collect():
        found, text = counted[row.doc_id], row.text or ""
        assert found.n_bytes == len(text.encode())
        assert found.n_tokens == len(exact.encode(text, add_special_tokens=False).ids)
        assert found.over_limit == (found.n_tokens > 2048)
    assert byte_pairs.count_tokens(empty, path).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(WORD, lower(text or ""))
    shingles = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes: list[int], distance: int = 4) -> list[int]:
    """Index of the smallest member that links reach, for each code."""
    root = list(range(len(codes)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(codes))]


def test_near_duplicates_on_odd_rows(documents, empty):
    found = {row.doc_id: row for row in simhash.near_duplicates(documents).collect()}
    rows = sorted({(row.doc_id, row.text) for row in documents.collect()}, key=lambda r: r[0])
    codes = [plain_fingerprint(text) for _, text in rows]
    assert [found[i].fingerprint for i, _ in rows] == [f"{code:016x}" for code in codes]
    assert [found[i].component_id for i, _ in rows] == [rows[g][0] for g in plain_groups(codes)]
    assert simhash.near_duplicates(documents).count() == documents.count()
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted({row.component_id for row in found.values()})
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("limit", [100_000, 40])
def test_index_finds_every_link(spark, limit):
    """Clusters around a few centres, in whole units of work and in ones cut into parts."""
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(12)]
    codes = set()
    for _ in range(500):
        code = rng.choice(centres)
        for _ in range(rng.randint(0, 7)):
            code ^= 1 << rng.randrange(64)
        codes.add(code)
    codes = sorted(codes)
    points = spark.createDataFrame([(code - (1 << 64) if code >> 63 else code, i) for i, code in enumerate(codes)],
                                   "fingerprint long, id long")
    merged = {r.node: r.component for r in connected_components(simhash.near_links(points, 4, limit)).collect()}
    assert [merged.get(i, i) for i in range(len(codes))] == plain_groups(codes)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    links = links.union(spark.createDataFrame([(1000, 1001), (1001, 1000), (7, 7)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(300), 0) | {1000: 1000, 1001: 1000}


def test_knapsack_fills_as_far_as_possible():
    rng = np.random.default_rng(7)
    for _ in range(200):
        sizes = np.unique(rng.integers(1, 12, rng.integers(1, 7)))
        counts, budget = rng.integers(0, 4, len(sizes)), int(rng.integers(0, 40))
        reach = {0}
        for size, count in zip(sizes.tolist(), counts.tolist(), strict=True):
            reach = {r + size * n for r in reach for n in range(count + 1)}
        taken = mixing.knapsack(sizes, counts, budget)
        assert (taken <= counts).all() and (taken * sizes).sum() == max(r for r in reach if r <= budget)


@pytest.mark.parametrize(("sizes", "counts", "budget", "filled"), [
    ([100_000], [10], 210_000, 200_000),
    ([5_000_000], [3], 10_000_000, 10_000_000),
    ([100, 5_000_000], [10_000, 1], 5_500_000, 5_500_000),
    ([100, 5_000_000], [10_000, 1], 4_500_000, 1_000_000),
    ([60_000, 100_000], [2, 1], 120_000, 120_000),
    ([7, 300, 20_011, 90_001], [900, 4_000, 500, 300], 9_000_001, 9_000_001),
])
def test_budget_takes_long_documents_that_fit(sizes, counts, budget, filled):
    sizes, counts = np.array(sizes), np.array(counts)
    taken = mixing.fit_budget(sizes, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all() and (taken * sizes).sum() == filled


def test_long_documents_leave_the_others_their_share():
    sizes, counts = np.array([100, 20_000]), np.array([200_000, 1_000])
    words = mixing.fit_budget(sizes, counts, 20_000_000) * sizes
    assert words.sum() == 20_000_000 and abs(words[0] - words[1]) <= 40_000


def test_mix_on_odd_rows(documents, empty):
    found = mixing.mix_report(documents).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_report(documents.repartition(5)).collect()))
    text = {row.doc_id: row for row in documents.collect()}
    total, taken, sources = Counter(), Counter(), {}
    for row in found:
        source = text[row.doc_id].source
        assert row.size == len(re.findall(WORD, text[row.doc_id].text or ""))
        assert row.taken % max(row.size, 1) == 0 and row.taken <= 3 * row.size
        total[source] += row.size
        taken[source] += row.taken
        sources[source] = row.source_size, row.target
    names = sorted((s for s in sources if s is not None)) + [None]
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    # Share by weight again until no source is above three copies of itself.
    target, free, left = {}, set(names), float(sum(total.values()))
    while True:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s for s in free if share[s] > 3 * total[s]}
        if not above:
            target |= share
            break
        target |= {s: 3.0 * total[s] for s in above}
        left -= sum(3 * total[s] for s in above)
        free -= above
    for name in names:
        assert sources[name][0] == total[name] and math.isclose(sources[name][1], target[name])
        assert abs(taken[name] - target[name]) <= max(5, 0.02 * target[name])
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert Counter(r.doc_id for r in mixed.collect()) == sum(
        (Counter({r.doc_id: r.taken // r.size}) for r in found if r.taken), Counter())
    assert mixing.mix_report(empty).count() == mixing.mix_documents(empty).count() == 0


def test_every_group_keeps_one_text_whatever_the_ids(spark):
    """Different texts under one id, and texts without an id, are documents like any other."""
    rows = [(1, prose(1)), (5, prose(2)), (5, prose(2)), (7, prose(3)), (7, prose(4)), (None, prose(5)), (None, prose(6)),
            (9, prose(5)), (None, prose(6)), (1, prose(1) + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 4):
        kept = simhash.drop_near_duplicates(docs.repartition(parts)).collect()
        texts = [row.text for row in kept]
        assert len(texts) == 6 and {text.removesuffix(" end") for text in texts} == {prose(i) for i in range(1, 7)}
        assert {row.text: row.doc_id for row in kept}[prose(5)] == 9


@pytest.mark.parametrize("shared", [1, None])
def test_mix_meets_targets_when_rows_share_an_id(spark, shared):
    docs = spark.range(9000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(F.lit(shared).cast("long")).alias("doc_id"),
        F.concat_ws(" ", F.array_repeat(F.lit("w"), (F.col("id") % 3 + 9).cast("int"))).alias("text"),
        F.when(F.col("id") < 4500, "a").otherwise("b").alias("source"))
    found = mixing.mix_report(docs).groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert len(found) == 2 and all(abs(row.taken - row.target) <= 12 for row in found)
    mixed = mixing.mix_documents(docs).groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("taken")).collect()
    assert sorted(row.taken for row in mixed) == sorted(row.taken for row in found)


def test_many_documents_of_one_length(spark):
    """Documents of one length are put in order in several ranges."""
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("w " * 10).alias("text"),
                                    F.when(F.col("id") < 8000, "a").otherwise("b").alias("source"))
    taken = {r.source: r.taken for r in mixing.mix_report(docs).join(docs.select("doc_id", "source"), "doc_id")
             .groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    assert taken == {"a": 60_000, "b": 30_000}


def test_packing_on_odd_rows(documents, empty):
    pieces = packing.pack_documents(documents, capacities=(256, 1024)).collect()
    covered, bins = defaultdict(list), defaultdict(list)
    for row in pieces:
        covered[row.doc_id].append((row.start, row.start + row.length))
        bins[row.sequence_id].append((row.offset, row.offset + row.length, row.capacity))
    copies = Counter(row.doc_id for row in documents.collect())
    for row in documents.collect():
        length = len(re.findall(WORD, row.text or "")) + 1
        expected = [(at, min(at + 1024, length)) for at in range(0, length, 1024)] * copies[row.doc_id]
        assert sorted(covered[row.doc_id]) == sorted(expected)
    for parts in bins.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a[1] == b[0] for a, b in zip(parts, parts[1:], strict=False))
        filled, capacity = parts[-1][1], parts[0][2]
        assert capacity == (256 if filled <= 256 else 1024) and filled <= capacity
    assert packing.pack_documents(empty).count() == 0


def plain_packing(lengths: list[int], capacities: tuple[int, ...], cost: int) -> list[tuple[int, int]]:
    """Sequence and offset of each piece, by trying every open sequence and every size to open."""
    sizes, held, placed = [], [], []
    for i, length in enumerate(lengths):
        tight = min(((size - full, -at) for at, (size, full) in enumerate(zip(sizes, held, strict=True)) if size - full >= length), default=None)
        if tight is None:
            costs = []
            for capacity in capacities:
                if capacity >= length:
                    full = length
                    for later in sorted(lengths[i + 1:], reverse=True):
                        full += later if full + later <= capacity else 0
                    costs.append(((min(c for c in capacities if c >= full) + cost) / full, capacity))
            sizes.append(min(costs)[1])
            held.append(0)
            at = len(sizes) - 1
        else:
            at = -tight[1]
        placed.append((at, held[at]))
        held[at] += length
    return placed


def test_packing_opens_the_cheapest_size():
    where, offset = packing.best_fit(np.array([7, 6, 3, 4]), (10,))
    assert where.tolist() == [0, 1, 0, 1] and offset.tolist() == [0, 0, 7, 6]
    # 9 and 8 fill the large size, so it is cheaper than two of 10 each.
    assert packing.best_fit(np.array([9, 8]), (10, 17), 1)[0].tolist() == [0, 0]
    # Nothing else would fill the large size, so the small one is opened.
    assert packing.pack(np.array([9]), (10, 17), 1)[2].tolist() == [10]
    rng = random.Random(4)
    for _ in range(300):
        capacities = tuple(sorted(rng.sample(range(8, 60), rng.randint(1, 4))))
        lengths = sorted((rng.randint(1, capacities[-1]) for _ in range(rng.randint(1, 40))), reverse=True)
        where, offset = packing.best_fit(np.array(lengths), capacities, 3)
        spaces = plain_packing(lengths, capacities, 3)
        # Of sequences with equal room any may be taken, so what each holds is compared.
        held = lambda places: sorted(tuple(sorted(n for n, own in zip(lengths, places, strict=True) if own == at)) for at in set(places))
        assert len(held([at for at, _ in spaces])) == len(held(where.tolist()))
        ends = defaultdict(int)
        for at, start, length in zip(where.tolist(), offset.tolist(), lengths, strict=True):
            assert start == ends[at]
            ends[at] += length
        assert all(end <= capacities[-1] for end in ends.values())


def test_packing_by_tokens(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = {row.doc_id: row.n_tokens + 1 for row in byte_pairs.count_tokens(documents, path).collect()}
    pieces = packing.pack_documents(documents.dropDuplicates(["doc_id"]), tokenizer=path).collect()
    held, filled = Counter(), Counter()
    for row in pieces:
        held[row.doc_id] += row.length
        filled[row.sequence_id, row.capacity] += row.length
    assert held == tokens and all(size <= capacity for (_, capacity), size in filled.items())


def test_model_equals_plain_kneser_ney(documents, empty):
    train = documents.where("doc_id % 4 > 0")
    model = kneser_ney.fit_kneser_ney(train)
    found = {row.doc_id: row for row in kneser_ney.score_documents(documents, model).collect()}
    tokens = lambda text: [*re.findall(WORD, lower(text or "")), None]
    words, triples = Counter(), Counter()
    for row in train.collect():
        own = tokens(row.text)
        words.update(own)
        triples.update(zip(["start", None, *own], [None, *own], own, strict=False))
    pairs = Counter((b, c) for _, b, c in triples)
    total, kinds = sum(words.values()), len(words) + 1

    def discounts(counts: Counter) -> list[float]:
        n1, n2, n3, n4 = (sum(c == i for c in counts.values()) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        return [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]

    before = Counter(b for _, b in pairs)
    t, d, e = model.triple_discounts.tolist(), model.pair_discounts.tolist(), model.word_discounts.tolist()
    for own, exact in ((t, discounts(triples)), (d, discounts(pairs)), (e, discounts(before))):
        assert all(math.isclose(a, b) or b <= 0 or b >= max(i, 1) for i, (a, b) in enumerate(zip(own, exact, strict=True)))
    spare = sum(e[min(c, 3)] for c in before.values()) / len(pairs)
    after, times = defaultdict(float), Counter()
    for (a, _), count in pairs.items():
        after[a] += d[min(count, 3)]
        times[a] += count
    for (a, b, _), count in triples.items():
        after[a, b] += t[min(count, 3)]
        times[a, b] += count

    def alone(b):
        return (before[b] - e[min(before[b], 3)]) / len(pairs) + spare / kinds

    def after_word(a, b):
        if a not in words:
            return alone(b)
        return (pairs[a, b] - d[min(pairs[a, b], 3)] + after[a] * alone(b)) / times[a]

    def probability(a, b, c):
        if not times[a, b]:
            return after_word(b, c)
        return (triples[a, b, c] - t[min(triples[a, b, c], 3)] + after[a, b] * after_word(b, c)) / times[a, b]

    assert math.isclose(sum(alone(w) for w in words) + alone("unknown"), 1)
    for row in documents.collect():
        own, result = tokens(row.text), found[row.doc_id]
        assert (result.n_tokens, result.train_tokens) == (len(own), total)
        assert result.n_known == sum(word in words for word in own)
        assert math.isclose(result.base_score, sum(math.log10((words[w] + 0.5) / (total + 0.5 * kinds)) for w in own))
        assert math.isclose(result.score, sum(
            math.log10(probability(*three)) for three in zip(["start", None, *own], [None, *own], own, strict=False)))
    assert kneser_ney.score_documents(empty, model).count() == 0
    untrained = kneser_ney.fit_kneser_ney(empty)
    assert {row.score for row in kneser_ney.score_documents(documents, untrained).collect()} == {0.0}


def test_large_models_are_looked_up_in_few_files(documents, monkeypatch):
    def scores(model):
        return sorted(map(str, kneser_ney.score_documents(documents, model).collect()))

    small = kneser_ney.fit_kneser_ney(documents)
    expected = scores(small)
    monkeypatch.setattr(kneser_ney, "SHARD_ENTRIES", small.train_tokens // 20)
    model = kneser_ney.fit_kneser_ney(documents.repartition(20))
    assert max(len(array.sizes) for array in (model.words, model.pairs, model.triples)) <= 16
    assert scores(model) == expected


def test_model_of_a_text_without_repeats(spark):
    document = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    found = kneser_ney.score_documents(document, kneser_ney.fit_kneser_ney(document)).first()
    assert found.n_known == 4
    assert found.score < 0


def test_chats_keep_only_the_longest(spark):
    """Made-up turns; conversation 1 grows into 2, and 3 repeats 2."""
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
            (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", None), (2, 2, "user", None),
            (3, 5, "user", "hi"), (3, 6, "assistant", "hello"), (3, 9, "user", None),
            (4, 0, "user", "hi"), (4, 1, "assistant", "hello!"),
            (5, 0, None, ""), (6, 0, "user", ""), (7, None, "user", "hi"), (None, 0, "user", "lost"),
            (8, 0, "user", "hi"), (8, 1, "assistant", "hello"), (8, 2, "user", "")]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, conversation string")
    found = {row.conv_id: row for row in chats.render_chats(turns).collect()}
    assert sorted(found) == [2, 4, 5, 6, 8]
    assert found[2].n_turns == 3
    assert found[4].chat == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello!<|im_end|>\n"
    assert found[5].chat == "<|im_start|>unknown\n<|im_end|>\n"
    assert chats.render_chats(turns.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(5, 12))
    rows = [(i, (centres[i % 5] + 0.2 * rng.normal(size=12)).tolist()) for i in range(700)]
    rows += [(i, rows[3][1]) for i in range(700, 760)]  # ties
    rows += [(800, None), (801, [1.0, None]), (802, [float("nan")] * 12), (803, [float("inf")] * 12), (None, [1.0] * 12),
             (900, [0.5, -0.5]), (901, []), rows[100]]
    vectors = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, score int")
    whole = [(i, np.floor(np.array(v + [0.0] * (12 - len(v))) * 1024).astype(int)) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for at, (q, own) in enumerate(whole):
        if q % 100 == 0:
            order = sorted((-int(own @ v), i) for other, (i, v) in enumerate(whole) if other != at)[:10]
            expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(order)]
    found = top_k.top_k(vectors, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_k.top_k(vectors.limit(0), F.col("vec_id") % 100 == 0).count() == 0
    few = top_k.top_k(vectors.where("vec_id IN (0, 1, 2)"), F.col("vec_id") == 0)
    assert few.count() == 2
    shared = spark.createDataFrame([(i, [float(i)]) for i in (100, 100, 7, 7, 7)], "vec_id long, embedding array<double>")
    assert top_k.top_k(shared, F.col("vec_id") == 100).groupBy("vec_id").count().orderBy("vec_id").collect() == [(7, 6), (100, 2)]
    with pytest.raises(ValueError, match="64 bits"):
        top_k.top_k(spark.createDataFrame([(100, [1e18]), (1, [1.0])], "vec_id long, embedding array<double>"), F.col("vec_id") == 100)
