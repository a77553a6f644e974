"""The dataset manifest and its proofs, against trees built one node at a time."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import merkle
from ledgerlens.llm.ordering import numbered

COLUMNS = ("doc_id", "source", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values: list) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands before and after it on every level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), 16):
            run = nodes[start: start + 16]
            for place, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1:])))
            parents.append((digest(*[d for d, _ in run]), [i for _, below in run for i in below]))
        nodes = parents
    return nodes[0][0], paths


def plain_proofs(rows: list[tuple]) -> tuple[str, list[tuple]]:
    """Id, leaf, subroot and proof of each row of ``COLUMNS``, by source, id and leaf."""
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted(((row[0], plain_leaf(row)) for row in rows if row[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append((own, *plain_tree([leaf for _, leaf in own])))
    root, top = plain_tree([subroot for _, subroot, _ in trees])
    return root, [(doc_id, leaf, subroot, "".join(part for pair in [*path, *above] for part in pair))
                  for (own, subroot, paths), above in zip(trees, top, strict=True)
                  for (doc_id, leaf), path in zip(own, paths, strict=True)]


def by_text(row: tuple) -> tuple:
    return tuple(str(value) for value in row)


@pytest.mark.parametrize("sizes", [[1], [16], [17], [1, 300, 2, 33], [1] * 20, [2100, 5]])
def test_proofs(spark, sizes):
    rows = [(i * 7 % 10_007, None if s == 1 else f"s{s:02}é", f"text {i % 50}") for s, size in enumerate(sizes) for i in range(size)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    changed = frame.withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    found = merkle.verify_rows(changed, COLUMNS, {"text": "received"}).collect()
    root, expected = plain_proofs(rows)
    assert {row.root for row in found} == {root}
    assert sorted((by_text((row.doc_id, row.leaf, row.subroot, row.proof_sha256)) for row in found)) == sorted(
        by_text((*row[:3], digest(row[3]))) for row in expected)
    assert all(row.verified == (row.doc_id % 3 > 0) == (row.folded_root == root) for row in found)


def test_missing_nodes_are_the_fewest():
    for size, leaves in ((1000, [3, 4, 400, 999]), (16, [0]), (17, [16]), (1, [0]), (300, list(range(300)))):
        sizes = merkle.tree_sizes(size)
        covers = [set(leaves)]
        for _ in sizes[1:]:
            covers.append({node // 16 for node in covers[-1]})
        for level, missing in merkle.missing_nodes(np.array(leaves), size):
            siblings = {n for node in covers[level] for n in range(node // 16 * 16, min(node // 16 * 16 + 16, sizes[level]))}
            assert set(missing.tolist()) == siblings - covers[level]


def test_chosen_rows_have_the_same_proofs(spark):
    frame = spark.createDataFrame([(i, "a" if i % 3 else "b", f"t{i}") for i in range(700)], "doc_id long, source string, text string")
    leaves = frame.select("doc_id", "source", merkle.row_digest([F.col(c) for c in COLUMNS]).alias("leaf"), F.lit(None).cast("string").alias("received"))
    manifest = merkle.build_manifest(leaves)
    every = {row.doc_id: row for row in merkle.prove_rows(manifest, "received").collect()}
    some = merkle.prove_rows(manifest, "received", chosen=F.col("doc_id").isin(5, 6, 500)).collect()
    assert {row.doc_id for row in some} == {5, 6, 500}
    assert all(row == every[row.doc_id] and row.verified for row in some)


def test_odd_rows(documents, empty, spark):
    assert merkle.verify_rows(empty, COLUMNS, {}).count() == 0
    odd = documents.select(*COLUMNS).unionByName(spark.createDataFrame([(None, None, None), (None, "s1", "x"), (3, "s1", "y")], "doc_id long, source string, text string"))
    found = merkle.verify_rows(odd, COLUMNS, {}).collect()
    root, expected = plain_proofs([tuple(row) for row in odd.collect()])
    assert all(row.verified and row.root == root for row in found)
    assert sorted(by_text((row.doc_id, row.leaf, row.subroot, row.proof_sha256)) for row in found) == sorted(
        by_text((*row[:3], digest(row[3]))) for row in expected)


def test_numbered_rows(spark):
    rows = [(i % 3 or None, i * 31 % 500) for i in range(2000)]
    found = numbered(spark.createDataFrame(rows, "g long, v long").repartition(7), [F.asc("v")], within="g").collect()
    for group in (None, 1, 2):
        own = sorted((row.position, row.v) for row in found if row.g == group)
        assert [position for position, _ in own] == list(range(len(own)))
        assert [v for _, v in own] == sorted(v for g, v in rows if g == group)
        assert {row.total for row in found if row.g == group} == {len(own)}
