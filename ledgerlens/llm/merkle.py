"""A manifest that proves single rows of a dataset.

Every row is hashed to a leaf.  The leaves of a group, in order of their ids, are
the bottom of a tree in which each node is the hash of up to 16 below it.  The
groups' trees end in one more tree, whose root stands for the whole dataset.  A row's proof
are the nodes beside its path to the root.

Proofs of many rows share most nodes.  So leaves are proven in blocks: a
block works out which nodes its leaves need and can't give themselves, all blocks fetch theirs in one
join, and each derives the nodes in between once and takes every row's proof from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.frames import ship_package
from ledgerlens.llm.ordering import numbered
from ledgerlens.operators.common import checked_broadcast

FAN_OUT = 16
# Leaves that are proven together.
BLOCK_LEAVES = 1024

# Number of the tree over all groups; the groups' own trees are numbered from 0.
TOP = -1

_NODE = "tree long, level int, node long, digest string"


def row_digest(values: list[Column]) -> Column:
    """Hash of a row: each value as text after its number of bytes and a colon, or ``-`` for null."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def tree_sizes(leaves: int) -> list[int]:
    """Nodes on each level of a tree, from its leaves to its root."""
    sizes = [leaves]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // FAN_OUT))
    return sizes


def missing_nodes(leaves: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each level the fewest nodes that the proofs of some leaves need besides what these leaves give."""
    own = np.unique(leaves)
    for level, held in enumerate(tree_sizes(size)[:-1]):
        parents = np.unique(own // FAN_OUT)
        needed = (parents[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        yield level, np.setdiff1d(needed[needed < held], own, assume_unique=True)
        own = parents


class PartialTree:
    """The nodes of one tree that follow from some leaves and the nodes fetched for them, by level."""

    def __init__(self, leaves: dict[int, str], size: int, fetched: dict[int, dict[int, str]]):
        self.sizes = tree_sizes(size)
        self.levels = [dict(leaves)]
        for level in range(len(self.sizes) - 1):
            parents = {node // FAN_OUT for node in self.levels[level]}
            self.levels[level].update(fetched.get(level, {}))
            self.levels.append({node: _hash("".join(self._children(level, node))) for node in parents})
        self._beside: dict[tuple[int, int], list[tuple[str, str]]] = {}

    def _children(self, level: int, parent: int) -> list[str]:
        last = min((parent + 1) * FAN_OUT, self.sizes[level])
        return [self.levels[level][node] for node in range(parent * FAN_OUT, last)]

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def beside(self, node: int, level: int = 0) -> list[tuple[str, str]]:
        """The siblings before and after each node on the way from a node to the root."""
        if level == len(self.sizes) - 1:
            return []
        if (level, node) not in self._beside:
            children = self._children(level, node // FAN_OUT)
            place = node % FAN_OUT
            self._beside[level, node] = [("".join(children[:place]), "".join(children[place + 1:])),
                                         *self.beside(node // FAN_OUT, level + 1)]
        return self._beside[level, node]


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(digest: str, beside: list[tuple[str, str]]) -> str:
    """The root that a leaf and the nodes beside its path give."""
    for before, after in beside:
        digest = _hash(before + digest + after)
    return digest


@dataclass
class Manifest:
    """``leaves`` has the rows' ids with ``tree``, ``position``, ``total``, ``trees`` and ``leaf``;
    ``nodes`` every digest by ``tree``, ``level`` and ``node``; ``subroots`` each group's ``subroot``."""

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None


def _levels(leaves: DataFrame, most: int) -> list[DataFrame]:
    """All levels of some trees, from ``tree``, ``node``, ``total`` and ``digest`` of their leaves."""
    levels = [leaves]
    for _ in tree_sizes(most)[1:]:
        parents = levels[-1].where("total > 1").groupBy("tree", F.expr(f"node div {FAN_OUT}").alias("node")).agg(
            F.max(F.ceil(F.col("total") / FAN_OUT)).cast("long").alias("total"),
            F.sort_array(F.collect_list(F.struct("node", "digest"))).alias("children"))
        digest = F.sha2(F.array_join("children.digest", "").cast("binary"), 256)
        levels.append(parents.select("tree", "node", "total", digest.alias("digest")).checkpoint())
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    return _union([level.where("total = 1").select("tree", "digest") for level in levels])


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def build_manifest(leaves: DataFrame, id_column: str = "doc_id", group: str = "source", leaf: str = "leaf") -> Manifest:
    """The manifest of rows with an id, a group and their ``row_digest``; other columns stay with the leaves.

    Groups are in order of their names' bytes, null first.  Within one, leaves are in order of
    their ids, null first, and those that share an id in order of their digests.  Without rows, ``root`` is None.
    """
    rows = numbered(leaves, [F.asc_nulls_first(f"`{id_column}`"), F.asc(f"`{leaf}`")], within=group)
    groups = numbered(rows.groupBy(F.col(f"`{group}`").alias("of group")).agg(F.count(F.lit(1)).alias("leaves")),
                      [F.asc_nulls_first("of group")]).withColumnsRenamed({"position": "tree", "total": "trees"}).checkpoint()
    trees_of = checked_broadcast(groups.select("of group", "tree", "trees"))
    rows = rows.join(trees_of, F.col(f"`{group}`").eqNullSafe(F.col("of group"))).drop("of group").checkpoint()
    most, trees = groups.agg(F.max("leaves"), F.count(F.lit(1))).first()
    if not trees:
        empty = leaves.sparkSession.createDataFrame([], _NODE)
        return Manifest(rows, empty, groups.select(F.col("of group").alias("group"), "tree", F.lit("").alias("subroot")), None)
    own = _levels(rows.select("tree", F.col("position").alias("node"), "total", F.col(f"`{leaf}`").alias("digest")), most)
    subroots = groups.join(_roots(own), "tree").select(F.col("of group").alias("group"), "tree", "trees", F.col("digest").alias("subroot")).checkpoint()
    top = _levels(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("node"),
                                  F.col("trees").alias("total"), F.col("subroot").alias("digest")), trees)
    nodes = _union([level.select("tree", F.lit(at).alias("level"), "node", "digest")
                    for levels in (own, top) for at, level in enumerate(levels)])
    return Manifest(rows, nodes, subroots.drop("trees"), _roots(top).first()["digest"])


def prove_rows(manifest: Manifest, received: str, id_column: str = "doc_id", leaf: str = "leaf",
               chosen: Column | None = None) -> DataFrame:
    """Prove all leaves of a manifest, or those ``chosen``, and test what was received in their place.

    ``received`` names the column with the digest of the row as received, null if it
    equals the leaf.  Returns the id, ``leaf``, ``subroot``, ``proof`` (the nodes
    beside the row's path, from left to right and level by level), ``folded_root`` (what the
    received row and the proof give) and ``verified``: it is the manifest's root.
    """
    leaves = manifest.leaves if chosen is None else manifest.leaves.where(chosen)
    ship_package(leaves.sparkSession)
    rows = leaves.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{leaf}`").alias("leaf"), F.col(f"`{received}`").alias("received"),
                         "tree", "position", "total", "trees", F.expr(f"position div {BLOCK_LEAVES}").alias("block"))

    def need(key: tuple[pa.Scalar, ...], own: pa.Table) -> pa.Table:
        tree, block = (part.as_py() for part in key)
        wanted = [(tree, own["position"].to_numpy(), own["total"][0].as_py()), (TOP, np.array([tree]), own["trees"][0].as_py())]
        found = [(of, level, node, tree, block) for of, held, size in wanted for level, nodes in missing_nodes(held, size)
                 for node in nodes.tolist()]
        return pa.table([pa.array(column, pa.int64()) for column in (zip(*found, strict=True) if found else [[]] * 5)],
                        names=["tree", "level", "node", "of_tree", "block"])

    needed = rows.select("tree", "block", "position", "total", "trees").groupBy("tree", "block").applyInArrow(
        need, "tree long, level long, node long, of_tree long, block long")
    fetched = needed.join(manifest.nodes, ["tree", "level", "node"])

    schema = StructType(rows.schema.fields[:2])
    for name in ("subroot", "proof", "folded_root"):
        schema = schema.add(name, "string")

    def prove(key: tuple[pa.Scalar, ...], own: pa.Table, fetched: pa.Table) -> pa.Table:
        number = key[0].as_py()
        nodes: dict[bool, dict[int, dict[int, str]]] = {True: {}, False: {}}
        for row in fetched.to_pylist():
            nodes[row["tree"] == TOP].setdefault(row["level"], {})[row["node"]] = row["digest"]
        positions = own["position"].to_pylist()
        tree = PartialTree(dict(zip(positions, own["leaf"].to_pylist(), strict=True)), own["total"][0].as_py(), nodes[False])
        top = PartialTree({number: tree.root}, own["trees"][0].as_py(), nodes[True])
        proofs, folded = [], []
        for position, changed in zip(positions, own["received"].to_pylist(), strict=True):
            beside = [*tree.beside(position), *top.beside(number)]
            proofs.append("".join(part for pair in beside for part in pair))
            folded.append(fold(changed, beside) if changed else top.root)
        return pa.table([own["id"], own["leaf"], pa.array([tree.root] * len(own)), pa.array(proofs), pa.array(folded)], names=schema.names)

    proven = rows.groupBy("tree", "block").cogroup(fetched.groupBy("of_tree", "block")).applyInArrow(prove, schema)
    return proven.select(F.col("id").alias(id_column), "leaf", "subroot", "proof", "folded_root",
                         (F.col("folded_root") == F.lit(manifest.root)).alias("verified"))


def verify_rows(rows: DataFrame, columns: tuple[str, ...], received: dict[str, str], id_column: str = "doc_id",
                group: str = "source") -> DataFrame:
    """Build the manifest of ``columns`` and test every row as it was received.

    ``received`` maps a column to the one that has its values as received.  Returns for
    each row, repeated ones included, the id, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.
    Values may be null; so may ids and groups.
    """
    sent = row_digest([F.col(f"`{c}`") for c in columns])
    got = row_digest([F.col(f"`{received.get(c, c)}`") for c in columns])
    leaves = rows.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{group}`").cast("string").alias("group"),
                         sent.alias("leaf"), got.alias("got")).withColumn("got", F.nullif("got", "leaf"))
    manifest = build_manifest(leaves, "id", "group")
    return prove_rows(manifest, "got", "id").select(
        F.col("id").alias(id_column), "leaf", "subroot", F.lit(manifest.root).alias("root"),
        F.sha2(F.col("proof").cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified")
