"""Exact top-k search by inner product, with a table of distances to pivots.

Components are scaled to integers, so scores are exact.  For every vector the
distances to a few pivot vectors are known.  By the triangle inequality the
largest difference between a query's and a vector's distances to one pivot is the
least they can be apart, which bounds their inner product from above.  A
query looks at vectors in order of these bounds and stops at the first bound
below its k-th best score.

Queries and vectors meet in blocks: each block of queries visits every block
of vectors once, and only the best of each visit are sent on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import ship_package
from ledgerlens.session import ensure_checkpoint_dir

SCALE = 1024
PIVOTS = 64
QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192
# Vectors whose scores are worked out between two looks at the bounds.
STEP = 256

# Queries that are broadcast at a time.
BROADCAST_BYTES = 64 << 20


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """Scaled vectors as rows of one matrix; missing components at the end are zero."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    found = np.zeros((len(vectors), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = np.floor(flat * SCALE).astype(np.int64)
    return found


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    x, p = vectors.astype(float), pivots.astype(float)
    squares = (x**2).sum(1)[:, None] + (p**2).sum(1) - 2 * x @ p.T
    return np.sqrt(np.maximum(squares, 0))


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_block(query_rows: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 pivot_rows: np.ndarray, pivots: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of the vectors of a block that can be among its ``k`` best of all.

    ``query_rows``, ``rows`` and ``pivot_rows`` number the rows of the table; a row isn't its own match.
    """
    table, own = distances(vectors, pivots), distances(queries, pivots)
    half, pivot_scores = (vectors.astype(float) ** 2).sum(1) / 2, queries @ pivots.T
    for i, query in enumerate(queries):
        # Pivots are vectors, too: the k-th best of them is a first limit.
        known = np.sort(pivot_scores[i][pivot_rows != query_rows[i]])[-k:]
        limit = known[0] if len(known) == k else -np.inf
        size = (query.astype(float) ** 2).sum() / 2
        apart = np.abs(table - own[i]).max(1) if len(pivots) else np.zeros(len(ids))
        bound = (half + size) * (1 + 1e-9) + 1 - apart**2 / 2
        left = np.flatnonzero((bound >= limit) & (rows != query_rows[i]))
        left = left[np.argsort(-bound[left], kind="stable")]
        found, scores = ids[:0], np.empty(0, np.int64)
        for begin in range(0, len(left), STEP):
            if bound[left[begin]] < limit:
                break
            part = left[begin: begin + STEP]
            found, scores = best(np.append(found, ids[part]), np.append(scores, vectors[part] @ query), k)
            if len(scores) == k:
                limit = max(limit, scores[-1])
        yield i, found[scores >= limit], scores[scores >= limit]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector: str = "embedding",
          pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` best vectors of every query, by exact integer inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    id, and a query with fewer others gets them all.  Rows without an id or
    vector, or with a null or non-finite component, take no part.  Rows that
    share an id are queries and matches of their own.  A shorter vector is filled up with
    zeros.  Components so large that a score could exceed 64 bits end the search with an error.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    value = F.col(f"`{vector}`").cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    key = F.col(f"`{id_column}`").cast("long")
    usable = vectors.where(key.isNotNull() & value.isNotNull() & sound).select(
        key.alias("id"), value.alias("vector"), is_query.alias("asks"), F.monotonically_increasing_id().alias("row")).checkpoint()
    width, asking, largest = usable.agg(F.max(F.size("vector")), F.count_if("asks"),
                                        F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()
    if not asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if width * (SCALE * (largest or 0) + 1) ** 2 >= 2**63:
        raise ValueError(f"a component of {largest} in vectors of {width}: scores could exceed 64 bits")

    chosen = usable.orderBy(F.xxhash64("id"), "id", "row").limit(pivots).select("row", "vector").toArrow().combine_chunks()
    pivot_rows = chosen["row"].to_numpy()
    pivot_vectors = _integers(pa.concat_arrays(chosen["vector"].chunks), width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, VECTOR_BLOCK):
                part = batch.slice(begin, VECTOR_BLOCK)
                rows = {"rows": part.column(0).to_numpy().tobytes(), "ids": part.column(1).to_numpy().tobytes(),
                        "vectors": _integers(part.column(2), width).tobytes()}
                yield pa.RecordBatch.from_pylist([rows])

    def gather(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        queries = _integers(rows["vector"].chunk(0), width)
        return pa.Table.from_pylist([{"visit": key[0].as_py(), "query_rows": rows["row"].to_numpy().tobytes(),
                                      "query_ids": rows["id"].to_numpy().tobytes(), "queries": queries.tobytes()}])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_rows, query_ids, rows, ids = (
                    np.frombuffer(row[name], np.int64) for name in ("query_rows", "query_ids", "rows", "ids"))
                queries, own = (np.frombuffer(row[name], np.int64).reshape(-1, width) for name in ("queries", "vectors"))
                found = list(search_block(query_rows, queries, rows, ids, own, pivot_rows, pivot_vectors, k))
                times = [len(hits) for _, hits, _ in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query_rows, times)), pa.array(np.repeat(query_ids, times)),
                    pa.array(np.concatenate([hits for _, hits, _ in found])),
                    pa.array(np.concatenate([scores for _, _, scores in found]))], names=["query_row", "query_id", "vec_id", "score"])

    blocks = -(-asking // QUERY_BLOCK)
    queries = (usable.where("asks").select("row", "id", "vector")
               .groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("visit"))
               .applyInArrow(gather, "visit long, query_rows binary, query_ids binary, queries binary").checkpoint())
    own = usable.select("row", "id", "vector").mapInArrow(cut, "rows binary, ids binary, vectors binary")
    # As many blocks of queries at a time as may be broadcast.
    together = max(1, BROADCAST_BYTES // (2 * QUERY_BLOCK * 8 * max(width, 1)))
    visits = []
    for begin in range(0, blocks, together):
        some = F.broadcast(queries.where(F.col("visit").between(begin, begin + together - 1)))
        every = F.explode(F.expr(f"sequence({begin}L, {min(blocks, begin + together) - 1}L)"))
        visits.append(own.select("*", every.alias("visit")).join(some, "visit")
                      .select("query_rows", "query_ids", "queries", "rows", "ids", "vectors")
                      .mapInArrow(search, "query_row long, query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return (reduce(DataFrame.union, visits).select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k))
