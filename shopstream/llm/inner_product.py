"""Exact top-k search by inner product that skips blocks which cannot matter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.vectors import best_rows, matrix, usable

SHARD_ROWS, QUERY_ROWS, BLOCK_ROWS, PIVOTS = 16_384, 2_048, 64, 128


def _product(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exactly: by floating point where that has the digits."""
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    if largest < 2**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def search_shard(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, row, score) of each query's ``k`` best rows, and how many blocks were scored.

    Rows are laid out so that similar ones are neighbours, then cut in blocks. The
    highest and lowest value of each term in a block bound what a query can
    score there. Each query takes its blocks from the highest bound down and
    stops when the next bound lies below its k-th score so far.
    """
    pivots = rows[:: max(1, len(rows) // PIVOTS)]
    order = np.argsort((rows @ pivots.T).argmax(axis=1), kind="stable")
    rows, ids = rows[order], ids[order]
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    ranking = np.argsort(-bounds, axis=1, kind="stable")
    best = np.zeros((0, 3), np.int64)  # query, row, score
    kth = np.full(len(queries), -np.inf)
    active, scored = np.arange(len(queries)), 0
    for step in range(len(starts)):
        block = ranking[active, step]
        # Bounds are sums in floating point, so they get a little room.
        going = bounds[active, block] * (1 + 1e-12 * np.sign(bounds[active, block])) + 1 >= kth[active]
        active, block = active[going], block[going]
        if not len(active):
            break
        scored += len(active)
        fresh = [best]
        for b in np.unique(block):
            who, span = active[block == b], np.arange(starts[b], min(starts[b] + BLOCK_ROWS, len(rows)))
            score = _product(queries[who], rows[span])
            q, r = np.nonzero((score >= kth[who][:, None]) & (query_ids[who][:, None] != ids[span]))
            fresh.append(np.column_stack([who[q], span[r], score[q, r]]))
        best = np.concatenate(fresh)
        best = best[best_rows(best[:, 0], -best[:, 2], ids[best[:, 1]], k)]
        counts = np.bincount(best[:, 0], minlength=len(queries))
        full = np.flatnonzero(counts == k)
        kth[full] = best[np.cumsum(counts)[full] - 1, 2]
    return best[:, 0], order[best[:, 1]], best[:, 2], scored


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's ``k`` vectors of highest inner product, other than itself, over components ``floor(scale * x)``.

    ``vectors`` and ``queries`` have vec_id and embedding. Returns query_id,
    ``rank`` from 1, vec_id and the whole number ``score``; ties go to the
    smaller vec_id. The result is exact. Null vectors and those with a null
    or non-finite component take no part; rows repeated with one id count
    once.

    Vectors are dealt in shards and queries in groups, both of bounded size,
    and every shard meets every group.
    """

    def whole(df: DataFrame) -> DataFrame:
        terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        return usable(df).dropDuplicates(["vec_id"]).select("vec_id", terms.alias("terms"))

    vectors, queries = whole(vectors), whole(queries)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(other, every)

    def search(key: tuple, members: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not members.num_rows or not asked.num_rows:
            return pa.table([np.zeros(0, np.int64)] * 3, names=names)
        ids, query_ids = np.asarray(members["vec_id"]), np.asarray(asked["vec_id"])
        query, row, score, _ = search_shard(matrix(asked["terms"]), matrix(members["terms"]), ids, query_ids, k)
        return pa.table([query_ids[query], ids[row], score], names=names)

    keys = ["shard", "group"]
    members = dealt(vectors, "shard", shards, "group", groups).groupBy(*keys)
    asked = dealt(queries, "group", groups, "shard", shards).groupBy(*keys)
    found = members.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
