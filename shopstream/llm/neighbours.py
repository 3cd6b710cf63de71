"""Approximate nearest neighbours with a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.vectors import matrix, usable
from shopstream.sources.tables import spread

# Vectors of one leaf that are compared in one task; a fuller leaf is dealt over several.
LEAF_PART = 20_000


@dataclass
class Forest:
    """Trees whose inner nodes split space by a plane; children below zero are leaves, counted from -1."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]
    leaves: int

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        at = np.tile(np.array(self.roots), (len(vectors), 1))
        while (inner := at >= 0).any():
            row, tree = np.nonzero(inner)
            node = at[row, tree]
            side = np.einsum("ij,ij->i", vectors[row], self.normals[node]) > self.offsets[node]
            at[row, tree] = self.children[node, side.astype(int)]
        return -1 - at

    def search(self, vector: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
        """Leaves near a vector, from one priority queue over all trees, until they hold ``wanted`` vectors.

        A node's priority is the sum of squared distances to the planes above
        it that have the vector on their other side, so near planes are
        crossed first.
        """
        margins = self.normals @ vector - self.offsets
        queue, found, held = [(0.0, root) for root in self.roots], [], 0
        while queue and held < wanted:
            priority, node = heappop(queue)
            if node < 0:
                found.append(-1 - node)
                held += sizes[-1 - node]
                continue
            for side, margin in ((1, margins[node]), (0, -margins[node])):
                heappush(queue, (priority + min(margin, 0.0) ** 2, int(self.children[node, side])))
        return found


def grow_forest(sample: np.ndarray, trees: int, leaf_size: int, seed: int = 0) -> Forest:
    """Split the sample by planes halfway between two random members until ``leaf_size`` are left."""
    draw = np.random.default_rng(seed)
    normals, offsets, children, leaves = [], [], [], 0

    def grow(members: np.ndarray) -> int:
        nonlocal leaves
        if len(members) > leaf_size:
            for _ in range(5):  # equal members give no plane; try other pairs
                a, b = sample[draw.choice(members, 2, replace=False)]
                normal = a - b
                length = np.linalg.norm(normal)
                if not length:
                    continue
                normal = normal / length
                heights = sample[members] @ normal
                offset = float(normal @ (a + b) / 2)
                upper = heights > offset
                if 0.05 < upper.mean() < 0.95:
                    node = len(normals)
                    normals.append(normal)
                    offsets.append(offset)
                    children.append([0, 0])
                    children[node] = [grow(members[~upper]), grow(members[upper])]
                    return node
        leaves += 1
        return -leaves

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    size = sample.shape[1]
    return Forest(np.array(normals).reshape(-1, size), np.array(offsets), np.array(children, int).reshape(-1, 2), roots, leaves)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    trees: int = 12,
    leaf_size: int = 100,
    leaves: int = 64,
    sample: int = 50_000,
    candidates: float = 0.9,
    least: int = 4_000,
) -> DataFrame:
    """Each query's ``k`` nearest vectors by Euclidean distance, other than itself, among candidates from a forest.

    ``vectors`` and ``queries`` have vec_id and embedding. Returns query_id,
    ``rank`` from 1, vec_id and ``score``, the exact distance in double
    precision; ties go to the smaller vec_id. Null vectors, zero vectors and
    those with a null or non-finite component take no part. Rows repeated
    with one id count once.

    The trees are grown on about ``sample`` vectors, chosen by a hash of
    their ids, down to leaves with ``leaf_size`` of them or one in ``leaves``,
    whichever is more. So a query meets as many leaves in a large table as in a
    small one. Every vector is then put in one leaf of each tree. A query
    visits leaves until they hold ``least`` vectors or the share
    ``candidates`` of all, whichever is more; a vector counts once per tree.
    The default finds over nine in ten neighbours even among vectors spread
    evenly in 64 dimensions, where it compares about half of them; clustered
    vectors need far less. Vectors and queries meet by leaf; a leaf with many
    vectors is dealt over several tasks.
    """
    spark = vectors.sparkSession
    shape = "query_id long, vec_id long, score double"
    vectors, queries = spread(usable(vectors, zero=False)), usable(queries, zero=False)
    vectors = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))  # copies would fill a leaf's nearest places
    total = vectors.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ticket = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    chosen = vectors.where(ticket <= int(1_000_000 * min(1.0, sample / total))).orderBy("vec_id").toArrow()
    forest = grow_forest(matrix(chosen["embedding"]), trees, max(leaf_size, chosen.num_rows // leaves))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = forest.leaves_of(matrix(batch.column("embedding")))
            row = pa.array(np.repeat(np.arange(batch.num_rows), leaf.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(leaf.ravel()), *(c.take(row) for c in batch.columns)], ["leaf", *batch.schema.names])

    placed = vectors.mapInArrow(place, "leaf long, vec_id long, embedding array<float>")
    sizes = np.zeros(forest.leaves, np.int64)
    for row in placed.groupBy("leaf").count().collect():  # one row per leaf of the forest
        sizes[row["leaf"]] = row["count"]
    parts = -(-sizes // LEAF_PART)
    wanted = max(least, int(candidates * total))

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [forest.search(v, sizes, wanted) for v in matrix(batch.column("embedding"))]
            rows = [(leaf, part, i) for i, leaves in enumerate(found) for leaf in leaves for part in range(parts[leaf])]
            leaf, part, row = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), pa.array(part), *(c.take(pa.array(row)) for c in batch.columns)], ["leaf", "part", *batch.schema.names]
            )

    visits = queries.mapInArrow(visit, "leaf long, part long, vec_id long, embedding array<float>")
    spill = {int(leaf): int(parts[leaf]) for leaf in np.flatnonzero(parts > 1)}
    part = F.lit(0).cast("long")
    if spill:
        pieces = F.create_map(*(F.lit(x) for pair in spill.items() for x in pair))
        part = F.coalesce(F.pmod(F.xxhash64("vec_id"), F.try_element_at(pieces, F.col("leaf").cast("int"))), part)

    def compare(key: tuple, members: pa.Table, visitors: pa.Table) -> pa.Table:
        query, score, vec = [], [], []
        if members.num_rows and visitors.num_rows:
            ids, rows = np.asarray(members["vec_id"]), matrix(members["embedding"])
            for query_id, vector in zip(np.asarray(visitors["vec_id"]).tolist(), matrix(visitors["embedding"])):
                distance = np.sqrt(((rows - vector) ** 2).sum(axis=1))
                distance[ids == query_id] = np.inf
                near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1]) if len(ids) > k else np.arange(len(ids))
                near = near[np.lexsort((ids[near], distance[near]))][:k]
                near = near[np.isfinite(distance[near])]
                query.append(np.full(len(near), query_id))
                vec.append(ids[near])
                score.append(distance[near])
        columns = [np.concatenate(c) if c else np.zeros(0, t) for c, t in ((query, np.int64), (vec, np.int64), (score, float))]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    near = placed.withColumn("part", part).groupBy("leaf", "part").cogroup(visits.groupBy("leaf", "part")).applyInArrow(compare, shape)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
