"""Whitening of vectors: uncorrelated components of variance one, largest spread first."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.components import saved

# A vector that stands in at least one of so many rows is joined apart; there are at most so many of them.
COMMON = 1000

WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _added(vectors: DataFrame, kind: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(vectors, weights)`` over the batches of a table (vector, weight), added up by Spark."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + part(_matrix(batch.column(0)), np.asarray(batch.column(1))).ravel() if batch.num_rows else total
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    places = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in places.orderBy("place").collect()])


def centred_moments(vectors: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums and covariance of distinct vectors (vector, weight) whose weights add up to ``n``.

    Vectors are centred before they are multiplied, so a mean far from zero
    costs no precision.
    """
    sums = _added(vectors, vectors.schema[0].dataType.elementType.simpleString(), lambda x, weight: weight @ x)

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        away = (n * x - sums) / n
        return (away * weight[:, None]).T @ away

    return sums, _added(vectors, "double", products).reshape(len(sums), -1) / n


def directions(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and their unit eigenvectors as columns, the largest entry of each positive."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], axis=0)
    return values, vectors * np.sign(largest)


def squared_distance(away: np.ndarray) -> pa.Array:
    """Sum of squares of each row, exactly; an error if it does not fit into 64 bits."""
    if away.shape[1] * float(np.abs(away).max(initial=0)) ** 2 >= 2**62:
        away = away.astype(object)
    return pa.array((away * away).sum(axis=1).tolist(), pa.int64())


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 32, weigh_copies: bool = True) -> DataFrame:
    """Whiten ``vectors`` (vec_id, x), x being whole numbers: one row per vector and component, from 1.

    ``whitened`` is the distance of x from the mean along the component, in
    standard deviations. ``explained`` is the component's share of the
    variance, ``deviation`` the sum over dimensions of ``(n * x - sum)²``,
    with ``n`` vectors fitted. ``identity_error`` tells how far the covariance
    of all whitened vectors is from the identity matrix, at most.

    Equal vectors are fitted and whitened once: with the number of their
    copies as weight, or as one if not ``weigh_copies``. A component without
    any spread, as when there are fewer vectors than dimensions, gives a null
    for ``whitened``. Rows whose x is null, empty or holds nulls are left out;
    a null or repeated vec_id makes no difference. Vectors of unequal length
    are an error. Other columns are ignored.
    """
    rows = vectors.select("vec_id", "x").where((F.size("x") > 0) & F.forall("x", lambda v: v.isNotNull()))
    distinct = saved(spark, rows.groupBy("x").agg(F.count("*").alias("copies")), "distinct-vectors")
    weight = (F.col("copies") if weigh_copies else F.lit(1).cast("long")).alias("weight")
    total, n, least, most = distinct.agg(F.sum("copies"), F.sum(weight), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n:
        return spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {WHITENED}")
    if least != most:
        raise ValueError(f"vectors of {least} to {most} dimensions")
    sums, covariance = centred_moments(distinct.select("x", weight), n)
    values, basis = directions(covariance)
    components = min(components, most)
    spread = int((values[:components] > most * np.finfo(float).eps * values[0]).sum())
    scaled = basis[:, :spread] / np.sqrt(values[:spread])
    explained = (values[:components] / (values.sum() or 1)).tolist()

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * _matrix(batch.column(0)) - sums
            whitened = pa.array(list(away / n @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, squared_distance(away), whitened], ["x", "copies", "deviation", "whitened"])

    projected = distinct.mapInArrow(project, "x array<long>, copies long, deviation long, whitened array<double>")
    projected = saved(spark, projected, "whitened-vectors")
    error = float(np.abs(centred_moments(projected.select("whitened", weight), n)[1] - np.eye(spread)).max()) if spread else None

    common = F.col("copies") * COMMON >= total
    few = F.broadcast(projected.where(common))
    joined = rows.join(few, "x").unionByName(rows.join(few.select("x"), "x", "left_anti").join(projected.where(~common), "x"))
    component = F.explode(F.sequence(F.lit(1), F.lit(components))).alias("component")
    each = joined.select("vec_id", "deviation", "whitened", component)
    return each.select(
        "vec_id",
        "component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.get("whitened", F.col("component") - 1).alias("whitened"),
        F.get(F.lit(explained), F.col("component") - 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
