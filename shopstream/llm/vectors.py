"""Reading vectors as matrices inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, zero: bool = True) -> DataFrame:
    """Rows of ``vectors`` (vec_id, embedding) with an id and only finite components.

    Without ``zero``, vectors of nothing but zeros are left out too.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite
    if not zero:
        kept = kept & F.exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", "embedding").where(kept)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of vectors of equal length as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def best_rows(query: np.ndarray, key: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` rows of lowest ``key``, ties by ``vec_id``; ordered by query."""
    order = np.lexsort((vec_id, key, query))
    sorted_query = query[order]
    first = np.searchsorted(sorted_query, sorted_query)
    return order[np.arange(len(order)) - first < k]
