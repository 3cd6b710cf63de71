"""Scores new orders as their messages arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.codec import earliest_copy, judge_messages, rows_where
from shopstream.streaming.ingest import ARRIVAL_ORDER, fresh_copies, write_epoch


def start_scoring(
    stream: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    inputs: Sequence[str],
    stored: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start scoring the valid orders of a stream of bus records that ``stored`` (order_id) lacks.

    ``score`` gets the order's id, position on the bus and ``inputs``, and
    keeps id and position. An order is scored again only if an older copy of
    it arrives later. A replayed batch overwrites its own scores.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        judged = judge_messages(batch, keep=ARRIVAL_ORDER)
        accepted = rows_where(judged, F.col("reason").isNull()).select("order_id", *ARRIVAL_ORDER, *inputs).persist()
        try:
            low, high = accepted.agg(F.min("order_id"), F.max("order_id")).first()
            known = stored.where(F.col("order_id").between(low, high) if low is not None else F.lit(False))
            new = accepted.join(known.select("order_id"), "order_id", "left_anti")
            write_epoch(score(fresh_copies(new, epoch, out, ["order_id", *inputs])), out, epoch, "order_id")
        finally:
            accepted.unpersist()

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """One score per order: that of its earliest valid copy."""
    return earliest_copy(spark.read.parquet(out), "order_id", ARRIVAL_ORDER, ["order_id", "fail_prob"])
