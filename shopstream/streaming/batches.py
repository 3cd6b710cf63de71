"""Hands an unbounded stream to a sink that only takes bounded batches.

A batch holds at least ``min_records`` and at most ``max_records`` records,
whatever the sizes of the files or fetches they come in. A short fetch waits
in a folder for the next one, a large one is cut into slices in log order, and
what is left when the stream has been drained goes out as a last, short batch.

Batches are numbered from 0 in delivery order. What waits and the next number
are kept per epoch, so a replayed epoch delivers the same records under the same
numbers; a sink that overwrites by number therefore stores nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shopstream.operators.sampling import number_rows
from shopstream.streaming.ingest import ARRIVAL_ORDER

Sink = Callable[[DataFrame, int], None]


def _save_progress(spark: SparkSession, work: str, epoch: int, next_batch: int, waiting: int) -> None:
    row = spark.range(1).select(
        F.lit(next_batch).cast("bigint").alias("next_batch"), F.lit(waiting).cast("bigint").alias("waiting")
    )
    row.write.mode("overwrite").parquet(f"{work}/progress/epoch={epoch}")


def _progress(spark: SparkSession, work: str, epoch: int) -> tuple[int, DataFrame | None]:
    """The next batch number after an epoch, and the records that still wait for a batch."""
    if epoch < 0:
        return 0, None
    saved = spark.read.parquet(f"{work}/progress/epoch={epoch}").first()
    waiting = spark.read.parquet(f"{work}/waiting/epoch={epoch}") if saved["waiting"] else None
    return saved["next_batch"], waiting


def _deliver(rows: DataFrame, n: int, first: int, slices: int, path: str, order: Sequence[str], sink: Sink) -> None:
    """Hand ``n`` rows to the sink in ``slices`` batches of nearly equal size, in log order."""
    if slices == 1:
        sink(rows, first)
        return
    numbered = number_rows(rows, order)
    part = F.floor(F.col("ix") * slices / F.lit(n)).cast("int")
    numbered.withColumn("slice", part).drop("ix").write.mode("overwrite").partitionBy("slice").parquet(path)
    for i in range(slices):
        sink(rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/slice={i}"), first + i)


def micro_batch_load(
    stream: DataFrame,
    sink: Sink,
    work: str,
    min_records: int = 101,
    max_records: int = 1_000_000,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> None:
    """Drain the stream into ``sink(batch, batch_no)`` and return once the last batch is out.

    A later call with the same ``work`` folder resumes where this one ended.
    """
    if max_records < 2 * min_records:
        raise ValueError("max_records must be at least twice min_records, or a slice could fall short")
    spark = stream.sparkSession

    def process(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        next_batch, waiting = _progress(session, work, epoch - 1)
        rows = (batch if waiting is None else waiting.unionByName(batch)).persist()
        try:
            n = rows.count()
            if n < min_records:
                rows.write.mode("overwrite").parquet(f"{work}/waiting/epoch={epoch}")
                _save_progress(session, work, epoch, next_batch, n)
                return
            slices = -(-n // max_records)
            _deliver(rows, n, next_batch, slices, f"{work}/slices/epoch={epoch}", order, sink)
            _save_progress(session, work, epoch, next_batch + slices, 0)
        finally:
            rows.unpersist()

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    try:
        last = spark.read.parquet(f"{work}/progress").agg(F.max("epoch").alias("epoch")).first()["epoch"]
    except AnalysisException:
        return  # The stream has never held a record.
    next_batch, waiting = _progress(spark, work, last)
    if waiting is not None:
        sink(waiting, next_batch)
        _save_progress(spark, work, last, next_batch + 1, 0)


def batch_folder_sink(path: str) -> Sink:
    """A batch sink writing each batch, tagged with ``batch_no``, to its own folder."""

    def sink(batch: DataFrame, batch_no: int) -> None:
        out = batch.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_no}")

    return sink
