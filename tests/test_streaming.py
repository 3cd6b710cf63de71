from __future__ import annotations

import pytest
from shopstream.plans import reference_sql
from shopstream.plans.message_checks import messages_table, valid_orders
from shopstream.schema import MESSAGE_SCHEMA
from shopstream.sources.messages import kafka_records, read_messages, read_record_table_stream, write_messages
from shopstream.sources.tables import read_table
from shopstream.streaming.batches import batch_folder_sink, micro_batch_load


def _batch_sizes(spark, sink):
    counted = spark.read.parquet(sink).groupBy("batch_no").count().orderBy("batch_no").collect()
    assert [r["batch_no"] for r in counted] == list(range(len(counted)))
    return [r["count"] for r in counted]


def test_batches_are_bounded_by_records_whatever_the_files(spark, tmp_path):
    root, sink = str(tmp_path / "bus"), str(tmp_path / "sink")

    def publish(*sizes):
        for size in sizes:
            rows = spark.range(size).selectExpr("concat(id, '-', uuid()) as value").coalesce(1)
            write_messages(rows, "orders", root=root)

    def load():
        stream = read_messages(spark, ["orders"], root=root, maxFilesPerTrigger="1")
        micro_batch_load(stream, batch_folder_sink(sink), str(tmp_path / "w"), max_records=1000)
        return _batch_sizes(spark, sink)

    publish(50, 50, 50, 2500, 30)
    first = load()
    assert sum(first) == 2680
    assert all(101 <= n <= 1000 for n in first[:-1])
    publish(40, 70)
    second = load()
    assert second[: len(first)] == first and second[len(first) :] == [110]
    assert load() == second
    delivered = spark.read.parquet(sink)
    assert delivered.select("payload").distinct().count() == delivered.count() == 2790


def test_kafka_rows_become_the_same_records(spark):
    raw = spark.sql(
        "select 't' as topic, 3 as partition, 7L as offset, timestamp'2020-01-01' as timestamp, "
        "cast('{}' as binary) as value, cast(null as binary) as key"
    )
    assert kafka_records(raw).dtypes == [(f.name, f.dataType.simpleString()) for f in MESSAGE_SCHEMA]


def test_batches_are_bounded_by_bytes_whatever_the_files(spark, sf0001, tmp_path):
    source, sizes = str(tmp_path / "source"), []
    messages_table(spark, sf0001).repartition(6).write.parquet(source)
    stream = read_record_table_stream(spark, source, "*.parquet", max_bytes_per_trigger=1000)
    query = stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    query.option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start().awaitTermination()
    assert len(sizes) == 6 and sum(sizes) == messages_table(spark, sf0001).count()


def test_a_large_batch_is_spread_over_more_tasks(spark, sf0001, tmp_path):
    source, tasks = str(tmp_path / "source"), []
    messages_table(spark, sf0001).coalesce(1).write.parquet(source)
    stored = sum(f.stat().st_size for f in (tmp_path / "source").glob("*.parquet"))
    for limit in (stored, -(-stored // 5)):
        stream = read_record_table_stream(spark, source, "*.parquet", spread_to=2, max_bytes_per_task=limit)
        query = stream.writeStream.foreachBatch(lambda batch, _: tasks.append(batch.rdd.getNumPartitions()))
        query.option("checkpointLocation", str(tmp_path / f"c{limit}")).trigger(availableNow=True).start().awaitTermination()
    assert tasks == [2, 5]
