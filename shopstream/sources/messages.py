"""Publishing and reading sale messages on a topic: Kafka, or a folder of text files.

Messages are published from a ``value`` column, one unkeyed string each. Every
transport reads them back as the same records: topic, partition, offset, arrival
time and payload. The file transport keeps one folder per topic with one message
per line (JSON escapes line breaks, so a message never spans lines); it serves
where no broker is reachable and in tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shopstream.schema import MESSAGE_SCHEMA


def topic_folder(root: str, topic: str) -> str:
    """The folder that holds a topic's messages under the file transport."""
    return f"{root.rstrip('/')}/{topic}"


def kafka_write_options(servers: str, topic: str, **options: str) -> dict[str, str]:
    """Producer options: every write acknowledged by all in-sync replicas."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all", **options}


def kafka_read_options(servers: str, topics: Sequence[str], **options: str) -> dict[str, str]:
    """Consumer options: subscribe to the topics from their earliest offsets."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        **options,
    }


def kafka_records(raw: DataFrame) -> DataFrame:
    """The Kafka source's rows as records."""
    return raw.select(
        "topic",
        F.col("partition").alias("topic_part"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def line_records(lines: DataFrame, topic: str) -> DataFrame:
    """Lines of a topic's text files as records.

    Lines have no offsets. A record's position is made of hashes of its file's
    name and of its text, so it stays the same however the files are split or
    reread; equal lines of one file count as copies of one record. It arrived
    when its file was written.
    """
    return lines.select(
        F.lit(topic).alias("topic"),
        F.hash("_metadata.file_name").alias("topic_part"),
        F.xxhash64("value").alias("msg_offset"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def write_messages(
    df: DataFrame,
    topic: str,
    transport: str = "file",
    *,
    root: str | None = None,
    servers: str | None = None,
    **options: str,
) -> None:
    """Publish the ``value`` column as one unkeyed message per row.

    The write runs on the executors in parallel; a failed write fails the
    job, so no message is silently lost.
    """
    values = df.select(F.col("value").cast("string").alias("value"))
    if transport == "file":
        if root is None:
            raise ValueError("the file transport needs a root folder")
        values.write.mode("append").options(**options).text(topic_folder(root, topic))
    elif transport == "kafka":
        if servers is None:
            raise ValueError("the kafka transport needs bootstrap servers")
        values.write.format("kafka").options(**kafka_write_options(servers, topic, **options)).save()
    else:
        raise ValueError(f"unknown transport {transport!r}")


def read_messages(
    spark: SparkSession,
    topics: Sequence[str],
    transport: str = "file",
    *,
    streaming: bool = True,
    root: str | None = None,
    servers: str | None = None,
    **options: str,
) -> DataFrame:
    """The topics' messages as records, as a stream or a batch.

    A first streaming run starts from the earliest message; a restart resumes
    from the position saved in the query's checkpoint.
    """
    if transport == "kafka":
        if servers is None:
            raise ValueError("the kafka transport needs bootstrap servers")
        reader = spark.readStream if streaming else spark.read
        return kafka_records(reader.format("kafka").options(**kafka_read_options(servers, topics, **options)).load())
    if transport != "file":
        raise ValueError(f"unknown transport {transport!r}")
    if root is None:
        raise ValueError("the file transport needs a root folder")
    frames = []
    for topic in topics:
        reader = spark.readStream if streaming else spark.read
        frames.append(line_records(reader.options(**options).text(topic_folder(root, topic)), topic))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _batch_bytes(spark: SparkSession, path: str, max_bytes_per_trigger: int) -> int:
    """The most bytes of the files now under ``path`` that one trigger may take."""
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException:
        return 0  # Nothing is stored yet.
    total, largest = files.agg(F.sum("length"), F.max("length")).first()
    return min(total or 0, max(max_bytes_per_trigger, largest or 0))


def read_record_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_bytes_per_trigger: int = 512 * 2**20,
    spread_to: int | None = None,
    max_bytes_per_task: int = 8 * 2**20,
) -> DataFrame:
    """Bus records stored as Parquet (topic, partition, offset, arrival, payload), as a stream.

    The table ``name`` inside ``folder`` may be one file or a folder of part
    files; each trigger takes new ones up to ``max_bytes_per_trigger``, at least
    one, so batches stay bounded whatever the size of the files. With
    ``spread_to`` each batch is spread over at least that many tasks before
    parsing, for sources whose files are few and large, and over more where a
    task would get above ``max_bytes_per_task`` of the files.
    """
    # A stream takes a single file only by a pattern, so the name's last letter is one.
    path = f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]"
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(path)
    if not spread_to:
        return stream
    tasks = -(-_batch_bytes(spark, path, max_bytes_per_trigger) // max_bytes_per_task)
    return stream.repartition(max(spread_to, tasks))
