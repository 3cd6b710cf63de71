"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.
``run`` writes what a stage returns as Parquet and reads it again for the
next, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import jobs
from shopstream.llm.jaccard import keep_one_of_each
from shopstream.llm.language import drop_unidentified
from shopstream.llm.packing import pack_sequences
from shopstream.llm.private_data import mask_private_data, train_secret_model
from shopstream.llm.toxicity import drop_toxic
from shopstream.session import scratch_path
from shopstream.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    return drop_toxic(docs, jobs.toxicity_model(spark, tables_dir))


def remove_unidentified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return drop_unidentified(docs, jobs.language_model(spark, tables_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(spark, docs)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind, and count the characters anew."""
    masked = mask_private_data(docs, train_secret_model(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece, with its token ids."""
    return pack_sequences(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("language", remove_unidentified),
    ("near copies", remove_near_copies),
    ("private data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
