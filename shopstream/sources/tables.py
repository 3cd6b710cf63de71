"""Reading the Parquet tables a job runs over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables that grow with the data, and the key their rows are spread on when
# a read yields too few tasks (None: spread evenly). Every job over the
# ledger first keeps one row per order, so hashing on ``order_id`` lets that
# step reuse the spread instead of shuffling again.
FACT_TABLES = {"sale_ledger": "order_id", "sale_messages": None}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a thin input over all cores, leaving a well-split one alone.

    A table stored as a few large row groups scans as a few tasks, which
    leaves most cores idle during CPU-heavy work such as JSON parsing.
    When the scan yields fewer partitions than the cluster's default
    parallelism the rows are repartitioned (on ``key`` when given); a large
    table already arrives in many splits and is not shuffled.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table from a folder of tables; fact tables are spread when thin."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in FACT_TABLES:
        return spread(df, FACT_TABLES[name])
    return df
