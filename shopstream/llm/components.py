"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.session import scratch_path


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read again, which cuts its lineage."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node it is connected with: (node, root).

    Each round hangs the neighbours of a node on the smallest of them, first
    the larger ones, then the smaller ones, until every tree is a star. The
    number of edges does not grow, and a node with many neighbours is a
    window that Spark can spill, not a list in memory.
    """
    edges = saved(spark, edges.select("a", "b").where("a <> b").distinct(), "edges")
    least = F.least("node", F.min("other").over(Window.partitionBy("node")))
    seen = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        large = both.withColumn("root", least).where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))
        down = large.where("node <> other").distinct()
        small = down.withColumn("root", least)
        small = small.select(F.col("other").alias("a"), F.col("root").alias("b")).union(small.select("node", "root"))
        edges = saved(spark, small.where("a <> b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
