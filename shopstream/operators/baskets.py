"""Which things the same people buy: similarity of their sets of buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.session import scratch_path

# Items of a basket that are paired in one go; longer baskets are cut into parts of this size.
PART = 100


def basket_pairs(baskets: DataFrame, part: int = PART) -> DataFrame:
    """All pairs (a, b), a < b, of items in the same basket (basket, items), items being sorted and distinct.

    The parts of a long basket are paired with each other and dealt to all
    tasks, so a customer who buys everything does not keep one task busy.
    """
    length = F.size("items")
    short = baskets.where(length <= part).select(F.col("items").alias("left"), F.col("items").alias("right"))
    starts = F.sequence(F.lit(1), length, F.lit(part))
    cut = baskets.where(length > part).select("basket", "items", F.explode(starts).alias("i"))
    cut = cut.select("basket", "items", "i", F.explode(F.sequence("i", length, F.lit(part))).alias("j")).repartition("basket", "i", "j")
    long = cut.select(F.slice("items", F.col("i"), part).alias("left"), F.slice("items", F.col("j"), part).alias("right"))
    first = short.union(long).select(F.explode("left").alias("a"), "right")
    return first.select("a", F.explode("right").alias("b")).where("a < b")


def most_similar(spark: SparkSession, bought: DataFrame, item: str, buyer: str, top: int = 5, part: int = PART) -> DataFrame:
    """Per item, the ``top`` others with the highest Jaccard similarity of their sets of buyers.

    ``bought`` may repeat a pair of item and buyer. Only items with a common
    buyer are listed; ties go to the smaller item. Pairs are counted where
    they arise, so what is shuffled grows with the pairs of items, not with
    the buyers.
    """
    path = scratch_path(spark, "baskets")
    known = bought.where(F.col(item).isNotNull() & F.col(buyer).isNotNull())
    known.groupBy(F.col(buyer).alias("basket")).agg(F.array_sort(F.collect_set(item)).alias("items")).write.parquet(path)
    baskets = spark.read.parquet(path)
    buyers = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("buyers"))
    common = basket_pairs(baskets, part).groupBy("a", "b").agg(F.count("*").alias("common"))
    common = common.join(buyers.toDF("a", "buyers_a"), "a").join(buyers.toDF("b", "buyers_b"), "b")
    either = F.col("buyers_a") + F.col("buyers_b") - F.col("common")
    pairs = common.select("a", "b", "common", (F.col("common") / either).alias("similarity"))
    both = pairs.union(pairs.select("b", "a", "common", "similarity"))
    best = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
