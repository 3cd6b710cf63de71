"""Joining documents whose sets of word n-grams are alike."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.components import components, saved
from shopstream.llm.text import binaries, blocks, from_planes, from_steps, hash_words, mix, planes, steps, text_rows, words

WORDS = 5
# N-grams of one fragment, on average, and documents of one batch at most.
FRAGMENT_NGRAMS = 500_000
BATCH_DOCS = 60_000
# An n-gram in so many documents of a batch is common everywhere; its documents do not travel.
COMMON = 256
COMMON_RANK = 255
ANNOUNCED = np.uint16(65_535)  # stands for the documents of a common n-gram
BANDS = 4  # fragments in which the overlap of a pair is counted apart
STAR_ROUNDS = 2

POSTINGS = "fragment long, batch long, ngrams binary, docs binary, doc_ids array<long>, sizes array<long>"
RANKED = "batch long, ngrams binary, docs binary, ranks binary, doc_ids array<long>, sizes array<long>"


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text, as (n-gram, place of its text), ordered by n-gram.

    A text with fewer than ``WORDS`` words has the whole of it as its only one.
    """
    dictionary, codes, bounds = words(pc.ascii_lower(texts))
    hashed = hash_words(dictionary)[codes]
    counts = np.diff(bounds)
    grams = np.zeros(max(0, len(hashed) - WORDS + 1), np.uint64)
    for k in range(WORDS if len(grams) else 0):
        grams = mix(grams * np.uint64(31) + hashed[k : len(grams) + k])
    full = np.maximum(counts - WORDS + 1, 0)
    starts = np.repeat(bounds[:-1] - np.cumsum(full) + full, full) + np.arange(full.sum())
    grams, docs = grams[starts], np.repeat(np.arange(len(texts)), full)
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    whole = np.full(len(short), 7, np.uint64)
    for k in range(WORDS - 1):
        longer = counts[short] > k
        whole[longer] = mix(whole[longer] * np.uint64(37) + hashed[bounds[short[longer]] + k])
    grams, docs = np.concatenate([grams, whole]), np.concatenate([docs, short])
    order = np.argsort(grams, kind="stable")
    grams, docs = grams[order], docs[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (docs[1:] != docs[:-1])
    return grams[new], docs[new]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(values)))


def _batch_rows(rows: list[tuple]) -> pa.RecordBatch:
    fragment, batch, grams, docs, ids, sizes = zip(*rows)
    longs = pa.list_(pa.int64())
    columns = [pa.array(fragment, pa.int64()), pa.array(batch, pa.int64()), pa.array(grams, pa.binary()), pa.array(docs, pa.binary())]
    return pa.RecordBatch.from_arrays([*columns, pa.array(ids, longs), pa.array(sizes, longs)], ["fragment", "batch", "ngrams", "docs", "doc_ids", "sizes"])


def shared_ngrams(docs: DataFrame) -> DataFrame:
    """Per document its number of n-grams and, if they may suffice for a link, those that other documents have too.

    The order of all n-grams by hash is cut into fragments of bounded size.
    Each task sorts its documents' n-grams and sends every fragment its
    stretch; there, an n-gram's documents are counted, and those with company
    go back to their batch with their frequency. ``ngrams`` is ordered from
    rare to common; it is null where fewer than three quarters are shared,
    since such a document is like no other.
    """
    rows = text_rows(docs)
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    fragments = max(1, int(size / 6 / FRAGMENT_NGRAMS))
    edges = np.array([(k << 64) // fragments for k in range(1, fragments)], dtype=np.uint64)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for block in (b.slice(i, BATCH_DOCS) for b in blocks(batches) for i in range(0, b.num_rows, BATCH_DOCS)):
            grams, docs = shingles(block.column("text"))
            own = fragments + number % fragments  # rows that no fragment needs
            found = [(own, number, b"", b"", block.column("doc_id").to_pylist(), np.bincount(docs, minlength=block.num_rows).tolist())]
            docs = docs.astype(np.uint16)
            starts, lengths = _runs(grams)
            common = lengths >= COMMON
            if common.any():
                many = np.repeat(common, lengths)
                found.append((own, number, steps(grams[many]), planes(docs[many]), None, None))
                first = np.zeros(len(grams), bool)
                first[starts[common]] = True
                docs = np.where(many, ANNOUNCED, docs)[first | ~many]
                grams = grams[first | ~many]
            cuts = [0, *np.searchsorted(grams, edges).tolist(), len(grams)]
            found += [(k, number, steps(grams[a:b]), planes(docs[a:b]), None, None) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield _batch_rows(found)
            number += 1

    def rank(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns("fragment")
        parts = [from_steps(x) for x in table["ngrams"].to_pylist()]
        sizes = np.array([len(part) for part in parts])
        if key[0].as_py() >= fragments:
            ranks = [bytes([COMMON_RANK]) * n for n in sizes.tolist()]
            return table.add_column(3, "ranks", pa.array(ranks, pa.binary()))
        grams = np.concatenate(parts)
        docs = np.concatenate([from_planes(x, np.uint16) for x in table["docs"].to_pylist()])
        order = np.argsort(grams, kind="stable")
        starts, lengths = _runs(grams[order])
        ranks = np.minimum(lengths, COMMON_RANK - 1)
        ranks[np.maximum.reduceat(docs[order] == ANNOUNCED, starts)] = COMMON_RANK
        rank_of = np.empty(len(grams), np.uint8)
        rank_of[order] = np.repeat(ranks, lengths)
        kept = (rank_of > 1) & (docs != ANNOUNCED)
        bounds = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(sizes)])]
        grams, docs, cuts = grams[kept], docs[kept], list(zip(bounds, bounds[1:]))
        packed = {"ngrams": [steps(grams[a:b]) for a, b in cuts], "docs": [planes(docs[a:b]) for a, b in cuts]}
        columns = {"batch": table["batch"], **{c: pa.array(p, pa.binary()) for c, p in packed.items()}, "ranks": binaries(rank_of[kept], bounds)}
        return pa.table(columns | {"doc_ids": table["doc_ids"], "sizes": table["sizes"]}).filter(pa.array(np.diff(bounds) > 0))

    def gather(table: pa.Table) -> pa.Table:
        lists = table.filter(pc.is_valid(table["doc_ids"]))
        ids, sizes = lists["doc_ids"].combine_chunks().flatten(), np.asarray(lists["sizes"].combine_chunks().flatten())
        grams = np.concatenate([np.zeros(0, np.uint64), *map(from_steps, table["ngrams"].to_pylist())]).view(np.int64)
        docs = np.concatenate([np.zeros(0, np.uint16), *(from_planes(x, np.uint16) for x in table["docs"].to_pylist())])
        ranks = np.frombuffer(b"".join(table["ranks"].to_pylist()), np.uint8)
        shared = np.bincount(docs, minlength=len(sizes))
        linked = (4 * shared >= 3 * sizes) & (sizes > 0)
        kept = linked[docs]
        grams, docs, ranks = grams[kept], docs[kept], ranks[kept]
        order = np.lexsort((grams, ranks, docs))
        bounds = np.concatenate([[0], np.cumsum(np.where(linked, shared, 0))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(grams[order]), mask=pa.array(~linked))
        return pa.table({"doc_id": ids, "n_shingles": sizes, "ngrams": lists})

    postings = rows.mapInArrow(cut, POSTINGS).groupBy("fragment").applyInArrow(rank, RANKED)
    return postings.groupBy("batch").applyInArrow(gather, "doc_id long, n_shingles long, ngrams array<long>")


def _alike(a: Column, b: Column, overlap: Column) -> Column:
    return 100 * overlap >= 75 * (a + b - overlap)


def _links(spark: SparkSession, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are alike: overlaps are counted in each fragment of the n-gram order, then summed."""
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    inside = F.filter("ngrams", lambda g: F.pmod(g, F.lit(BANDS)) == F.col("band"))
    cut = sets.select("node", "n", "ngrams", band.alias("band")).select("node", "n", "band", inside.alias("part"))
    left = cut.select(F.col("node").alias("a"), F.col("n").alias("n_a"), "band", F.col("part").alias("part_a"))
    right = cut.select(F.col("node").alias("b"), F.col("n").alias("n_b"), "band", F.col("part").alias("part_b"))
    counted = pairs.join(left, "a").join(right, ["b", "band"])
    overlap = F.sum(F.size(F.array_intersect("part_a", "part_b"))).alias("overlap")
    summed = counted.groupBy("a", "b", "n_a", "n_b").agg(overlap)
    return summed.where(_alike(F.col("n_a"), F.col("n_b"), F.col("overlap"))).select("a", "b")


def near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) that are alike: the Jaccard similarity of their word 5-grams is 0.75 or more.

    Returns per row doc_id, ``n_shingles`` and ``component_id``, the smallest
    doc_id among all documents that links reach. Words are divided by ASCII
    white space and compared without regard to the case of A to Z. A null or
    empty text has no n-grams and is linked with nothing. Rows repeated with
    one id are copies of one document. Other columns are ignored.

    Sets of n-grams that are equal are compared once. A pair that is alike
    shares one of the rarest quarter of either's n-grams, so only documents
    that meet there are compared. In a group of copies all pairs would meet;
    so each document is first compared with one or two of those it meets,
    and only documents that these links leave apart are compared in full.
    """
    members = saved(spark, shared_ngrams(docs), "shared-ngrams")
    whole = F.size("ngrams") == F.col("n_shingles")
    node = F.when(whole, F.xxhash64("ngrams", "n_shingles")).otherwise(F.xxhash64("ngrams", "n_shingles", "doc_id"))
    members = members.withColumn("node", F.when(F.col("ngrams").isNotNull(), node))
    sets = members.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("ngrams").alias("ngrams"))
    sets = saved(spark, sets, "ngram-sets")
    rarest = F.slice("ngrams", F.lit(1), F.size("ngrams") - F.ceil(F.col("n") * 0.75).cast("int") + 1)
    # How many n-grams a document has from this one on; what came before is not in the other document.
    meeting = sets.select("node", "n", F.size("ngrams").alias("size"), F.posexplode(rarest).alias("place", "ngram"))
    meeting = meeting.select("node", "n", "ngram", (F.col("size") - F.col("place")).alias("rest"))
    group = Window.partitionBy("ngram")
    meeting = saved(spark, meeting.withColumn("company", F.count("*").over(group)).where("company > 1").drop("company"), "meetings")
    close = F.expr("7 * least(rest, rest_b) >= 3 * (n + n_b)")

    links = None
    roots = spark.createDataFrame([], "node long, root long")
    for turn in range(STAR_ROUNDS + 1):
        apart = meeting.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        apart = apart.withColumns({"low": F.min("root").over(group), "high": F.max("root").over(group)}).where("low <> high")
        if turn < STAR_ROUNDS:
            # First all meet the document with the fewest n-grams of its own, likely the original of the
            # copies; then hubs are drawn anew for every other n-gram and turn, so that each meets several.
            drawn = F.xxhash64("node", F.pmod("ngram", F.lit(4)), F.lit(turn))
            ticket = F.struct((F.col("n") - F.col("rest") if turn == 0 else F.lit(0)).alias("own"), drawn.alias("drawn"))
            hub = F.min(F.struct(ticket, "node", "n", "rest", "root")).over(group)
            pairs = apart.withColumn("hub", hub).where("hub.root <> root")
            pairs = pairs.select("node", "n", "rest", F.col("hub.node").alias("b"), F.col("hub.n").alias("n_b"), F.col("hub.rest").alias("rest_b"))
        else:
            other = apart.select("ngram", *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "rest", "root"))).withColumnRenamed("node_b", "b")
            pairs = apart.join(other, "ngram").where("root < root_b")
        pairs = pairs.where(close).select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
        found = saved(spark, _links(spark, pairs, sets), "links")
        if found.isEmpty():
            if turn < STAR_ROUNDS:
                continue
            break
        links = found if links is None else links.union(found)
        roots = components(spark, links)

    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(least, "root", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the near copies: the document of smallest id stays of each group, once if its row is repeated."""
    copies = near_copies(spark, docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)
