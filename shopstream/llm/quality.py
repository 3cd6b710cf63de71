"""Text quality by perplexity under a language model of trusted text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.text import blocks, dealt
from shopstream.operators.joins import broadcast_if_small

ORDER = 5
CODE_POINTS = 0x110000
BITS = 21  # of a code point
# Characters of text for each shard of the n-grams.
SHARD_CHARS = 1 << 24
CODEC = "zstd"


def ngrams(texts: Iterable[str | None], apart: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct n-grams of characters in the texts, and how often each text has them.

    Yields the characters of each n-gram as a row, and for each n-gram and text
    that has it the row, the text's number and the count. ``ORDER - 1`` zeros
    start a text. Unless ``apart``, all texts count as number 0.
    """
    start = "\0" * (ORDER - 1)
    texts = [start + (text or "") for text in texts]
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(text) - len(start) for text in texts], np.int64)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    places = np.arange(len(owner), dtype=np.int32)
    places += owner * np.int32(len(start))
    if not apart:
        owner[:] = 0

    def count(a: int, b: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        part = chars[places[a] : places[b - 1] + ORDER]
        used = np.zeros(CODE_POINTS, bool)
        used[part] = True
        alphabet = np.flatnonzero(used)
        n, first, owners = len(alphabet), int(owner[a]), int(owner[b - 1] - owner[a]) + 1
        if n**ORDER * owners >= 2**63:  # counts add up, so any part may be counted alone
            yield from count(a, (a + b) // 2)
            yield from count((a + b) // 2, b)
            return
        codes = (np.cumsum(used, dtype=np.int32) - 1)[part]
        keys = codes[: len(part) - ORDER + 1].astype(np.int64)
        for shift in range(1, ORDER):
            keys *= n
            keys += codes[shift : len(part) - ORDER + 1 + shift]
        keys = keys[places[a:b] - places[a]]
        keys *= owners
        keys += owner[a:b] - first
        keys.sort()
        at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts, keys = np.diff(np.append(at, len(keys))), keys[at]
        grams = keys // owners
        text = keys - grams * owners + first
        new = np.concatenate([[True], grams[1:] != grams[:-1]])
        row, grams = np.cumsum(new) - 1, grams[new]
        columns = []
        for _ in range(ORDER):
            columns.append(alphabet[grams % n])
            grams = grams // n
        yield np.column_stack(columns[::-1]), row, text, counts

    if len(places):
        yield from count(0, len(places))


def shard_of(grams: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each n-gram: by the two characters before its last, which all orders from three up share."""
    mixed = (grams[:, -3].astype(np.uint64) << np.uint64(BITS) | grams[:, -2].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(shards)).astype(np.int64)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers below 2^32 compressed, all first bytes before all second ones."""
    planes = np.ascontiguousarray(values.astype(np.uint32).ravel().view(np.uint8).reshape(-1, 4).T)
    return len(values.ravel()).to_bytes(8, "little") + pa.compress(planes.tobytes(), CODEC, asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * size, CODEC, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view(np.uint32).ravel().astype(np.int64)


def text_numbers(data: bytes, size: int) -> np.ndarray:
    """Numbers of texts, out of ``size``, from their packed steps."""
    return np.cumsum(unpack(data)) % size


def sharded(texts: list[str | None], shards: int, apart: bool = True) -> Iterator[tuple[int, list[bytes]]]:
    """The n-grams of the texts packed by shard: characters, texts with each n-gram, their numbers, and counts."""
    for grams, row, text, counts in ngrams(texts, apart):
        shard = shard_of(grams, shards)
        order = np.argsort(shard, kind="stable")
        place = np.argsort(shard[row].astype(np.uint16 if shards < 1 << 16 else np.int64), kind="stable")
        held = np.bincount(row, minlength=len(grams))[order]
        text, counts, grams = text[place], counts[place], grams[order]
        ends = np.searchsorted(shard[order], np.arange(shards + 1))
        stops = np.concatenate([[0], np.cumsum(held)])[ends]
        for s in np.flatnonzero(np.diff(ends)).tolist():
            own, its = slice(ends[s], ends[s + 1]), slice(stops[s], stops[s + 1])
            yield s, [pack(grams[own].T), pack(held[own]), pack(np.diff(text[its], prepend=0) % len(texts)), pack(counts[its])]


def discounts(seen: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, given how many n-grams occur 1, 2, 3 and 4 times."""
    n = np.maximum(seen, 1.0)
    y = n[0] / (n[0] + 2 * n[1])
    found = [0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def frequencies(counts: np.ndarray) -> np.ndarray:
    """How many of the counts are 1, 2, 3 and 4."""
    return np.array([(counts == k).sum() for k in (1, 2, 3, 4)])


def smooth(counts: np.ndarray, contexts: np.ndarray, below: np.ndarray | float, taken: np.ndarray) -> np.ndarray:
    """Chance of each distinct n-gram's last character; what is taken off a context's counts goes to the order below."""
    less = taken[np.minimum(counts, 3).astype(np.int64)]
    total, saved = np.bincount(contexts, counts), np.bincount(contexts, less)
    rest = np.where(total > 0, saved / np.maximum(total, 1), 1.0)
    return (counts - less) / np.maximum(total, 1)[contexts] + rest[contexts] * below


class Levels:
    """The n-grams of one shard with all their shorter forms down to three characters.

    ``counts[0]`` has how often each distinct n-gram occurs; the shorter forms
    count how many different characters stand before them.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        last = grams[-1]
        _, context = np.unique(grams[-3] << BITS | grams[-2], return_inverse=True)
        forms = []
        for k in range(3, ORDER + 1):
            if k > 3:
                _, context = np.unique(context << BITS | grams[-k], return_inverse=True)
            _, one, form = np.unique(context << BITS | last, return_index=True, return_inverse=True)
            forms.append((form, one, context[one]))
        self.forms = forms[::-1]
        self.counts = [np.bincount(self.forms[0][0], counts)]
        for (_, one, _), (shorter, own, _) in zip(self.forms, self.forms[1:]):
            self.counts.append(np.bincount(shorter[one], self.counts[-1] > 0, len(own)))
        one = self.forms[-1][1]
        self.pairs = grams[-2][one], last[one]

    def chances(self, below: np.ndarray, taken: list[np.ndarray]) -> np.ndarray:
        """Chance of each given n-gram's last character, from those of the last pairs of characters."""
        for k in range(len(self.forms))[::-1]:
            form, _, context = self.forms[k]
            chance = smooth(self.counts[k], context, below, taken[k])
            below = chance[form[self.forms[k - 1][1]]] if k else chance[form]
        return below


class Pairs:
    """Chances of a character after one other, by the number of different characters seen before the pair."""

    def __init__(self, first: np.ndarray, last: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = first << BITS | last, counts
        self.taken = discounts(frequencies(counts)), discounts(frequencies(np.unique(last, return_counts=True)[1]))

    def chances(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        keys, at = np.unique(np.concatenate([self.keys, first << BITS | last]), return_inverse=True)
        counts = np.bincount(at[: len(self.keys)], self.counts, len(keys))
        _, single = np.unique(keys & (1 << BITS) - 1, return_inverse=True)
        seen = np.bincount(single, counts > 0)
        alone = smooth(seen, np.zeros(len(seen), np.int64), 1 / CODE_POINTS, self.taken[1])
        return smooth(counts, keys >> BITS, alone[single], self.taken[0])[at[len(self.keys) :]]


def _learn(trusted: DataFrame, shards: int) -> tuple[Pairs, list[np.ndarray]]:
    """What the shards need to know of each other: the pairs of characters, and the discounts of the longer n-grams."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for shard, (grams, _, _, counts) in sharded(block.column("text").to_pylist(), shards, apart=False):
                yield pa.RecordBatch.from_pydict({"shard": [shard], "grams": [grams], "counts": [counts]})

    def tally(table: pa.Table) -> pa.Table:
        grams = np.hstack([unpack(g).reshape(ORDER, -1) for g in table["grams"].to_pylist()])
        levels = Levels(grams, np.concatenate([unpack(c) for c in table["counts"].to_pylist()]))
        keys, n = np.unique(levels.pairs[0] << BITS | levels.pairs[1], return_counts=True)
        times = np.concatenate([frequencies(c) for c in levels.counts])
        return pa.table({"key": np.concatenate([-1 - np.arange(len(times)), keys]), "n": np.concatenate([times, n])})

    packed = dealt(trusted.select("text")).mapInArrow(count, "shard long, grams binary, counts binary")
    found = packed.groupBy("shard").applyInArrow(tally, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    keys, n = (np.asarray(found[c], dtype=np.int64) for c in ("key", "n"))
    times = np.zeros(4 * (ORDER - 2))
    times[-1 - keys[keys < 0]] = n[keys < 0]
    keys, n = keys[keys >= 0], n[keys >= 0]
    return Pairs(keys >> BITS, keys & (1 << BITS) - 1, n), [discounts(t) for t in times.reshape(-1, 4)]


def score_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, slack: float = 1.1) -> DataFrame:
    """Perplexity of each text of ``docs`` (doc_id, text, lang) under a model of ``trusted`` texts, and whether to keep it.

    ``trusted`` has doc_id; the texts of ``docs`` with these ids train a model
    of n-grams of characters with interpolated modified Kneser-Ney smoothing.
    A text is kept if its perplexity is at most ``slack`` times that
    ``quantile`` of the trusted texts in its language, or in all languages
    where its own has none. Returns doc_id, lang, ``perplexity`` and
    ``keep``. A null or empty text has perplexity null and is not kept.
    Without trusted texts everything else is kept.

    The n-grams grow with the corpus, so no task holds them all: texts send the
    counts of their n-grams to shards, where they meet the trusted ones, and get
    back sums of log chances. Only the pairs of characters go to every task. The
    trusted ids do too while they are few; beyond that the texts are shuffled
    once.
    """
    docs = docs.select("doc_id", "text", "lang")
    trusted = broadcast_if_small(trusted.select("doc_id").where("doc_id is not null").distinct())
    shards = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARD_CHARS
    pairs, taken = _learn(docs.join(trusted, "doc_id", "left_semi"), shards)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in blocks(batches):
            number += 1
            texts = block.column("text").to_pylist()
            known = np.flatnonzero(np.asarray(block.column("trusted").fill_null(False).to_numpy(zero_copy_only=False), bool))
            head = [number, block.num_rows, pack(known)]
            about = [block.column("doc_id").to_pylist(), block.column("lang").to_pylist(), [len(t or "") for t in texts]]
            yield pa.RecordBatch.from_pylist([dict(zip(sent.names, [number % shards, *head, None, None, None, None, *about]))], sent)
            for shard, parts in sharded(texts, shards):
                yield pa.RecordBatch.from_pylist([dict(zip(sent.names, [shard, *head, *parts, None, None, None]))], sent)

    about = [("doc_id", pa.list_(pa.int64())), ("lang", pa.list_(pa.string())), ("length", pa.list_(pa.int64()))]
    sent = pa.schema(
        [("shard", pa.int64()), ("block", pa.int64()), ("size", pa.int64())]
        + [(name, pa.binary()) for name in ("known", "grams", "held", "texts", "counts")]
        + about
    )
    rest = "doc_id array<long>, lang array<string>, length array<long>"

    def meet(table: pa.Table) -> pa.Table:
        whole = table.filter(pc.is_valid(table["grams"]))
        rows = whole.select(["size", "known", "held", "texts", "counts"]).to_pylist()
        grams = [unpack(g.as_py()).reshape(ORDER, -1) for g in whole["grams"]]
        sums = []
        if rows:
            seen = []
            for row in rows:
                known = np.zeros(row["size"], bool)
                known[unpack(row["known"])] = True
                held = unpack(row["held"])
                counts = unpack(row["counts"]) * known[text_numbers(row["texts"], row["size"])]
                seen.append(np.add.reduceat(counts, np.cumsum(held) - held))
            ends = np.cumsum([g.shape[1] for g in grams])[:-1]
            levels = Levels(np.hstack(grams), np.concatenate(seen))
            logs = np.log(levels.chances(pairs.chances(*levels.pairs), taken))
            for row, own in zip(rows, np.split(logs, ends)):
                value = np.repeat(own, unpack(row["held"])) * unpack(row["counts"])
                sums.append(np.bincount(text_numbers(row["texts"], row["size"]), value, row["size"]).astype(np.float32))
        scored = pa.table({"block": whole["block"], "sums": pa.array(sums, pa.list_(pa.float32()))})
        pa.default_memory_pool().release_unused()  # the worker may live on
        heads = table.filter(pc.is_null(table["grams"])).select(["block", "doc_id", "lang", "length"])
        return pa.concat_tables([scored, heads], promote_options="default").select(["block", "sums", "doc_id", "lang", "length"])

    def add(table: pa.Table) -> pa.Table:
        head = table.filter(pc.is_valid(table["doc_id"]))
        length = np.asarray(head["length"].combine_chunks().flatten(), dtype=np.int64)
        total = np.zeros(len(length))
        for sums in table["sums"].drop_null():
            total += np.asarray(sums.values)
        perplexity = pa.array(np.exp(-total / np.maximum(length, 1)), mask=length == 0)
        columns = [head["doc_id"].combine_chunks().flatten(), head["lang"].combine_chunks().flatten(), perplexity]
        return pa.table(columns, names=["doc_id", "lang", "perplexity"])

    marked = dealt(docs).join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left")
    packed = marked.mapInArrow(send, f"shard long, block long, size long, known binary, grams binary, held binary, texts binary, counts binary, {rest}")
    summed = packed.groupBy("shard").applyInArrow(meet, f"block long, sums array<float>, {rest}")
    scored = summed.groupBy("block").applyInArrow(add, "doc_id long, lang string, perplexity double").persist()
    known = scored.join(trusted, "doc_id", "left_semi").groupBy("lang")
    limits = known.agg(F.percentile_approx("perplexity", quantile, 1000).alias("limit")).collect()  # one row per language
    limits = {row.lang: row.limit * slack for row in limits if row.limit is not None}
    limit = F.lit(max(limits.values(), default=float("inf")))
    for lang, value in limits.items():
        limit = F.when(F.col("lang").eqNullSafe(lang), value).otherwise(limit)
    return scored.withColumn("keep", F.coalesce(F.col("perplexity") <= limit, F.lit(False)))
