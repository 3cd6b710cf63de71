"""Text helpers for operators that work on Arrow batches inside Spark tasks.

Words repeat far more often than they are new, so the operators encode or
score each distinct word of a block once and gather the results with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopstream.sources.tables import spread

# Text of one block, in bytes; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
# Distinct words kept between blocks before a task starts afresh.
CACHE_WORDS = 300_000
# Bytes from which on a word is hashed apart from the others.
LONG_WORD = 64


def dealt(docs: DataFrame) -> DataFrame:
    """``docs`` spread over all cores when thin, to be sent to Python in batches of bounded size.

    Spark cuts Arrow batches by rows, whatever their length; for texts the
    session is told to cut them by bytes as well.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BLOCK_BYTES))
    return spread(docs)


def text_rows(docs: DataFrame) -> DataFrame:
    """The two columns that most text operators read."""
    return dealt(docs.select("doc_id", "text"))


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``BLOCK_BYTES`` of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(lengths, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()  # the worker may live on


def keep_where(docs: DataFrame, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts ``wanted`` says True of."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield block.filter(pa.array(wanted(block.column("text"))))

    return dealt(docs).mapInArrow(run, docs.schema)


def coded(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct strings of a list array, the code of each element, and the lists' bounds.

    Empty strings are left out.
    """
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes = np.asarray(encoded.indices, dtype=np.int64)
    bounds = offsets - offsets[0]
    empty = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if empty >= 0:
        kept = codes != empty
        bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        codes = codes[kept]
    return encoded.dictionary, codes, bounds


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts' words between ASCII white space, coded; a null text has none."""
    return coded(pc.ascii_split_whitespace(pc.fill_null(texts, "")))


class WordIds:
    """Token ids per distinct word, encoded once and kept for later blocks."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def lookup(self, dictionary: list[str]) -> np.ndarray:
        """Row of each word, after encoding those not seen before."""
        if len(self.rows) > CACHE_WORDS:
            self.clear()
        new = [w for w in dictionary if w not in self.rows]
        if new:
            encoded = self.encode(new)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            lengths = np.fromiter(map(len, encoded), np.int64, len(new))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
            self.ids = np.concatenate([self.ids, flat])
        return np.fromiter(map(self.rows.__getitem__, dictionary), np.int64, len(dictionary))

    def gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in ``rows``, in order, and where each word's ids end."""
        starts = self.starts[rows]
        lengths = self.starts[rows + 1] - starts
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.arange(total) + np.repeat(starts - ends + lengths, lengths)], ends


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``values`` cut at ``bounds`` as a binary column, without copying."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    large = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    )
    return large.cast(pa.binary())


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes, so that sums of them can be hashed on."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def hash_words(dictionary: pa.StringArray) -> np.ndarray:
    """64-bit hashes of words, taken in eight bytes at a time."""
    if not len(dictionary):
        return np.zeros(0, np.uint64)
    ends = np.frombuffer(dictionary.buffers()[1], np.int32)[dictionary.offset : dictionary.offset + len(dictionary) + 1].astype(np.int64)
    starts, lengths = ends[:-1], np.diff(ends)
    data = np.concatenate([np.frombuffer(dictionary.buffers()[2], np.uint8, int(ends[-1])), np.zeros(8, np.uint8)])
    hashed = mix(lengths.astype(np.uint64) + np.uint64(1))
    for at in range(0, min(int(lengths.max()), LONG_WORD), 8):
        own = np.flatnonzero(lengths > at)
        part = data[(starts[own] + at)[:, None] + np.arange(8)]
        part[np.arange(8) >= (lengths[own] - at)[:, None]] = 0
        hashed[own] = mix(hashed[own] * np.uint64(31) + part.view(np.uint64).ravel())
    long = np.flatnonzero(lengths > LONG_WORD)
    if len(long):
        hashed[long] = pd.util.hash_array(np.array(dictionary.take(pa.array(long)).to_pylist(), dtype=object), categorize=False)
    return hashed


def planes(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones, and so on, which Spark compresses better."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T).view(kind).ravel()


def steps(values: np.ndarray) -> bytes:
    """Ascending 64-bit hashes as the bytes of the steps between them."""
    return planes(np.diff(values, prepend=np.uint64(0)))


def from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.uint64), dtype=np.uint64)
