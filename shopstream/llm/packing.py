"""Packing tokenized documents into training sequences of balanced cost."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shopstream.llm.text import WordIds, binaries, blocks, text_rows, words

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
# Tokens packed together; a partition is packed in groups of about this size.
GROUP_TOKENS = 2_000_000


@lru_cache(maxsize=1)  # the next task of a worker meets the same words
def _word_ids(model: bytes) -> WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    return WordIds(lambda new: [e.ids for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)])


def document_ids(texts: pa.Array, word_ids: WordIds, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by ``end_id``, and the texts' bounds.

    The tokenizer ignores case and white space and starts a new token at a
    point or comma after a letter. So texts are first put in lower case, with
    a space there, which leaves fewer distinct words to encode. Only its
    special tokens, written ``<|...|>``, depend on case.
    """
    lowered = pc.replace_substring_regex(pc.ascii_lower(texts), "([a-z])([.,])", r"\1 \2")
    dictionary, codes, bounds = words(pc.if_else(pc.match_substring(texts, "<|"), texts, lowered))
    rows = word_ids.lookup(dictionary.to_pylist())
    ids, ends = word_ids.gather(rows[codes])
    text_ends = np.concatenate([[0], ends])[bounds[1:]]
    return np.insert(ids, text_ends, end_id), np.concatenate([[0], text_ends + np.arange(1, len(text_ends) + 1)])


def pack(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents in sequences; returns (document, start, length, sequence, offset).

    Whole sequences are cut off long documents first. What is left goes, in
    descending length, to the sequence of lowest estimated cost that has
    room for it: ``linear * n + quadratic * n * n`` summed over its pieces,
    as each piece attends to itself only. A piece that fits nowhere whole is
    cut to fill the gaps, so a group wastes less than one sequence.
    """
    placed, sequence = [], 0
    rest = lengths % capacity
    for doc in np.flatnonzero(lengths >= capacity).tolist():
        for start in range(0, int(lengths[doc] - rest[doc]), capacity):
            placed.append((doc, start, capacity, sequence, 0))
            sequence += 1
    n = -(-int(rest.sum()) // capacity)
    room, cost = np.full(n, capacity), np.zeros(n)

    def put(doc: int, start: int, size: int, to: int) -> None:
        placed.append((doc, start, size, sequence + to, capacity - int(room[to])))
        room[to] -= size
        cost[to] += linear * size + quadratic * size * size

    homeless = []
    order = np.argsort(-rest, kind="stable")
    for doc in order[: np.count_nonzero(rest)].tolist():
        size = int(rest[doc])
        to = int(np.argmin(np.where(room >= size, cost, np.inf)))
        if room[to] >= size:
            put(doc, int(lengths[doc]) - size, size, to)
        else:
            homeless.append(doc)
    for doc in homeless:
        size = int(rest[doc])
        while size:
            to = int(np.argmax(room))
            part = min(size, int(room[to]))
            put(doc, int(lengths[doc]) - size, part, to)
            size -= part
    return placed


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    linear: float = 1.0,
    quadratic: float = 1 / 2048,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them into sequences of ``capacity`` tokens.

    Returns one row per piece of a document: its place in the document
    (``start``, ``length`` of ``doc_tokens``), its place in a sequence
    (``sequence_id``, ``offset``, without gaps from 0) and its ``ids`` as
    little-endian unsigned 32-bit integers. Every token lies in exactly one
    piece. Each document ends with ``end_id``, so a null or empty text is
    that one token. Repeated rows are packed as separate documents; other
    columns are ignored; an empty table gives no rows.

    Documents are packed where they are read, in groups of a bounded number
    of tokens, so nothing is shuffled and a hot source does not matter.
    """
    model = Path(tokenizer_path).read_bytes()

    def packed(keys: list, parts: list[np.ndarray], lengths: np.ndarray, first: int) -> tuple[pa.RecordBatch, int]:
        placed = np.array(sorted(pack(lengths, capacity, linear, quadratic)), dtype=np.int64)
        doc, start, length, sequence, offset = placed.T
        ids = binaries(np.concatenate(parts), np.concatenate([[0], np.cumsum(length)]))
        columns = [pa.array(keys, pa.int64()).take(pa.array(doc)), start, length, lengths[doc], first + sequence, offset, ids]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names), int(sequence.max()) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(model)
        first = TaskContext.get().partitionId() << 36
        keys, parts, lengths, held = [], [], [], 0
        for block in blocks(batches):
            ids, bounds = document_ids(block.column("text"), word_ids, end_id)
            keys += block.column("doc_id").to_pylist()
            parts.append(ids)
            lengths.append(np.diff(bounds))
            held += len(ids)
            if held >= GROUP_TOKENS:
                batch, used = packed(keys, parts, np.concatenate(lengths), first)
                yield batch
                first += used
                keys, parts, lengths, held = [], [], [], 0
        if keys:
            yield packed(keys, parts, np.concatenate(lengths), first)[0]

    return text_rows(docs).mapInArrow(run, PIECES)
