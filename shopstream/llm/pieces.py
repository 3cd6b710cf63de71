"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from shopstream.llm.text import WordIds, binaries, blocks, coded, text_rows

SPACE = "▁"  # how the vocabulary writes a space
ENCODED = "doc_id long, ids binary, decoded string, n_corrected long"


class MergeCodec:
    """Encodes text by merging the best-scored adjacent pair of symbols again and again.

    No piece holds a space after another character, so text falls apart into
    units (a space, or several, and the word after it) that are encoded
    alone. A key names a unit: without its first space, or as it is written
    in the vocabulary when it starts with ``SPACE``.
    """

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(lib.get_piece_size()) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        self.piece_ids = {lib.id_to_piece(i): i for i in plain}
        self.costs = {piece: -lib.get_score(i) for piece, i in self.piece_ids.items()}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.corrected = 0
        self.words = WordIds(self.encode_units)

    def merge(self, text: str) -> list[int]:
        """Ids of one unit: an agenda of adjacent pairs, best score first, then leftmost."""
        costs, symbols, n = self.costs, list(text), len(text)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in costs:
                agenda.append((costs[pair], i, i + 1, pair))
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            # A pair is stale once either of its symbols took part in another merge.
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != pair or after[left] != right:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = nxt = after[right]
            if nxt < n:
                before[nxt] = left
                wider = pair + symbols[nxt]
                if wider in costs:
                    heappush(agenda, (costs[wider], left, nxt, wider))
            if (prv := before[left]) >= 0:
                wider = symbols[prv] + pair
                if wider in costs:
                    heappush(agenda, (costs[wider], prv, left, wider))
        ids = []
        for symbol in filter(None, symbols):
            if (i := self.piece_ids.get(symbol)) is not None:
                ids.append(i)
            else:
                ids.extend(self.byte_ids[b] for b in symbol.encode())
        return ids

    def encode_units(self, keys: list[str]) -> list[list[int]]:
        """Ids of each unit, checked against the library, whose ids win if they differ."""
        own = [self.merge(key if key.startswith(SPACE) else SPACE + key) for key in keys]
        # The library puts a space first itself, but not before an empty text.
        texts = [key.removeprefix(SPACE) for key in keys]
        for i, ids in enumerate(self.library.encode(texts, num_threads=1)):
            if texts[i] and ids != own[i]:
                own[i] = ids
                self.corrected += 1
        return own

    def units(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
        """The texts' unit keys, for texts with single spaces between words and for others."""
        uneven = np.asarray(pc.match_substring_regex(texts, f"^ |  | $|{SPACE}"), dtype=bool)
        plain = np.flatnonzero(~uneven)
        yield plain, pc.split_pattern(texts.take(pa.array(plain)), " ")
        if uneven.any():
            rest = np.flatnonzero(uneven)
            cut = re.compile(f"{SPACE}+[^{SPACE}]*")
            written = [SPACE + text.replace(" ", SPACE) for text in texts.take(pa.array(rest)).to_pylist()]
            yield rest, pa.array([cut.findall(text) for text in written], pa.list_(pa.string()))


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) with a SentencePiece merge vocabulary and decode the ids.

    Returns per row ``ids`` (with begin and end id, as little-endian
    unsigned 32-bit integers), the ``decoded`` text, and ``n_corrected``:
    how many new units of the row's block the library encoded otherwise, in
    which case its ids are used. A null or empty text gives the begin and end
    id and an empty text. Repeated rows are encoded each; other columns are
    ignored. Nothing is shuffled.
    """
    model = Path(model_path).read_bytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = MergeCodec(model)
        begin, end = codec.library.bos_id(), codec.library.eos_id()
        for block in blocks(batches):
            texts = pc.fill_null(block.column("text"), "")
            for places, lists in codec.units(texts):
                if not len(places):
                    continue
                before = codec.corrected
                dictionary, codes, bounds = coded(lists)
                rows = codec.words.lookup(dictionary.to_pylist())
                ids, ends = codec.words.gather(rows[codes])
                cuts = np.concatenate([[0], ends])[bounds]
                ids = np.insert(ids, np.repeat(cuts, 2)[1:-1], np.tile(np.array([begin, end], np.uint32), len(places)))
                cuts = cuts + 2 * np.arange(len(cuts))
                decoded = [codec.library.decode(ids[a:b].tolist()) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id").take(pa.array(places)),
                        binaries(ids, cuts),
                        pa.array(decoded, pa.string()),
                        pa.array(np.full(len(places), codec.corrected - before)),
                    ],
                    ["doc_id", "ids", "decoded", "n_corrected"],
                )

    return text_rows(docs).mapInArrow(run, ENCODED)
