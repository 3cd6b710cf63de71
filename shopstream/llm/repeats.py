"""Removing passages that stand earlier in the collection too, found by recompression of the texts.

Recompression shortens a text in rounds: a run of equal symbols gets one name,
then so do pairs of neighbours. Whether two symbols become a pair depends on
them alone, and a name is a hash of what it stands for, so all tasks give
equal passages the same symbols, except near their ends. Long passages
therefore share a symbol for several words in a row, and only windows around
shared symbols have to be compared.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.text import from_planes, from_steps, hash_words, mix, planes, steps, text_rows, words

WINDOW = 20
ROUNDS = 5
# Text of one block, in bytes, on average, and hashes of one fragment.
BLOCK = 8 << 20
FRAGMENT = 500_000
# Names travel shortened; if two are alike by chance, only more windows are compared.
SHORT = np.uint64(16)

NAMES = "fragment long, block long, names binary"
WINDOWS = "fragment long, block long, windows binary, doc_ids binary, again binary"
REPEATED = "block long, windows binary, elsewhere binary"
KEPT = "doc_id long, n_words long, n_removed long, kept string"


def anchors(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A symbol for the window that starts at each place: its name, and where it stands.

    ``symbols`` are words' hashes, with a zero before, between and after texts.
    A symbol's reach holds every word that its name and its limits depend on.
    The window takes the first symbol of the latest round whose reach it
    holds, so that windows of equal words take equal symbols.
    """
    size = len(symbols)
    starts = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]])).astype(np.int32)
    lengths = np.diff(np.append(starts, size)).astype(np.uint64)
    rounds = [(symbols, np.arange(size, dtype=np.int32), np.arange(size), np.arange(size) + 1)]
    symbols = symbols[starts]
    symbols = np.where((lengths > 1) & (symbols != 0), mix(symbols * np.uint64(31) + lengths), symbols)
    low, high = np.maximum(starts - 1, 0), np.append(starts[1:] + 1, size)
    for turn in range(ROUNDS):
        leads = (mix(symbols + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        real = symbols != 0
        pair = np.flatnonzero((leads & real)[:-1] & (~leads & real)[1:])
        low = np.where(leads, low, np.concatenate([low[:1], low[:-1]]))
        high = np.where(leads, np.concatenate([high[1:], high[-1:]]), high)
        joined = symbols.copy()
        joined[pair] = mix(symbols[pair] * np.uint64(31) + symbols[pair + 1])
        kept = np.ones(len(symbols), bool)
        kept[pair + 1] = False
        symbols, starts, low, high = joined[kept], starts[kept], low[kept], high[kept]
        rounds.append((symbols, starts, low, high))
    names, stands = np.empty(size, np.uint64), np.empty(size, np.int32)
    open_places = np.arange(size)
    for symbols, starts, low, high in reversed(rounds):
        reaching = np.bincount(low, minlength=size)
        first = np.minimum(np.cumsum(reaching) - reaching, len(low) - 1)[open_places]  # the first that reaches no further back
        held = (low[first] >= open_places) & (high[first] <= open_places + WINDOW)
        names[open_places[held]], stands[open_places[held]] = symbols[first[held]], starts[first[held]]
        open_places = open_places[~held]
    return names, stands


class Block:
    """The texts of one block in order of doc_id: their words, and the windows of ``WINDOW`` words."""

    def __init__(self, table: pa.Table):
        table = table.append_column("rank", pc.fill_null(table["doc_id"], np.iinfo(np.int64).min))
        table = table.sort_by([("rank", "ascending"), ("text", "ascending")]).combine_chunks()
        self.table = table
        self.doc_ids = np.asarray(table["rank"])
        self.dictionary, self.codes, self.bounds = words(table["text"].combine_chunks())
        hashed = hash_words(self.dictionary)[self.codes]
        counts = np.diff(self.bounds)
        texts = np.arange(len(counts))
        self.place = np.arange(len(hashed)) + np.repeat(texts, counts) + 1
        self.symbols = np.zeros(len(hashed) + len(counts) + 1, np.uint64)
        self.symbols[self.place] = hashed
        full = np.maximum(counts - WINDOW + 1, 0)
        self.text = np.repeat(texts, full)
        self.starts = np.arange(full.sum()) + np.repeat(self.bounds[:-1] + texts + 1 - np.cumsum(full) + full, full)

    def windows(self) -> np.ndarray:
        """A hash of the words of each window."""
        hashed, parts, width = self.symbols, {}, 1
        while width <= WINDOW:
            parts[width] = hashed
            hashed = mix(hashed[:-width] * np.uint64(31) + hashed[width:]) if len(hashed) > width else hashed[:0]
            width *= 2
        found, done = np.zeros(len(self.starts), np.uint64), 0
        for width in sorted(parts, reverse=True):
            if WINDOW & width:
                found = mix(found * np.uint64(37) + parts[width][self.starts + done])
                done += width
        return found

    def uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Names of the symbols that windows take, once for each place, and which of them each window takes."""
        names, stands = anchors(self.symbols)
        names, stands = names[self.starts], stands[self.starts]
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (stands[1:] != stands[:-1])
        return names[new] >> SHORT, np.cumsum(new) - 1


def _edges(fragments: int, bits: int) -> np.ndarray:
    """Bounds between fragments of the order of all hashes of so many bits."""
    return np.array([(k << bits) // fragments for k in range(1, fragments)], dtype=np.uint64)


def _cut(values: np.ndarray, edges: np.ndarray) -> tuple[pa.Array, list[slice]]:
    """The fragments that ascending hashes fall in, and the stretch of each."""
    ends = np.concatenate([[0], np.searchsorted(values, edges), [len(values)]])
    used = np.flatnonzero(np.diff(ends))
    return pa.array(used, pa.int64()), [slice(ends[k], ends[k + 1]) for k in used]


def _binary(parts: Iterable[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def _all_hashes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all rows, and where each row's end."""
    parts = [from_steps(x) for x in column.to_pylist()]
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.cumsum([len(p) for p in parts], dtype=np.int64)


def _all_numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(from_planes(x, kind) for x in column.to_pylist())])


def _names(table: pa.Table, edges: np.ndarray) -> dict[str, pa.Array]:
    """The names that the windows of a block take, by fragment."""
    names = np.unique(Block(table).uses()[0])
    fragment, parts = _cut(names, edges)
    return {"fragment": fragment, "names": _binary(steps(names[part]) for part in parts)}


def _shared_names(table: pa.Table) -> pa.Table:
    """Of the names of one fragment, those of two blocks or more."""
    names, ends = _all_hashes(table["names"])
    _, where, times = np.unique(names, return_inverse=True, return_counts=True)
    shared = times[where] > 1
    parts = [names[a:b][shared[a:b]] for a, b in zip([0, *ends[:-1]], ends)]
    return pa.table({"block": table["block"], "names": _binary(map(steps, parts))})


def _windows(table: pa.Table, shared: pa.Table, edges: np.ndarray) -> dict[str, pa.Array]:
    """The windows around shared names, by fragment: the first text with each, and whether the block has it again."""
    block = Block(table)
    names, use = block.uses()
    found, where, times = np.unique(names, return_inverse=True, return_counts=True)
    wanted = ((times > 1) | np.isin(found, _all_hashes(shared["names"])[0]))[where][use]
    windows, first, times = np.unique(block.windows()[wanted], return_index=True, return_counts=True)
    doc_ids = block.doc_ids[block.text[wanted][first]]
    fragment, parts = _cut(windows, edges)
    return {
        "fragment": fragment,
        "windows": _binary(steps(windows[part]) for part in parts),
        "doc_ids": _binary(planes(doc_ids[part]) for part in parts),
        "again": _binary((times[part] > 1).tobytes() for part in parts),
    }


def _repeated_windows(table: pa.Table) -> pa.Table:
    """Of the windows of one fragment, those that occur again, and whether an earlier text of another block has them."""
    windows, ends = _all_hashes(table["windows"])
    doc_ids, again = _all_numbers(table["doc_ids"], np.int64), _all_numbers(table["again"], np.bool_)
    order = np.lexsort((doc_ids, windows))
    elsewhere = np.zeros(len(windows), bool)
    elsewhere[order[1:]] = windows[order[1:]] == windows[order[:-1]]
    rows = [(windows[a:b], elsewhere[a:b], elsewhere[a:b] | again[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
    columns = _binary(steps(w[kept]) for w, _, kept in rows), _binary(e[kept].tobytes() for _, e, kept in rows)
    return pa.table({"block": table["block"], "windows": columns[0], "elsewhere": columns[1]})


def _rest(table: pa.Table, repeated: pa.Table) -> pa.Table:
    """The texts of a block without the words of repeated windows."""
    block = Block(table)
    known, elsewhere = _all_hashes(repeated["windows"])[0], _all_numbers(repeated["elsewhere"], np.bool_)
    order = np.argsort(known)
    known, elsewhere = known[order], elsewhere[order]
    windows = block.windows()
    at = np.minimum(np.searchsorted(known, windows), max(len(known) - 1, 0))
    hit = np.flatnonzero(known[at] == windows) if len(known) else np.zeros(0, np.int64)
    later = hit[elsewhere[at[hit]] | pd.Series(windows[hit]).duplicated().to_numpy()]
    size = len(block.symbols) + 1
    covered = np.bincount(block.starts[later], minlength=size) - np.bincount(block.starts[later] + WINDOW, minlength=size)
    kept = np.cumsum(covered)[block.place] == 0
    bounds = np.concatenate([[0], np.cumsum(kept)])[block.bounds]
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), block.dictionary.take(pa.array(block.codes[kept])))
    counts = np.diff(block.bounds)
    return pa.table({"doc_id": block.table["doc_id"], "n_words": counts, "n_removed": counts - np.diff(bounds), "kept": pc.binary_join(lists, " ")})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the passages that occur earlier too.

    A window is ``WINDOW`` consecutive words of one text; words are divided by
    ASCII white space and compared as they are. A word goes if it lies in a
    window whose words also start earlier: in a text of smaller doc_id, or
    further up in the same text. Windows are those of the whole texts, not of
    what is left of them.

    Returns per row doc_id, ``n_words``, ``n_removed`` and ``kept``, the words
    that stay, joined by single spaces. A null text has no words. A null
    doc_id counts as the smallest. Rows repeated with one doc_id are texts of
    their own, in the order of their texts. Other columns are ignored.

    Texts are dealt to blocks by doc_id. First, blocks learn which of their
    symbols others have too; then, which windows around these stand earlier
    elsewhere. A block sends a symbol or window once, however often it has
    it, so common passages do not gather in one task.
    """
    rows = text_rows(docs)
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks, fragments = max(1, size // BLOCK), max(1, size // (20 * FRAGMENT))
    name_edges, window_edges = _edges(fragments, 64 - int(SHORT)), _edges(fragments, 64)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))).groupBy("block")

    def sent(key: tuple, columns: dict[str, pa.Array]) -> pa.Table:
        return pa.table(columns | {"block": pa.repeat(key[0], len(columns["fragment"]))})

    names = dealt.applyInArrow(lambda key, texts: sent(key, _names(texts, name_edges)), NAMES)
    shared = names.groupBy("fragment").applyInArrow(_shared_names, "block long, names binary")
    windows = dealt.cogroup(shared.groupBy("block")).applyInArrow(
        lambda key, texts, shared: sent(key, _windows(texts, shared, window_edges)), WINDOWS
    )
    repeated = windows.groupBy("fragment").applyInArrow(_repeated_windows, REPEATED)
    return dealt.cogroup(repeated.groupBy("block")).applyInArrow(_rest, KEPT)
