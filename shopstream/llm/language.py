"""Language identification by unigram pieces, summed over all segmentations of a word."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.text import CACHE_WORDS, blocks, dealt, keep_where, text_rows, words

LETTER_RUNS = re.compile(r"[^\W\d_]+")
SPACE = "▁"
# Runs up to this length are summed many at a time; longer ones alone, in logarithms, which cannot underflow.
SHORT_RUN = 33
STRETCH = 20_000
UNDETERMINED = "und"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def letter_pieces(vocabulary: Iterable[str]) -> list[str]:
    """The lower-case pieces of a public vocabulary that consist of letters, after a space or not."""
    lowered = {piece.lower() for piece in vocabulary}
    return sorted(p for p in lowered if p.removeprefix(SPACE).isalpha())


def letter_runs(word: str) -> list[str]:
    """The lower-case runs of letters in a word, each marked as following a space."""
    runs = (run for run in LETTER_RUNS.findall(word.lower()) if any(map(str.isalpha, run)))
    return [SPACE + run for run in runs]


def _logs(chances: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(chances)


class Lattice:
    """All ways to write words as pieces, for many words of one length at a time."""

    def __init__(self, pieces: list[str]):
        found: dict[int, int] = {}  # the piece, or -1 for what only starts one
        for i, piece in enumerate(pieces):
            key = 0
            for char in piece:
                key = (key * int(_BASE) + ord(char)) % 2**64
                found.setdefault(key, -1)
            found[key] = i
        self.keys = np.array(sorted(found), np.uint64)
        self.pieces = np.array([found[key] for key in sorted(found)], np.int64)
        self.unknown = len(pieces)  # stands for one letter that is no piece
        self.longest = max(map(len, pieces), default=1)
        self.powers = np.array([pow(int(_BASE), i, 2**64) for i in range(self.longest)], np.uint64)

    def edges(self, group: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """(start, end, piece of each word or -1) for all stretches that are a piece in some word."""
        n = group.dtype.itemsize // 4
        chars = group.view(np.uint32).reshape(len(group), n).astype(np.uint64)
        found = []
        for start in range(n):
            key, rows = np.zeros(len(group), np.uint64), np.arange(len(group))
            for end in range(start + 1, n + 1):
                key = key * _BASE + chars[rows, end - 1]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                going = self.keys[at] == key  # words in which a piece may still end further on
                key, rows = key[going], rows[going]
                piece = np.full(len(group), -1)
                piece[rows] = self.pieces[at[going]]
                if end == start + 1:
                    piece[piece < 0] = self.unknown
                if (piece >= 0).any():
                    found.append((start, end, piece))
                if not len(rows):
                    break
        return found

    @staticmethod
    def forward(edges: list, chances: np.ndarray, size: int, length: int) -> np.ndarray:
        """Summed chance of each word's first letters, for each language."""
        total = np.zeros((length + 1, size, chances.shape[1]))
        total[0] = 1
        for start, end, piece in edges:
            total[end] += total[start] * chances[piece]
        return total

    def stretches(self, run: str, backwards: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """A run in stretches: the start of each, and per letter the pieces (or -1) that end with it, longest first."""
        chars = np.frombuffer(run.encode("utf-32-le"), np.uint32).astype(np.uint64)
        starts = range(0, len(run), STRETCH)
        for low in reversed(starts) if backwards else starts:
            ends = np.arange(low + 1, min(low + STRETCH, len(run)) + 1)
            found, key = np.full((len(ends), self.longest), -1), np.zeros(len(ends), np.uint64)
            for size in range(1, self.longest + 1):
                key += chars[ends - size] * self.powers[size - 1]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found[:, -size] = np.where((self.keys[at] == key) & (ends >= size), self.pieces[at], -1)
            found[found[:, -1] < 0, -1] = self.unknown
            yield low, found

    def long_forward(self, run: str, logs: np.ndarray) -> np.ndarray:
        """Log of the summed chance of each beginning of a run, for each language, after ``longest`` empty rows."""
        total = np.full((self.longest + len(run) + 1, logs.shape[1]), -np.inf)
        total[self.longest] = 0
        for low, found in self.stretches(run):
            for end, step in enumerate(logs[found], low + 1):
                total[end + self.longest] = np.logaddexp.reduce(total[end : end + self.longest] + step, axis=0)
        return total

    def long_expected(self, run: str, count: float, logs: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``count`` copies of a run, after one entry for no piece."""
        left, result = self.long_forward(run, logs)[:, 0], np.zeros(len(logs))
        right = np.full(len(left), -np.inf)
        right[-1] = np.log(count) - left[-1]
        before = np.lib.stride_tricks.sliding_window_view(left, self.longest)
        for low, found in self.stretches(run, backwards=True):
            steps = logs[found, 0]
            for i in reversed(range(len(found))):
                starts = slice(low + i + 1, low + i + 1 + self.longest)
                right[starts] = np.logaddexp(right[starts], steps[i] + right[starts.stop])
            ends = np.arange(low + 1, low + 1 + len(found))
            shares = np.exp(before[ends] + steps + right[ends + self.longest, None])
            result += np.bincount(found.ravel() + 1, shares.ravel(), len(logs))
        return result

    def groups(self, runs: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Places and letters of the short runs of each length, at most 20,000 together."""
        lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        for n in np.unique(lengths[lengths <= SHORT_RUN]).tolist():
            places = np.flatnonzero(lengths == n)
            for part in np.array_split(places, -(-len(places) // 20_000)):
                yield part, np.array([runs[i] for i in part], dtype=f"<U{n}"), n

    def log_chances(self, runs: list[str], chances: np.ndarray) -> np.ndarray:
        """Log of each run's chance in each language, summed over its segmentations."""
        result = np.zeros((len(runs), chances.shape[1]))
        padded = np.vstack([chances, np.zeros(chances.shape[1])])  # row -1: no piece
        for places, group, n in self.groups(runs):
            result[places] = np.log(self.forward(self.edges(group), padded, len(group), n)[n])
        logs = _logs(padded)
        for i, run in enumerate(runs):
            if len(run) > SHORT_RUN:
                result[i] = self.long_forward(run, logs)[-1]
        return result

    def expected(self, runs: list[str], counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the runs of one language."""
        result = np.zeros(len(chances))
        padded = np.append(chances, 0.0)[:, None]
        for places, group, n in self.groups(runs):
            edges = self.edges(group)
            left = self.forward(edges, padded, len(group), n)[:, :, 0]
            right = np.zeros((n + 1, len(group)))
            right[n] = counts[places] / left[n]
            for start, end, piece in reversed(edges):
                share = padded[piece, 0] * right[end]
                right[start] += share
                result += np.bincount(piece + 1, left[start] * share, len(chances) + 1)[1:]
        logs = _logs(padded)
        for run, count in zip(runs, counts):
            if len(run) > SHORT_RUN:
                result += self.long_expected(run, count, logs)[1:]
        return result


@dataclass
class LanguageModel:
    """Chances of each piece (and of an unknown letter, last) in each language."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray
    lattice: Lattice | None = field(default=None, repr=False)
    known: dict[str, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"lattice": None, "known": {}, "scores": None}

    def rows(self, dictionary: list[str]) -> np.ndarray:
        """Row of each word in ``scores``: its log chance per language and its number of letter runs."""
        if self.lattice is None or len(self.known) > CACHE_WORDS:
            self.lattice = self.lattice or Lattice(self.pieces)
            self.known, self.scores = {}, np.zeros((0, len(self.languages) + 1))
        new = [w for w in dictionary if w not in self.known]
        if new:
            runs = [letter_runs(w) for w in new]
            distinct = {run: i for i, run in enumerate(dict.fromkeys(run for rs in runs for run in rs))}
            logs = self.lattice.log_chances(list(distinct), self.chances)
            of_run = np.fromiter((distinct[run] for rs in runs for run in rs), np.int64)
            of_word = np.repeat(np.arange(len(new)), [len(rs) for rs in runs])
            sums = [np.bincount(of_word, logs[of_run, k], len(new)) for k in range(len(self.languages))]
            added = np.column_stack([*sums, np.bincount(of_word, minlength=len(new))])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.vstack([self.scores, added])
        return np.fromiter(map(self.known.__getitem__, dictionary), np.int64, len(dictionary))

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of each text's likeliest language (one past the last if undetermined) and its chance."""
        # Points and commas end a run of letters just as a space does.
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), "[.,]", " ")
        dictionary, codes, bounds = words(plain)
        n = len(self.languages)
        total = np.zeros((len(texts), n + 1))
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled) and n:
            rows = self.rows(dictionary.to_pylist())[codes]
            for k in range(n + 1):
                total[filled, k] = np.add.reduceat(self.scores[rows, k], bounds[filled])
        found = total[:, n] > 0
        if not found.any():
            return np.full(len(texts), n), np.zeros(len(texts))
        logs = total[:, :n]
        chance = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return np.where(found, logs.argmax(axis=1), n), np.where(found, chance, 0.0)


def train_language_model(
    labelled: DataFrame, vocabulary: Iterable[str], docs_per_language: int = 4_000, passes: int = 2
) -> LanguageModel:
    """Learn piece chances per language from ``labelled`` (doc_id, text, lang).

    The model is fitted on about ``docs_per_language`` documents of each
    language, chosen by a hash of their ids. Each pass computes on the
    executors how often every piece is expected, given the chances so far;
    only these counts, one per piece and language, reach the driver. Rows
    without text or language are left out.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages, pieces = sorted(sizes), letter_pieces(vocabulary)
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    chances[-1] = 1e-7
    if not languages:
        return LanguageModel([], pieces, chances)
    ticket = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, size in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (ticket <= int(1_000_000 * docs_per_language / size)))

    def count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            dictionary, codes, bounds = words(block.column("text"))
            tongue = np.array([languages.index(x) for x in block.column("lang").to_pylist()], np.int64)
            pairs, n = np.unique(codes * len(languages) + np.repeat(tongue, np.diff(bounds)), return_counts=True)
            runs = [letter_runs(w) for w in dictionary.to_pylist()]
            rows = [(p % len(languages), run, k) for p, k in zip(pairs.tolist(), n.tolist()) for run in runs[p // len(languages)]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "run", "n"])

    counted = dealt(labelled.where(chosen)).mapInArrow(count_runs, "lang long, run string, n long")
    counted = counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).persist()
    for _ in range(passes):

        def expect(batches: Iterable[pa.RecordBatch], chances: np.ndarray = chances) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(pieces), np.zeros_like(chances)
            for batch in batches:
                tongue, n = np.asarray(batch.column("lang")), np.asarray(batch.column("n"), dtype=float)
                runs = batch.column("run").to_pylist()
                for k in np.unique(tongue).tolist():
                    own = np.flatnonzero(tongue == k)
                    total[:, k] += lattice.expected([runs[i] for i in own], n[own], chances[:, k])
            piece, tongue = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(tongue), pa.array(total[piece, tongue])], ["piece", "lang", "n"])

        expected = counted.mapInArrow(expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full_like(chances, 0.01)
        counts[expected["piece"], expected["lang"]] += expected["n"]
        chances = counts / counts.sum(axis=0)
        chances[-1] = np.minimum(chances[-1], 1e-6)
    counted.unpersist()
    return LanguageModel(languages, pieces, chances)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The most likely language of every text in ``docs`` (doc_id, text).

    Returns per row ``lang_pred`` and ``score``, its chance among the
    model's languages. A text that is null or has no letters gives ``und``
    with score 0; so does every text if the model knows no language. Ties go
    to the language first in the alphabet. Runs of letters count whole,
    however long. Repeated rows are judged alike. Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            best, score = model.judge(block.column("text"))
            names = pa.array([*model.languages, UNDETERMINED]).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), names, pa.array(score)], ["doc_id", "lang_pred", "score"])

    return text_rows(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, model: LanguageModel, confidence: float = 0.5) -> DataFrame:
    """``docs`` without the texts that have no letters or whose likeliest language has less than ``confidence``."""
    return keep_where(docs, lambda texts: model.judge(texts)[1] >= confidence)
