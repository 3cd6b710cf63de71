"""Toxicity scores that see through disguised spelling."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.text import CACHE_WORDS, blocks, dealt, keep_where, text_rows, words

# Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
SEPARATORS = ".-_*~'"
COST_LOOKALIKE, COST_SEPARATOR, COST_REPEAT, COST_SINGLE = 1.0, 0.5, 0.5, 2.0
SYMBOLS = 48  # 0: no letter, 1-26: a-z, the rest: all other letters by code
EDGES = " \t\r\n.,;:!?\"'()[]{}<>|*-_"
DISGUISED = re.compile(r"[^\W\d_][0-9@$!|+€.\-_*~']+[^\W\d_]|[0-9@$|+€!][^\W\d_]|[^\W\d_][0-9@$+€]|([^\W\d_])\1", re.I)
SPELLED_OUT = 3  # so many single letters in a row may hide words


def _symbol(char: str) -> int:
    char = char.lower()[:1]
    return ord(char) - 96 if "a" <= char <= "z" else 27 + ord(char) % (SYMBOLS - 27) if char.isalpha() else 0


SYMBOL_OF = np.array([_symbol(chr(c)) for c in range(0x3000)] + [0], np.int32)


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log chance of a letter after the two before it, counted over all texts of ``docs``.

    Every task counts its own texts; at most ``SYMBOLS`` cubed sums reach the driver.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for block in blocks(batches):
            joined = " ".join(filter(None, block.column("text").to_pylist()))
            chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            s = SYMBOL_OF[np.minimum(chars, len(SYMBOL_OF) - 1)]
            total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    counted = text_rows(docs).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(SYMBOLS**3, 0.1)
    counts[counted["triple"]] += counted["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, letters: np.ndarray, weights: dict[str, float] | None = None) -> str:
    """The likeliest plain spelling of a disguised word.

    Viterbi search through a lattice of characters: a lookalike may stand
    for its letters, a separator for nothing, and a repeated letter may be
    dropped, each at a cost; the letter model weighs what results. A space
    between single letters is dropped or ends a word; there the ``weights`` of
    stems count for a path that spells them from the start of a word. A word
    with a character that fits none of these stays as it is.
    """
    word, weights = word.lower(), weights or {}
    starts = {stem[:n] for stem in weights for n in range(len(stem) + 1)}
    # By the last two letters, and the letters of the word so far while they may become a stem.
    paths: dict[tuple[int, int, str | None], tuple[float, tuple]] = {(0, 0, "" if starts else None): (0.0, ())}
    previous = ""
    for char in word:
        if char == " ":
            options = [("", 0.0), (" ", 0.0)]
        elif char.isalpha():
            options = [(char, 0.0)]
            if previous == char:
                options.append(("", COST_REPEAT))
        else:
            options = [(letter, COST_LOOKALIKE) for letter in LOOKALIKES.get(char, "")]
            options += [("", COST_SEPARATOR)] if char in SEPARATORS else []
        previous = previous if char == " " else char
        following: dict[tuple[int, int, str | None], tuple[float, tuple]] = {}
        for (a, b, begun), (score, text) in paths.items():
            for letter, cost in options:
                s = _symbol(letter) if letter else b
                state, value = (a, b, begun), score - cost
                if letter:
                    if letter == " ":  # any letter may stand alone, as it is written so
                        value += max(letters[a, b, s], -COST_SINGLE if b and not a else -np.inf) + weights.get(f"{begun}$", 0.0)
                        state = (b, s, "" if starts else None)
                    else:
                        longer = None if begun is None else begun + letter
                        value += letters[a, b, s] + weights.get(longer, 0.0)
                        state = (b, s, longer if longer in starts else None)
                if state not in following or value > following[state][0]:
                    following[state] = (value, (text, letter) if letter else text)
        if not following:
            return word
        paths = following
    ends = ((score + letters[a, b, 0] + weights.get(f"{begun}$", 0.0), text) for (a, b, begun), (score, text) in paths.items())
    text, restored = max(ends, key=lambda end: end[0])[1], []
    while text:
        text, letter = text
        restored.append(letter)
    return "".join(reversed(restored))


def plain_words(word: str, letters: np.ndarray) -> list[str]:
    """A word as written without the signs around it and, if it looks disguised, also restored.

    A sign that may be a letter counts as one at the start of a word, but not at its end.
    """
    bare = word.strip(EDGES).lower()
    if not DISGUISED.search(word):
        return [bare]
    return [bare, restore(word.rstrip(EDGES).lstrip(EDGES.replace("!", "").replace("|", "")), letters)]


def stems(word: str) -> list[str]:
    """What the classifier knows a word by: its first letters, and the whole word."""
    return [word[:n] for n in (4, 5, 6) if len(word) > n] + [word + "$"]


def spelled_out(names: list[str], codes: np.ndarray, bounds: np.ndarray, model: ToxicityModel) -> list[tuple[int, str]]:
    """(document, word) for words written as single letters with spaces between."""
    single = np.fromiter((len(b := w.strip(EDGES)) == 1 and (b.isalpha() or b in LOOKALIKES) for w in names), bool, len(names))
    flags = np.concatenate([[False], single[codes], [False]])
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    found = []
    for start, end in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2), axis=1)[:, 0] >= SPELLED_OUT].tolist():
        first = int(np.searchsorted(bounds, start, "right")) - 1
        while start < end:  # a run of letters may go on into the next text
            stop = min(end, int(bounds[first + 1]))
            if stop - start >= SPELLED_OUT:
                run = restore(" ".join(names[c].strip(EDGES) for c in codes[start:stop]), model.letters, model.weights)
                found += [(first, word) for word in dict.fromkeys(run.split()) if len(word) > 1]
            start, first = stop, first + 1
    return found


@dataclass
class ToxicityModel:
    """Weights of word stems, and how a text's two strongest words become a chance."""

    letters: np.ndarray
    weights: dict[str, float]
    scale: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 1.0]))
    known: dict[str, int] = field(default_factory=dict, repr=False)
    word_weights: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "word_weights": None}

    def weigh(self, word: str) -> float:
        """The highest weight among the stems of a word's spellings."""
        return max((self.weights.get(s, 0.0) for w in plain_words(word, self.letters) for s in stems(w)), default=0.0)

    def strongest(self, texts: pa.Array) -> np.ndarray:
        """Weights of each text's strongest word and of its second, different one."""
        dictionary, codes, bounds = words(texts)
        names = dictionary.to_pylist()
        if self.word_weights is None or len(self.known) > CACHE_WORDS:
            self.known, self.word_weights = {}, np.zeros(0)
        new = [w for w in names if w not in self.known]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.word_weights = np.concatenate([self.word_weights, np.fromiter(map(self.weigh, new), float, len(new))])
        result = np.zeros((len(texts), 2))
        if not len(codes):
            return result
        rows = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        weights = self.word_weights[rows][codes]
        strong = np.flatnonzero(weights > 0)
        doc = np.searchsorted(bounds, strong, "right") - 1
        extra = spelled_out(names, codes, bounds, self)
        doc = np.concatenate([doc, np.array([d for d, _ in extra], np.int64)])
        code = np.concatenate([codes[strong], len(names) + np.arange(len(extra))])
        weight = np.concatenate([weights[strong], np.array([self.weigh(w) for _, w in extra])])
        _, once = np.unique(doc * (len(names) + len(extra)) + code, return_index=True)
        order = once[np.lexsort((-weight[once], doc[once]))]
        doc, weight = doc[order], weight[order]
        first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else np.zeros(0, np.int64)
        result[doc[first], 0] = weight[first]
        second = first[np.append(doc, -1)[first + 1] == doc[first]] + 1
        result[doc[second], 1] = weight[second]
        return result

    def chance(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] + features @ self.scale[1:])))


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, held back by a small penalty."""
    x, w = np.column_stack([np.ones(len(features)), features]), np.zeros(features.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w += np.linalg.solve(bend, x.T @ (labels - p) - 0.05 * w)
    return w


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = 20_000, caution: float = 8.0) -> ToxicityModel:
    """Learn toxicity from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    The letter model is counted over all texts. The classifier is fitted on
    about ``sample`` labelled documents, chosen by a hash of their ids: four
    fifths give the weights of word stems (the log odds of toxic documents
    among those with the stem, held back by ``caution`` imagined ordinary
    documents), one fifth how the weights of a text's strongest words become
    a chance. A document labelled both ways counts as toxic.
    """
    letters = letter_model(docs)
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(1, labels.count()))
    ticket = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = labels.where(ticket < int(1_000_000 * share))  # about `sample` rows, so it may be broadcast
    labelled = dealt(docs.select("doc_id", "text")).join(F.broadcast(chosen), "doc_id")
    labelled = labelled.select("text", "toxic", (ticket % 5 == 0).alias("for_scale")).persist()
    model = ToxicityModel(letters, {})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            dictionary, codes, bounds = words(block.column("text"))
            names = dictionary.to_pylist()
            doc = np.repeat(np.arange(block.num_rows), np.diff(bounds))
            pair = np.unique(doc * max(1, len(names)) + codes)
            toxic = np.asarray(block.column("toxic"), dtype=float)[pair // max(1, len(names))]
            code = pair % max(1, len(names))
            n, bad = np.bincount(code, minlength=len(names)), np.bincount(code, toxic, len(names))
            tally: dict[str, list[float]] = {}
            for name, k, b in zip(names, n.tolist(), bad.tolist()):
                for stem in {s for w in plain_words(name, letters) for s in stems(w)} if k else ():
                    row = tally.setdefault(stem, [0.0, 0.0])
                    row[0] += k
                    row[1] += b
            rows = [list(tally), *map(list, zip(*tally.values()))] if tally else [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.string()), pa.array(rows[1], pa.float64()), pa.array(rows[2], pa.float64())], ["stem", "n", "bad"]
            )

    base = labelled.where("not for_scale").agg(F.avg("toxic")).first()[0] or 0.0
    base = min(max(base, 0.001), 0.999)
    rate = (F.col("bad") + caution * base) / (F.col("n") + caution)
    weight = F.log(rate / (1 - rate)) - F.log(F.lit(base / (1 - base)))
    weighed = (
        labelled.where("not for_scale")
        .mapInArrow(count, "stem string, n double, bad double")
        .groupBy("stem")
        .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        .where("bad >= 3")
        .select("stem", weight.alias("weight"))
        .where("weight > 1")
        .toPandas()
    )
    model.weights = dict(zip(weighed["stem"], weighed["weight"]))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            first, second = model.strongest(block.column("text")).T
            yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), block.column("toxic")], ["first", "second", "toxic"])

    fitted = labelled.where("for_scale").mapInArrow(measure, "first double, second double, toxic int").toPandas()
    if fitted["toxic"].nunique() == 2:
        model.scale = _fit(fitted[["first", "second"]].to_numpy(), fitted["toxic"].to_numpy(float))
    labelled.unpersist()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The chance that each text of ``docs`` (doc_id, text) is toxic: doc_id, ``score`` from 0 to 1.

    Null and empty texts get the score of a text without any telling word.
    Repeated rows are scored each; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            chances = model.chance(model.strongest(block.column("text")))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(chances)], ["doc_id", "score"])

    return text_rows(docs).mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the texts whose chance of being toxic is ``threshold`` or more."""
    return keep_where(docs, lambda texts: model.chance(model.strongest(texts)) < threshold)
