"""Personal and secret data in texts: fixed patterns, and a classifier taught by voting labelers."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.text import blocks, dealt, text_rows

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind: string, start: long, end: long>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts where a run of digits starts, so the lookbehind only saves time on long runs.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")

# Labelers for possible secrets.
KEY_SHAPE = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|(?=.*[0-9])(?=.*[a-f])[0-9a-f]{16,}|(?:gh[pousr]_|sk-|xox[abp]-)\S{16,}")
PLAIN_NUMBER = re.compile(r"[0-9]+(?:[.,:/-][0-9]+)*")
SECRET_WORDS = re.compile(r"pass(?:word|wd|wort|phrase)|pwd|token|secret|api.?key|credential|bearer|contraseña|mot de passe", re.I)
ORDINARY_WORDS = re.compile(r"licen[sc]e|version|section|chapter|page|figure|table", re.I)
# What follows the end of a word for secrets, and what is assigned to a name.
WORD_END = re.compile(r"\w*+")
NAMED = re.compile(r"[\"'`]?\s*+(?:[=:]|(?:is|ist|es|est)\s)?\s*+([^\s=:]\S*)", re.I)
ASSIGNED = re.compile(r"[=:](?:(?<=\w[=:])|(?<=\w\s=))\s*+([^\s=:]\S*)")
# Each word for secrets has one of these, which are faster to look for.
HINTS = ("pass", "pwd", "token", "secret", "key", "credential", "bearer", "contraseña")
# Values known by themselves: passwords that many people use, and ordinary words found after a word for secrets.
COMMON_PASSWORDS = frozenset("123456 12345678 123456789 password password1 passw0rd qwerty qwerty123 abc123 letmein iloveyou admin welcome monkey dragon sunshine changeme hunter2".split())
ORDINARY_VALUES = frozenset(
    "a an and are as at by for from has in is it must not of on or reset the to was were will with you your manager field policy "
    "true false null none yes no required optional missing invalid expired empty unknown "
    "de des du el en es est et la las le les los para por que un una und der die das ist ein eine oder von zu".split()
)
AROUND = "\"'`()[]{}<>.,;"
LABELERS = 5
CONTEXT = 24  # characters before a candidate that the word labeler reads


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, leftmost first, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _is_card(match: str) -> bool:
    digits = [int(c) for c in reversed(match) if c.isdigit()]
    doubled = sum(d * 2 - 9 * (d > 4) for d in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of addresses, IPv4 addresses, payment cards and phone numbers in a text."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    found += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16 and _is_card(m.group())]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m.group())) <= 15]
    return found


def candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Values that may be secrets, outside the spans ``taken``.

    These are values of eight characters or more with a digit in them, and
    whatever follows a word for secrets or is assigned to a name.
    """
    busy = [span[1:] for span in taken]
    long = outside(long_values(text), busy)
    yield from long
    lowered = text.lower()
    given = [*named_values(text)] if any(hint in lowered for hint in HINTS) else []
    given += (m.span(1) for m in ASSIGNED.finditer(text)) if "=" in text or ":" in text else []
    yield from outside(sorted({trimmed(text, *span) for span in given}), [*busy, *long])


def outside(spans: Iterable[tuple[int, int]], busy: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans, given in order, that overlap neither ``busy`` ones nor one chosen before."""
    busy = sorted(busy)
    ends = [0, *accumulate((end for _, end in busy), max)]
    chosen, done = [], 0
    for start, end in spans:
        if max(done, ends[bisect_left(busy, (end,))]) <= start < end:
            done = end
            chosen.append((start, end))
    return chosen


def named_values(text: str) -> Iterator[tuple[int, int]]:
    """What follows each word that contains a word for secrets."""
    done = 0
    for m in SECRET_WORDS.finditer(text):
        if m.start() >= done:
            done = WORD_END.match(text, m.end()).end()
            value = NAMED.match(text, done)
            if value:
                done = value.end()
                yield value.span(1)


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the quotes, brackets and points around it."""
    while start < end and text[start] in AROUND:
        start += 1
    while end > start and text[end - 1] in AROUND:
        end -= 1
    return start, end


def long_values(text: str) -> Iterator[tuple[int, int]]:
    """Spans of values of eight characters or more with a digit in them."""
    done = 0
    for m in DIGITS.finditer(text):
        if m.start() < done:
            continue
        start, end = m.span()
        while start > done and not (text[start - 1].isspace() or text[start - 1] in "=:"):
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        done = end
        start, end = trimmed(text, start, end)
        if end - start >= 8:
            yield start, end


def votes(text: str, start: int, end: int) -> tuple[int, ...]:
    """What each labeler says of a candidate (1 secret, -1 ordinary, 0 nothing), and a measure of its length."""
    value, before = text[start:end], text[max(0, start - CONTEXT) : start]
    shape = 1 if KEY_SHAPE.fullmatch(value) else -1 if PLAIN_NUMBER.fullmatch(value) else 0
    long = len(value) >= 8 and DIGITS.search(value) is not None
    word = 1 if SECRET_WORDS.search(before) else -1 if ORDINARY_WORDS.search(before) or not long else 0
    place = 1 if before.rstrip("\"'` ").endswith(("=", ":", " is", " ist", " es", " est")) else 0 if long else -1
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    mixture = 1 if switches >= 4 and len(value) >= 16 else -1 if switches < 2 and long else 0
    known = 1 if value.lower() in COMMON_PASSWORDS else -1 if value.lower() in ORDINARY_VALUES else 0
    return shape, word, place, mixture, known, min(len(value).bit_length(), 8)


@dataclass
class SecretModel:
    """Logistic weights over the labelers' votes and the length of a value."""

    weights: np.ndarray
    accuracy: dict[str, float]  # estimated share of each labeler's votes that is right

    @staticmethod
    def features(patterns: np.ndarray) -> np.ndarray:
        said = patterns[:, :LABELERS]
        return np.column_stack([np.ones(len(patterns)), said == 1, said == -1, patterns[:, LABELERS] / 8])

    def chances(self, patterns: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(patterns) @ self.weights, -30, 30)))


def fit_secret_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> SecretModel:
    """Estimate how reliable the labelers are and train the classifier on what they say together.

    Expectation-maximisation starts from the majority vote; each labeler has
    its own chances of saying yes or no about a secret and about an ordinary
    value, and silence says nothing. The classifier learns from the resulting
    chances, and as much from every possible combination of votes, judged by
    its majority, so that it also has a say on those that no text shows.
    """
    said = patterns[:, :LABELERS]
    chance = 1 / (1 + np.exp(-1.5 * said.sum(axis=1) + 0.5))
    for _ in range(rounds):
        prior = (counts @ chance + 1) / (counts.sum() + 2)
        odds = np.full(len(said), np.log(prior / (1 - prior)))
        right = []
        for votes_of in said.T:
            table = np.array([[counts @ (part * (votes_of == v)) + 0.5 for v in (-1, 1)] for part in (1 - chance, chance)])
            table /= table.sum(axis=1, keepdims=True)
            odds += np.where(votes_of == 0, 0.0, np.log(table[1] / table[0])[(votes_of + 1) // 2])
            agree = counts @ (chance * (votes_of == 1) + (1 - chance) * (votes_of == -1))
            right.append(agree / max(counts @ (votes_of != 0), 1e-9))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    every = np.array([(*said, length) for said in product((-1, 0, 1), repeat=LABELERS) for length in (2, 4, 6)])
    patterns, chance = np.vstack([patterns, every]), np.append(chance, 1 / (1 + np.exp(-1.5 * every[:, :LABELERS].sum(axis=1) + 0.5)))
    counts = np.append(counts, np.full(len(every), counts.sum() / len(every)))
    x, share = SecretModel.features(patterns), counts / max(counts.sum(), 1)
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(bend, x.T @ (share * (chance - p)) - 1e-3 * weights)
    return SecretModel(weights, dict(zip(("shape", "word", "place", "mixture", "known"), right)))


def train_secret_model(docs: DataFrame) -> SecretModel:
    """Learn to tell secrets from the candidates in all texts of ``docs`` (doc_id, text), without labels.

    The executors count the patterns of votes; there are at most 243 times 9
    of them, and only their sums reach the driver. Without any candidate the
    model finds nothing.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for block in blocks(batches):
            for text in filter(None, block.column("text").to_pylist()):
                seen.update(votes(text, *span) for span in candidates(text, pattern_spans(text)))
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(map(list, seen), pa.list_(pa.int64())), pa.array(seen.values())], ["votes", "n"])

    counted = text_rows(docs).mapInArrow(count, "votes array<long>, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    if not counted:
        return SecretModel(np.array([-9.0] + [0.0] * (2 * LABELERS + 1)), {})
    return fit_secret_model(np.array([r.votes for r in counted]), np.array([float(r.n) for r in counted]))


def private_spans(text: str, model: SecretModel) -> list[tuple[str, int, int]]:
    """All spans of a text by kind, in the order of ``KINDS``, then by start."""
    found = pattern_spans(text)
    possible = sorted(candidates(text, found))
    if possible:
        chances = model.chances(np.array([votes(text, *span) for span in possible]))
        found += [("secret", *span) for span, p in zip(possible, chances) if p >= 0.5]
    return found


def find_private_data(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Personal and secret data in every text of ``docs`` (doc_id, text).

    Returns doc_id and ``spans``, an array of (kind, start, end) in code
    points, end exclusive. A null or empty text has none. Repeated rows are
    searched each; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for block in blocks(batches):
            spans = [
                [dict(zip(("kind", "start", "end"), span)) for span in private_spans(text or "", model)]
                for text in block.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return text_rows(docs).mapInArrow(run, f"doc_id long, spans {SPANS}")


def mask_private_data(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``docs`` with each private span of ``text`` replaced by its kind, as in ``<email>``; other columns stay."""

    def mask(text: str | None) -> str | None:
        parts, done = [], 0
        for kind, start, end in sorted(private_spans(text or "", model), key=lambda span: span[1:]):
            if start >= done:
                parts += [text[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            at = block.schema.get_field_index("text")
            masked = pa.array(map(mask, block.column(at).to_pylist()), pa.string())
            yield block.set_column(at, "text", masked)

    return dealt(docs).mapInArrow(run, docs.schema)
