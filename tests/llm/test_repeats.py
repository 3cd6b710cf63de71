"""Removal of repeated passages against a search through all windows, on word salad made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shopstream.llm import repeats

SCHEMA = "text string, doc_id long, kept int, block string"


def rest_by_brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    seen, found = set(), {}
    for doc_id in sorted(texts):
        words = [w for w in re.split("[ \t-\r]+", texts[doc_id] or "") if w]
        gone = set()
        for i in range(len(words) - repeats.WINDOW + 1):
            window = tuple(words[i : i + repeats.WINDOW])
            if window in seen:
                gone.update(range(i, i + repeats.WINDOW))
            seen.add(window)
        found[doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return found


def salad(seed: int) -> list[str | None]:
    """Texts that share passages of 15 to 60 words, some within a text, some of one or two words over and over."""
    draw = random.Random(seed)

    def fresh(n: int) -> list[str]:
        return [f"w{draw.randrange(10**6)}" for _ in range(n)]

    passages = [fresh(draw.randrange(15, 60)) for _ in range(12)] + [["la"] * 45, ["la", "li"] * 25, ["Ähm"] * 19]
    texts: list[str | None] = [None, "", " \n\t", "one", "x" * 5000 + " y"]
    for _ in range(60):
        parts = [draw.choice(passages) if draw.random() < 0.5 else fresh(draw.randrange(0, 40)) for _ in range(draw.randrange(1, 7))]
        texts.append(draw.choice([" ", "\n", "  "]).join(word for part in parts for word in part))
    return texts + texts[-5:]


@pytest.mark.parametrize("block", [1000, 1 << 20])
def test_the_rest_equals_a_search_through_all_windows(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    monkeypatch.setattr(repeats, "FRAGMENT", block // 100)
    texts = dict(enumerate(salad(block), start=-3))
    docs = spark.createDataFrame([(text, i, 1, None) for i, text in texts.items()], SCHEMA)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert found == rest_by_brute_force(texts)


def test_repeated_rows_and_null_ids(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(passage, None), (passage, 1), (passage, 1), (None, None)], "text string, doc_id long")
    found = repeats.remove_repeats(docs).orderBy(F.col("doc_id").asc_nulls_first(), "n_words").collect()
    assert [(r.doc_id, r.n_words, r.n_removed) for r in found] == [(None, 0, 0), (None, 30, 0), (1, 30, 30), (1, 30, 30)]


def test_no_documents(spark):
    found = repeats.remove_repeats(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept"] and found.count() == 0
