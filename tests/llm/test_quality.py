"""The quality model on small texts made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from shopstream.llm import quality


def test_ngrams_are_counted_per_text():
    texts = ["the cat sat on the mat", "", None, "that is that", "".join(map(chr, range(0x4E00, 0x4E00 + 9000)))]
    found = Counter()
    for grams, row, text, counts in quality.ngrams(texts):
        for gram, t, n in zip(grams[row].tolist(), text.tolist(), counts.tolist()):
            found["".join(map(chr, gram)), t] += n
    padded = ["\0" * (quality.ORDER - 1) + (text or "") for text in texts]
    assert found == Counter((p[i : i + quality.ORDER], t) for t, p in enumerate(padded) for i in range(len(p) - quality.ORDER + 1))


@pytest.mark.parametrize("context", ["the ", "at t", "zzat", "漢字漢字"])
def test_chances_sum_to_one(context):
    (grams, row, _, counts), = quality.ngrams(["the cat sat on the mat", "", None, "that is that"], apart=False)
    grams = grams.T
    assert counts.sum() == 34
    known = quality.Levels(grams, counts)
    keys, n = np.unique(known.pairs[0] << quality.BITS | known.pairs[1], return_counts=True)
    pairs = quality.Pairs(keys >> quality.BITS, keys & (1 << quality.BITS) - 1, n)
    taken = [quality.discounts(quality.frequencies(c)) for c in known.counts]
    asked = np.vstack([*(np.full(quality.CODE_POINTS, ord(c)) for c in context), np.arange(quality.CODE_POINTS)])
    levels = quality.Levels(np.hstack([grams, asked]), np.concatenate([counts, np.zeros(quality.CODE_POINTS, int)]))
    chances = levels.chances(pairs.chances(*levels.pairs), taken)[len(counts) :]
    assert np.isclose(chances.sum(), 1) and (chances > 0).all()


def test_shuffled_characters_beyond_latin_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_CHARS", 200)  # several shards
    prose = [f"{a}は{b}へ行きました。" for a in ("私", "先生", "学生", "母") for b in ("学校", "東京", "病院", "図書館")]
    rows = [(i, text, "ja") for i, text in enumerate(prose)] + [(90, prose[5][::-1], "ja"), (91, "学た行東まへ京はし生。き", "ja"), (92, prose[5], "ja")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality.score_quality(docs, docs.where("doc_id < 16")).collect()}
    assert {i for i, r in found.items() if not r.keep} == {90, 91}
    monkeypatch.undo()
    for r in quality.score_quality(docs, docs.where("doc_id < 16")).collect():
        assert np.isclose(r.perplexity, found[r.doc_id].perplexity)


def test_noise_is_dropped_and_prose_is_kept(spark):
    prose = [f"The {a} {b} over the {c} and sleeps." for a in ("fox", "dog") for b in ("jumps", "leaps") for c in ("fence", "wall", "gate")]
    rows = [(i, text, "en") for i, text in enumerate(prose)]
    rows += [(90, "X##Q&& ZZ%% WW## KK!!", "en"), (91, None, "en"), (92, "", None), (93, "The dog jumps over the wall and sleeps.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(12)] + [(None,), (3,)], "doc_id long")
    kept = {r.doc_id: r.keep for r in quality.score_quality(docs, trusted).collect()}
    assert len(kept) == 16 and [i for i, keep in kept.items() if not keep] == [90, 91, 92]
    assert quality.score_quality(docs, trusted.limit(0)).where("keep").count() == 14
    assert quality.score_quality(docs.limit(0), trusted).count() == 0
