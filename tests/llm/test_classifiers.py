"""Language, toxicity and private data: held-out accuracy, and small cases made up for the tests."""

from __future__ import annotations

import math
import re
import time
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstream.llm import jobs, language, private_data, toxicity
from shopstream.llm.language import Lattice, identify_language, letter_pieces, train_language_model
from shopstream.llm.private_data import emails, find_private_data, mask_private_data, pattern_spans, train_secret_model
from shopstream.sources.tables import read_table


def test_all_segmentations_are_summed():
    lattice = Lattice(["a", "b", "ab", "ba"])
    chances = np.array([[0.3], [0.2], [0.4], [0.1], [1e-6]])
    # a|b|a, ab|a and a|ba
    assert np.isclose(np.exp(lattice.log_chances(["aba"], chances))[0, 0], 0.3 * 0.2 * 0.3 + 0.4 * 0.3 + 0.3 * 0.1)
    counts = lattice.expected(["aba"], np.array([1.0]), chances[:, 0])
    assert np.isclose(counts @ [1, 1, 2, 2, 1], 3)


def test_long_runs_are_summed_whole(monkeypatch):
    pieces = ["a", "b", "ab", "ba", "abba", "aab"]
    lattice, chances = Lattice(pieces), np.array([[0.3], [0.2], [0.1], [0.1], [0.2], [0.1], [1e-6]])
    run = "".join(np.random.default_rng(1).choice(list("abc"), 400, p=[0.5, 0.4, 0.1]))
    exact = [Fraction(1)]
    for end in range(1, len(run) + 1):
        ways = {p: Fraction(c) for p, c in zip(pieces, chances[:, 0])} | {"c": Fraction(1e-6)}
        exact.append(sum(exact[end - len(p)] * c for p, c in ways.items() if run[:end].endswith(p)))
    for stretch in (20_000, 7):
        monkeypatch.setattr(language, "STRETCH", stretch)
        found = lattice.log_chances([run], chances)[0, 0]
        assert np.isclose(found, math.log(exact[-1].numerator) - math.log(exact[-1].denominator))
        # Short runs give the same sums and expected pieces both ways.
        runs, n = [run[:20], run[5:9], run[30:60]], np.array([1.0, 2.0, 5.0])
        short = lattice.log_chances(runs, chances), lattice.expected(runs, n, chances[:, 0])
        with monkeypatch.context() as all_long:
            all_long.setattr(language, "SHORT_RUN", 0)
            assert np.allclose(lattice.log_chances(runs, chances), short[0])
            assert np.allclose(lattice.expected(runs, n, chances[:, 0]), short[1])


def test_long_pieces_count():
    pieces = letter_pieces(["▁Information", "▁info", "x1", *"▁abcdefghijklmnopqrstuvwxyz"])
    assert "▁information" in pieces
    chances = np.full((len(pieces) + 1, 1), 1e-3)
    chances[pieces.index("▁information")] = 0.5
    assert np.isclose(np.exp(Lattice(pieces).log_chances(["▁information"], chances))[0, 0], 0.5)


def test_languages_of_held_out_documents(spark, sf001):
    found = jobs.identify_document_languages(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark, documents):
    labelled = documents(["the cat and the dog", "der hund und die katze"]).withColumn("lang", F.when(F.col("doc_id") == 0, "en").otherwise("de"))
    model = train_language_model(labelled, ["▁the", "▁der", "▁und", "▁and", *"▁abcdefghijklmnopqrstuvwxyz"])
    texts = [None, "", "12 ½ !!", "the the the", "und " * 5000, "漢字"]
    found = {r.doc_id: r for r in identify_language(documents(texts), model).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "de"] and found[5].lang_pred in ("de", "en")
    nothing = train_language_model(labelled.limit(0), ["a"])
    assert {r.lang_pred for r in identify_language(documents(texts), nothing).collect()} == {"und"}


@pytest.fixture(scope="module")
def toxicity_model(spark, sf001):
    return jobs.toxicity_model(spark, sf001)


def test_toxicity_of_held_out_documents(spark, sf001, toxicity_model):
    scored = toxicity.score_toxicity(read_table(spark, sf001, "documents"), toxicity_model).where(jobs.in_fold(5, 0))
    rows = scored.join(read_table(spark, sf001, "labels"), "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in rows) >= 0.95 * len(rows)


@pytest.mark.parametrize("disguise", ["1d10t", "i.d.i.o.t", "idiooot", "!diot", "id!ot!!", "IDIOT", "idioot"])
def test_disguised_words_are_restored(toxicity_model, disguise):
    assert "idiot" in toxicity.plain_words(disguise, toxicity_model.letters)


def test_toxicity_of_odd_texts(documents, toxicity_model):
    texts = [None, "", "the end", "you i d i o t and m o r o n", "l0ser, m0r0n", "a"]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(texts), toxicity_model).collect()}
    assert scores[0] == scores[1] == scores[2] == scores[5] < 0.5 < min(scores[3], scores[4])


@pytest.mark.parametrize("run", ["you are a m o r o n", "I m o r o n", "y i d i o t", "à i d i o t", "m o r o n s a n d"])
def test_spaced_words_are_found_after_single_letters(documents, toxicity_model, run):
    scored = toxicity.score_toxicity(documents([run, "a b c d e f"]), toxicity_model).orderBy("doc_id").collect()
    plain = toxicity.score_toxicity(documents(["moron" if "m o" in run else "idiot"]), toxicity_model).first()
    assert scored[0].score >= plain.score > scored[1].score


def test_spaced_words_of_three_letters_are_found():
    letters = np.log(np.full((toxicity.SYMBOLS,) * 3, 1 / toxicity.SYMBOLS))
    model = toxicity.ToxicityModel(letters, {"oaf$": 3.0})
    assert model.strongest(pa.array(["you o a f", "o a k"]))[:, 0].tolist() == [3.0, 0.0]


@given(st.text(alphabet="ab.@-_+ é", max_size=30))
def test_addresses_equal_the_pattern(text):
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert list(emails(text)) == [m.span() for m in pattern.finditer(text)]


@given(st.text(alphabet="0125.+ -()x", max_size=40))
def test_number_patterns_equal_their_plain_form(text):
    expected = []
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m.group().split(".")):
            expected.append(("ip", *m.span()))
    assert [s for s in pattern_spans(text) if s[0] == "ip"] == expected


def test_private_data_of_odd_texts(documents):
    # None of these belongs to anyone.
    secrets = [f"we saw password={'%018x' % (7**20 + i)} here" for i in range(30)]
    texts = [None, "", "é ann@mail.example.com, 10.0.0.256 10.0.0.1", "4111 1111 1111 1111 0 4111-1111-1111-1111", "+1 (988) 555-2485", "version 3.14159265", *secrets]
    docs = documents(texts)
    model = train_secret_model(docs)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_private_data(docs, model).collect()}
    assert found[0] == found[1] == found[5] == []
    assert found[2] == [("email", 2, 22), ("ip", 35, 43)]
    assert found[4] == [("phone", 0, 17)]
    assert all(len(found[i]) == 1 and found[i][0][0] == "secret" for i in range(6, 36))
    masked = {r.doc_id: r.text for r in mask_private_data(docs, model).collect()}
    assert masked[0] is None and masked[2] == "é <email>, 10.0.0.256 <ip>" and masked[6] == "we saw password=<secret> here"
    assert train_secret_model(docs.limit(0)).accuracy == {}


def test_secrets_without_digits_and_short_ones(documents):
    # None of these belongs to anyone.
    long = [f"we saw password={'%018x' % (7**20 + i)} here" for i in range(30)] + [f"on {i}2345678 we" for i in range(1, 9)]
    secret = {"password=correct-horse-battery": "correct-horse-battery", "pwd=abc123": "abc123", "the password is tulip": "tulip", "secret: 'opensesame'": "opensesame"}
    ordinary = ["mode=fast", "note: remember this", "a password reset", "the token ring", "at 10:30"]
    texts = [*secret, *ordinary, *long]
    found = find_private_data(documents(texts), train_secret_model(documents(long))).orderBy("doc_id").collect()
    values = [[texts[r.doc_id][s.start : s.end] for s in r.spans] for r in found]
    assert values[: len(secret)] == [[value] for value in secret.values()]
    assert values[len(secret) : len(secret) + len(ordinary)] == [[]] * len(ordinary)


def test_spans_of_secrets_are_in_order_and_long_logs_take_little_longer():
    # The secrets are made up for the test.
    model = private_data.SecretModel(np.array([9.0] + [0.0] * (2 * private_data.LABELERS + 1)), {})
    text = "pwd=tulip and token=0123456789abcdef01, password" + "s" * 40 + " " * 30 + "= rose"
    spans = private_data.private_spans(text, model)
    assert [text[start:end] for _, start, end in spans] == ["tulip", "0123456789abcdef01", "rose"]
    line = "10:30:01 from 10.0.0.1 id=4f5a6b7c8d session 12345678 done, password reset\n"

    def seconds(lines: int) -> float:
        start = time.process_time()
        private_data.private_spans(line * lines, model)
        return time.process_time() - start

    seconds(100)
    assert seconds(16_000) < 40 * max(seconds(1_000), 0.01)
