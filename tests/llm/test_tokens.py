"""Token operators against their tokenizer libraries, on texts made up for the tests."""

from __future__ import annotations

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopstream.llm.jobs import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file
from shopstream.llm.packing import pack, pack_sequences
from shopstream.llm.pieces import MergeCodec, encode_and_decode

ODD_TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", " a  b ", "a\nb", "\n", "tab\tand\r\nlines", "▁", "a▁b ▁", "<s> </s> <0x0A>",
    "naïve café ½ ﬁ", "漢字かな交じり文", "🙂🙂 ‍", "\x00 zero", "word " * 3000, "x" * 5000, "same text", "same text",
    "It's 12,345.67!! <|endoftext|> we'll", "É́   nbsp wide", "ΑΣ ΌΣΟΣ İstanbul",
]


def test_pieces_equal_the_library(spark, documents, tokenizer_dir):
    path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = encode_and_decode(documents(ODD_TEXTS), path).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, ODD_TEXTS[row.doc_id]
        assert row.decoded == library.decode(ids)
        assert row.n_corrected == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("abcdeinorst .,é漢1-\n"), max_size=40).filter(lambda t: " " not in t and t))
def test_merging_alone_equals_the_library(unit):
    codec = test_merging_alone_equals_the_library.__dict__.setdefault(
        "codec", MergeCodec(open(tokenizer_file(PIECE_MODEL), "rb").read())
    )
    assert codec.merge("▁" + unit) == codec.library.encode(unit)


def test_pieces_of_an_empty_table(documents, tokenizer_dir):
    assert encode_and_decode(documents(["x"]).limit(0), tokenizer_file(PIECE_MODEL, tokenizer_dir)).count() == 0


def test_packed_pieces_rebuild_every_document(spark, documents, tokenizer_dir):
    path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    tokenizer = Tokenizer.from_file(path)
    rows = pack_sequences(documents(ODD_TEXTS), path, capacity=64).collect()
    found, sequences = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length > 0 and row.start == len(found.get(row.doc_id, []))
        found.setdefault(row.doc_id, []).extend(ids)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(ODD_TEXTS):
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], text
    for spans in sequences.values():
        ends = 0
        for offset, length in sorted(spans):
            assert offset == ends
            ends += length
        assert ends <= 64


@given(st.lists(st.integers(1, 300), min_size=1, max_size=60))
def test_packing_wastes_less_than_one_sequence(lengths):
    placed = pack(np.array(lengths), 64, 1.0, 0.01)
    assert sum(p[2] for p in placed) == sum(lengths)
    assert len({p[3] for p in placed}) == -(-sum(lengths) // 64)


def test_costs_are_balanced():
    # One long and many short documents: the long one costs more, so it gets less company.
    placed = pack(np.array([60] + [10] * 6), 100, 1.0, 1.0)
    assert [p[3] for p in placed if p[0] == 0] == [0] and {p[3] for p in placed if p[0]} == {1}
