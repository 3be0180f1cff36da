"""The word table gives exactly what the sentencepiece library gives."""

from __future__ import annotations

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from granary.llm.documents import texts
from granary.llm.pieces import WordTable, decode_pieces, default_model, encode_and_decode, encode_pieces

with open(default_model(), "rb") as f:
    TABLE = WordTable(f.read())
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=default_model())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \u2581ab\n\té<>"), st.characters(codec="utf-8"))), max_size=4))
def test_same_ids_as_the_library(column):
    got = [memoryview(ids).cast("i").tolist() for ids in TABLE.encode(column)]
    assert got == [LIBRARY.encode(text) for text in column]


def test_every_row_comes_back(odd_docs, no_docs):
    docs = texts(odd_docs)
    got = decode_pieces(encode_pieces(docs, default_model()), default_model()).collect()
    sent = [r.text for r in docs.collect()]
    assert sorted(r.text for r in got) == sorted(LIBRARY.decode(LIBRARY.encode(t)) if t else "" for t in sent)
    assert sorted(encode_and_decode(docs, default_model()).collect(), key=str) == sorted(got, key=str)
    assert encode_pieces(texts(no_docs), default_model()).count() == 0


def test_a_full_table_forgets_words_and_learns_them_again(monkeypatch):
    monkeypatch.setattr("granary.llm.pieces.TABLE_WORDS", 3)
    column = ["one two three", "two four", "five two one", "six  seven eight nine", "one two"]
    got = [memoryview(TABLE.encode([text])[0]).cast("i").tolist() for text in column]
    assert got == [LIBRARY.encode(text) for text in column]
