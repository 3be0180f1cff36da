"""Huffman codes and token files: exact round trips."""

from __future__ import annotations

import os
from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np
from tokenizers import Tokenizer

from granary.llm.documents import texts
from granary.llm.huffman import LIMIT, Codebook, code_lengths
from granary.llm.token_files import (ByteTokenizer, default_tokenizer, read_token_files, tokenize, write_token_files)

LIBRARY = Tokenizer.from_file(default_tokenizer())
with open(default_tokenizer(), encoding="utf-8") as f:
    TOKENIZER = ByteTokenizer(f.read())


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" a'sé\n1<|>\u3000"), st.characters(codec="utf-8", categories=["L", "N", "P", "Z"]))))
def test_same_ids_as_the_library(text):
    assert TOKENIZER.encode(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_special_names_as_the_library_has_them():
    text = "a <|endoftext|> b"
    assert TOKENIZER.encode(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_lengths_are_a_full_code_within_the_limit():
    counts = np.array([2**min(k, 50) for k in range(60)] + [0, 1])
    lengths = code_lengths(counts).astype(int)
    assert lengths.max() <= LIMIT and lengths[60] == 0
    assert sum(2.0 ** -n for n in lengths if n) == 1
    assert code_lengths(np.array([0, 5])).tolist() == [0, 1]
    # Without pressure from the limit the cost is that of plain Huffman coding.
    assert (code_lengths(np.array([5, 1, 1, 2])).astype(int) * [5, 1, 1, 2]).sum() == 15


@settings(max_examples=50, deadline=None)
@given(st.lists(st.lists(st.integers(0, 700), min_size=1, max_size=1200), min_size=1, max_size=8))
def test_blocks_decode_to_their_ids(blocks):
    ids, sizes = np.concatenate(blocks).astype(int), np.array([len(b) for b in blocks])
    book = Codebook(code_lengths(np.bincount(ids)))
    bits, marks = book.encode(ids, sizes)
    assert book.decode(bits, marks, sizes).tolist() == ids.tolist()
    k = len(blocks) - 1
    assert book.decode(bits[k:], marks[k:], sizes[k:]).tolist() == blocks[k]  # alone as well


def test_files_hold_all_documents_in_order(spark, odd_docs, no_docs, tmp_path):
    path = os.path.join(tmp_path, "odd")
    write_token_files(tokenize(texts(odd_docs).repartition(5), default_tokenizer()), path)
    got = read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    sent = {r.doc_id: r.text for r in texts(odd_docs).collect()}
    start = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == LIBRARY.encode(sent[r.doc_id], add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)
    empty = os.path.join(tmp_path, "empty")
    write_token_files(tokenize(texts(no_docs), default_tokenizer()), empty)
    assert read_token_files(spark, empty).count() == 0
