"""Token alignment against a plain program over the tokenizer libraries."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from granary.llm.documents import read
from granary.llm.pieces import default_model
from granary.llm.token_alignment import align_texts, alignment_counts, shared_ends
from granary.llm.token_files import default_tokenizer

ends = st.lists(st.integers(1, 60), unique=True, max_size=40).map(sorted)


@given(ends, ends)
def test_shared_ends_are_the_intersection(a, b):
    a, b = np.array([*a, 100]), np.array([*b, 100])
    found = shared_ends(a, b, np.array([0]), np.array([len(a) - 1]))
    assert a[found].tolist() == sorted(set(a[:-1].tolist()) & set(b[:-1].tolist()))


def plain_alignment(rows):
    library = Tokenizer.from_file(default_tokenizer())
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=default_model())
    # Printable bytes are written as themselves, the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}

    def cut(text):
        if not text:
            return []
        whole = (" " + text).encode()
        a = [(i, bytes(letters[c] for c in library.id_to_token(i)))
             for i in library.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            return []
        groups, left, right, at_a, at_b = [], [], [], 0, 0
        b = iter(b)
        for i, x in a:
            left.append(i)
            at_a += len(x)
            while at_b < at_a:
                j, y = next(b)
                right.append(j)
                at_b += len(y)
            if at_a == at_b:
                groups.append((left, right))
                left, right = [], []
        return groups

    cuts = [(doc_id, cut(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in cuts for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    found = []
    for doc_id, groups in cuts:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        found.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                      sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                      sha256(text.encode()).hexdigest() if groups else ""))
    return sorted(found, key=repr)


def test_alignment_is_that_of_a_plain_program(spark, sf_dir, odd_docs, no_docs):
    # Made-up texts: names of special tokens, white space, other scripts, characters that do not come back.
    odd = [(101, "<|endoftext|> <s> </s>"), (102, "  two  spaces\n\n\ttab "), (103, "漢字 mixed \U0001f468\u200d\U0001f469 ﬁ"),
           (104, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40), (105, "12345678901234567890 http://x.example/?q=1"), (106, "\u2581"),
           (107, "\x00\x01"), (108, " ")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string")).union(
        read(spark, sf_dir, "documents").select("doc_id", "text").limit(150))
    docs = spark.createDataFrame(docs.collect(), docs.schema).repartition(3)
    files = default_tokenizer(), default_model()
    got = alignment_counts(docs.withColumn("pairs", F.lit(1)), *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_alignment(docs.collect())
    assert alignment_counts(no_docs, *files).count() == 0

    groups = align_texts(docs.where("doc_id = 102"), *files).first()
    assert len(groups.a_cuts) == len(groups.b_cuts) > 3
    assert (groups.a_cuts[-1], groups.b_cuts[-1]) == (len(groups.a), len(groups.b))
