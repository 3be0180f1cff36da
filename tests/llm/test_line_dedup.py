"""Shared lines against a plain count in Python."""

from __future__ import annotations

from collections import defaultdict

from granary.llm.documents import texts
from granary.llm.line_dedup import apply_bitmaps, shared_line_bitmaps

SPACE = " \t\n\x0b\f\r"


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def expected(rows, min_chars, min_docs):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            holders[lower(line.strip(SPACE))].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if len(k := lower(x.strip(SPACE))) < min_chars or len(holders[k]) < min_docs
                or doc_id == max(holders[k])]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_same_as_a_count_in_python(spark):
    shared, accented, rare = "This line is shared by MANY", "ÉTÉ à la plage, encore et encore", "only three hold this one line"
    rows = [(i, f"{i} own line of this text\n  {shared.lower() if i % 2 else shared}\t\r\n{shared}\n{accented}\n")
            for i in range(300)]
    rows += [(1000 + i, f"{rare}\n{rare}") for i in range(3)] + [(2000, ""), (2001, accented.lower()), (7, shared), (7, shared)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6)
    got = apply_bitmaps(docs, shared_line_bitmaps(docs, min_chars=20, min_docs=5)).collect()
    assert sorted(map(tuple, got)) == expected(rows, 20, 5)


def test_odd_rows(odd_docs, no_docs):
    docs = texts(odd_docs)
    got = apply_bitmaps(docs, shared_line_bitmaps(docs, min_chars=1, min_docs=2)).collect()
    assert len(got) == 10
    by_id = {r.doc_id: r.text for r in got}
    assert by_id[3] == "" and by_id[4] == "one TWO three"  # the same line, kept in the larger doc_id
    assert by_id[None] == "" and by_id[8] == "No id here"
    assert apply_bitmaps(texts(no_docs), shared_line_bitmaps(texts(no_docs))).count() == 0
