"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from granary.llm import ranked_search
from granary.llm.documents import read
from granary.llm.ranked_search import documents_for_benchmark, ranked_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k=20):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, n_words = sum(n > 0 for n in sizes), sum(sizes)
    held = Counter(t for _, c in counted for t in c)
    found = {}
    for item, text in items:
        scored = []
        wanted = [(t, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))) for t in terms(text)]
        for (doc_id, c), n in zip(counted, sizes):
            if n:
                m = 75 + 25 * n * n_docs // n_words
                score = sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, w in wanted if c[t])
                scored += [(-score, doc_id)] if score > 0 else []
        for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1):
            found[item, rank] = (doc_id, -score)
    return found


def result(df):
    rows = df.collect()
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("leaf_docs, at_once", [(64, 1000), (1, 7)])
def test_ranking_is_that_of_every_document_scored(spark, monkeypatch, leaf_docs, at_once):
    monkeypatch.setattr(ranked_search, "LEAF_DOCS", leaf_docs)
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", at_once)
    rng = random.Random(leaf_docs)
    words = [f"W{i}" for i in range(60)] + ["été", "ÉTÉ", "x▁y", "9"]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(words, [1 / (i + 1) for i in range(64)], k=n))
    docs = [(i, text(rng.choice([0, 1, 5, 30, 200]))) for i in range(900)]
    docs += [(i + 900, docs[i % 3 + 10][1]) for i in range(150)] + [(5000, None), (None, "w1 w2"), (7, "w1"), (7, "w1")]
    items = [(i, text(rng.choice([1, 3, 12]))) for i in range(25)] + [(30, ""), (31, "unseen"), (32, "!?")]
    got = ranked_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([*items, items[0], (None, "w1"), (40, None)], "item_id long, text string"))
    assert result(got) == brute_force(docs, items)


def test_whole_tables(spark, sf_dir):
    base_dir = sf_dir.replace("sf0.01", "sf0.001")
    rows = lambda name: [tuple(r) for r in read(spark, base_dir, name).select(
        "doc_id" if name == "documents" else "item_id", "text").collect()]
    assert result(documents_for_benchmark(spark, base_dir)) == brute_force(rows("documents"), rows("benchmark"))


def test_empty_tables(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert ranked_documents(no_docs, items).count() == 0
    assert ranked_documents(odd_docs, items.limit(0)).count() == 0
    assert {r.doc_id for r in ranked_documents(odd_docs, items).collect()} == {3, 4}
