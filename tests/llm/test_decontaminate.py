"""String tiling against a direct form of the greedy algorithm."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from granary.llm.decontaminate import find_leaks, tile
from granary.llm.documents import texts


def plain_coverage(item, text, min_words):
    """Greedy string tiling by trying every pair of positions again and again."""
    item, text = item.lower().split(), text.lower().split()
    free_a, free_b, covered = [True] * len(item), [True] * len(text), 0
    min_words = min(min_words, len(item))
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (i + n < len(item) and j + n < len(text) and free_a[i + n] and free_b[j + n]
                       and item[i + n] == text[j + n]):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < min_words:
            return covered / len(item)
        free_a[i:i + n] = free_b[j:j + n] = [False] * n
        covered += n


def test_same_coverage_as_the_plain_algorithm(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(2, 14)))) for i in range(12)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 60)))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = {(d, i): round(c, 9) for d, text in rows for i, item in items if (c := plain_coverage(item, text, 3)) >= 0.3}
    got = find_leaks(docs, benchmark, min_words=3, min_coverage=0.3).collect()
    assert {(r.doc_id, r.item_id): round(r.coverage, 9) for r in got} == expected
    assert len(got) == len(expected) > 20


def test_repetitive_texts_need_little_memory():
    tracemalloc.start()
    tiles = tile(np.full(10_000, 7, np.uint64), np.full(100_000, 7, np.uint64), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tiles == [(0, 0, 10_000)]
    assert peak < 100 << 20


def test_passages_in_another_order_are_found(spark):
    item = [f"q{i}" for i in range(30)]
    docs = spark.createDataFrame([(1, " ".join(["x", *item[20:], "y", *item[:10], "z", *item[10:20]])), (2, " ".join(item[:9]))],
                                 "doc_id bigint, text string")
    got = find_leaks(docs, spark.createDataFrame([(5, " ".join(item))], "item_id bigint, text string")).collect()
    assert [tuple(r) for r in got] == [(1, 5, 1.0, 3)]


def test_odd_rows(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "ONE two"), (3, "ONE two"), (4, "word " * 50)],
                                      "item_id bigint, text string")
    got = sorted((r.doc_id, r.item_id) for r in find_leaks(texts(odd_docs), benchmark).collect())
    assert got == [(3, 3)] * 4 + [(4, 3)] * 2 + [(7, 4)]
    assert find_leaks(texts(no_docs), benchmark).count() == 0
    assert find_leaks(texts(odd_docs), benchmark.limit(0)).count() == 0
