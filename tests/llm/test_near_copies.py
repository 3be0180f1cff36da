"""The exact similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from granary.llm import near_copies as N
from granary.llm.components import connected_components
from granary.llm.documents import texts
from granary.llm.near_copies import near_copies, signatures


def expected(rows, size=5, over=80):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(text) for _, text in rows]
    least = [doc_id for doc_id, _ in rows]
    changed = True
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= over * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return sorted((doc_id, len(s), c) for (doc_id, _), s, c in zip(rows, sets, least))


def varied(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def test_same_as_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=60)
    rows = []
    for length in (3, 4, 5, 6, 8, 12, 30, 80, 200, 700):
        for _ in range(3):
            base = rng.choices(vocabulary, k=length)
            rows += [varied(rng, base, rng.randrange(1 + length // 25)) for _ in range(7)]
            rows += [" ".join(base[:-1]), " ".join(base + ["more"]), " ".join(base).upper()]
    rows += [" ".join(passage + rng.choices(vocabulary, k=rng.randrange(10, 80))) for _ in range(60)]
    # A chain: each text is linked with the next, the ends are not linked.
    chain = rng.choices(vocabulary, k=100)
    for i in range(12):
        rows.append(" ".join(chain))
        chain[8 * i:8 * i + 8] = rng.choices(vocabulary, k=8)
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6)
    assert sorted(map(tuple, near_copies(docs).collect())) == expected(rows)


@pytest.mark.parametrize("n", [1, 2, 5, 9, 10, 11, 40, 500])
def test_similar_sets_share_a_signature(n):
    rng = np.random.default_rng(n)
    for _ in range(60):
        a = rng.integers(0, 2**63, n, dtype=np.uint64)
        gone = int(rng.integers(0, n + 1))
        b = np.concatenate([a[gone:], rng.integers(0, 2**63, int(rng.integers(0, n // 3 + 1)), dtype=np.uint64)])
        common = n - gone
        if len(b) and 5 * common >= 4 * (n + len(b) - common):
            assert np.intersect1d(signatures(np.sort(a), Fraction(4, 5)), signatures(np.sort(b), Fraction(4, 5))).size


@pytest.mark.parametrize("most", [1 << 18, 500])
def test_sets_around_a_hub_are_sent_packed(spark, monkeypatch, capsys, most):
    monkeypatch.setattr(N, "HUB_SHINGLES", most)
    rng = np.random.default_rng(8)
    hub = rng.choice(10**12, 100, replace=False)
    sets = {1: hub}
    for first in range(2, 42, 4):
        # Four sets that are linked with each other, but share half of the hub only.
        base = np.concatenate([hub[:50], rng.choice(10**12, 50, replace=False)])
        sets |= {first + i: np.concatenate([np.delete(base, slice(50 + 3 * i, 53 + 3 * i)), [first + i]]) for i in range(4)}
    rows = [(key, np.sort(x).astype(np.uint64).tobytes()) for key, x in sets.items()]
    pairs = spark.createDataFrame([(key, 1) for key in sets if key != 1], "key bigint, hub bigint")
    compared = N._compared(pairs, spark.createDataFrame(rows, "key bigint, shingles binary"), Fraction(4, 5))
    left = N._left_over(compared, spark.createDataFrame([], "node bigint, component bigint"), Fraction(4, 5))
    found = set(map(tuple, left.collect()))
    assert found == {(b, a) for a in sets for b in sets if 1 < a < b and (a - 2) // 4 == (b - 2) // 4}
    left.explain()
    plan = capsys.readouterr().out
    assert "FlatMapGroupsInArrow" in plan and "explode(extra" not in plan


def test_odd_rows(odd_docs, no_docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(texts(odd_docs)).collect()}
    assert got == {1: (0, 1), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (1, 6), 7: (1, 7), None: (1, 8), 8: (1, 8)}
    assert near_copies(texts(no_docs)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(10, 60)] + [(3, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(10, 60))}
