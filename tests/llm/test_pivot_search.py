"""Nearest vectors against measuring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from granary.llm.documents import read
from granary.llm.pivot_search import nearest_embeddings, nearest_vectors, usable_vectors


def brute_force(ids, vectors, queries, k=10):
    found = {}
    for q in queries:
        distance = np.sqrt(((vectors - vectors[ids == q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
        found[int(q)] = [(int(ids[i]), distance[i]) for i in order]
    return found


def lists(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_recall_of_every_table_size(spark, sf_dir, scale):
    base_dir = sf_dir.replace("sf0.01", scale)
    rows = read(spark, base_dir, "embeddings").select("vec_id", "embedding").toArrow()
    ids = rows["vec_id"].to_numpy()
    vectors = np.array(rows["embedding"].to_pylist(), dtype=float)
    want = brute_force(ids, vectors, ids[ids % 100 == 0])
    got = lists(nearest_embeddings(spark, base_dir))
    assert got.keys() == want.keys() and all(len(x) == len(want[q]) for q, x in got.items())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))
    for q, x in got.items():
        exact = {int(i): np.sqrt(((vectors[ids == i] - vectors[ids == q]) ** 2).sum()) for i, _ in x}
        assert all(abs(score - exact[i]) < 1e-12 for i, score in x)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    # Made-up rows: unusable vectors, another length, a repeated row, a repeated key and ties.
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (3, [5.0, 5.0]),
            (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, []), (10, [1.0]),
            (None, [1.0, 0.0])]
    df = spark.createDataFrame([(*r, 1, 0.5) for r in rows], "vec_id long, embedding array<float>, rank int, score double")
    usable = usable_vectors(df)
    assert lists(nearest_vectors(usable, usable.where("vec_id in (0, 3)"))) == {
        0: [(1, 0.0), (2, 0.0), (3, 2 ** 0.5)], 3: [(0, 2 ** 0.5), (1, 2 ** 0.5), (2, 2 ** 0.5)]}
    assert lists(nearest_vectors(usable, usable.where("vec_id = 0"), k=1)) == {0: [(1, 0.0)]}
    empty = usable_vectors(df.limit(0))
    assert nearest_vectors(empty, empty).count() == 0
