"""Counting shared shingles: never too low, and in little room."""

from __future__ import annotations

from collections import Counter

import numpy as np

from granary.llm import shared_shingles as S


def test_counts_across_and_within_blocks(spark):
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 4000, dtype=np.uint64)
    sets = {key: np.unique(rng.choice(pool, rng.integers(0, 60))) for key in range(300)}
    often = Counter(int(x) for values in sets.values() for x in values)
    expected = {key: n for key, values in sets.items() if (n := sum(often[int(x)] > 1 for x in values))}
    docs = spark.range(300).repartition(3)
    sets_of = lambda rows: {key: sets[key] for key in rows["id"].to_pylist()}
    for total in (10, 100 * S.GROUP_SHINGLES):
        assert dict(map(tuple, S.shared_shingles(docs, sets_of, total).collect())) == expected


def test_a_shingle_takes_little_room():
    rng = np.random.default_rng(4)
    sets = {key: rng.integers(0, 2**63, 100, dtype=np.uint64) for key in range(5000)}
    assert S._sent(0, sets, 64).nbytes < 7 * 100 * len(sets)
