"""Exact deduplication, also with tables far too small for their bucket."""

from __future__ import annotations

from collections import defaultdict

import pytest

from granary.llm.documents import texts
from granary.llm.exact_dedup import copy_groups, drop_copies


@pytest.mark.parametrize("table_bytes", [1 << 20, 1500])
def test_groups_are_those_of_equal_texts(spark, table_bytes):
    rows = [(i, "copied text" if i % 3 == 0 else f"text {i % 101} " * 5) for i in range(400)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(doc_id)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in copy_groups(docs, table_bytes).collect()}
    assert got == {i: (max(groups[t]), len(groups[t]), i == max(groups[t])) for i, t in rows}


def test_odd_rows(odd_docs, no_docs):
    got = copy_groups(texts(odd_docs)).collect()
    assert len(got) == 10
    assert sorted((r.keep_id, r.group_size) for r in got if r.doc_id in (1, 2)) == [(2, 2)] * 2  # null is empty
    assert sorted(r.kept for r in got if r.doc_id == 3) == [False, True]  # a repeated row stays once
    kept = drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 4, 5, 6, 7, 8]
    assert copy_groups(texts(no_docs)).count() == 0 and drop_copies(no_docs).count() == 0
