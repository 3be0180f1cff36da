"""Ranked lexical search with a prefix tree of documents.

Only the terms that the queries use matter, so every document is reduced to
its counts of these.  Sorted from the most frequent term to the rarest,
documents share the first terms with many others and form a prefix tree.  Each
node knows the largest count of every term below it and the smallest length
weight, which bounds the score of all its documents.  A query descends the
tree depth-first and leaves out the branches whose bound lies below the k-th
best score found so far, so the result is exact.

Each task builds the trees of the documents it holds, block by block, and
keeps the best of them per query.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.documents import read, runs_of, stored, trimmed

#: Queries whose terms are searched in one pass over the documents.
ITEMS_AT_ONCE = 1000

#: Term counts that one tree holds.
TREE_COUNTS = 2_000_000

#: Documents in a leaf, at least; and node bounds that a tree holds, at most.
LEAF_DOCS, TREE_BOUNDS = 64, 8_000_000

FOUND = "item bigint, doc_id bigint, score bigint"

#: Bytes that end a term: ASCII other than digits and letters.  A-Z become a-z.
_BREAKS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
_FOLD = bytes(32 if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of digits, letters and all non-ASCII characters."""
    return text.translate(_FOLD).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: all terms of a text in number, and how often it has those of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.keys()
        for batch in batches:
            for part in (batch.slice(a, 500) for a in range(0, len(batch), 500)):
                sizes, starts, terms, counts = [], [0], [], []
                for text in part["text"].cast(pa.binary()):
                    words = terms_of(text.as_py() or b"")
                    held = Counter(words)
                    shared = [t for t in held if t in known]
                    terms += [vocabulary[t] for t in shared]
                    counts += [held[t] for t in shared]
                    sizes.append(len(words))
                    starts.append(len(terms))
                lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(x, pa.int32()))
                         for x in (terms, counts)]
                yield pa.record_batch([part["doc_id"], pa.array(sizes, pa.int64()), *lists],
                                      names=["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(
        trimmed(run), "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def _saturated(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A term's share of a score before its weight: grows with its count and falls with the length weight."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


class DocumentTree:
    """A prefix tree over documents given by ascending term numbers.

    Terms are numbered from the most frequent one on.  Nodes are listed in
    depth-first order: node i covers the documents first[i] to last[i], and
    skip[i] is the next node outside of its branch.
    """

    def __init__(self, doc_ids: np.ndarray, length: np.ndarray, starts: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray, weights: np.ndarray):
        sizes = np.diff(starts)
        by_term = np.lexsort((terms, np.repeat(np.arange(len(doc_ids)), sizes)))
        terms, counts = terms[by_term], counts[by_term]
        big_endian = terms.astype(">u4").tobytes()  # compares like the numbers
        keys = [big_endian[4 * a:4 * b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
        self.keys = [keys[i] for i in order.tolist()]
        self.doc_ids, self.length = doc_ids[order], length[order]
        self.starts = np.concatenate([[0], np.cumsum(sizes[order])])
        moved = np.repeat(starts[:-1][order] - self.starts[:-1], sizes[order]) + np.arange(len(terms))
        self.terms, counts = terms[moved], counts[moved]
        self.shares = weights[self.terms] * _saturated(counts, np.repeat(self.length, sizes[order]))
        self._grow(max(LEAF_DOCS, len(order) * len(weights) // TREE_BOUNDS))
        self._bound(counts, weights)

    def _grow(self, leaf_docs: int) -> None:
        first, last, inner, depth = [], [], [], []
        todo = [(0, len(self.keys), 0)]
        while todo:
            a, b, level = todo.pop()
            first.append(a), last.append(b), depth.append(level)
            low, high = self.keys[a], self.keys[b - 1]
            inner.append(b - a > leaf_docs and low != high)
            if not inner[-1]:
                continue
            # All documents of the node share what its first and last one share.
            shared = 0
            while low[shared:shared + 4] == high[shared:shared + 4]:
                shared += 4
            branches, start = [], a
            while start < b:
                key = self.keys[start]
                # Documents without a further term make a branch of their own.
                after = key + b"\0" if len(key) == shared else key[:shared + 4] + b"\xff" * 4
                end = bisect_left(self.keys, after, start, b)
                if branches and end - branches[-1][0] <= leaf_docs:
                    branches[-1] = (branches[-1][0], end)  # thin branches side by side make one leaf
                else:
                    branches.append((start, end))
                start = end
            todo += [(x, y, level + 1) for x, y in reversed(branches)]
        self.first, self.last, self.inner = first, last, inner
        self.skip = [len(first)] * len(first)
        open_nodes = []
        for i, level in enumerate(depth):
            while open_nodes and depth[open_nodes[-1]] >= level:
                self.skip[open_nodes.pop()] = i
            open_nodes.append(i)

    def _bound(self, counts: np.ndarray, weights: np.ndarray) -> None:
        most = np.zeros((len(self.first), len(weights)), np.int64)
        least = np.zeros(len(self.first), np.int64)
        for i in reversed(range(len(self.first))):
            if self.inner[i]:
                child = i + 1
                while child < self.skip[i]:
                    np.maximum(most[i], most[child], out=most[i])
                    child = self.skip[child]
            else:
                held = slice(self.starts[self.first[i]], self.starts[self.last[i]])
                np.maximum.at(most[i], self.terms[held], counts[held])
            least[i] = self.length[self.first[i]:self.last[i]].min()
        self.bounds = weights * _saturated(most, least[:, None])

    def search(self, wanted: np.ndarray, repeats: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]):
        """The k best (scores, doc_ids) for a query, ``best`` from other trees included."""
        bounds = (self.bounds[:, wanted] @ repeats).tolist()
        asked = np.zeros(self.bounds.shape[1], np.int64)
        asked[wanted] = repeats
        node, least = 0, best[0][-1] if len(best[0]) == k else 1
        while node < len(bounds):
            if bounds[node] < least:
                node = self.skip[node]
                continue
            if not self.inner[node]:
                a, b = self.first[node], self.last[node]
                held = slice(self.starts[a], self.starts[b])
                scores = np.add.reduceat(asked[self.terms[held]] * self.shares[held], self.starts[a:b] - self.starts[a])
                good = np.flatnonzero(scores >= least)
                if len(good):
                    scores = np.concatenate([best[0], scores[good]])
                    ids = np.concatenate([best[1], self.doc_ids[a:b][good]])
                    top = np.lexsort((ids, -scores))[:k]
                    best = scores[top], ids[top]
                    least = best[0][-1] if len(top) == k else 1
            node += 1
        return best


def _trees(batch: pa.RecordBatch, rank: np.ndarray, weights: np.ndarray, docs: int, words: int) -> Iterator[DocumentTree]:
    ends = batch["terms"].value_lengths().to_pylist()
    for a, b in runs_of(ends, TREE_COUNTS):
        part = batch.slice(a, b - a)
        terms, counts = (part[c].flatten().to_numpy() for c in ("terms", "counts"))
        length = 75 + 25 * part["n"].to_numpy() * docs // words
        yield DocumentTree(part["doc_id"].to_numpy(), length, np.concatenate([[0], np.cumsum(ends[a:b])]),
                           rank[terms], counts.astype(np.int64), weights)


def _search_group(docs: DataFrame, items: list[tuple[int, bytes]], k: int) -> DataFrame:
    queries = [(item, Counter(terms_of(text))) for item, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(q for _, q in queries))))}
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    held = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    by_frequency = np.argsort(-held, kind="stable")
    rank = np.empty(len(held), np.int64)
    rank[by_frequency] = np.arange(len(held))
    weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * n + 1)))
                        for n in held[by_frequency].tolist()], np.int64)
    queries = [(item, rank[[vocabulary[t] for t in q]], np.array(list(q.values()), np.int64)) for item, q in queries if q]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _, _ in queries}
        for batch in batches:
            for tree in _trees(batch, rank, weights, total["docs"], total["words"]) if len(batch) else ():
                for item, wanted, repeats in queries:
                    best[item] = tree.search(wanted, repeats, k, best[item])
        for item, (scores, ids) in best.items():
            yield pa.record_batch([np.full(len(ids), item), ids, scores], names=["item", "doc_id", "score"])

    return stored(vectors.where(F.size("terms") > 0).mapInArrow(trimmed(run), FOUND), "best-documents")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (doc_id, text) that score highest for each item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, which is above 0; ties go
    to the smaller doc_id.  A score adds up over the item's terms, repeats
    included; rare terms weigh more, and further occurrences in a document
    ever less, the more so the longer it is.

    Null texts have no terms.  Rows without an id take no part; repeated
    doc_ids are documents of their own; of several items with one id the
    smallest text counts.  Items are worked off in groups of
    ``ITEMS_AT_ONCE``, each in one pass over the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    items = (items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
             .groupBy("item_id").agg(F.min("text").alias("text")))
    passes = -(-items.count() // ITEMS_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], FOUND)
    for i in range(passes):
        group = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).orderBy("item_id").collect()
        if group:
            found = found.union(_search_group(docs, [(r["item_id"], r["text"].encode()) for r in group], k))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias("item_id"), "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return ranked_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
