"""Nearest vectors by a permutation index.

Vectors that lie close to each other see the same landmarks in nearly the same
order.  Each vector is therefore represented by its nearest pivots, ordered by
distance, and posted in the inverted files of these pivots with its place in
the order.  A query adds up, over its own pivots' files, how well the places
agree; this ranks all vectors by Spearman's footrule.  The best of them are
measured exactly.

Tasks index the vectors that they hold in blocks, so nothing is shuffled but
the nearest vectors found per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.documents import read, stored, trimmed

#: Pivots are drawn from all vectors; this many at most.
PIVOTS = 256

#: Pivots in a vector's order.
PREFIX = 64

#: Share of a block that is measured exactly.
SHARE = 0.3

#: Queries that are sent to the tasks at once: 25 MB at 64 dimensions.
QUERIES_AT_ONCE = 50_000

FOUND = "query_id bigint, vec_id bigint, score double"


def usable_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, v`` of the rows that take part in a search.

    Left out are null keys, vectors that are null, all zero or hold a null or
    non-finite component, and those whose length is not the most frequent one
    (the smaller of two).  Of several rows with one key, the smallest vector counts.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    rows = stored(rows.groupBy("vec_id").agg(F.min("v").alias("v")), "vectors")
    length = rows.groupBy(F.size("v").alias("d")).count().agg(F.max(F.struct("count", -F.col("d"))).alias("m")).first()["m"]
    return rows.where(F.size("v") == (0 if length is None else -length[1]))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


class Permutations:
    """Orders vectors by their nearest pivots."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        self.length = min(PREFIX, len(pivots))

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector: its nearest pivots, nearest first."""
        distances = (self.pivots ** 2).sum(axis=1) - 2 * vectors @ self.pivots.T
        return np.argsort(distances, axis=1, kind="stable")[:, :self.length]


class PivotFiles:
    """The inverted files of one block of vectors."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.n, self.length = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self.vector, self.place = np.divmod(by_pivot, self.length)
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """Per vector, how far its footrule distance to ``order`` lies below the largest one.

        A pivot that only one of two orders holds counts as just behind the
        end of the other.  Halved, a shared pivot at places i and j then
        brings the distance down by length - max(i, j).
        """
        total = np.zeros(self.n)
        for place, pivot in enumerate(order.tolist()):
            file = slice(self.starts[pivot], self.starts[pivot + 1])
            # A file names a vector once at most.
            total[self.vector[file]] += self.length - np.maximum(self.place[file], place)
        return total


def _nearest_in_block(ids: np.ndarray, vectors: np.ndarray, permute: Permutations, query_ids: np.ndarray,
                      queries: np.ndarray, orders: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    files = PivotFiles(permute(vectors), len(permute.pivots))
    wanted = min(len(ids), int(SHARE * len(ids)) + k + 1)
    for query_id, query, order in zip(query_ids, queries, orders):
        agreement = files.agreement(order)
        # Vectors that agree as well as the last one wanted are measured too.
        least = np.partition(agreement, len(ids) - wanted)[len(ids) - wanted]
        candidates = np.flatnonzero((agreement >= least) & (ids != query_id))
        score = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[candidates], score))[:k]
        yield np.full(len(best), query_id), ids[candidates[best]], score[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance.

    Both frames are (vec_id, v) as given by ``usable_vectors``, a query's own
    vec_id is no candidate for it.  Returns query_id, rank (from 1), vec_id
    and score, the exact distance; ties go to the smaller vec_id.  Queries
    are worked off in groups of ``QUERIES_AT_ONCE``, each in one pass over the vectors.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("v").toArrow()
    passes = -(-queries.count() // QUERIES_AT_ONCE)
    if not len(sample) or not passes:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    permute = Permutations(_matrix(sample["v"].combine_chunks()))
    found = []
    for i in range(passes):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).select("vec_id", "v").toArrow()
        if not len(part):
            continue
        query_ids = part["vec_id"].to_numpy()
        wanted = _matrix(part["v"].combine_chunks())
        sent = spark.sparkContext.broadcast((query_ids, wanted, permute(wanted).astype(np.int16)))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    rows = list(_nearest_in_block(batch["vec_id"].to_numpy(), _matrix(batch["v"]), permute, *sent.value, k))
                    yield pa.record_batch([np.concatenate(x) for x in zip(*rows)], names=["query_id", "vec_id", "score"])

        found.append(stored(vectors.select("vec_id", "v").mapInArrow(trimmed(run), FOUND), "nearest"))
        sent.unpersist()
    every = found[0]
    for part in found[1:]:
        every = every.union(part)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = usable_vectors(read(spark, base_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
