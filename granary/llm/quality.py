"""Document quality by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics.  Each class has
a normal density over these vectors, with a covariance shrunk towards the
pooled variances; a text's score follows from the difference of its two
log-densities.  The sums that the fit needs are gathered from all labelled
rows; only they reach the driver, and their size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.documents import read, stored, texts, trimmed
from granary.llm.shingles import utf8_slices, word_hashes

#: Byte classes whose shares are features: 0 is ASCII lower case.
BYTE_CLASSES = {
    1: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    2: b"0123456789",
    3: b" \t\r\x0b\f",
    4: b"\n",
    5: b".,;:'\"-()?",
    6: b"!",
    7: b"#$%&*+/<=>@[\\]^_`{}~",
    8: b"|",
}
OTHER = 9
FEATURES = OTHER + 1 + 4

_CLASS_OF = np.full(256, OTHER, dtype=np.int64)
_CLASS_OF[97:123] = 0
for _code, _bytes in BYTE_CLASSES.items():
    _CLASS_OF[list(_bytes)] = _code


def statistics(column: pa.Array) -> np.ndarray:
    """The feature vector of each text, one row per text.

    Square roots of the shares of ten byte classes, the share of distinct
    words, and logarithms of the bytes per word, words per line and length.
    """
    found = [np.zeros((0, FEATURES))]
    for _, offsets, data in utf8_slices(column):
        n, sizes = len(offsets) - 1, np.diff(offsets)
        cell = np.repeat(np.arange(n) * (OTHER + 1), sizes) + _CLASS_OF[data]
        counts = np.bincount(cell, minlength=n * (OTHER + 1)).reshape(n, OTHER + 1)
        hashes, bounds = word_hashes(offsets, data)
        words = np.diff(bounds)
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
        found.append(np.column_stack([
            np.sqrt(counts / np.maximum(sizes, 1)[:, None]),
            distinct / np.maximum(words, 1),
            np.log1p(sizes / np.maximum(words, 1)),
            np.log1p(words / (counts[:, 4] + 1)),
            np.log1p(sizes)]))
    return np.concatenate(found)


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x`` (array<double>) of every row of (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = statistics(batch["text"])
            offsets = pa.array(np.arange(len(x) + 1) * FEATURES, pa.int32())
            yield pa.record_batch([batch["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))],
                                  names=["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(trimmed(run), "doc_id bigint, x array<double>")


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), FEATURES)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two normal densities with the inverses of their Cholesky factors."""

    means: np.ndarray      # (2, d)
    whiteners: np.ndarray  # (2, d, d): inverse Cholesky factors of the covariances
    offsets: np.ndarray    # (2,): log prior minus half the log determinant

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher where label 1 is likelier, 0.5 at the border.

        The log-odds are divided by the number of features, which keeps the
        border and the order but leaves clear cases distinguishable.
        """
        logs = [b - 0.5 * np.sum(((x - m) @ w.T) ** 2, axis=1)
                for m, w, b in zip(self.means, self.whiteners, self.offsets)]
        odds = np.clip((logs[1] - logs[0]) / x.shape[1], -500, 500)
        return 1 / (1 + np.exp(-odds))


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> QuadraticDiscriminant | None:
    """Fit to all rows of (x, label) whose label is 0 or 1.

    Returns None if a class has no rows.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, FEATURES + 1, FEATURES + 1))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), _vectors(batch["x"])])
            label = batch["label"].to_numpy(zero_copy_only=False)
            for c in (0, 1):
                total[c] += x[label == c].T @ x[label == c]
        yield pa.record_batch([np.arange(total.size), total.ravel()], names=["cell", "value"])

    rows = (labelled.where("label in (0, 1)").select("x", F.col("label").cast("int").alias("label"))
            .mapInArrow(trimmed(sums), "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect())
    total = np.zeros(2 * (FEATURES + 1) ** 2)
    for row in rows:
        total[row["cell"]] = row["value"]
    total = total.reshape(2, FEATURES + 1, FEATURES + 1)
    counts = total[:, 0, 0]
    if not counts.all():
        return None
    means = total[:, 0, 1:] / counts[:, None]
    covariances = total[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.einsum("c,cii->i", counts, covariances) / counts.sum()
    target = np.diag(np.maximum(pooled, 1e-6))
    factors = np.linalg.cholesky((1 - shrinkage) * covariances + shrinkage * target)
    return QuadraticDiscriminant(
        means, np.linalg.inv(factors),
        np.log(counts / counts.sum()) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, about one in three."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def learn(features: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QuadraticDiscriminant | None:
    """Fit to the (doc_id, quality) labels of the documents that aren't held out."""
    train = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").cast("long"), F.col("quality").alias("label"))
    return fit(features.join(train, "doc_id"), shrinkage)


def score_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> DataFrame:
    """Score (doc_id, text) after learning from (doc_id, quality).

    Returns doc_id, held_out, score and predicted (1 if score >= 0.5) for
    every row.  Labels of held-out documents are not used, and no label takes
    part in a score.  Null texts are empty; empty texts are scored like any
    other.  Without labels of both kinds every score is 0.5.
    """
    features = stored(text_features(docs), "quality-features")
    model = learn(features, labels, shrinkage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch["x"])
            yield pa.record_batch([batch["doc_id"], model.score(x) if model else np.full(len(x), 0.5)],
                                  names=["doc_id", "score"])

    return features.mapInArrow(trimmed(run), "doc_id bigint, score double").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> DataFrame:
    """The rows of docs, with all columns, whose text scores 0.5 or more.

    Each text is scored where it stands, so no text is shuffled.  Without
    labels of both kinds all rows stay.
    """
    model = learn(text_features(texts(docs)), labels, shrinkage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(statistics(batch["text"])) >= 0.5))

    return docs.mapInArrow(trimmed(run), docs.schema) if model else docs


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(texts(read(spark, base_dir, "documents")), read(spark, base_dir, "labels"))
