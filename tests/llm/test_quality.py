"""The discriminant on held-out rows, and its odd inputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from granary.llm.documents import texts
from granary.llm.quality import document_quality, drop_low_quality, score_quality


def test_held_out_accuracy(spark, sf_dir):
    scores = document_quality(spark, sf_dir)
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    right = scores.where("held_out").join(labels, "doc_id").select(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right[0] > 0.95 and right[1] > 50
    assert scores.where("score between 0 and 1").count() == spark.read.parquet(
        os.path.join(sf_dir, "documents.parquet")).count()


def test_held_out_labels_change_nothing(spark, odd_docs):
    rows = [(i, f"Plain words, {i} of them." if i % 2 else f"BUY!! {i} $$$ NOW!!", i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    scored = score_quality(docs, docs)
    flipped = scored.where("held_out").select("doc_id", F.lit(1).alias("wrong"))
    wrong = docs.join(flipped, "doc_id", "left").select(
        "doc_id", F.when(F.col("wrong") == 1, 1 - F.col("quality")).otherwise(F.col("quality")).alias("quality"))
    by_id = lambda df: {r.doc_id: round(r.score, 9) for r in df.collect()}
    assert by_id(score_quality(docs, wrong)) == by_id(scored)
    assert {r.doc_id: r.predicted for r in scored.collect()} == {r[0]: r[2] for r in rows}
    assert sorted(map(tuple, drop_low_quality(docs, docs).collect())) == [r for r in rows if r[2] == 1]


def test_odd_rows(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(3, 1), (4, None)], "doc_id bigint, quality int")  # one class only
    got = score_quality(texts(odd_docs), labels).collect()
    assert len(got) == 10 and {(r.score, r.predicted) for r in got} == {(0.5, 1)}
    assert score_quality(texts(no_docs), labels).count() == 0
    assert drop_low_quality(odd_docs, labels).count() == 10
