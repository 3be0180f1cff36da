"""Extra columns may have the names that operators use themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import without
from granary.llm.exact_dedup import drop_copies
from granary.llm.line_dedup import apply_bitmaps, shared_line_bitmaps
from granary.llm.url_rules import judge_urls, rule_table


def test_document_operators(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    for name in ("kept_id", "kept_digest", "digest_of_text", "digest", "doc", "gone", "keep", "n_dropped", "version"):
        docs = docs.withColumn(name, F.lit(name))
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3}
    assert kept.first().digest_of_text == "digest_of_text"
    left = without(docs, docs.where("doc_id = 3"))
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {1, 2}
    assert apply_bitmaps(docs, shared_line_bitmaps(docs)).count() == 3


def test_url_operator(spark):
    pages = spark.sql("select 'http://example.com/en/x' as url, 'mine' as best, 1 as page")
    row = judge_urls(pages, rule_table(spark)).first()
    assert (row.best, row.page, row.verdict) == ("mine", 1, "block")
