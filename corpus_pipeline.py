"""From raw documents to token ids, in five stages.

Each stage takes the documents that its predecessor kept.  Between two stages
they are written as Parquet and read again, so a stage starts from files that
all executors share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.decontaminate import find_leaks
from granary.llm.documents import read, stored, texts
from granary.llm.exact_dedup import drop_copies
from granary.llm.near_copies import near_copies
from granary.llm.pieces import default_model, encode_and_decode
from granary.llm.quality import drop_low_quality


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Reject the documents that the quality classifier scores below 0.5."""
    return drop_low_quality(docs, read(spark, base_dir, "labels"))


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents with identical texts, keep the one with the largest doc_id."""
    return drop_copies(docs)


def without(docs: DataFrame, others: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the others', with all their columns.

    The others are stored first.  Spark then knows their size, and does not
    shuffle the documents' texts if the ids are few enough for a broadcast.
    """
    packed = docs.select("doc_id", F.struct(*docs.columns).alias("doc"))
    gone = stored(others.select(F.col("doc_id").alias("gone")), "dropped")
    return packed.join(gone, F.col("doc_id").eqNullSafe(F.col("gone")), "left_anti").select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near copies, keep the one with the smallest doc_id."""
    return without(docs, near_copies(texts(docs)).where("not doc_id <=> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold the text of a benchmark item."""
    return without(docs, find_leaks(texts(docs), read(spark, base_dir, "benchmark")))


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of each document, and the text that they decode to."""
    return encode_and_decode(texts(docs), default_model())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_of_each_text),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
