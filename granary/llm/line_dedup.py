"""Removal of lines that many documents share.

Line hashes are range-partitioned with a secondary sort by document and
position.  One pass over the sorted rows marks the first occurrence of a line
in each document; the result is a run-length coded keep bitmap per document,
not text.  The code uses built-in column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.documents import ASCII_SPACE, hex_digest, read, texts

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Documents holding a line are dealt over so many ranges, so that a line
#: found in a large part of all documents does not meet in one task.
SLOTS = 64


def split_lines(text: Column) -> Column:
    """The lines of a text; an empty text is one empty line."""
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    """The line without ASCII white space at both ends and with A-Z lower-cased."""
    key = F.btrim(line, F.lit(ASCII_SPACE))
    # lower() is much faster than translate(), but also changes letters beyond A-Z.
    return F.when(F.length(key) == F.octet_length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def shared_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Keep bitmaps of the documents that lose lines, from (doc_id, text).

    A line whose key has at least ``min_chars`` code points and is found in at
    least ``min_docs`` documents stays only in the largest doc_id that holds
    it, there with all its repeats.  Returns doc_id, version (hash of the
    text), n_dropped and keep: the kept lines as runs of (first, end), lines
    counted from 0, end exclusive.  Documents that lose nothing have no row.

    Null texts are empty; null doc_ids count as one document, before all
    others.  Rows that repeat a doc_id count as one document, and each of its
    texts gets a bitmap of its own.
    """
    line = F.btrim("line", F.lit(ASCII_SPACE))
    lines = (docs.select("doc_id", F.xxhash64("text").alias("version"), split_lines(F.col("text")).alias("lines"))
             .select("doc_id", "version", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("pos", "line"))
             .where(F.length(line) >= min_chars)
             .withColumn("key", line_key(F.col("line")))
             .select("doc_id", "version", "n_lines", "pos",
                     F.xxhash64("key").alias("hash"), F.xxhash64(F.lit("2"), "key").alias("hash2"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")))
    order = [F.col("doc_id").desc(), F.col("version"), F.col("pos")]
    ranged = (lines.repartitionByRange("hash", "hash2", "slot")
              .sortWithinPartitions("hash", "hash2", "slot", *order))
    stream = Window.partitionBy("hash", "hash2", "slot").orderBy(*order)
    firsts = (ranged.withColumn("nth", F.row_number().over(stream))
              .withColumn("before", F.lag("doc_id").over(stream))
              .where((F.col("nth") == 1) | ~F.col("before").eqNullSafe(F.col("doc_id"))))
    shared = (firsts.groupBy("hash", "hash2")
              .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"), F.collect_set("slot").alias("slots"))
              .where(F.col("n_docs") >= min_docs).select("hash", "hash2", "keeper", F.explode("slots").alias("slot")))
    dropped = (lines.join(shared, ["hash", "hash2", "slot"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy("doc_id", "version")
               .agg(F.sort_array(F.collect_set("pos")).alias("gone"), F.first("n_lines").alias("n_lines")))
    runs = F.transform(F.sequence(F.lit(0), F.size("gone")), lambda i: F.struct(
        F.when(i == 0, 0).otherwise(F.get("gone", i - 1) + 1).alias("first"),
        F.when(i == F.size("gone"), F.col("n_lines")).otherwise(F.get("gone", i)).alias("end")))
    return dropped.select("doc_id", "version", F.size("gone").cast("long").alias("n_dropped"),
                          F.filter(runs, lambda r: r["end"] > r["first"]).alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Texts after line removal: doc_id, n_lines (before), n_dropped, text."""
    bitmaps = bitmaps.select(F.col("doc_id").alias("b_doc"), F.col("version").alias("b_version"), "n_dropped", "keep")
    joined = docs.select("doc_id", "text").withColumn("version", F.xxhash64("text")).join(
        bitmaps, F.col("doc_id").eqNullSafe(F.col("b_doc")) & (F.col("version") == F.col("b_version")), "left")
    lines = split_lines(F.col("text"))
    kept = F.flatten(F.transform("keep", lambda r: F.slice(lines, r["first"] + 1, r["end"] - r["first"])))
    return joined.select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"))


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop shared lines from all documents; digests of the texts that remain."""
    docs = texts(read(spark, base_dir, "documents"))
    return apply_bitmaps(docs, shared_line_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", hex_digest(F.col("text")).alias("kept_sha256"))
