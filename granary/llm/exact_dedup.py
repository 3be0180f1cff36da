"""Exact deduplication in the manner of a Grace hash join.

Records are dealt into buckets by a hash of their content, through Spark's
shuffle files.  Each bucket is grouped by a hash table that compares complete
contents.  Contents that no longer fit a bucket's table go to the next level,
where another hash deals them out again, until nothing is left over.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.documents import read, stored, strings, texts, trimmed

#: Bytes of content that the table of one bucket holds.
TABLE_BYTES = 64 << 20

_COPIES = pa.list_(pa.struct([("doc_id", pa.int64()), ("row", pa.int64())]))
_PACKED = pa.schema([("digest", pa.binary()), ("text", pa.string()), ("copies", _COPIES)])
_PACKED_SQL = "digest binary, text string, copies array<struct<doc_id: bigint, row: bigint>>"
_GROUPED_SQL = "leader bigint, " + _PACKED_SQL


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse the copies within each batch before anything is shuffled."""
    for batch in batches:
        groups: dict[str, list] = {}
        for text, doc_id, row in zip(strings(batch["text"]), batch["doc_id"].to_pylist(), batch["row"].to_pylist()):
            groups.setdefault(text, []).append({"doc_id": doc_id, "row": row})
        digests = [sha256(text.encode()).digest() for text in groups]
        yield pa.record_batch([digests, pa.array(groups, pa.string()), pa.array(groups.values(), _COPIES)],
                              schema=_PACKED)


def _group(table_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[str, int] = {}  # content -> row number of its first copy
        room = table_bytes
        for batch in batches:
            leaders, over = [], []
            for text, copies in zip(strings(batch["text"]), batch["copies"]):
                leader = table.get(text)
                if leader is None and (room > 0 or not table):
                    leader = table[text] = copies[0]["row"].as_py()
                    room -= len(text) + 100
                leaders.append(leader)
                over.append(text if leader is None else None)
            yield pa.record_batch([pa.array(leaders, pa.int64()), batch["digest"], pa.array(over, pa.string()),
                                   batch["copies"]], names=["leader", "digest", "text", "copies"])
    return run


def copy_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group the rows of (doc_id, text) by identical text.

    Returns one row per input row: doc_id, digest (SHA-256 of the text),
    keep_id (the largest doc_id of the group), group_size and kept.  ``kept``
    is true for exactly one row of a group, also when a row is repeated whole.
    Null texts are empty; a null doc_id counts as smaller than any other.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    todo = rows.mapInArrow(trimmed(_pack), _PACKED_SQL)
    done, level = None, 0
    while True:
        dealt = todo.repartition(F.xxhash64("digest", F.lit(level)))
        level_out = stored(dealt.mapInArrow(trimmed(_group(table_bytes)), _GROUPED_SQL), "copy-groups")
        grouped = level_out.where("leader is not null").drop("text")
        done = grouped if done is None else done.unionByName(grouped)
        todo = level_out.where("leader is null").drop("leader")
        level += 1
        if todo.isEmpty():
            break
    best = F.array_max("copies")
    groups = done.groupBy("leader").agg(F.max(best).alias("best"), F.sum(F.size("copies")).alias("group_size"))
    return (done.join(groups, "leader")
            .select("digest", "best", "group_size", F.explode("copies").alias("copy"))
            .select(F.col("copy.doc_id").alias("doc_id"), "digest", F.col("best.doc_id").alias("keep_id"),
                    "group_size", (F.col("copy.row") == F.col("best.row")).alias("kept")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of identical texts, with all columns.

    The row with the largest doc_id stays, once even if it is repeated.
    """
    kept = copy_groups(texts(docs)).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    keyed = docs.select("doc_id", digest.alias("digest"), F.struct(*docs.columns).alias("doc"))
    return (keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")),
                       "left_semi")
            .dropDuplicates(["doc_id", "digest"]).select("doc.*"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays, for all documents."""
    return copy_groups(texts(read(spark, base_dir, "documents"))).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
