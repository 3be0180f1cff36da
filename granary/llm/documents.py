"""Readers and small column helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import fresh_work_dir, table_path

#: ASCII white space: the characters that separate words and frame lines.
ASCII_SPACE = " \t\n\x0b\f\r"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder, through Spark's own reader."""
    return spark.read.parquet(table_path(base_dir, name))


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write a frame as Parquet into the shared work folder and read it back.

    Ends the lineage: later jobs, and tasks repeated after an executor is
    lost, start from the files.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def trimmed(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """A function for mapInArrow that gives free memory back when its task ends.

    Spark keeps Python workers for later tasks.  Without this, each of them
    would hold on to about 100 MB while others work.
    """
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)

    return wrapped


def hex_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """A string column as Python strings; nulls become empty."""
    return [x or "" for x in column.to_pylist()]


def runs_of(sizes: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence of sizes into runs (first, end) that each end where their
    sum reaches the limit, so that a batch is worked off in bounded memory."""
    first, total, i = 0, 0, -1
    for i, size in enumerate(sizes):
        total += size
        if total >= limit:
            yield first, i + 1
            first, total = i + 1, 0
    if first <= i:
        yield first, i + 1
