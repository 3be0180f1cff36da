"""Token ids in compressed binary files.

Texts are tokenized once, ids are counted over all documents, and every
document is written as a block of Huffman codes that can be decoded alone.
The files hold the documents in ascending doc_id order.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.documents import read, runs_of, stored, strings, texts
from granary.llm.huffman import Codebook, code_lengths
from granary.session import fresh_work_dir

#: Ids that are coded or decoded at once.
SLICE_IDS = 1 << 20

#: How byte-level BPE cuts a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ByteTokenizer:
    """Ids of a byte-level BPE tokenizer file.

    The file's vocabulary lists tokens by merge rank, which is all that
    tiktoken needs; it gives the same ids as the tokenizers library several
    times as fast.  Texts with the name of a special token go to that library.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        self.special = [t["content"] for t in parsed["added_tokens"]]
        # Printable bytes stand for themselves, the others for characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in parsed["model"]["vocab"].items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if any(name in text for name in self.special):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> ByteTokenizer:
    return ByteTokenizer(definition)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """``doc_id`` and ``ids`` (16-bit little-endian) of (doc_id, text), each
    document closed by ``end_id``.  Null and empty texts give that id alone."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            ids = [np.array([*tokenizer.encode(text), end_id], "<u2").tobytes() for text in strings(batch["text"])]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary")


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            column = batch["ids"].to_pylist()
            for a, b in runs_of((len(x) // 2 for x in column), SLICE_IDS):
                total += np.bincount(np.frombuffer(b"".join(column[a:b]), "<u2"), minlength=len(total))
        yield pa.record_batch([np.arange(len(total)), total], names=["id", "n"])

    counts = np.zeros(1 << 16, np.int64)
    for row in tokens.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write (doc_id, ids) below ``path``, in ascending doc_id order.

    ``codebook`` holds the code length of every id, which defines the
    canonical code.  ``blocks`` holds per document: part and first (its place:
    the file part and the number of ids before it in that part), doc_id,
    n_tokens, marks (checkpoints: bits taken by each run of ids) and bits.
    Null doc_ids come first; rows with equal doc_ids stand side by side.
    """
    spark = tokens.sparkSession
    lengths = code_lengths(count_ids(tokens))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codebook")
    book = Codebook(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["ids"].to_pylist()
            for a, b in runs_of((len(x) // 2 for x in column), SLICE_IDS):
                sizes = np.array([len(x) // 2 for x in column[a:b]])
                bits, marks = book.encode(np.frombuffer(b"".join(column[a:b]), "<u2"), sizes)
                yield pa.record_batch([batch["doc_id"][a:b], pa.array(sizes), pa.array(marks, pa.binary()),
                                       pa.array(bits, pa.binary())], names=["doc_id", "n_tokens", "marks", "bits"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = before + np.cumsum(batch["n_tokens"].to_numpy())
            first = ends - batch["n_tokens"].to_numpy()
            before = int(ends[-1]) if len(ends) else before
            yield pa.record_batch([np.full(len(batch), part), first, *batch.columns],
                                  names=["part", "first", *batch.schema.names])

    coded = "doc_id bigint, n_tokens bigint, marks binary, bits binary"
    (tokens.mapInArrow(encode, coded).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "bits")
     .mapInArrow(place, "part bigint, first bigint, " + coded)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read back doc_id, start (ids of all documents before it), n_tokens and
    ids (32-bit little-endian)."""
    lengths = spark.read.parquet(f"{path}/codebook").first()["lengths"]
    book = Codebook(np.frombuffer(lengths, np.uint8))
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per file part, so a single task may add them up.
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_sizes = batch["n_tokens"].to_numpy()
            for a, b in runs_of(all_sizes.tolist(), SLICE_IDS):
                part, sizes = batch.slice(a, b - a), all_sizes[a:b]
                ids = book.decode(part["bits"].to_pylist(), part["marks"].to_pylist(), sizes).astype("<u4")
                found = [x.tobytes() for x in np.split(ids, np.cumsum(sizes)[:-1])]
                yield pa.record_batch([part["part"], part["first"], part["doc_id"], part["n_tokens"],
                                       pa.array(found, pa.binary())],
                                      names=["part", "first", "doc_id", "n_tokens", "ids"])

    decoded = blocks.select("part", "first", "doc_id", "n_tokens", "marks", "bits").mapInArrow(
        decode, "part bigint, first bigint, doc_id bigint, n_tokens bigint, ids binary")
    # `before` has 16 bytes per written file, so a copy fits every task.
    return decoded.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None,
                         path: str | None = None) -> DataFrame:
    """Write the token files of all documents and return what they hold, with
    a checksum of each document's ids."""
    path = path or fresh_work_dir(spark, "token-files")
    docs = texts(read(spark, base_dir, "documents"))
    write_token_files(stored(tokenize(docs, tokenizer_file or default_tokenizer()), "token-ids"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
