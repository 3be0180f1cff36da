"""SentencePiece encoding and decoding with a table of distinct words.

When no piece of the model crosses a white-space marker, a text splits before
every marker into words that are segmented independently.  Each distinct
marked word is segmented once and its ids are joined back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.documents import hex_digest, read, runs_of, strings, texts, trimmed

MARK = "\N{LOWER ONE EIGHTH BLOCK}"

#: Words that a table keeps; beyond that it forgets those that the texts at hand lack.
TABLE_WORDS = 400_000

#: Characters of text that are segmented at once.
SLICE_CHARS = 4 << 20


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class WordTable:
    """Ids of distinct marked words, as little-endian 32-bit integers.

    A key is a word without its first marker.
    """

    #: Texts with markers side by side or at an end need the slower split.
    _ODD = re.compile(f"^ |  |{MARK}| $")
    _WORD = re.compile(f"[ {MARK}]([ {MARK}]*[^ {MARK}]*)")

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        #: Whether words can be segmented apart from each other.
        self.splits = not any(MARK in piece.lstrip(MARK) for piece in pieces)
        self.ids: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        if not text:
            return []
        return self._WORD.findall(" " + text) if self._ODD.search(text) else text.split(" ")

    def learn(self, words: set[str]) -> None:
        """Segment those of the words that the table lacks."""
        if len(self.ids) + len(words) > TABLE_WORDS:
            self.ids = {w: self.ids[w] for w in words & self.ids.keys()}
        new = [w for w in words if w not in self.ids]
        for word, ids in zip(new, self.processor.encode(new, num_threads=1)):
            self.ids[word] = np.array(ids, dtype="<i4").tobytes()
        if "" in words:  # a marker alone; encode() gives an empty text no marker
            self.ids[""] = np.array([self.processor.piece_to_id(MARK)], dtype="<i4").tobytes()

    def encode(self, batch: list[str]) -> list[bytes]:
        """The ids of whole texts, each as one string of bytes."""
        if not self.splits:
            return [np.array(ids, dtype="<i4").tobytes() for ids in self.processor.encode(batch, num_threads=1)]
        split = [self.words(text) for text in batch]
        self.learn(set().union(*split))
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _table(model: bytes) -> WordTable:
    """The model is loaded once per Python worker."""
    return WordTable(model)


def _encode(model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, text) to (doc_id, ids)."""
    table = _table(model)
    for batch in batches:
        for part in (batch.slice(a, 500) for a in range(0, len(batch), 500)):
            column = strings(part["text"])
            for a, b in runs_of(map(len, column), SLICE_CHARS):
                found = table.encode(column[a:b])
                offsets = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                               pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.record_batch([part["doc_id"][a:b], ids], names=["doc_id", "ids"])
    table.ids.clear()  # an idle worker should not hold memory


def _decode(model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, ids) to (doc_id, ids, text)."""
    processor = _table(model).processor
    for batch in batches:
        for part in (batch.slice(a, 500) for a in range(0, len(batch), 500)):
            decoded = [processor.decode(ids.values.to_numpy().tolist()) if ids.is_valid and len(ids) else ""
                       for ids in part["ids"]]
            yield pa.record_batch([part["doc_id"], part["ids"], pa.array(decoded, pa.string())],
                                  names=["doc_id", "ids", "text"])


def _read_model(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every whole text: doc_id and ids (array<int>).

    Ids are those of the sentencepiece library without begin and end ids.
    Null and empty texts give an empty array; every row gives one row.
    """
    return docs.select("doc_id", "text").mapInArrow(trimmed(partial(_encode, _read_model(model_file))),
                                                    "doc_id bigint, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids`` by the sentencepiece library."""
    return encoded.select("doc_id", "ids").mapInArrow(trimmed(partial(_decode, _read_model(model_file))),
                                                      "doc_id bigint, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``decode_pieces`` of ``encode_pieces``, with one Python worker per task instead of two."""
    model = _read_model(model_file)
    return docs.select("doc_id", "text").mapInArrow(trimmed(lambda batches: _decode(model, _encode(model, batches))),
                                                    "doc_id bigint, ids array<int>, text string")


def document_pieces(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests of the ids and the decoded texts."""
    model_file = model_file or default_model()
    docs = texts(read(spark, base_dir, "documents"))
    return encode_and_decode(docs, model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        hex_digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        hex_digest(F.col("text")).alias("decoded_sha256"))
