"""Alignment of two tokenizers over the same texts.

Byte-level BPE (A) and SentencePiece (B) cut a text into the same bytes at
different places.  Offsets where tokens of both end are shared cuts, and what
lies between two of them is a group of tokens that correspond.  The cuts are
found by divide and conquer: look for a common end near the middle of an
interval, then in the parts on both sides; an interval without one is a group.

Where groups end, a token of A and one of B end together.  How often two ids
do so in all documents tells which tokens stand for each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.documents import read, runs_of, stored, strings, texts, trimmed
from granary.llm.pieces import MARK, WordTable, default_model
from granary.llm.token_files import ByteTokenizer, default_tokenizer

#: Characters of text that are aligned at once.
SLICE_CHARS = 2 << 20

ALIGNED = "doc_id bigint, a array<int>, b array<int>, a_cuts array<int>, b_cuts array<int>"
LINKED = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary, "
          "pairs array<bigint>, times array<bigint>")
COUNTED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
           "groups_sha256 string")


def shared_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Marks the ends in ``a`` that are in ``b`` too; both are ascending.

    ``first`` and ``last`` are the index ranges in ``a`` that are searched.
    All intervals of one depth are worked off together.
    """
    shared = np.zeros(len(a), bool)
    low, high = first, last
    while True:
        open_ = low < high
        low, high = low[open_], high[open_]
        if not len(low):
            return shared
        middle = (low + high) // 2
        # From the middle on, either side in turn skips to the other's next end.
        at, above = middle.copy(), np.full(len(low), -1)
        left = np.arange(len(low))
        while len(left):
            end = a[at[left]]
            other = b[np.searchsorted(b, end)]
            hit = other == end
            above[left[hit]] = at[left[hit]]
            left, other = left[~hit], other[~hit]
            at[left] = np.searchsorted(a, other)
            left = left[at[left] < high[left]]
        # Where that finds none, the same towards the start.
        below = np.full(len(low), -1)
        left = np.flatnonzero((above < 0) & (middle > low))
        at[left] = middle[left] - 1
        while len(left):
            end = a[at[left]]
            place = np.searchsorted(b, end, "right") - 1
            other = np.where(place < 0, -1, b[place])
            hit = other == end
            below[left[hit]] = at[left[hit]]
            left, other = left[~hit], other[~hit]
            at[left] = np.searchsorted(a, other, "right") - 1
            left = left[at[left] >= low[left]]
        shared[above[above >= 0]] = True
        shared[below[below >= 0]] = True
        # Nothing between the middle and the end found there is shared.
        up, down = above >= 0, below >= 0
        low, high = (np.concatenate([low[up], above[up] + 1, low[down]]),
                     np.concatenate([middle[up], high[up], below[down]]))


class Tokenizers:
    """Both tokenizers, and the bytes that each of their tokens stands for."""

    def __init__(self, definition: str, model: bytes):
        self.encode_a = ByteTokenizer(definition).fast
        self.pieces = WordTable(model)
        size_a, processor = self.encode_a.n_vocab, self.pieces.processor
        known = self.encode_a.token_byte_values()
        self.length_a = np.zeros(size_a, np.int64)
        for token in known:
            self.length_a[self.encode_a.encode_single_token(token)] = len(token)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace(MARK, " ").encode()
                        for i, p in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))]
        self.length_b = np.array([len(x) for x in self.bytes_b])

    def encode(self, column: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of A and B per text; none where their bytes are not a space and the text."""
        none = np.zeros(0, np.int32)
        for text, ids in zip(column, self.pieces.encode(column)):
            b = np.frombuffer(ids, "<i4")
            if not text or b"".join(map(self.bytes_b.__getitem__, b.tolist())) != b" " + text.encode():
                yield none, none
            else:
                yield np.array(self.encode_a.encode_ordinary(" " + text), np.int32), b


@lru_cache(maxsize=1)
def _tokenizers(definition: str, model: bytes) -> Tokenizers:
    return Tokenizers(definition, model)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))


def _align(definition: str, model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, text) to the columns of ALIGNED."""
    both = _tokenizers(definition, model)
    for batch in batches:
        for part in (batch.slice(a, 500) for a in range(0, len(batch), 500)):
            column = strings(part["text"])
            for x, y in runs_of(map(len, column), SLICE_CHARS):
                a, b = zip(*both.encode(column[x:y]))
                starts_a, starts_b = (np.cumsum([0, *map(len, ids)]) for ids in (a, b))
                a, b = np.concatenate(a), np.concatenate(b)
                ends_a, ends_b = np.cumsum(both.length_a[a]), np.cumsum(both.length_b[b])
                full = starts_a[:-1] < starts_a[1:]
                cut = shared_ends(ends_a, ends_b, starts_a[:-1][full], starts_a[1:][full] - 1)
                cut[starts_a[1:][full] - 1] = True  # both end with the text
                cut_a = np.flatnonzero(cut)
                cut_b = np.searchsorted(ends_b, ends_a[cut_a])
                groups = np.searchsorted(cut_a, starts_a)
                sizes = np.diff(groups)
                yield pa.record_batch([
                    part["doc_id"][x:y], _lists(a, starts_a), _lists(b, starts_b),
                    _lists(cut_a + 1 - np.repeat(starts_a[:-1], sizes), groups),
                    _lists(cut_b + 1 - np.repeat(starts_b[:-1], sizes), groups)],
                    names=["doc_id", "a", "b", "a_cuts", "b_cuts"])
    both.pieces.ids.clear()  # an idle worker should not hold memory


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ALIGNED to LINKED.

    Each incoming batch is a block.  Its distinct pairs of linked ids are
    listed once, with their counts, in a row of their own; ``links`` of a
    document are places in that list.
    """
    block = TaskContext.get().partitionId() << 32
    inner = closing_a = closing_b = np.zeros(0, object)
    for batch in batches:
        (a, starts_a), (b, starts_b), (cuts_a, groups), (cuts_b, _) = (
            (column.values.to_numpy(), column.offsets.to_numpy()) for column in map(batch.column, range(1, 5)))
        largest = max(a.max(initial=0), b.max(initial=0))
        if largest >= len(inner):
            numbers = np.array([str(i).encode() for i in range(2 * largest + 1)], object)
            inner, closing_a, closing_b = numbers + b",", numbers + b"|", numbers + b";"
        sizes = np.diff(groups)
        # Places after the last token of each group, over the whole block.
        end_a = cuts_a + np.repeat(starts_a[:-1], sizes)
        end_b = cuts_b + np.repeat(starts_b[:-1], sizes)
        begin_b = np.concatenate([[0], end_b])[:-1]
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + np.repeat(begin_b, np.diff(end_a, prepend=0))] = inner[a]
        written[np.arange(len(b)) + np.repeat(end_a, np.diff(end_b, prepend=0))] = inner[b]
        written[end_a - 1 + begin_b] = closing_a[a[end_a - 1]]
        written[end_b - 1 + end_a] = closing_b[b[end_b - 1]]
        bounds = (starts_a + starts_b).tolist()
        digests = [sha256(b"".join(written[x:y].tolist())[:-1]).hexdigest() if x < y else ""
                   for x, y in zip(bounds, bounds[1:])]
        pairs, links, times = np.unique((a[end_a - 1].astype(np.int64) << 32) + b[end_b - 1],
                                        return_inverse=True, return_counts=True)
        links = links.astype("<i4")
        places = groups.tolist()
        n = len(batch)
        yield pa.record_batch([
            np.full(n, block), batch["doc_id"], np.diff(starts_a).astype(np.int64), np.diff(starts_b).astype(np.int64),
            sizes.astype(np.int64), pa.array(digests, pa.string()),
            pa.array([links[x:y].tobytes() for x, y in zip(places, places[1:])], pa.binary()),
            pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int64()))], names=_names(LINKED))
        yield pa.record_batch([
            pa.array([block]), *(pa.nulls(1, t) for t in (*[pa.int64()] * 4, pa.string(), pa.binary())),
            pa.array([pairs], pa.list_(pa.int64())), pa.array([times], pa.list_(pa.int64()))], names=_names(LINKED))
        block += 1


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _sources(tokenizer_file: str, model_file: str) -> tuple[str, bytes]:
    with open(tokenizer_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        return a.read(), b.read()


def align_texts(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Corresponding groups of tokens in every text of (doc_id, text).

    ``a`` and ``b`` are the ids of a space and the text by either tokenizer;
    names of special tokens count as text.  ``a_cuts`` and ``b_cuts`` say how
    many of them come before the end of each group.  All are empty for null
    and empty texts, and where the tokens do not give back the text.  Every
    row gives one row.
    """
    definition, model = _sources(tokenizer_file, model_file)
    return docs.select("doc_id", "text").mapInArrow(trimmed(lambda batches: _align(definition, model, batches)), ALIGNED)


def _count(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up, per document of a block, the counts of its links."""
    order = np.argsort(pairs["place"].to_numpy())
    count, best = pairs["n"].to_numpy()[order], pairs["best"].to_numpy()[order]
    column = docs["links"].to_pylist()
    ends = np.cumsum([0, *(len(x) // 4 for x in column)])
    links = np.frombuffer(b"".join(column), "<i4")
    sums = [np.concatenate([[0], np.cumsum(x[links], dtype=np.int64)])[ends] for x in (count, best)]
    count_sum, n_best = map(np.diff, sums)
    same = {name: docs[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")}
    found = same | {"n_links": pa.array(np.diff(ends)), "n_best": pa.array(n_best), "count_sum": pa.array(count_sum)}
    return pa.table({name: found[name] for name in _names(COUNTED)})


def alignment_counts(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Per document of ``align_texts``, the size of its alignment and how usual its links are.

    A link is a pair of tokens that end together, and its count is the number
    of such links between the same two ids in all documents.  Returns the
    numbers of tokens, groups and links, of links that no other id of A beats
    for their id of B (``n_best``), the sum of the counts, and a digest of the
    groups.
    """
    definition, model = _sources(tokenizer_file, model_file)
    linked = stored(docs.select("doc_id", "text").mapInArrow(
        trimmed(lambda batches: _link(_align(definition, model, batches))), LINKED), "alignment")

    listed = linked.where("pairs is not null")
    counts = listed.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy(
        F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n"))
    counts = stored(counts, "link-counts")
    id_b = F.col("pair").bitwiseAND((1 << 32) - 1)
    most = counts.groupBy(id_b.alias("b")).agg(F.max("n").alias("most"))
    counts = counts.join(most, id_b == F.col("b")).select(
        "pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    known = listed.select(F.col("block").alias("in_block"), F.posexplode("pairs").alias("place", "pair")).join(counts, "pair").select(
        "in_block", "place", "n", "best")
    rows = linked.where("pairs is null").drop("pairs", "times")
    return rows.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(_count, COUNTED)


def document_alignment(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None,
                       model_file: str | None = None) -> DataFrame:
    """Align the tokens of all documents."""
    return alignment_counts(texts(read(spark, base_dir, "documents")), tokenizer_file or default_tokenizer(),
                            model_file or default_model())
