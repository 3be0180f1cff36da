"""Benchmark decontamination by greedy string tiling.

A document is compared with a test item where both hold the same runs of a few
words, the seeds.  A join finds such pairs.  In each pair the longest common
runs are marked one after another, none overlapping, and the share of the item
that they cover decides.  Passages that were copied in another order are
therefore found as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.documents import read, stored, texts, trimmed
from granary.llm.shingles import utf8_slices, window_hashes, word_hashes

#: Bits of the filter that turns away seeds no test item holds (8 MB, for a
#: benchmark of any size).
FILTER_BITS = 26

#: A seed's or item's documents are dealt over so many join keys, so that a
#: passage found in a large part of all documents does not meet in one task.
SLOTS = 16

#: Odd multiplier of the running hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)), dtype=np.uint64)


class Sequence:
    """Words given as hashes, of which some are marked."""

    def __init__(self, words: np.ndarray, marked: np.ndarray):
        self.marked = marked
        self.sums = np.append(np.uint64(0), np.cumsum(words * _powers(BASE, len(words))[:-1], dtype=np.uint64))
        self.shift = _powers(INVERSE, len(words))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all windows without a marked word."""
        before = np.append(0, np.cumsum(self.marked))
        at = np.flatnonzero(before[size:] == before[:-size])
        return at, (self.sums[at + size] - self.sums[at]) * self.shift[at]


def tile(item: np.ndarray, text: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences given as hashes.

    Returns tiles (item position, text position, words) of at least
    ``min_words`` words, longest first; equally long ones by position.  A 0 in
    the text stands for left-out words and matches nothing.  Memory grows with
    the two lengths, also where the same words repeat.
    """
    a, b = Sequence(item, np.zeros(len(item), bool)), Sequence(text, text == 0)
    tiles, longest = [], min(len(item), len(text))
    while True:
        # The longest common run of free words: runs of n words hold runs of n - 1.
        low, high = min_words - 1, longest
        while low < high:
            size = (low + high + 1) // 2
            if np.isin(a.windows(size)[1], b.windows(size)[1]).any():
                low = size
            else:
                high = size - 1
        if low < min_words:
            return tiles
        longest = low
        (at, keys), (text_at, text_keys) = a.windows(longest), b.windows(longest)
        order = np.argsort(text_keys, kind="stable")
        text_at, text_keys = text_at[order], text_keys[order]
        first, end = np.searchsorted(text_keys, keys, "left"), np.searchsorted(text_keys, keys, "right")
        tried: dict[int, int] = {}
        for i, start, stop in zip(at[end > first].tolist(), first[end > first].tolist(), end[end > first].tolist()):
            if a.marked[i]:
                continue
            # A text position that is taken now stays so: go on behind it next time.
            k = tried.get(start, start)
            while k < stop and (b.marked[text_at[k]] or b.marked[text_at[k] + longest - 1]):
                k += 1
            tried[start] = k
            if k < stop:
                j = int(text_at[k])
                a.marked[i:i + longest] = b.marked[j:j + longest] = True
                tiles.append((i, j, longest))


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit hashes as a list column of signed numbers."""
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(x) for x in arrays])), pa.int32()),
                                    pa.array(flat.view(np.int64)))


def item_words(benchmark: DataFrame, min_words: int) -> DataFrame:
    """Word hashes and seeds of each test item that has words.

    Returns item (a key of the row), item_id, size (words of a seed), words
    and seeds, from (item, item_id, text).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, sizes, words_of, seeds = [], [], [], []
            for first, offsets, data in utf8_slices(batch["text"]):
                words, bounds = word_hashes(offsets, data)
                for k in np.flatnonzero(np.diff(bounds)).tolist():
                    own = words[bounds[k]:bounds[k + 1]]
                    at.append(first + k)
                    sizes.append(min(min_words, len(own)))
                    words_of.append(own)
                    seeds.append(window_hashes(own, sizes[-1]))
            at = pa.array(at, pa.int64())
            yield pa.record_batch([batch["item"].take(at), batch["item_id"].take(at), pa.array(sizes, pa.int32()),
                                   _longs(words_of), _longs(seeds)],
                                  names=["item", "item_id", "size", "words", "seeds"])

    return benchmark.mapInArrow(
        trimmed(run), "item bigint, item_id bigint, size int, words array<bigint>, seeds array<bigint>")


def seed_filter(items: DataFrame) -> np.ndarray:
    """Bits at the two places that each seed of the items sets, packed into bytes."""
    seed = F.explode("seeds").alias("seed")
    place = F.explode(F.array(*[F.shiftrightunsigned("seed", n).bitwiseAND((1 << FILTER_BITS) - 1)
                                for n in (0, FILTER_BITS)])).alias("place")
    # Spark numbers the buckets of its bitmaps from 1, for values from 1.
    parts = (items.select(seed).select(place).select((F.col("place") + 1).alias("place"))
             .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts.toLocalIterator():
        start = (row["bucket"] - 1) * len(row["bits"])
        bits[start:start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _held(bits: np.ndarray, seeds: np.ndarray, shift: int) -> np.ndarray:
    place = (seeds >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def seeded_passages(docs: DataFrame, bits: np.ndarray, sizes: list[int]) -> DataFrame:
    """The passages of each document that are made of seeds in the filter.

    Returns doc_id, size, words (hashes of the passages' words, a 0 between
    two passages) and seeds (distinct), a row per document and seed size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, sizes_of, words_of, seeds_of = [], [], [], []
            for first, offsets, data in utf8_slices(batch["text"]):
                words, bounds = word_hashes(offsets, data)
                for size in sizes:
                    seeds = window_hashes(words, size)
                    hits = np.flatnonzero(_held(bits, seeds, 0))
                    hits = hits[_held(bits, seeds[hits], FILTER_BITS)]
                    owner = np.searchsorted(bounds, hits, "right") - 1
                    inside = hits + size <= bounds[owner + 1]
                    hits, owner = hits[inside], owner[inside]
                    cuts = np.flatnonzero(np.diff(owner)) + 1
                    for own in np.split(hits, cuts) if len(hits) else []:
                        places = np.unique(own[:, None] + np.arange(size))
                        gaps = np.flatnonzero(np.diff(places) > 1) + 1
                        at.append(first + int(np.searchsorted(bounds, own[0], "right")) - 1)
                        sizes_of.append(size)
                        words_of.append(np.insert(words[places], gaps, np.uint64(0)))
                        seeds_of.append(np.unique(seeds[own]))
            yield pa.record_batch([batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(sizes_of, pa.int32()),
                                   _longs(words_of), _longs(seeds_of)], names=["doc_id", "size", "words", "seeds"])

    return docs.select("doc_id", "text").mapInArrow(
        trimmed(run), "doc_id bigint, size int, words array<bigint>, seeds array<bigint>")


def tiled(pairs: DataFrame, min_coverage: float) -> DataFrame:
    """Tile pairs (doc_id, item_id, size, item_words, words) and keep those that cover enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, coverage, n_tiles = [], [], []
            for k in range(len(batch)):
                item, text = (batch[name][k].values.to_numpy().view(np.uint64) for name in ("item_words", "words"))
                tiles = tile(item, text, batch["size"][k].as_py())
                share = sum(n for *_, n in tiles) / len(item)
                if share >= min_coverage:
                    at.append(k)
                    coverage.append(share)
                    n_tiles.append(len(tiles))
            at = pa.array(at, pa.int64())
            yield pa.record_batch([batch["doc_id"].take(at), batch["item_id"].take(at),
                                   pa.array(coverage, pa.float64()), pa.array(n_tiles, pa.int64())],
                                  names=["doc_id", "item_id", "coverage", "n_tiles"])

    return pairs.select("doc_id", "item_id", "size", "item_words", "words").mapInArrow(
        trimmed(run), "doc_id bigint, item_id bigint, coverage double, n_tiles bigint")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 5, min_coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a test item whose text it holds.

    Compares every row of (doc_id, text) with every row of (item_id, text).
    Returns doc_id, item_id, coverage (share of the item's words inside tiles
    of at least ``min_words`` words) and n_tiles, where coverage reaches
    ``min_coverage`` (above 0).  Items with fewer words count only as a whole.

    Words are compared without regard to A-Z case and white space.  Null and
    empty texts match nothing, repeated rows give repeated pairs, and an empty
    table on either side gives no rows.
    """
    rows = benchmark.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("long"), "text")
    items = stored(item_words(rows, min_words), "test-items")
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())  # min_words values at most
    passages = stored(seeded_passages(docs, seed_filter(items), sizes)
                      .withColumn("row", F.monotonically_increasing_id()), "seeded-passages")

    every_slot = F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot")
    slot = F.pmod("row", F.lit(SLOTS)).cast("int").alias("slot")
    # A tile of n words holds n - size + 1 seeds, so a covered item shares at least this many.
    needed = F.ceil(F.size("words") * F.lit(min_coverage) / F.col("size") - 1e-9).alias("needed")
    seeds = (items.select("item", needed, F.explode("seeds").alias("seed"))
             .groupBy("seed", "item", "needed").agg(F.count("*").alias("n")).select("*", every_slot))
    pairs = (passages.select("row", slot, F.explode("seeds").alias("seed")).join(seeds, ["seed", "slot"])
             .groupBy("row", "item").agg(F.sum("n").alias("n"), F.first("needed").alias("needed"))
             .where("n >= needed").select("row", "item"))
    whole_items = items.select("item", "item_id", F.col("words").alias("item_words"), every_slot)
    return tiled(pairs.join(passages.select("row", slot, "doc_id", "size", "words"), "row")
                 .join(whole_items, ["item", "slot"]), min_coverage)


def leaked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold the text of a benchmark item, with the item."""
    return find_leaks(texts(read(spark, base_dir, "documents")), read(spark, base_dir, "benchmark"))
