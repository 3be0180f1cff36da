"""Documents joined by the Jaccard similarity of their word shingles.

The join is exact: it finds every pair whose similarity reaches the threshold.

1. Equal shingle sets are one set from here on.
2. A set can only have a partner if nearly all of its shingles occur in other
   sets as well.  Counting this on a quarter of all shingles, then on the rest
   for what is left, removes most sets.
3. The remaining sets get PartEnum signatures.  Sets of a size band share a
   limit k on the number of shingles in which linked sets differ.  Shingles
   are dealt into more than k / 2 partitions, so linked sets differ by one
   shingle at most in one of them.  Each partition is cut in three, and each
   subset of two parts is a signature: one of them is the same in both sets.
4. Within a signature all sets are compared with the most typical one, the
   hub, and not with each other.  What differs from the hub then tells which
   of the sets that this leaves apart may still be linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.components import connected_components
from granary.llm.documents import read, runs_of, stored, texts, trimmed
from granary.llm.shared_shingles import shared_shingles
from granary.llm.shingles import mix, shingle_sets

#: Shingles whose two lowest bits are zero are counted first.
FIRST_MASK = np.uint64(3)

#: Bits of the filter that picks texts by their keys: 8 MB at any table size.
FILTER_BITS = 1 << 26

#: Shingles around one hub that are compared in one group.
HUB_SHINGLES = 1 << 18


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in smaller pieces, so that few sets are held at once."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def _keyed_sets(column: pa.Array, size: int) -> tuple[list[int], list[np.ndarray]]:
    sets = list(shingle_sets(column, size))
    return [int.from_bytes(blake2b(x.tobytes(), digest_size=8).digest(), "little", signed=True) for x in sets], sets


def set_keys(docs: DataFrame, size: int) -> DataFrame:
    """Per row doc_id, key (hash of the shingle set), n (size of the set) and
    first (how many of its shingles are counted first)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            keys, sets = _keyed_sets(batch["text"], size)
            counts = [pa.array(map(len, x), pa.int64()) for x in (sets, (x[x & FIRST_MASK == 0] for x in sets))]
            yield pa.record_batch([batch["doc_id"], pa.array(keys, pa.int64()), *counts],
                                  names=["doc_id", "key", "n", "first"])

    return docs.select("doc_id", "text").mapInArrow(trimmed(run), "doc_id bigint, key bigint, n bigint, first bigint")


def _rows_per_shingle(keys: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    sizes = [len(x) for x in sets]
    shingles = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
    owners = np.repeat(np.array(keys, np.int64), sizes)
    for a in range(0, len(shingles), 1 << 17):
        yield pa.record_batch([shingles[a:a + (1 << 17)], owners[a:a + (1 << 17)]], names=["shingle", "key"])


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every key has its bit set."""
    bit = f"(pmod(key, {FILTER_BITS}) + 1)"  # positions count from 1
    rows = keys.groupBy(F.expr(f"bitmap_bucket_number({bit})").alias("part")).agg(
        F.expr(f"bitmap_construct_agg(bitmap_bit_position({bit}))").alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in rows:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _passes(wanted: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = keys % FILTER_BITS
    return (wanted[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def _picked(sets: DataFrame, keys: DataFrame) -> DataFrame:
    """The sets (key, shingles) of the given keys, and a few others by chance, without a shuffle."""
    wanted = _key_filter(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_passes(wanted, batch["key"].to_numpy())))

    return sets.select("key", "shingles").mapInArrow(trimmed(run), "key bigint, shingles binary")


def _one_text_each(keys: DataFrame) -> np.ndarray:
    """A filter of doc_ids that lets one text of every set pass, and few of its copies."""
    return _key_filter(keys.groupBy("key").agg(F.min("doc_id").alias("doc_id")).select(F.col("doc_id").alias("key"))
                       .where("key is not null"))


def _with_own(left: DataFrame, docs: DataFrame, size: int, one_each: np.ndarray, first: bool) -> DataFrame:
    """Adds to own how many shingles of a set no other set in left has, among
    those that are counted first or among the others."""
    wanted = _key_filter(left)

    def sets_of(rows: pa.RecordBatch) -> dict[int, np.ndarray]:
        ids = rows["doc_id"]
        one = _passes(one_each, ids.fill_null(0).to_numpy()) | ids.is_null().to_numpy(zero_copy_only=False)
        found = _wanted_sets(rows["text"].filter(pa.array(one)), size, wanted)
        return {key: x[(x & FIRST_MASK == 0) == first] for key, x in found.items()}

    counted = F.col("first") if first else F.col("n") - F.col("first")
    shared = shared_shingles(docs.select("doc_id", "text"), sets_of, left.agg(F.sum(counted)).first()[0] or 0)
    shared = shared.groupBy("key").agg(F.max("shared").alias("shared"))
    return left.join(shared, "key", "left").select(
        "key", "n", "first", (F.col("own") + counted - F.coalesce("shared", F.lit(0))).alias("own"))


def _wanted_sets(column: pa.Array, size: int, wanted: np.ndarray) -> dict[int, np.ndarray]:
    keys, sets = _keyed_sets(column, size)
    return {key: x for key, x, ok in zip(keys, sets, _passes(wanted, np.array(keys, np.int64))) if ok}


def _sets_of(docs: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """key and shingles (64-bit hashes, sorted) of the given keys.

    A bitmap of the keys turns most texts away where they are read, so that
    texts are not shuffled; the join removes what it lets through by chance.
    """
    wanted = _key_filter(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            found = {key: x.tobytes() for key, x in _wanted_sets(batch["text"], size, wanted).items()}
            yield pa.record_batch([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())],
                                  names=["key", "shingles"])

    return (docs.select("text").mapInArrow(trimmed(run), "key bigint, shingles binary")
            .join(keys.select("key"), "key", "left_semi").dropDuplicates(["key"]))


def signatures(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """PartEnum signatures of one set of distinct 64-bit shingle hashes."""
    n = len(shingles)
    band, low, high = 0, 1, 1
    while n > high:
        band, low = band + 1, high + 1
        high = max(low, int(low / threshold))
    found = []
    for number, top in ((band, high), (band + 1, max(high + 1, int((high + 1) / threshold)))):
        # Sets of sizes a and b that reach the threshold differ in at most
        # (1 - t) / (1 + t) * (a + b) shingles.
        k = int((1 - threshold) / (1 + threshold) * 2 * top)
        spare = 2 + k // 12
        parts = k // 2 + 1 + spare
        cell = mix(shingles ^ np.uint64(number * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        place = ((cell >> np.uint64(40)) % np.uint64(parts)).astype(np.int64) * 3 + (cell % np.uint64(3)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        filled = np.searchsorted(place[order], np.arange(3 * parts + 1))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(cell)[order], dtype=np.uint64)])
        thirds = (sums[filled[1:]] - sums[filled[:-1]]).reshape(parts, 3)
        counts = np.diff(filled).reshape(parts, 3)
        subset = thirds.sum(axis=1, dtype=np.uint64)[:, None] - thirds
        filled_by = counts.sum(axis=1)[:, None] - counts
        label = np.arange(3 * parts, dtype=np.uint64).reshape(parts, 3) + np.uint64(number << 40)
        # Linked sets agree on a subset in more than `spare` partitions.  Thin
        # subsets, which many sets share by chance, can go as long as no more
        # partitions than that have any: a fuller one is among those agreed on.
        least = next((n for n in (3, 2, 1) if (filled_by < n).any(axis=1).sum() <= spare), 0)
        found.append(mix(subset + mix(label))[filled_by >= least])
    return np.concatenate(found)


def _signed(sets: DataFrame, threshold: Fraction) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            found = [signatures(np.frombuffer(x, np.uint64), threshold) for x in batch["shingles"].to_pylist()]
            for part in _rows_per_shingle(batch["key"].to_pylist(), found):
                yield part.rename_columns(["signature", "key"])

    return sets.select("key", "shingles").mapInArrow(trimmed(run), "signature bigint, key bigint")


def _compared(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Whole sets of the pairs (key, hub) held against each other.

    Adds n and hub_n (sizes), common (size of the intersection) and extra:
    32 bits of each of the first shingles of key that hub lacks, as many as
    ``_left_over`` needs.
    """
    p, q = threshold.numerator, threshold.denominator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sizes, extras = [], []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)
                extra = np.setdiff1d(x, y, assume_unique=True)
                common = len(x) - len(extra)
                sizes.append((len(x), len(y), common))
                # A set linked with x has t * len(x) of its shingles, and no
                # more than `common` of those in the hub.  All but one less
                # than the rest can be left out of the search for a shared one.
                extras.append(extra[:len(extra) + 1 - max(1, -(-p * len(x) // q) - common)].astype(np.int32))
            n, hub_n, common = np.array(sizes, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch["key"], batch["hub"], n, hub_n, common, pa.array(extras, pa.list_(pa.int32()))],
                                  names=["key", "hub", "n", "hub_n", "common", "extra"])

    pairs = stored(pairs, "pairs")
    side = lambda key, value: _picked(sets, pairs.select(F.col(key).alias("key"))).select(
        F.col("key").alias(key), F.col("shingles").alias(value))
    return (pairs.join(side("key", "x"), "key").join(side("hub", "y"), "hub").select("key", "hub", "x", "y").mapInArrow(
        trimmed(run), "key bigint, hub bigint, n bigint, hub_n bigint, common bigint, extra array<int>"))


def _sharing(threshold: Fraction) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For applyInArrow: pairs of sets around a hub that share some of ``extra``.

    Returns hub, key, other, shared (how many of these shingles) and needed
    (how many it takes until the pair may reach the threshold).
    """
    p, q = threshold.numerator, threshold.denominator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches).combine_chunks()
        hub, parts = group["hub"][0].as_py(), group["parts"][0].as_py()
        key, n, common, component, outside = (
            group[x].to_numpy() for x in ("key", "n", "common", "component", "outside"))
        sizes = group["extra"].combine_chunks().value_lengths().to_numpy()
        shingles = group["extra"].combine_chunks().flatten().to_numpy()
        ends = np.append(0, np.cumsum(sizes))
        owners = np.repeat(np.arange(len(key)), sizes)
        order = np.argsort(shingles, kind="stable")
        low, high = (np.searchsorted(shingles[order], shingles, side) for side in ("left", "right"))
        met = np.where(outside[owners], high - low, 0)
        owners_met = owners[order]
        left_out = np.maximum(0, -(-p * n // q) - common - 1)  # `extra` leaves out a few shingles, which may be shared
        work = np.diff(np.append(0, np.cumsum(met))[ends]) + len(key)
        for a, b in runs_of(work.tolist(), 1 << 20):
            at = slice(ends[a], ends[b])
            steps = np.arange(met[at].sum()) - np.repeat(np.cumsum(met[at]) - met[at], met[at])
            others = owners_met[np.repeat(low[at], met[at]) + steps]
            shared = np.bincount(np.repeat(owners[at] - a, met[at]) * len(key) + others, minlength=1)
            pairs = np.flatnonzero(shared)
            x, y, shared = pairs // len(key) + a, pairs % len(key), shared[pairs]
            least = -(-(n[x] + n[y]) * p // (p + q))
            # What two sets share lies in the hub or outside it, which bounds it twice.
            inside = np.minimum(common[x], common[y])
            needed = least - inside - left_out[x] - left_out[y]
            good = (component[x] != component[y]) & (~outside[y] | (key[x] < key[y]))
            good &= inside + np.minimum(n[x] - common[x], n[y] - common[y]) >= least
            if parts == 1:  # otherwise the other groups of the hub count as well
                good &= shared >= needed
            x, y = x[good], y[good]
            yield pa.record_batch([pa.array([hub] * len(x), pa.int64()), key[x], key[y], shared[good], needed[good]],
                                  names=["hub", "key", "other", "shared", "needed"])

    return run


def _left_over(compared: DataFrame, found: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs (key, hub) that may be linked although a hub did not join them.

    Both sets of such a pair were compared with one hub, and one of them is in
    another component than the hub.  Either they share a shingle that the hub
    lacks, or their intersection lies within the hub; then it is no larger
    than what either has in common with the hub, which bounds the sizes that
    can still reach the threshold.
    """
    p, q = threshold.numerator, threshold.denominator
    component = lambda node: found.select(F.col("node").alias(node), F.col("component").alias(f"{node}_component"))
    around = stored(compared.join(component("key"), "key", "left").join(component("hub"), "hub", "left").select(
        "hub", "key", "n", "common", "extra", F.coalesce("key_component", "key").alias("component"),
        (F.coalesce("key_component", "key") != F.coalesce("hub_component", "hub")).alias("outside")), "compared")
    outside = around.where("outside").select(
        "hub", F.col("key").alias("other"), F.col("n").alias("other_n"), F.col("common").alias("other_common"),
        F.col("component").alias("other_component"))
    # The shingles around a hub travel packed by set, and meet in as many groups as they fill.
    hubs = around.groupBy("hub").agg(
        F.expr(f"1 + sum(size(extra)) div {HUB_SHINGLES}").alias("parts"), F.max("outside").alias("any_outside"),
        (F.min("component") != F.max("component")).alias("several")).where("any_outside and several")
    dealt = around.join(hubs.select("hub", "parts"), "hub").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    dealt = dealt.withColumn("extra", F.expr("filter(extra, x -> pmod(x, parts) = part)")).where("size(extra) > 0")
    by_shingle = (dealt.groupBy("hub", "part")
                  .applyInArrow(_sharing(threshold), "hub bigint, key bigint, other bigint, shared bigint, needed bigint")
                  .groupBy("hub", "key", "other", "needed").agg(F.sum("shared").alias("shared")).where("shared >= needed"))
    least, most = f"(other_n * {p} + {q - 1}) div {q}", f"other_common * {p + q} div {p} - other_n"
    by_size = around.select("hub", "key", "component", "n", "common").join(
        outside.where(f"{least} <= {most}").select(
            "hub", "other", "other_component", "other_n", F.expr(f"explode(sequence({least}, {most}))").alias("n")),
        ["hub", "n"]).where(f"component != other_component and common * {p + q} >= (n + other_n) * {p}")
    either = [df.select(
        F.greatest("key", "other").alias("key"), F.least("key", "other").alias("hub")) for df in (by_shingle, by_size)]
    return either[0].union(either[1]).distinct()


def linked_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Components of the sets (key, shingles) under the threshold: node, component."""
    signed = _signed(sets, threshold)
    # Two near copies share dozens of signatures; one stands for all that the same sets have.
    shared = (signed.groupBy("signature").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("sets"))
              .where("n > 1").groupBy("sets", "n").agg(F.min("signature").alias("signature"), F.count("*").alias("times")))
    members = stored(signed.join(shared, "signature").select("signature", "key", (F.col("n") * F.col("times")).alias("n")),
                     "signatures")
    # The set that meets most others is likely the text that the others vary.
    typical = members.groupBy("key").agg(F.sum("n").alias("weight"))
    hubs = (members.join(typical, "key").groupBy("signature")
            .agg(F.max(F.struct("weight", "key"))["key"].alias("hub")))
    pairs = members.join(hubs, "signature").where("key != hub").select("key", "hub").distinct()
    compared = stored(_compared(pairs, sets, threshold), "compared")
    p, q = threshold.numerator, threshold.denominator
    linked = lambda df: df.where(f"common * {p + q} >= (n + hub_n) * {p}").select(
        F.col("key").alias("a"), F.col("hub").alias("b"))
    found = connected_components(linked(compared))
    more = stored(linked(_compared(_left_over(compared, found, threshold), sets, threshold)), "links")
    return found if more.isEmpty() else connected_components(linked(compared).union(more))


def near_copies(docs: DataFrame, size: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Group the rows of (doc_id, text) by links between their shingle sets.

    A text's set holds its distinct runs of ``size`` words, or all its words
    as one run if it has fewer.  Two texts are linked when the Jaccard
    similarity of their sets is at least ``threshold``.  Returns one row per
    input row: doc_id, n_shingles and component_id, the smallest doc_id that
    links lead to, its own included.

    Texts without words, null ones too, have no shingles and no links.  Null
    doc_ids never name a component unless it has no other.
    """
    keys = stored(set_keys(docs, size), "shingle-sets")
    one_each = _one_text_each(keys)
    may_miss = 1 - threshold
    enough = f"own * {may_miss.denominator} <= n * {may_miss.numerator}"
    left = keys.where("n > 0").select("key", "n", "first", F.lit(0).alias("own")).distinct()
    left = stored(_with_own(left, docs, size, one_each, first=True).where(enough), "shingle-sets")
    left = _with_own(left, docs, size, one_each, first=False).where(enough)
    sets = stored(_sets_of(docs, stored(left, "shingle-sets"), size), "shingle-sets")
    found = linked_sets(sets, threshold).select(F.col("node").alias("key"), "component")

    firsts = keys.groupBy("key").agg(F.min("doc_id").alias("first_doc")).join(found, "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    names = firsts.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    names = firsts.join(names, "component").select("key", "component_id")
    return keys.join(names, "key").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(texts(read(spark, base_dir, "documents")))
