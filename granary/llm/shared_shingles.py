"""How many shingles of each set occur in other sets as well.

A shuffled row per shingle would take several times the room of the texts.
Shingles therefore travel in blocks.  A block holds those of many sets: each
shingle once, as 32 bits of its hash, with the place of its set in the block.
Another part of the hash says where equal shingles of all blocks meet.  Only
places whose shingle met another one go back to the block, where they are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from granary.llm.documents import trimmed

#: A block is sent when it holds this many shingles.
BLOCK_SHINGLES = 1 << 20

#: Sets in a block at most; the number itself marks shingles of several sets.
BLOCK_SETS = (1 << 16) - 1

#: Shingles that meet in one group, on average.
GROUP_SHINGLES = 1 << 19

_SENT = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("shingles", pa.binary()), ("places", pa.binary()),
                   ("keys", pa.binary())])
_MET = pa.schema([("block", pa.int64()), ("places", pa.binary()), ("keys", pa.binary())])


def _repeated(values: np.ndarray) -> np.ndarray:
    """For each value, whether it occurs more than once."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(values), bool)
    return twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values


def _sent(block: int, sets: dict[int, np.ndarray], parts: int) -> pa.RecordBatch:
    """A block's shingles by the part where they meet others, and a last row with its keys."""
    shingles = np.concatenate(list(sets.values()))
    places = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(x) for x in sets.values()])
    codes = (shingles >> np.uint64(2)) % np.uint64(parts) << np.uint64(32) | shingles >> np.uint64(32)
    order = np.argsort(codes)
    codes, places = codes[order], places[order]
    first = np.append(True, codes[1:] != codes[:-1])[:len(codes)]
    alone = first & np.append(first[1:], True)[:len(codes)]
    shared = np.bincount(places[~alone], minlength=len(sets)).astype(np.uint32)
    places = np.where(alone, places, np.uint16(BLOCK_SETS))[first]
    codes = codes[first]
    bounds = np.searchsorted(codes, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
    filled = np.flatnonzero(np.diff(bounds))
    codes = codes.astype(np.uint32)
    cut = lambda values: [values[bounds[i]:bounds[i + 1]].tobytes() for i in filled]
    rows = [[*filled.tolist(), block % parts], [block] * (len(filled) + 1), [*cut(codes), None],
            [*cut(places), shared.tobytes()], [None] * len(filled) + [np.array(list(sets), np.int64).tobytes()]]
    return pa.record_batch([pa.array(x, f.type) for x, f in zip(rows, _SENT)], schema=_SENT)


def _meet(group: pa.Table) -> pa.Table:
    """The places of each block whose shingles other blocks have too; keys pass through."""
    named = group.filter(pc.is_valid(group["keys"])).select(_MET.names)
    group = group.filter(pc.is_null(group["keys"]))
    shingles = [np.frombuffer(x, np.uint32) for x in group["shingles"].to_pylist()]
    places = np.frombuffer(b"".join(group["places"].to_pylist()), np.uint16)
    met = _repeated(np.concatenate([*shingles, np.zeros(0, np.uint32)])) & (places != BLOCK_SETS)
    ends = np.cumsum([0, *map(len, shingles)])
    found = [places[a:b][met[a:b]].tobytes() for a, b in zip(ends[:-1], ends[1:])]
    met = pa.table([group["block"], pa.array(found, pa.binary()), pa.nulls(len(found), pa.binary())], schema=_MET)
    return pa.concat_tables([met, named.cast(_MET)])


def _counted(group: pa.Table) -> pa.Table:
    """key and shared of a block's sets."""
    named = group.filter(pc.is_valid(group["keys"]))
    met = group.filter(pc.is_null(group["keys"]))["places"].to_pylist()
    keys = np.frombuffer(named["keys"][0].as_py(), np.int64)
    shared = np.frombuffer(named["places"][0].as_py(), np.uint32).astype(np.int64)
    shared = shared + np.bincount(np.frombuffer(b"".join(met), np.uint16), minlength=len(keys))
    return pa.table({"key": keys[shared > 0], "shared": shared[shared > 0]})


def shared_shingles(docs: DataFrame, sets_of: Callable[[pa.RecordBatch], dict[int, np.ndarray]],
                    total: int) -> DataFrame:
    """key and shared: how many of its shingles a set has in common with any other.

    ``sets_of`` gives the sets (distinct 64-bit hashes) of some rows of ``docs``
    by their keys; ``total`` is about how many shingles there are in all.  Sets
    without a shared shingle are left out.  A set that comes from several rows
    may meet itself, and one shingle in thousands is taken for another, so
    ``shared`` is never too low but may be too high.
    """
    parts = 1 << max(0, total // GROUP_SHINGLES).bit_length()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sets, size = TaskContext.get().partitionId() << 32, {}, 0
        for batch in batches:
            for first in range(0, len(batch), 500):
                new = sets_of(batch.slice(first, 500))
                if sets and (size >= BLOCK_SHINGLES or len(sets) + len(new) > BLOCK_SETS):
                    yield _sent(block, sets, parts)
                    block, sets, size = block + 1, {}, 0
                sets |= new
                size += sum(map(len, new.values()))
        if sets:
            yield _sent(block, sets, parts)

    return (docs.mapInArrow(trimmed(run), "part bigint, block bigint, shingles binary, places binary, keys binary")
            .groupBy("part").applyInArrow(_meet, "block bigint, places binary, keys binary")
            .groupBy("block").applyInArrow(_counted, "key bigint, shared bigint"))
