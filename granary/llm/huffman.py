"""Canonical, length-limited Huffman codes over small integer ids."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Longest code in bits; the decoding table has 2**LIMIT entries.
LIMIT = 20

#: Ids between two checkpoints.
STEP = 256


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code lengths of at most `limit` bits, by package-merge; 0 for ids
    that don't occur."""
    used = np.flatnonzero(counts)
    n = len(used)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if n > 1 << limit:
        raise ValueError(f"{n} ids need codes longer than {limit} bits")
    if n < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        by = np.argsort(merged, kind="stable")
        levels.append(by < n)  # whether each item is an id or a package
        merged = merged[by]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * n - 2
    for is_id in reversed(levels):
        ids = int(is_id[:take].sum())
        lengths[order[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


@dataclass(frozen=True)
class Codebook:
    """The canonical code that follows from the code length of each id."""

    lengths: np.ndarray

    @cached_property
    def _order(self) -> np.ndarray:
        used = np.flatnonzero(self.lengths)
        return used[np.argsort(self.lengths[used], kind="stable")]

    @cached_property
    def _aligned(self) -> np.ndarray:
        """Codes of the ids in order, left-aligned in LIMIT bits."""
        room = 1 << (LIMIT - self.lengths[self._order].astype(np.int64))
        return np.cumsum(room) - room

    @cached_property
    def _codes(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), dtype=np.uint32)
        codes[self._order] = self._aligned
        return codes

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length for every value of the next LIMIT bits."""
        sizes = np.diff(np.append(self._aligned, 1 << LIMIT)) if len(self._order) else np.zeros(0, int)
        ids = np.repeat(self._order, sizes)
        return ids.astype(np.uint32), self.lengths[ids]

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Encode consecutive blocks of ids, each of at least one id.

        Returns the bits of each block, and its checkpoints: how many bits
        each STEP ids but the last take, as 16-bit integers.
        """
        bits = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(bits)
        last = np.cumsum(sizes)
        first = last - sizes
        begins = ends[first] - bits[first]
        n_bytes = (ends[last - 1] - begins + 7) // 8
        byte_ends = np.cumsum(n_bytes)
        at = ends - bits + np.repeat(8 * (byte_ends - n_bytes) - begins, sizes)
        value = self._codes[ids] << (np.uint32(32 - LIMIT) - (at & 7).astype(np.uint32))
        packed = np.zeros(int(byte_ends[-1]) + 4)
        for k in range(4):
            # Codes share no bits, so adding them is the same as OR.
            packed += np.bincount((at >> 3) + k, (value >> np.uint32(24 - 8 * k)) & np.uint32(255), len(packed))
        packed = packed.astype(np.uint8).tobytes()
        blocks = [packed[b - n:b] for b, n in zip(byte_ends.tolist(), n_bytes.tolist())]
        marks = [np.diff(at[a:b:STEP]).astype("<u2").tobytes() for a, b in zip(first.tolist(), last.tolist())]
        return blocks, marks

    def decode(self, blocks: list[bytes], marks: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """The ids of consecutive blocks.

        All stretches between checkpoints are decoded side by side, one id of
        each at a time.
        """
        ids, lengths = self._table
        stretches = np.array([len(m) // 2 + 1 for m in marks])
        steps = np.frombuffer(b"".join(b"\0\0" + m for m in marks), "<u2").astype(np.int64)
        n_bytes = np.array([len(b) for b in blocks])
        total = np.cumsum(steps)
        first = np.cumsum(stretches) - stretches
        at = total + np.repeat(8 * (np.cumsum(n_bytes) - n_bytes) - total[first], stretches)
        data = np.frombuffer(b"".join(blocks) + bytes(STEP * LIMIT // 8 + 8), np.uint8).astype(np.uint32)
        window = data[:-3] << np.uint32(24) | data[1:-2] << np.uint32(16) | data[2:-1] << np.uint32(8) | data[3:]
        out = np.empty((len(at), STEP), dtype=np.uint32)
        for k in range(STEP):
            ahead = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - LIMIT)
            out[:, k] = ids[ahead]
            at += lengths[ahead]
        wanted = np.full(len(at), STEP)
        wanted[first + stretches - 1] = sizes - STEP * (stretches - 1)
        return out[np.arange(STEP) < wanted[:, None]]
