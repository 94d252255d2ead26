"""Wavelet matrix: a sequence of ids as bit-planes that answer access, count and locate.

Plane ``k`` holds the k-th highest bit of every id; between planes the ids are reordered,
those with bit 0 first, both groups keeping their order.  With the number of ones before
each position (rank), any id can be followed through the planes.

The file form cuts each plane into blocks that are compressed one by one.  An index in front
holds, for every block, where it ends and how many ones come before it.  So a single id, a
count or an occurrence needs the index and one or two blocks a plane, not the whole file.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Callable

import numpy as np
import zstandard

_MAGIC = b"WAVEMX02"
_HEAD = struct.Struct("<8sQQQ")
# Bits of a block: 16 KiB before compression.
BLOCK_BITS = 1 << 17


def wavelet_bytes(ids: np.ndarray, bits: int, block_bits: int = BLOCK_BITS) -> bytes:
    """The file form of ``ids``, all below ``2**bits``; ``block_bits`` is a multiple of 8."""
    packer = zstandard.ZstdCompressor(level=1)
    left, blocks, ones = ids, [], []
    for shift in range(bits - 1, -1, -1):
        bit = (left >> left.dtype.type(shift) & left.dtype.type(1)).astype(bool)
        starts = range(0, len(ids), block_bits)
        ones.append([0, *np.cumsum([np.count_nonzero(bit[s:s + block_bits]) for s in starts], dtype=np.int64)])
        blocks += [packer.compress(np.packbits(bit[s:s + block_bits]).tobytes()) for s in starts]
        left = np.concatenate([left.compress(~bit), left.compress(bit)])
    ends = np.cumsum([0, *map(len, blocks)], dtype="<i8")
    return b"".join([_HEAD.pack(_MAGIC, len(ids), bits, block_bits), np.array(ones, "<i8").tobytes(), ends.tobytes(), *blocks])


class WaveletMatrix:
    """Reads the file form through ``read(start, size)``, which returns those bytes of the file."""

    def __init__(self, read: Callable[[int, int], bytes], kept_blocks: int = 64):
        magic, self.length, self.bits, self._block_bits = _HEAD.unpack(read(0, _HEAD.size))
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix file")
        self._per_plane = -(-self.length // self._block_bits)
        n_ones, n_ends = self.bits * (self._per_plane + 1), self.bits * self._per_plane + 1
        index = np.frombuffer(read(_HEAD.size, 8 * (n_ones + n_ends)), "<i8")
        self._ones, self._ends = index[:n_ones].reshape(self.bits, -1), index[n_ones:]
        self._read, self._data = read, _HEAD.size + 8 * (n_ones + n_ends)
        self._block = functools.lru_cache(kept_blocks)(self._load)

    def _unpacked(self, packed: bytes, block: int) -> np.ndarray:
        size = min(self._block_bits, self.length - block * self._block_bits)
        raw = zstandard.ZstdDecompressor().decompress(packed, max_output_size=-(-size // 8))
        return np.unpackbits(np.frombuffer(raw, np.uint8), count=size).view(bool)

    def _load(self, plane: int, block: int) -> np.ndarray:
        start, end = self._ends[plane * self._per_plane + block:][:2].tolist()
        return self._unpacked(self._read(self._data + start, end - start), block)

    def _plane(self, plane: int) -> np.ndarray:
        """A whole plane, read in one piece."""
        ends = self._ends[plane * self._per_plane:(plane + 1) * self._per_plane + 1]
        data, cuts = self._read(self._data + int(ends[0]), int(ends[-1] - ends[0])), (ends - ends[0]).tolist()
        blocks = [self._unpacked(data[a:b], k) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        return np.concatenate(blocks) if blocks else np.zeros(0, bool)

    def decode(self) -> np.ndarray:
        """All ids in order, rebuilt from the last plane to the first."""
        ids = np.zeros(self.length, np.uint32 if self.bits > 16 else np.uint16)
        for shift in range(self.bits):
            bit, above = self._plane(self.bits - 1 - shift), np.empty_like(ids)
            zeros = self._zeros(self.bits - 1 - shift)
            above[~bit] = ids[:zeros]
            above[bit] = ids[zeros:] | ids.dtype.type(1 << shift)
            ids = above
        return ids

    def _zeros(self, plane: int) -> int:
        return self.length - int(self._ones[plane, -1])

    def _rank(self, plane: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        block, rest = divmod(at, self._block_bits)
        before = int(self._ones[plane, block])
        return before + int(np.count_nonzero(self._block(plane, block)[:rest])) if rest else before

    def _select(self, plane: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) ``bit`` of a plane."""
        before = self._ones[plane]
        if not bit:
            before = np.minimum(np.arange(len(before)) * self._block_bits, self.length) - before
        block = int(np.searchsorted(before, nth, "right")) - 1
        found = np.flatnonzero(self._block(plane, block) == bool(bit))
        return block * self._block_bits + int(found[nth - int(before[block])])

    def _below(self, plane: int, bit: int, at: int) -> int:
        """Where the ids with ``bit`` before position ``at`` end in the next plane."""
        ones = self._rank(plane, at)
        return self._zeros(plane) + ones if bit else at - ones

    def _bits_of(self, token: int) -> list[int]:
        return [token >> shift & 1 for shift in range(self.bits - 1, -1, -1)]

    def access(self, at: int) -> int:
        """The id at a position; ``IndexError`` outside the sequence."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        found = 0
        for plane in range(self.bits):
            block, rest = divmod(at, self._block_bits)
            bit = int(self._block(plane, block)[rest])
            found, at = found << 1 | bit, self._below(plane, bit, at)
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        lo, hi = 0, end
        for plane, bit in enumerate(self._bits_of(token)):
            lo, hi = self._below(plane, bit, lo), self._below(plane, bit, hi)
        return lo, hi

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before position ``end`` (default: in all)."""
        if token < 0 or token >> self.bits:
            return 0
        lo, hi = self._range(token, self.length if end is None else end)
        return hi - lo

    def locate(self, token: int, nth: int) -> int:
        """Position of the ``nth`` occurrence (from 0) of an id; ``IndexError`` if there is none."""
        if not 0 <= nth < self.count(token):
            raise IndexError(nth)
        at = self._range(token, self.length)[0] + nth
        for plane, bit in reversed(list(enumerate(self._bits_of(token)))):
            at = self._select(plane, bit, at - self._zeros(plane) if bit else at)
        return at
