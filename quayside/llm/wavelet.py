"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence of ids stored as searchable bit planes.

Plane 0 holds the most significant bit of every id. Each later plane holds the next bit, after a stable sort of the
ids by the previous bit. Tracing a position through the planes takes one rank or select per plane, regardless of
the sequence length. Operations are vectorised over arrays of positions.
"""

from typing import NamedTuple

import numpy as np

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
# Row n masks the first n bits of a block.
_PREFIX_MASKS = np.packbits(
    np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
).view("<u8")


class BitPlane(NamedTuple):
    """A blocked bit vector with a rank directory (the number of ones before each block), which adds 1/16 to its size."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        padding = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8 - len(packed)
        blocks = np.pad(packed, (0, padding)).view("<u8").reshape(-1, _BLOCK_WORDS)
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (np.cumsum(popcounts) - popcounts).astype("<u4"))

    @classmethod
    def from_bytes(cls, data: bytes) -> "BitPlane":
        n_blocks = len(data) // (_BLOCK_BITS // 8 + 4)
        blocks = np.frombuffer(data, "<u8", n_blocks * _BLOCK_WORDS).reshape(
            -1, _BLOCK_WORDS
        )
        return cls(blocks, np.frombuffer(data, "<u4", offset=blocks.nbytes))

    def to_bytes(self) -> bytes:
        """Serialise the blocks followed by the rank directory, both little-endian."""
        return self.blocks.tobytes() + self.ones_before.tobytes()

    def bits(self, length: int) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray | int) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block_index, bit_offset = np.divmod(positions, _BLOCK_BITS)
        ones_in_block = np.bitwise_count(
            self.blocks[block_index] & _PREFIX_MASKS[bit_offset]
        ).sum(axis=-1, dtype=np.int64)
        ones = self.ones_before[block_index] + ones_in_block
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = (
            self.ones_before
            if bit
            else np.arange(len(self.blocks)) * _BLOCK_BITS - self.ones_before
        )
        positions = (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions


class WaveletMatrix:
    """A sequence of ``length`` ids, stored with one plane per bit of the largest id."""

    def __init__(self, planes: list[BitPlane], length: int):
        self.planes, self.length = planes, length
        self._levels = [
            (plane, int(plane.rank(0, length)), len(planes) - 1 - level)
            for level, plane in enumerate(planes)
        ]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & 1 << shift) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes, len(ids))

    def ids(self) -> np.ndarray:
        """Decode the whole sequence. Inverting the sorts is much faster than calling ``access`` on every position."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for plane, n_zeros, shift in reversed(self._levels):
            bits = plane.bits(self.length)
            unsorted = np.empty_like(ids)
            unsorted[np.flatnonzero(~bits)] = ids[:n_zeros]
            unsorted[np.flatnonzero(bits)] = ids[n_zeros:] | 1 << shift
            ids = unsorted
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane, n_zeros, shift in self._levels:
            bits = plane.at(positions)
            ids |= bits << shift
            positions = plane.rank(bits, positions) + n_zeros * bits
        return ids

    def count(self, token_id: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of an id in ``[start, stop)``."""
        range_start, range_stop = self._gathered(
            token_id, start, self.length if stop is None else stop
        )
        return int(range_stop - range_start)

    def find(self, token_id: int) -> np.ndarray:
        """Return all positions of an id in ascending order."""
        positions = np.arange(*self._gathered(token_id, 0, self.length))
        for plane, n_zeros, shift in reversed(self._levels):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - n_zeros * bit)
        return positions

    def _gathered(self, token_id: int, start: int, stop: int) -> np.ndarray:
        """Map the id's occurrences in ``[start, stop)`` to their contiguous range after the final sort."""
        bounds = np.array(
            [start, stop if 0 <= token_id < 2 ** len(self.planes) else start]
        )
        for plane, n_zeros, shift in self._levels:
            bit = token_id >> shift & 1
            bounds = plane.rank(bit, bounds) + n_zeros * bit
        return bounds
