"""Elias-Fano encoding of a non-decreasing sequence, with random access.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low ``log2(u / n)`` bits of
each value are bit-packed. The high bits of value ``i`` are stored by setting bit ``high + i`` in an
upper bit vector, so decoding requires a *select* query to find the ``i``-th set bit. A rank
directory stores the number of set bits before each 256-bit block, so a query scans only one block.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 32
SELECT_BATCH_SIZE = 1 << 14
# Header fields: value count, low bits per value, and block count of the upper bit vector.
_HEADER = struct.Struct("<III")


@dataclass(frozen=True)
class EliasFano:
    """A compressed non-decreasing sequence of fewer than 2**32 unsigned 64-bit integers."""

    n_values: int
    low_bits: int
    lower: np.ndarray
    upper: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values, n = np.asarray(values).astype("<u8"), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must be in ascending order")
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(n, 1)).bit_length() - 1, 0)
        bits = np.unpackbits(
            values.view(np.uint8).reshape(n, 8), axis=1, bitorder="little"
        )
        lower = np.packbits(bits[:, :low_bits], bitorder="little")
        n_blocks = ((max_value >> low_bits) + n) // (8 * BLOCK_BYTES) + 1
        upper = np.zeros((n_blocks, 8 * BLOCK_BYTES), bool)
        upper.flat[(values >> low_bits).astype(np.int64) + np.arange(n)] = True
        popcounts = upper.sum(axis=1)
        ones_before = (np.cumsum(popcounts) - popcounts).astype("<u4")
        return cls(
            n,
            low_bits,
            lower,
            np.packbits(upper, axis=1, bitorder="little"),
            ones_before,
        )

    @classmethod
    def from_bytes(cls, buffer: bytes) -> EliasFano:
        n, low_bits, n_blocks = _HEADER.unpack_from(buffer)
        data = np.frombuffer(buffer, np.uint8, offset=_HEADER.size)
        ones_before, upper, lower = np.split(
            data, [4 * n_blocks, (4 + BLOCK_BYTES) * n_blocks]
        )
        return cls(
            n, low_bits, lower, upper.reshape(-1, BLOCK_BYTES), ones_before.view("<u4")
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.n_values, self.low_bits, len(self.upper))
        return (
            header
            + self.ones_before.tobytes()
            + self.upper.tobytes()
            + self.lower.tobytes()
        )

    def __len__(self) -> int:
        return self.n_values

    def __getitem__(self, index: int) -> int:
        return int(self.take(np.array([index]))[0])

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        if ((indices < 0) | (indices >= self.n_values)).any():
            raise IndexError(f"There are only {self.n_values} values")
        batches = np.array_split(indices, len(indices) // SELECT_BATCH_SIZE + 1)
        positions = np.concatenate([self._select(batch) for batch in batches])
        values = (positions - indices).astype(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            bit_offsets = indices * self.low_bits + bit
            values |= (self.lower[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the upper vector's set bits at the zero-based ``ranks``."""
        blocks = np.searchsorted(self.ones_before, ranks.astype(np.uint32), "right") - 1
        bits = np.unpackbits(self.upper[blocks], axis=1, bitorder="little")
        exceeds_rank = (
            bits.cumsum(axis=1, dtype=np.int16)
            > (ranks - self.ones_before[blocks])[:, None]
        )
        return blocks * 8 * BLOCK_BYTES + exceeds_rank.argmax(axis=1)
