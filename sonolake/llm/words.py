"""Vectorized tokenization and shingling of text batches into arrays of 64-bit hashes."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length numeric list per text: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        """Convert an Arrow list array, reinterpreting int64 values as unsigned 64-bit hashes."""
        values = lists.flatten().to_numpy()
        offsets = lists.offsets.to_numpy().astype(np.int64)
        values = values.view(np.uint64) if values.dtype == np.int64 else values
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def part(self, start: int, end: int) -> RaggedArray:
        """Return the slice of lists from ``start`` to ``end`` (exclusive)."""
        bounds = self.bounds[start : end + 1]
        return RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def heads(self, sizes: np.ndarray) -> RaggedArray:
        """Return the first ``sizes[i]`` values of each list ``i``."""
        return RaggedArray(
            self.values[concat_ranges(self.bounds[:-1], sizes)], sizes_to_bounds(sizes)
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each list. Integer sums wrap on overflow."""
        sums = np.zeros(len(self), self.values.dtype)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return sums

    def kinds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct values across all lists, one index of each, and the inverse indices."""
        distinct, inverse = np.unique(self.values, return_inverse=True)
        indices = np.empty(len(distinct), np.int64)
        indices[inverse] = np.arange(len(inverse))
        return distinct, indices, inverse

    def as_sets(self) -> RaggedArray:
        """Return a copy with each list sorted in ascending order and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return RaggedArray(
            values[unique_indices], np.searchsorted(unique_indices, self.bounds)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert 64-bit values to an ``array<bigint>`` column."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges in a concatenated UTF-8 buffer.

    Attributes:
        origins: The byte offset of each text, then the offset past the last text's trailing space.
        bounds: The index of each text's first word, then the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> RaggedArray:
        """Hash each word in eight-byte chunks, vectorized across all words."""
        lengths = self.ends - self.starts
        hashes = mix64(self._eight_bytes(self.starts, lengths))
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            chunks = self._eight_bytes(
                self.starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return RaggedArray(mix64(hashes + lengths.astype(np.uint64)), self.bounds)

    def stems(self, n_bytes: int) -> RaggedArray:
        """Hash the first ``n_bytes`` (at most eight) of each word."""
        lengths = np.minimum(self.ends - self.starts, n_bytes)
        return RaggedArray(mix64(self._eight_bytes(self.starts, lengths)), self.bounds)

    def strings(self, indices: np.ndarray) -> pa.LargeStringArray:
        """Return the words at ``indices`` as strings."""
        lengths = self.ends[indices] - self.starts[indices]
        offsets = sizes_to_bounds(lengths)
        data = self.data[concat_ranges(self.starts[indices], lengths)]
        return pa.LargeStringArray.from_buffers(
            len(indices), *map(pa.py_buffer, (offsets, data))
        )

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def tokenize_whitespace(texts: pa.Array, *, keep_case: bool = False) -> Words:
    """Split texts on ASCII whitespace, lowercasing A to Z unless ``keep_case`` is set."""
    data, text_offsets = _concat_text_bytes(
        texts if keep_case else pc.ascii_lower(texts)
    )
    return _words_from_mask(
        data, text_offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def tokenize_letters(texts: pa.Array, *, digits: bool) -> Words:
    """Split texts into lowercase runs of Unicode letters, combining marks and optionally digits."""
    data, text_offsets = _concat_text_bytes(pc.utf8_lower(texts))
    word_mask = (data >= ord("a")) & (data <= ord("z"))
    if digits:
        word_mask |= (data >= ord("0")) & (data <= ord("9"))
    # The non-ASCII bytes form valid UTF-8 on their own.
    non_ascii = np.flatnonzero(data >= 0x80)
    char_codes = code_points(data[non_ascii].tobytes().decode())
    counts = np.bincount(char_codes)
    is_word_char = np.zeros(len(counts), bool)
    for code in np.flatnonzero(counts):
        is_word_char[code] = unicodedata.category(chr(code))[0] in (
            "LMN" if digits else "LM"
        )
    word_mask[non_ascii] = np.repeat(
        is_word_char[char_codes], 2 + (char_codes >= 0x800) + (char_codes >= 0x10000)
    )
    return _words_from_mask(data, text_offsets, word_mask)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial rolling hash of each ``hashes[start:end]``, in constant time per span."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash each ``width``-word shingle in order. Shorter texts yield one; empty texts yield none."""
    sizes = word_hashes.sizes
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    starts = concat_ranges(word_hashes.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(sizes, width), counts)
    return RaggedArray(
        span_hashes(word_hashes.values, starts, ends), sizes_to_bounds(counts)
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text, split with ``tokenize_whitespace``."""
    return shingles(tokenize_whitespace(texts).hashes(), width).as_sets()


def _concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated texts, padded with eight spaces, and the text offsets."""
    empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    delimited = pc.binary_join_element_wise(texts.cast(pa.large_string()), empty, space)
    _, offsets_buffer, data = delimited.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    data = np.frombuffer(data or b"", np.uint8, text_offsets[-1])
    return np.concatenate((data, np.full(8, 0x20, np.uint8))), text_offsets


def _words_from_mask(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return Words(
        data, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
    )
