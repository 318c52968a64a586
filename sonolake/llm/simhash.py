"""SimHash fingerprints of word windows, with exact search by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from sonolake.llm.batches import cuts
from sonolake.llm.words import sizes_to_bounds, concat_ranges

N_BLOCKS = 4
BLOCK_VALUES = 1 << 16
# Approximate number of fingerprint pairs compared per batch, regardless of skew in block values.
COMPARISON_BATCH_SIZE = 1 << 18


class WindowHasher:
    """Computes the fingerprint of any window of up to 255 words in constant time.

    Each bit of a word's hash is unpacked into a byte, and prefix sums are computed on eight bytes
    at once. Carries from one byte into the next cancel out when two sums are subtracted.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        self._sums = np.zeros((len(hashes) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=self._sums[1:])

    def fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return each window's fingerprint: the bitwise majority vote of its word hashes."""
        votes = self._sums.take(starts + width, axis=0) - self._sums.take(
            starts, axis=0
        )
        return np.packbits(votes.view(np.uint8) > int(width) // 2).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a query.

    In at least one of their four blocks, two such fingerprints differ by at most a quarter of the
    radius. Each fingerprint is therefore indexed under every value within that distance of each of
    its blocks, so a query needs only four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for block in range(N_BLOCKS):
            masks = _bit_flip_masks(radius, block)
            keys = (_extract_block(fingerprints, block)[:, None] ^ masks).ravel()
            entries = (np.argsort(keys, kind="stable") // max(len(masks), 1)).astype(
                np.int32
            )
            sizes = np.bincount(keys, minlength=BLOCK_VALUES).astype(np.int32)
            self._tables.append(
                (sizes_to_bounds(sizes).astype(np.int32), sizes, entries)
            )

    def near(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and stored indices of all pairs within the radius, possibly with duplicates.

        Pairs are yielded in batches of bounded size, in query order.
        """
        keys = [
            _extract_block(fingerprints, block).astype(np.intp)
            for block in range(N_BLOCKS)
        ]
        counts = [
            sizes[block_keys]
            for block_keys, (_, sizes, _) in zip(keys, self._tables, strict=True)
        ]
        for start, stop in cuts(sum(counts), COMPARISON_BATCH_SIZE):
            batch, pairs = slice(start, stop), []
            for block_keys, n, (offsets, _, entries) in zip(
                keys, counts, self._tables, strict=True
            ):
                candidates = entries.take(
                    concat_ranges(offsets[block_keys[batch]], n[batch])
                )
                differences = np.repeat(
                    fingerprints[batch], n[batch]
                ) ^ self._fingerprints.take(candidates)
                matches = np.flatnonzero(np.bitwise_count(differences) <= self._radius)
                query_indices = start + np.cumsum(n[batch]).searchsorted(
                    matches, "right"
                )
                pairs.append((query_indices, candidates[matches]))
            yield tuple(map(np.concatenate, zip(*pairs, strict=True)))


def variants_per_fingerprint(radius: int) -> int:
    """Return the number of entries that a ``HammingIndex`` stores per fingerprint."""
    return sum(len(_bit_flip_masks(radius, block)) for block in range(N_BLOCKS))


def _bit_flip_masks(radius: int, block: int) -> np.ndarray:
    """Return the XOR masks within a block's distance limit.

    Exceeding the limits of all blocks takes at least ``radius + 1`` bit flips.
    """
    masks = np.arange(BLOCK_VALUES, dtype=np.uint16)
    return masks[np.bitwise_count(masks) <= (radius - block) // N_BLOCKS]


def _extract_block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block::N_BLOCKS]
