"""Sliding-window SimHash fingerprints and Hamming distance search.

The search uses multi-index hashing (Norouzi et al., "Fast Search in Hamming Space with Multi-Index
Hashing", 2012). Each 64-bit fingerprint is split into four blocks. Two fingerprints that differ in
at most ``radius`` bits differ in at most ``radius // 4`` bits of some block, so probing every block
with that tolerance finds all matches.
"""

from collections.abc import Iterator

import numpy as np

from fleetmetrics.llm.texts import bounds, batch_slices, concat_ranges

_BLOCKS = 4
_BLOCK_VALUES = 2**16
_COMPARISONS_PER_BATCH = 2**20


class WindowFingerprints:
    """Computes the SimHash of windows of up to ``max_size`` consecutive 64-bit feature hashes."""

    def __init__(self, hashes: np.ndarray, max_size: int):
        self._counter = np.min_scalar_type(max_size)
        bits = np.unpackbits(hashes.view(np.uint8)).astype(self._counter, copy=False)
        # Pack several counters into each machine word. They overflow into each other, but the
        # carries cancel when subtracting prefix sums, provided the window's counts fit the dtype.
        words = bits.reshape(-1, 64).view(np.uint64)
        self._sums = np.zeros((len(words) + 1, words.shape[1]), np.uint64)
        np.cumsum(words, axis=0, out=self._sums[1:])

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint of each window of ``size`` features, by per-bit majority vote."""
        counts = (self._sums[size:] - self._sums[:-size]).view(self._counter)
        return np.packbits(counts > size // 2).view(np.uint64)


class HammingIndex:
    """Finds every indexed fingerprint within ``radius`` bits of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_blocks(fingerprints):
            variants = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(variants, minlength=_BLOCK_VALUES)
            entries = (np.argsort(variants, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            # Use the smallest dtype so that more of the tables fit in the CPU cache.
            offsets = bounds(counts).astype(np.min_scalar_type(len(entries)))
            self._tables.append((counts > 0, offsets, entries, fingerprints[entries]))

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, entry indices). Pairs appear once per matching block."""
        for block, (is_occupied, offsets, entries, fingerprints) in zip(
            _split_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            values = block.take(hits)
            bucket_starts = offsets.take(values)
            bucket_sizes = offsets[1:].take(values) - bucket_starts
            for batch in batch_slices(bucket_sizes, _COMPARISONS_PER_BATCH):
                query_ids = hits[batch]
                sizes = bucket_sizes[batch]
                positions = concat_ranges(bucket_starts[batch], sizes)
                differences = np.repeat(
                    queries.take(query_ids), sizes
                ) ^ fingerprints.take(positions)
                if len(
                    matches := np.flatnonzero(
                        np.bitwise_count(differences) <= self._radius
                    )
                ):
                    query_positions = (
                        np.searchsorted(bounds(sizes), matches, "right") - 1
                    )
                    yield query_ids[query_positions], entries[positions[matches]]


def _split_blocks(fingerprints: np.ndarray) -> Iterator[np.ndarray]:
    return (
        block.astype(np.intp)
        for block in fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
    )
