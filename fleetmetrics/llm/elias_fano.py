"""Elias-Fano encoding for non-decreasing sequences of unsigned integers.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of every value are
stored verbatim. The high part of value ``i`` is the number of zeros before the ``i``-th set bit of
a bit vector, so decoding it is a *select* on that vector (Vigna, "Quasi-succinct indices", 2013).
"""

import struct

import numpy as np

from fleetmetrics.llm.texts import changes

# Header fields: value count, low bits per value and length of the high-bits vector.
_HEADER = "<III"
# Sampling interval of the select index, in set bits.
_ONES_PER_SAMPLE = 256


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2**30 non-decreasing values as header, samples, high bits and low bits."""
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("Elias-Fano values must not decrease")
    count = len(values)
    width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
    set_bits = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high = np.zeros(set_bits[-1] + 1 if count else 0, bool)
    high[set_bits] = True
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    sections = (
        set_bits[::_ONES_PER_SAMPLE].astype("<u4"),
        np.packbits(high),
        np.packbits(low > 0),
    )
    return struct.pack(_HEADER, count, width, len(high)) + b"".join(
        s.tobytes() for s in sections
    )


class EliasFano:
    """Random-access reader for the sequence encoded in the first ``n_bytes`` of ``buffer``."""

    def __init__(self, buffer: bytes | memoryview):
        self._count, self._width, self._high_bits = struct.unpack_from(_HEADER, buffer)
        samples_offset = struct.calcsize(_HEADER)
        high_offset = samples_offset + 4 * -(-self._count // _ONES_PER_SAMPLE)
        low_offset = high_offset + -(-self._high_bits // 8)
        self.n_bytes = low_offset + -(-self._count * self._width // 8)
        data = np.frombuffer(buffer, np.uint8, self.n_bytes)
        self._samples = data[samples_offset:high_offset].view("<u4")
        self._high = data[high_offset:low_offset]
        self._low = data[low_offset:]

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at ``indices``, reading only the blocks that contain them."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"the sequence has {self._count} values")
        bit_offsets = indices[:, None] * self._width + np.arange(self._width)
        bits = ((self._low[bit_offsets >> 3] >> (7 - (bit_offsets & 7))) & 1).astype(
            np.uint64
        )
        low = (bits << np.arange(self._width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        high = (self._select(indices) - indices).astype(np.uint64)
        return (high << np.uint64(self._width)) | low

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Return the positions of the requested set bits, scanning from the preceding sample."""
        samples, local_ranks = np.divmod(indices, _ONES_PER_SAMPLE)
        positions = np.empty(len(indices), np.int64)
        boundaries = [*np.flatnonzero(changes(samples)), len(indices)]
        for start, end in zip(boundaries, boundaries[1:]):
            start_bit, end_bit, *_ = [
                *self._samples[samples[start] :][:2].tolist(),
                self._high_bits,
            ]
            bits = np.unpackbits(self._high[start_bit // 8 : end_bit // 8 + 1])[
                start_bit % 8 :
            ]
            positions[start:end] = (
                start_bit + np.flatnonzero(bits)[local_ranks[start:end]]
            )
        return positions
