"""Task-local helpers for processing Arrow text batches as flat NumPy arrays.

Texts are processed in chunks, so memory use scales with the larger of one chunk and one text.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
_CHUNK_BYTES = 2**17
_DELETED = 2**32 - 1
_HASH_BASE = 0x9E3779B97F4A7C15


def chunk_ranges(values: pa.Array, max_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices over non-null strings or binaries, each up to ``max_bytes`` or one value."""
    return batch_slices(pc.binary_length(values).to_numpy(), max_bytes)


def batch_slices(sizes: np.ndarray, max_total: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``sizes``, each totalling <= ``max_total`` or one item."""
    offsets = bounds(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_total, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks based on the byte size of ``column``."""
    for batch in batches:
        for row_slice in chunk_ranges(batch[column], max_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input already sorted by an integer ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or pending and pending[0][key][0].as_py() != keys[-1]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def map_chunks(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``function`` to each chunk of ``texts`` and concatenate the results."""
    return pa.concat_arrays(
        [function(texts[row_slice]) for row_slice in chunk_ranges(texts)]
    )


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: the start of each run, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the offsets of consecutive runs."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of non-null strings or binaries."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Pad each text with a space on both sides so that words in adjacent texts do not merge."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    return pc.binary_join_element_wise(space, texts, space, separator)


def normalize_code_points(
    texts: pa.Array, normalize_char: Callable[[str], str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalized code points of the space-padded texts, and text offsets.

    ``normalize_char`` maps a character to its replacement, or to "" to delete it.
    """
    texts = pad_with_spaces(texts)
    code_points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = bounds(pc.utf8_length(texts).to_numpy())
    lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup):
        lookup[code_point] = (
            ord(replacement)
            if (replacement := normalize_char(chr(code_point)))
            else _DELETED
        )
    code_points = lookup.take(code_points)
    deleted = np.flatnonzero(code_points == _DELETED)
    return np.delete(code_points, deleted), offsets - np.searchsorted(deleted, offsets)


def code_points_to_string(code_points: np.ndarray) -> str:
    """Decode an array of Unicode code points into a string."""
    return code_points.astype("<u4", copy=False).tobytes().decode("utf-32-le")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each span of unsigned symbols."""
    powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols + np.uint64(1)) * powers[:-1], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_HASH_BASE, -len(symbols), 2**64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts] * inverse_power
    )
