"""Task-local suffix anchoring and sorting, used to find repeated windows.

A *window* is the first ``depth`` bytes of a suffix. Its *anchor* is its minimizer: the fixed-length
substring with the smallest hash. Equal windows therefore have the same anchor at the same offset.
Consecutive suffixes that share an anchor form a *segment*, whose bytes are stored only once.
"""

from typing import NamedTuple

import numpy as np

from fleetmetrics.llm.texts import changes, concat_ranges, find_true_runs, span_hashes

_DIGIT_BYTES = 8
_BYTES_PER_BATCH = 2**17


class Segments(NamedTuple):
    """Byte ranges within texts. Anchor and bucket do not apply to ranges flagged ``repeated``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    bucket: np.ndarray
    repeated: np.ndarray


def build_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> Segments:
    """Group the suffixes that have a full window into segments, bucketed by anchor hash.

    Periodic text produces runs of identical segments, of which only the first needs sorting.
    The whole run is also returned as a single range flagged as repeated.
    """
    results = [np.zeros((5, 0), np.int64)]
    for batch_start in range(0, len(data) - depth + 1, _BYTES_PER_BATCH):
        batch = data[batch_start : batch_start + _BYTES_PER_BATCH + depth - 1]
        segments = _split_into_segments(
            batch, np.clip(offsets - batch_start, 0, len(batch)), depth
        )
        results.append(
            segments + [[0], [batch_start], [batch_start], [batch_start], [0]]
        )
    text_ids, start, end, anchor, bucket = np.hstack(results)
    keep_mask = np.ones(len(text_ids), bool)
    repeated = np.zeros(len(text_ids), bool)
    for second, stop in zip(
        *find_true_runs(~(changes(text_ids) | changes(bucket) | changes(end - start)))
    ):
        run = data[start[second - 1] : end[stop - 1]]
        period = start[second] - start[second - 1]
        if np.array_equal(run[period:], run[:-period]):
            start[second], end[second], repeated[second] = (
                start[second - 1],
                end[stop - 1],
                True,
            )
            keep_mask[second + 1 : stop] = False
    relative_positions = (
        position - offsets[text_ids] for position in (start, end, anchor)
    )
    return Segments(
        *(
            column[keep_mask]
            for column in (text_ids, *relative_positions, bucket, repeated)
        )
    )


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``suffixes`` whose first ``depth`` bytes match another suffix in the same group.

    Uses a most-significant-digit radix sort that stops at ``depth``. Each pass sorts the groups
    by their next eight bytes and splits them where those bytes differ. Suffixes in singleton
    groups are unique and are dropped; the remaining groups are the repeated windows.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digit_at = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    order = np.argsort(groups)
    suffixes, is_group_start = _drop_singletons(suffixes[order], changes(groups[order]))
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_at[offset:].take(suffixes)
        if (excess_bytes := offset + _DIGIT_BYTES - depth) > 0:
            digits >>= np.uint64(8 * excess_bytes)
        mismatches = np.flatnonzero(changes(digits) > is_group_start)
        if len(mismatches):
            boundaries = np.append(np.flatnonzero(is_group_start), len(is_group_start))
            groups_to_split = np.unique(
                np.searchsorted(boundaries, mismatches, "right") - 1
            )
            sizes = boundaries[groups_to_split + 1] - boundaries[groups_to_split]
            members = concat_ranges(boundaries[groups_to_split], sizes)
            sorted_members = members[
                np.lexsort((digits[members], np.repeat(groups_to_split, sizes)))
            ]
            suffixes[members] = suffixes[sorted_members]
            is_group_start[members] |= changes(digits[sorted_members])
            suffixes, is_group_start = _drop_singletons(suffixes, is_group_start)
    return suffixes


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length], "big") ^ int.from_bytes(b[:length], "big")
    return length - (difference.bit_length() + 7) // 8


def _drop_singletons(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~(is_group_start & np.append(is_group_start[1:], True))
    return suffixes[keep_mask], is_group_start[keep_mask]


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Return a five-row array of each segment's text index, start, end, anchor and bucket."""
    anchor_bytes = max(1, depth // 4)
    hashes = span_hashes(data, slice(0, -anchor_bytes), slice(anchor_bytes, None))
    # Store the position in the low bits so that ties resolve to the leftmost substring.
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    num_covered = 1
    num_candidates = depth - anchor_bytes + 1
    while step := min(num_covered, num_candidates - num_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step
    start_limits = np.maximum(offsets[1:] - depth + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate([np.flatnonzero(changes(minimizers)), offsets, start_limits])
    )
    text_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[text_ids]
    start = boundaries[:-1][in_bounds]
    stop = boundaries[1:][in_bounds]
    anchor = minimizers[start].astype(np.uint32).astype(np.int64)
    return np.array(
        [
            text_ids[in_bounds],
            start,
            stop - 1 + depth,
            anchor,
            hashes[anchor].view(np.int64),
        ]
    )
