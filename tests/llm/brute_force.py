"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations


def remove_repeated_windows(
    texts: list[str | None], window_size: int
) -> list[tuple[bytes, int]]:
    """Return each text with duplicate byte windows removed, and its number of removed spans."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if window_counts[data[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((deduplicated, len(re.findall(b"\1+", duplicate_mask))))
    return results


def shingle_set(text: str | None, size: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def jaccard_components(
    texts: list[str | None], threshold_pct: int = 80, shingle_size: int = 5
) -> list[int]:
    """Label each text with the lowest index in its Jaccard-similarity connected component."""
    shingles = [shingle_set(text, shingle_size) for text in texts]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
