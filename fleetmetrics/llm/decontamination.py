"""Benchmark decontamination: detect documents that contain benchmark passages.

For each size class of benchmark items, a window slides over each document one word at a time.
Its SimHash is looked up in an index of the items' windows, which returns all entries within a
Hamming radius. Each hit is then verified against the actual words.

An item's windows are no longer than its shortest span that could pass verification, so every
verbatim copy of such a span is found at distance 0. The radius extends the search to edited
copies.

Documents are read once and never shuffled. Tasks fingerprint the benchmark in shards of bounded
size. A single shard is broadcast. Multiple shards stay in the shared directory, which must be
accessible to PyArrow, and each document batch is matched against them sequentially.
"""

import math
import pickle
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.llm.frames import (
    broadcast,
    materialize,
    unique_column_name,
    sanitize_text,
)
from fleetmetrics.llm.simhash import HammingIndex, WindowFingerprints
from fleetmetrics.llm.texts import (
    SPACE,
    code_points_to_string,
    bounds,
    chunk_ranges,
    chunks,
    normalize_code_points,
    batch_slices,
    concat_ranges,
    find_true_runs,
    span_hashes,
)
from fleetmetrics.operators.joins import lookup_join
from fleetmetrics.session import overriding

_MATCHES_TYPE = "array<struct<similarity: double, item_id: long>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"similarity": pa.float64(), "item_id": pa.int64()})
)
# Approximate growth factor between consecutive window size classes.
_SIZE_CLASS_RATIO = 1.25
_WINDOWS_PER_BATCH = 2**15
# A window inside a shared instruction matches every item containing it, so hits are batched too.
_HITS_PER_BATCH = 2**20
_PASSAGE_WORDS_PER_BATCH = 2**19


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str = "matches",
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    shard_words: int = 250_000,
) -> DataFrame:
    """Add ``output_col``, an array of (``similarity``, ``item_id``) matches in descending order.

    Words are lowercased runs of letters and digits. Similarity is the fraction of an item's
    shingle weight found in a ``text`` window of about the item's size, and must be at least
    ``threshold``. Shingles are IDF-weighted, so shared instructions contribute little. An item
    shorter than one shingle matches only a document with exactly the same words. ``shard_words``
    limits the benchmark words a task holds at once, to within one item, without affecting results.

    Rows are matched independently, regardless of id. Null, empty and wordless texts never match,
    on either side. Duplicate items count once, an empty benchmark produces empty arrays, and an
    existing ``output_col`` column is overwritten.
    """

    def build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_words):
            index = _ItemIndex(shard, threshold, shingle_words, radius)
            yield pa.record_batch({"index": [cloudpickle.dumps(index)]})

    items = _normalize_items(benchmark, shingle_words)
    n_shards = math.ceil((items.agg(F.sum("n_words")).first()[0] or 1) / shard_words)
    indexes = (
        _with_idf_weights(items)
        .repartition(n_shards)
        .mapInArrow(build_indexes, "index binary")
    )
    return docs.withColumn(
        output_col,
        F.sort_array(_find_matches(_create_index_reader(indexes)), asc=False),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows matched by ``with_benchmark_matches``, preserving all input columns."""
    matches_col = unique_column_name(docs, "matches")
    annotated_df = with_benchmark_matches(docs, benchmark, matches_col, **options)
    return annotated_df.filter(F.size(matches_col) == 0).drop(matches_col)


class _WordHashes:
    """Concatenated word ``hashes`` for a batch of texts, with per-text offsets in ``bounds``."""

    def __init__(self, texts: pa.Array):
        self._points, offsets = normalize_code_points(texts, _normalize_char)
        self._starts, self._ends = find_true_runs(self._points != SPACE)
        self.hashes = span_hashes(self._points, self._starts, self._ends)
        self.bounds = np.searchsorted(self._starts, offsets)

    def spell(self, start: int, end: int) -> list[str]:
        if start >= end:
            return []
        return code_points_to_string(
            self._points[self._starts[start] : self._ends[end - 1]]
        ).split()


class _ItemIndex:
    """Window fingerprints for a shard of benchmark items, with one Hamming index per size class."""

    def __init__(
        self, items: pa.Table, threshold: float, shingle_words: int, radius: int
    ):
        self._items = items
        self._threshold = threshold
        self._shingle_words = shingle_words
        self._lengths = items["n_words"].to_numpy()
        texts = items["text"].combine_chunks()
        sizes = np.array([self._window_size(item) for item in range(len(items))])
        windows, shingles = defaultdict(list), []
        for rows in chunk_ranges(texts):
            words = _WordHashes(texts[rows])
            item_indices = np.arange(rows.start, rows.stop)
            keys, _ = self._shingle_keys(
                words, item_indices, words.bounds[:-1], words.bounds[1:]
            )
            shingles.append(keys)
            fingerprints = WindowFingerprints(words.hashes, sizes.max())
            for size in np.unique(sizes[rows]).tolist():
                class_items = np.flatnonzero(sizes[rows] == size)
                counts = self._lengths[rows][class_items] - size + 1
                positions, item = concat_ranges(
                    words.bounds[class_items], counts
                ), np.repeat(class_items, counts)
                offsets = positions - words.bounds[item]
                windows[size].append(
                    (fingerprints.of_size(size)[positions], rows.start + item, offsets)
                )
        keys = np.concatenate([*shingles, [np.uint64(2**64 - 1)]])
        weights = np.concatenate([*map(self._shingle_shares, range(len(items))), [0.0]])
        order = np.argsort(keys)
        self._shingles = keys[order]
        self._shares = weights[order]
        self._windows = {
            size: [*map(np.concatenate, zip(*parts))] for size, parts in windows.items()
        }
        self._radius, self._classes = radius, {}

    def matches(self, texts: pa.Array) -> list[list[tuple[float, int]]]:
        if not self._classes:
            # Build the lookup tables lazily, since they are much larger than the fingerprints.
            self._classes = {
                size: (HammingIndex(fingerprints, self._radius), item, offsets)
                for size, (fingerprints, item, offsets) in self._windows.items()
            }
        words = _WordHashes(texts)
        best_scores: list[dict[int, float]] = [{} for _ in range(len(texts))]
        for doc, item, start, end in self._passages(words):
            if best_scores[doc].get(item, 0.0) < 1.0:
                similarity = self._similarity(item, words.spell(start, end))
                if similarity >= best_scores[doc].get(item, self._threshold):
                    best_scores[doc][item] = similarity
        ids = self._items["item_id"]
        return [
            [(score, ids[item].as_py()) for item, score in scores.items()]
            for scores in best_scores
        ]

    def _passages(self, words: _WordHashes) -> Iterator[tuple[int, int, int, int]]:
        """Yield (document, item, start word, end word) for candidates with enough shingle weight.

        Common words cause many false positives, which are pruned here without decoding the words.
        """
        for doc, item, item_start in self._candidates(words):
            lengths = self._lengths[item]
            # Word insertions and deletions can shift a copy's boundaries by up to this much.
            padding = np.ceil((1 - self._threshold) * lengths).astype(np.int64)
            starts = np.maximum(item_start - padding, words.bounds[doc])
            ends = np.minimum(item_start + lengths + padding, words.bounds[doc + 1])
            passages = np.array([doc, item, starts, ends])
            for batch in batch_slices(ends - starts, _PASSAGE_WORDS_PER_BATCH):
                keys, offsets = self._shingle_keys(words, *passages[1:, batch])
                positions = self._shingles.searchsorted(keys)
                weights = self._shares[positions] * (self._shingles[positions] == keys)
                overlap = np.diff(np.append(0.0, np.cumsum(weights))[offsets])
                # Candidates within rounding error of the threshold are left to verification.
                mask = (overlap >= self._threshold - 1e-6) | (
                    lengths[batch] < self._shingle_words
                )
                yield from zip(*passages[:, batch][:, mask].tolist())

    def _shingle_keys(
        self, words: _WordHashes, item: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash of each (item, shingle) pair in the passages, and per-passage offsets."""
        counts = np.maximum(ends - starts - self._shingle_words + 1, 0)
        positions = concat_ranges(starts, counts)
        keys = np.repeat(item.astype(np.uint64), counts)
        for offset in range(self._shingle_words):
            keys = keys * np.uint64(31) + words.hashes[offset:].take(positions)
        return keys, bounds(counts)

    def _candidates(self, words: _WordHashes) -> Iterator[np.ndarray]:
        """Yield SimHash hits as arrays with three rows: document, item and estimated start word."""
        max_size = max(self._classes)
        for batch_start in range(0, len(words.hashes), _WINDOWS_PER_BATCH):
            fingerprints = WindowFingerprints(
                words.hashes[batch_start:][: _WINDOWS_PER_BATCH + max_size], max_size
            )
            hit_buffer = []
            for size, (index, items, offsets) in self._classes.items():
                for window, entry in index.search(
                    fingerprints.of_size(size)[:_WINDOWS_PER_BATCH]
                ):
                    start, item = batch_start + window, items[entry]
                    doc = np.searchsorted(words.bounds, start, "right") - 1
                    is_valid = start + size <= words.bounds[doc + 1]
                    same_length = (
                        words.bounds[doc + 1] - words.bounds[doc] == self._lengths[item]
                    )
                    is_valid &= same_length | (
                        self._lengths[item] >= self._shingle_words
                    )
                    hit_buffer.append(
                        np.array([doc, item, start - offsets[entry]])[:, is_valid]
                    )
                    if sum(hits.shape[1] for hits in hit_buffer) >= _HITS_PER_BATCH:
                        hit_buffer = [_deduplicate_hits(hit_buffer)]
                        if hit_buffer[0].shape[1] >= _HITS_PER_BATCH // 2:
                            yield hit_buffer.pop()
            if hit_buffer:
                yield _deduplicate_hits(hit_buffer)

    def _similarity(self, item: int, window: list[str]) -> float:
        item_shingles = _shingles(
            self._items["text"][item].as_py().split(), self._shingle_words
        )
        weights = self._items["weights"][item].values.to_numpy()
        window_shingles = set(_shingles(window, self._shingle_words))
        return round(
            weights[[s in window_shingles for s in item_shingles]].sum()
            / weights.sum(),
            9,
        )

    def _shingle_shares(self, item: int) -> list[float]:
        """Return the normalized weight of the shingle at each word position in an item."""
        words = self._items["text"][item].as_py().split()
        size = self._shingle_words
        weights = self._items["weights"][item].values.to_numpy()
        norm_weights = dict(zip(_shingles(words, size), weights / weights.sum()))
        return [
            norm_weights[" ".join(words[i : i + size])]
            for i in range(len(words) - size + 1)
        ]

    def _fewest_shingles(self, item: int) -> int:
        """Return the minimum number of an item's shingles needed to reach the threshold."""
        if self._lengths[item] < self._shingle_words:
            return 0
        cum_weights = np.cumsum(
            np.sort(self._items["weights"][item].values.to_numpy())[::-1]
        )
        return (
            int(
                np.searchsorted(
                    np.round(cum_weights / cum_weights[-1], 9), self._threshold
                )
            )
            + 1
        )

    def _window_size(self, item: int) -> int:
        """Return the largest size class that fits in every item span that meets the threshold."""
        min_words = self._fewest_shingles(item) + self._shingle_words - 1
        min_match_length = min(min_words, self._lengths[item])
        size = 1
        while (next_size := math.ceil(size * _SIZE_CLASS_RATIO)) <= min_match_length:
            size = next_size
        return size


def _deduplicate_hits(hit_arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate arrays with one hit per column and drop duplicate hits."""
    hits = np.hstack(hit_arrays)
    hits = hits[:, np.lexsort(hits)]
    return hits[:, np.diff(hits, prepend=-1).any(axis=0)]


def _normalize_char(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "


def _shingles(words: list[str], size: int) -> list[str]:
    """Return distinct shingles in first-seen order. Fewer than ``size`` words form one shingle."""
    starts = range(max(len(words) - size, 0) + 1)
    return list(
        dict.fromkeys(" ".join(words[start : start + size]) for start in starts)
    )


def _normalize_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return normalized ``text``, ``n_words`` and ``shingles`` per distinct item that has words."""

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            words = _WordHashes(chunk["text"])
            word_lists = [
                words.spell(*span) for span in zip(words.bounds, words.bounds[1:])
            ]
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"],
                    "text": [" ".join(item_words) for item_words in word_lists],
                    "n_words": np.diff(words.bounds),
                    "shingles": [
                        _shingles(item_words, shingle_words)
                        for item_words in word_lists
                    ],
                }
            )

    return materialize(
        benchmark.select(F.col("item_id").cast("long"), sanitize_text().alias("text"))
        .distinct()
        .mapInArrow(
            normalize_batches,
            "item_id long, text string, n_words long, shingles array<string>",
        )
        .filter("n_words > 0")
        .withColumn("item", F.monotonically_increasing_id()),
        "benchmark-items",
    )


def _with_idf_weights(items: DataFrame) -> DataFrame:
    """Return the normalized items with the IDF ``weights`` of their shingles."""
    shingles = items.select("item", F.posexplode("shingles").alias("place", "shingle"))
    idf = shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    ordered_weights = F.array_sort(F.collect_list(F.struct("place", "weight")))[
        "weight"
    ]
    weights = (
        lookup_join(shingles, idf, "shingle")
        .groupBy("item")
        .agg(ordered_weights.alias("weights"))
    )
    return items.join(weights, "item").select("item_id", "text", "n_words", "weights")


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_words: int
) -> Iterator[pa.Table]:
    """Split a partition's items into tables of about ``shard_words`` words."""
    buffer, word_count = [], 0
    for chunk in chunks(batches, "text"):
        for item in chunk.to_pylist():
            buffer.append(item)
            word_count += item["n_words"]
            if word_count >= shard_words:
                yield pa.Table.from_pylist(buffer)
                buffer, word_count = [], 0
    if buffer:
        yield pa.Table.from_pylist(buffer)


def _create_index_reader(indexes: DataFrame) -> Callable[[], Iterable[_ItemIndex]]:
    """Materialize the pickled indexes and return a function that tasks use to iterate over them."""
    spark = indexes.sparkSession
    with overriding(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        indexes = materialize(indexes, "benchmark-shards")
    # Hadoop and PyArrow use different URI schemes for S3.
    files = [re.sub("^s3[an]:", "s3:", file) for file in indexes.inputFiles()]
    if len(files) == 1:
        broadcast_indexes = broadcast(
            spark, [pickle.loads(row["index"]) for row in indexes.take(1)]
        )
        return lambda: broadcast_indexes.value

    def read_indexes() -> Iterator[_ItemIndex]:
        for file in files:
            for index in pq.read_table(file, partitioning=None)["index"]:
                yield pickle.loads(index.as_py())

    return read_indexes


def _find_matches(read_indexes: Callable[[], Iterable[_ItemIndex]]) -> Column:
    @F.arrow_udf(_MATCHES_TYPE)
    def benchmark_matches(texts: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for index in read_indexes():
            for rows in chunk_ranges(texts):
                for doc_matches, shard_matches in zip(
                    matches[rows], index.matches(texts[rows])
                ):
                    doc_matches.extend(shard_matches)
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    return benchmark_matches(sanitize_text())
