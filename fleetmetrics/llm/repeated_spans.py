"""Exact substring deduplication across a corpus, using a depth-limited suffix sort.

Suffixes are sorted on their first ``min_bytes`` bytes only, by most-significant-digit (MSD) radix
passes; the groups still tied at that depth are exactly the repeated windows. See ``suffix_sort``
for terminology. The sort has three phases:

1. The first digit of a suffix is its anchor hash. It is shuffled without the text, and most
   suffixes land in singleton buckets. Only the rest are joined back to their bytes.
2. Buckets too large for one task are split by further distributed passes. Each pass skips the bytes
   that a suffix shares with a pivot and uses the first mismatching byte as the digit.
3. All remaining buckets are sorted to the full depth within a task.

Hashes are used only for bucketing. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.llm.frames import ROW_KEY, materialize, row_key
from fleetmetrics.llm.suffix_sort import (
    build_anchored_segments,
    common_prefix_length,
    find_duplicate_suffixes,
)
from fleetmetrics.llm.texts import (
    changes,
    chunks,
    flatten_bytes,
    concat_ranges,
    rebatch_by_key,
)
from fleetmetrics.operators.joins import lookup_join
from fleetmetrics.session import SHUFFLE_PARTITIONS

_SPAN_SCHEMA = "id_hash long, text_hash long, start long, end long"
_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, bucket_rows: int = 1000
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``min_bytes`` substring that occurs elsewhere.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap.
    Matches never cross document boundaries, and all copies are removed. Each output row has
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as (start, end), and the ``kept`` bytes,
    which may end mid-character. ``bucket_rows`` caps the number of segments in a bucket sorted by
    one task and does not affect the result.

    Null text is treated as empty. Every row is a separate document regardless of its ID, so
    duplicate rows count as copies. Empty input returns no rows, and other columns are ignored.
    """
    if min_bytes < 1 or bucket_rows < 1:
        raise ValueError("min_bytes and bucket_rows must be at least 1")
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data")
    texts = docs.select("doc_id", *row_key(), data)
    segments = _materialize_with_row_ids(_find_candidate_segments(texts, min_bytes))
    finished_dfs = []
    while not (
        pivots := materialize(_sample_pivots(segments, bucket_rows), "pivots")
    ).isEmpty():
        joined_df = segments.filter("bucket IS NOT NULL").join(pivots, "bucket", "left")
        split_df = _materialize_with_row_ids(_split_at_pivots(joined_df, min_bytes))
        finished_dfs += [
            segments.filter("bucket IS NULL"),
            split_df.filter("NOT divided"),
        ]
        segments = split_df.filter("divided")
    segments = reduce(DataFrame.unionByName, finished_dfs, segments)
    spans = _find_repeats_by_sorting(segments.filter("bucket IS NOT NULL"), min_bytes)
    return _remove_spans(
        texts, spans.unionByName(segments.filter("bucket IS NULL")[_SPAN_COLUMNS])
    )


def _materialize_with_row_ids(segments: DataFrame) -> DataFrame:
    return materialize(
        segments.withColumn("row", F.monotonically_increasing_id()), "stretches"
    )


def _find_candidate_segments(texts: DataFrame, depth: int) -> DataFrame:
    """Return the segments that share a bucket with another segment, along with their ``data``.

    Here and in later passes, a null bucket marks a range already known to be repeated.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "data"):
            segments = build_anchored_segments(*flatten_bytes(chunk["data"]), depth)
            columns = [
                *chunk.select(ROW_KEY).take(segments.text).columns,
                segments.start,
                segments.end,
            ]
            columns += [
                segments.anchor,
                pa.array(segments.bucket, mask=segments.repeated),
            ]
            yield pa.record_batch(columns, [*_SPAN_COLUMNS, "anchor", "bucket"])

    anchors = texts.drop("doc_id").mapInArrow(
        extract_anchors, f"{_SPAN_SCHEMA}, anchor long, bucket long"
    )
    anchors = materialize(anchors, "anchors")
    shared_buckets = (
        anchors.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    candidates = (
        lookup_join(anchors, shared_buckets, "bucket", how="inner")
        .unionByName(anchors.filter("bucket IS NULL"))
        .groupBy(ROW_KEY)
        .agg(
            F.collect_set(F.struct("start", "end", "anchor", "bucket")).alias("wanted")
        )
    )
    segment_bytes = F.expr(
        "IF(bucket IS NULL, X'', substring(data, int(start) + 1, int(end - start)))"
    )
    return (
        lookup_join(texts, candidates, *ROW_KEY, how="inner")
        .select(*ROW_KEY, "data", F.inline("wanted"))
        .withColumns({"data": segment_bytes, "divided": F.lit(False)})
    )


def _sample_pivots(segments: DataFrame, bucket_rows: int) -> DataFrame:
    """Sample one random segment from each oversized bucket to use as its pivot."""
    sampled_row_id = F.min(F.struct(F.xxhash64("row"), "row"))["row"].alias("row")
    sampled_df = (
        segments.filter("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(F.count("*").alias("size"), sampled_row_id)
        .filter(F.col("size") > bucket_rows)
    )
    pivot = F.struct(*ROW_KEY, "start", "anchor", "data", "row").alias("pivot")
    return segments.join(materialize(sampled_df.select("row"), "drawn"), "row").select(
        "bucket", pivot
    )


def _split_at_pivots(segments: DataFrame, depth: int) -> DataFrame:
    """Run one radix pass over the buckets that have a ``pivot``. Other buckets pass through."""
    column_names = [*_SPAN_COLUMNS, "anchor", "bucket", "digit"]
    schema = pa.schema({**dict.fromkeys(column_names, pa.int64()), "data": pa.binary()})

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.filter(batch["pivot"].is_null())
            yield passthrough.append_column(
                "digit", pa.nulls(len(passthrough), pa.int64())
            ).select(schema.names)
            rows_to_split = batch.filter(batch["pivot"].is_valid()).to_pylist()
            parts = [
                part
                for row in rows_to_split
                for part in _parts(row, row["pivot"], depth)
            ]
            yield pa.RecordBatch.from_pylist(parts, schema)

    is_split = F.col("digit").isNotNull()
    bucket = F.when(is_split, F.xxhash64("bucket", "digit")).otherwise(F.col("bucket"))
    return (
        segments.mapInArrow(
            split_segments,
            f"{_SPAN_SCHEMA}, anchor long, bucket long, digit long, data binary",
        )
        .withColumns({"bucket": bucket, "divided": is_split})
        .drop("digit")
    )


def _parts(segment: dict, pivot: dict, depth: int) -> Iterator[dict]:
    """Split a segment's windows by their first mismatch with the pivot, outward from the anchor.

    Windows with no mismatch are emitted as repeated, along with the pivot's matching windows.
    The pivot's own row needs no further processing and yields nothing.
    """
    if segment["row"] == pivot["row"]:
        return
    data, start = segment["data"], segment["start"]
    anchor_pos = segment["anchor"] - start
    pivot_anchor_pos = pivot["anchor"] - pivot["start"]
    left_len = common_prefix_length(
        data[:anchor_pos][::-1], pivot["data"][:pivot_anchor_pos][::-1]
    )
    right_len = common_prefix_length(
        data[anchor_pos:], pivot["data"][pivot_anchor_pos:]
    )
    if left_len + right_len >= depth:
        for row in (segment, pivot):
            span = {"start": row["anchor"] - left_len, "end": row["anchor"] + right_len}
            yield {**row, **span, "bucket": None, "data": b""}
    left_mismatch = anchor_pos - left_len - 1
    right_mismatch = anchor_pos + right_len
    for mismatch, part_start, part_end in (
        (left_mismatch, 0, min(left_mismatch + depth, len(data))),
        (right_mismatch, max(left_mismatch + 1, right_mismatch + 1 - depth), len(data)),
    ):
        if part_end - part_start >= depth:
            span = {
                "start": start + part_start,
                "end": start + part_end,
                "data": data[part_start:part_end],
            }
            yield {
                **segment,
                **span,
                "digit": (mismatch - anchor_pos) * 256 + data[mismatch],
            }


def _find_repeats_by_sorting(segments: DataFrame, depth: int) -> DataFrame:
    """Sort each bucket to the full depth and return the byte ranges of repeated windows."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(chunks(batches, "data"), "bucket"):
            yield from _repeated_ranges(batch, depth).to_batches()

    return (
        segments.select(*_SPAN_COLUMNS, "anchor", "bucket", "data")
        .repartition(int(segments.sparkSession.conf.get(SHUFFLE_PARTITIONS)), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(sort_buckets, _SPAN_SCHEMA)
    )


def _repeated_ranges(batch: pa.RecordBatch, depth: int) -> pa.Table:
    # Identical segments are repeated in full, so only one copy needs to be sorted.
    content_ids = pc.dictionary_encode(batch["data"]).indices.to_numpy()
    _, first_indices, copy_counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    duplicates, batch = batch.filter(copy_counts[content_ids] > 1).select(
        _SPAN_COLUMNS
    ), batch.take(first_indices)

    data, offsets = flatten_bytes(batch["data"])
    start, anchor, bucket = (
        batch[name].to_numpy() for name in ("start", "anchor", "bucket")
    )
    window_counts = np.diff(offsets) - depth + 1
    suffixes = concat_ranges(offsets[:-1], window_counts)
    # The first digit combines the anchor with its offset from the start of the suffix.
    anchor_keys = np.cumsum(changes(bucket)) * depth + offsets[:-1] + anchor - start
    repeats = np.sort(
        find_duplicate_suffixes(
            data, suffixes, np.repeat(anchor_keys, window_counts) - suffixes, depth
        )
    )

    segment_ids = np.searchsorted(offsets, repeats, "right") - 1
    run_starts = np.flatnonzero(
        changes(repeats - np.arange(len(repeats))) | changes(segment_ids)
    )
    segment_ids = segment_ids[run_starts]
    run_lengths = np.diff(run_starts, append=len(repeats))
    span_starts = start[segment_ids] + repeats[run_starts] - offsets[segment_ids]
    columns = [
        *batch.select(ROW_KEY).take(segment_ids).columns,
        span_starts,
        span_starts + run_lengths - 1 + depth,
    ]
    return pa.Table.from_batches(
        [duplicates, pa.record_batch(columns, schema=duplicates.schema)]
    )


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ``spans`` and remove them from the text."""
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "data", 2**20):
            results = map(
                _merge_and_remove_spans,
                chunk["data"].to_pylist(),
                chunk["spans"].to_pylist(),
            )
            merged_spans, remaining_bytes = zip(*results)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": pc.binary_length(chunk["data"]).cast(pa.int64()),
                    "spans": pa.array(merged_spans, span_type),
                    "kept": pa.array(remaining_bytes, pa.binary()),
                }
            )

    spans_by_text = spans.groupBy(ROW_KEY).agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    return (
        lookup_join(texts, spans_by_text, *ROW_KEY)
        .select(F.col("doc_id").cast("long"), "data", "spans")
        .mapInArrow(
            remove_from_batches,
            "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        )
    )


def _merge_and_remove_spans(
    data: bytes, spans: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans or ()):
        if merged and start <= merged[-1][1]:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    boundaries = [0, *(offset for span in merged for offset in span), len(data)]
    return merged, b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
