"""Pack lexically similar documents together into training sequences.

Term statistics are computed over the whole corpus. Documents are then sharded by their top TF-IDF
terms to co-locate related ones (selective search), and each shard builds a BM25 inverted index.
A seed document starts a sequence and queries its shard; unused documents then fill the sequence
in descending score order. A document that overflows is split and its remainder seeds the next
sequence, so only the last sequence of a shard can be partially filled.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.llm.bm25 import (
    InvertedIndex,
    CorpusStatistics,
    compute_idf,
    top_tfidf_terms,
    count_terms,
)
from fleetmetrics.llm.frames import broadcast, materialize, sanitize_text
from fleetmetrics.llm.texts import (
    to_binary_array,
    bounds,
    changes,
    chunks,
    flatten_bytes,
    concat_ranges,
    rebatch_by_key,
)
from fleetmetrics.llm.tokens import CHUNK_BYTES, Encoder
from fleetmetrics.operators.running import running_in_blocks
from fleetmetrics.session import SHUFFLE_PARTITIONS

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)
# Each document counts as at least this many tokens, which caps the number of documents per shard.
_MIN_DOC_LOAD = 256
_SORT_KEY_TERMS = 4


def pack_by_retrieval(
    docs: DataFrame,
    encoder: Encoder,
    window: int = 2048,
    shard_tokens: int = 2**21,
    query_terms: int = 32,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most ``window`` tokens.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its token ``ids`` as little-endian uint32, and an ``offset`` in sequence
    ``sequence_id``. Sequence ids are unique but not consecutive. Each index shard holds about
    ``shard_tokens`` tokens, and each query uses the seed document's top ``query_terms`` terms.

    Every row is packed exactly once, including duplicates and rows with a null ``doc_id``. Null
    text is treated as empty and encodes to just the end token; long texts span consecutive
    sequences. Score ties are broken by the smallest ``doc_id``. Empty input produces no pieces,
    and other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spark, dtype = docs.sparkSession, encoder.dtype
    encoded_df = materialize(_encode_documents(docs, encoder), "token-ids")
    stats_bc = broadcast(spark, _compute_corpus_statistics(encoded_df, encoder))

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rebatch_by_shard(batches):
            data, offsets = flatten_bytes(shard["ids"])
            ids = data.view(dtype)
            offsets = offsets // dtype.itemsize
            doc_lengths = np.diff(offsets)
            index = InvertedIndex(ids, offsets, stats_bc.value)
            placements = np.array(
                list(_fill_windows(index, doc_lengths.tolist(), window, query_terms))
            )
            doc_idx, start, length, position = np.ascontiguousarray(placements.T)
            piece_ids = ids.take(
                concat_ranges(offsets[doc_idx] + start, length)
            ).astype("<u4")
            pieces = {
                "doc_id": shard["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "ids": to_binary_array(piece_ids, bounds(length)),
                "doc_tokens": doc_lengths[doc_idx],
                "sequence_id": (shard["shard"][0].as_py() << 32) + position // window,
                "offset": position % window,
            }
            yield from chunks([pa.record_batch(pieces)], "ids", CHUNK_BYTES)

    return (
        _assign_shards(encoded_df, dtype, stats_bc, shard_tokens)
        .repartitionById(int(spark.conf.get(SHUFFLE_PARTITIONS)), "shard")
        .sortWithinPartitions("shard", F.asc_nulls_last("doc_id"), "ids")
        .mapInArrow(pack_shards, _PIECES_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens`` and binary ``ids``.

    Sequences are padded to ``window`` tokens unless their length is a power of two.
    """
    ordered_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            ordered_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        ).alias("ids"),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padding = F.lit(pad_id.to_bytes(4, "little"))
    return sequences.withColumn(
        "ids", F.rpad("ids", (4 * padded_length).cast("int"), padding)
    )


def _fill_windows(
    index: InvertedIndex, doc_lengths: list[int], window: int, query_terms: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (document index, start, length, position in the shard's token stream) per piece."""
    is_packed = np.zeros(index.size, bool)
    position, doc_idx = 0, 0
    for _ in range(index.size):
        is_packed[doc_idx] = True
        start, is_seed = 0, False
        while start < doc_lengths[doc_idx]:
            is_seed = position % window == 0
            length = min(doc_lengths[doc_idx] - start, window - position % window)
            yield doc_idx, start, length, position
            start = start + length
            position = position + length
        if is_seed:
            scores = np.where(is_packed, -1.0, index.scores(doc_idx, query_terms))
        doc_idx = int(scores.argmax())
        scores[doc_idx] = -1.0


def _encode_documents(docs: DataFrame, encoder: Encoder) -> DataFrame:
    encoder_bc = broadcast(docs.sparkSession, encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", CHUNK_BYTES):
            ids, offsets = encoder_bc.value.encode(chunk["text"])
            columns = [chunk["doc_id"], np.diff(offsets), to_binary_array(ids, offsets)]
            yield pa.record_batch(columns, ["doc_id", "doc_tokens", "ids"])

    return (
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .mapInArrow(encode_batches, "doc_id long, doc_tokens long, ids binary")
        .withColumn("row", F.monotonically_increasing_id())
    )


def _compute_corpus_statistics(
    encoded_df: DataFrame, encoder: Encoder
) -> CorpusStatistics:
    dtype = encoder.dtype
    vocabulary_size = encoder.vocabulary_size

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocabulary_size, np.int64)
        for chunk in chunks(batches, "ids"):
            data, offsets = flatten_bytes(chunk["ids"])
            terms = count_terms(data.view(dtype), offsets // dtype.itemsize).term
            doc_freqs += np.bincount(terms, minlength=vocabulary_size)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    doc_freq_table = (
        encoded_df.select("ids")
        .mapInArrow(count_doc_freqs, "term long, holders long")
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(vocabulary_size)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["holders"].to_numpy()
    n_documents, mean_length = encoded_df.agg(F.count("*"), F.avg("doc_tokens")).first()
    return CorpusStatistics(compute_idf(doc_freqs, n_documents), mean_length)


def _build_sort_keys(
    chunk: pa.RecordBatch, dtype: np.dtype, stats: CorpusStatistics
) -> pa.Array:
    """Build a binary sort key per document from its top TF-IDF terms, then its ``row`` id."""
    data, offsets = flatten_bytes(chunk["ids"])
    counts = count_terms(data.view(dtype), offsets // dtype.itemsize)
    terms = top_tfidf_terms(counts, stats, _SORT_KEY_TERMS)
    sort_keys = np.column_stack(
        [terms, *np.divmod(chunk["row"].to_numpy(), 2**32)]
    ).astype(">u4")
    return to_binary_array(
        sort_keys.ravel(), np.arange(len(chunk) + 1) * sort_keys.shape[1]
    )


def _assign_shards(
    encoded_df: DataFrame, dtype: np.dtype, stats_bc: Broadcast, shard_tokens: int
) -> DataFrame:
    """Range-partition documents by sort key into shards of about ``shard_tokens`` tokens."""

    def compute_loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "ids"):
            load = np.maximum(chunk["doc_tokens"].to_numpy(), _MIN_DOC_LOAD)
            yield pa.record_batch(
                {"route": _build_sort_keys(chunk, dtype, stats_bc.value), "load": load}
            )

    loads = materialize(
        encoded_df.mapInArrow(compute_loads, "route binary, load long"), "routes"
    )
    first_term = F.substring("route", 1, 4)
    aggregations = {"before": (F.sum, "load")}
    cumulative_loads = running_in_blocks(
        loads, [], "route", first_term, aggregations, inclusive=False
    )
    # Only one sort key per shard is collected to the driver and broadcast.
    shard_starts = cumulative_loads.groupBy(
        F.floor(F.zeroifnull("before") / shard_tokens)
    ).agg(F.min("route"))
    boundaries_bc = broadcast(
        encoded_df.sparkSession, sorted(bytes(key) for _, key in shard_starts.collect())
    )

    def add_shard_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "ids"):
            sort_keys = _build_sort_keys(chunk, dtype, stats_bc.value).to_pylist()
            shard_ids = pa.array(
                [bisect_right(boundaries_bc.value, key) - 1 for key in sort_keys],
                pa.int32(),
            )
            yield chunk.select(["doc_id", "ids"]).add_column(0, "shard", shard_ids)

    return encoded_df.mapInArrow(add_shard_ids, "shard int, doc_id long, ids binary")


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by ``shard`` into one batch per shard."""
    for batch in rebatch_by_key(batches, "shard"):
        boundaries = [*np.flatnonzero(changes(batch["shard"].to_numpy())), len(batch)]
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))
