"""Store a corpus as binary token ID files with Elias-Fano encoded document offsets.

A dataset is a directory of shard files and a Parquet ``manifest`` that records their order. Each
shard contains the following sections, all little-endian:

1. a header: the magic bytes ``EFTOKENS``, bytes per token ID, token count and minimum ``doc_id``;
2. the concatenated token IDs of its documents, which a trainer can memory-map directly;
3. the Elias-Fano encoded document offsets into that array, about 12 bits per 1,000-token
   document compared with 64 for a plain offset table;
4. the Elias-Fano encoded non-null ``doc_id`` values, relative to the minimum.

Each task attempt writes uniquely named files, and Spark commits the manifest rows of only one
attempt. Orphaned files from a lost executor are therefore never read.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm.elias_fano import EliasFano, encode
from fleetmetrics.llm.frames import broadcast, materialize, sanitize_text
from fleetmetrics.llm.texts import to_binary_array, bounds, chunks
from fleetmetrics.llm.tokens import CHUNK_BYTES, Encoder
from fleetmetrics.operators.running import running_in_blocks
from fleetmetrics.session import SHUFFLE_PARTITIONS
from fleetmetrics.sources import storage

_MAGIC = b"EFTOKENS"
_HEADER = "<8sQQq"
_MANIFEST = "manifest"
# A shard ID is the partition ID followed by this many bits for its index within the partition.
_POSITION_BITS = 24
_TASKS_PER_BLOCK_BITS = 10
# Hadoop URI schemes that have a different name in PyArrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Shard:
    """Reader for a single shard file, backed by bytes or a memory map."""

    def __init__(self, buffer: bytes | pa.Buffer):
        view = memoryview(buffer)
        magic, bytes_per_id, n_tokens, self._least_doc_id = struct.unpack_from(
            _HEADER, view
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        view = view[struct.calcsize(_HEADER) :]
        self.ids = np.frombuffer(view, f"<u{bytes_per_id}", n_tokens)
        self.boundaries = EliasFano(view[self.ids.nbytes :])
        self._doc_ids = EliasFano(view[self.ids.nbytes + self.boundaries.n_bytes :])

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return one document's token IDs without decoding the other offsets."""
        start, end = self.boundaries.take([index, index + 1])
        return self.ids[start:end]

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of each document."""
        relative_ids = self._doc_ids.take(np.arange(len(self._doc_ids))).view(np.int64)
        null_ids = pa.nulls(len(self) - len(relative_ids), pa.int64())
        return pa.concat_arrays([pa.array(relative_ids + self._least_doc_id), null_ids])


def write_token_files(
    docs: DataFrame, dataset_dir: str, encoder: Encoder, shard_tokens: int = 2**23
) -> None:
    """Tokenize each ``text`` and write a dataset to a new directory in ascending ``doc_id`` order.

    Null text is treated as empty and yields only the end token. Each row is one document: rows
    with the same ID are ordered by text hash, and null IDs sort last. Documents are never split;
    a shard is closed soon after reaching ``shard_tokens`` tokens. Empty input produces an empty
    manifest. Other columns are ignored. Every task needs PyArrow access to ``dataset_dir``.
    """
    spark = docs.sparkSession
    if storage.exists(spark, dataset_dir):
        raise FileExistsError(f"{dataset_dir} exists already")
    dataset_dir = storage.qualify_path(spark, dataset_dir)
    encoder_bc = broadcast(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for index, shard_chunks in enumerate(
            _fill_shards(batches, encoder_bc.value, shard_tokens)
        ):
            file_name = f"shard-{partition_id:06}-{index:04}-{uuid.uuid4().hex}.bin"
            counts = _write_shard(dataset_dir, file_name, shard_chunks)
            shard_id = partition_id << _POSITION_BITS | index
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "file": file_name, **counts}]
            )

    # The last key only reduces skew from identical rows, whose relative order does not matter.
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "origin"]
    shard_metadata = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition, "shard long, file string, n_documents long, n_tokens long"
        )
    )
    manifest = running_in_blocks(
        materialize(shard_metadata, "token-shards"),
        [],
        "shard",
        F.shiftright("shard", _POSITION_BITS + _TASKS_PER_BLOCK_BITS),
        {"end": (F.sum, "n_tokens")},
        besides=[
            F.min("file").alias("file"),
            F.min("n_documents").alias("n_documents"),
        ],
    )
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    manifest.select("file", start, "n_documents", "n_tokens").write.parquet(
        storage.join_path(dataset_dir, _MANIFEST)
    )


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all preceding documents, and ``ids`` contains the
    document's token IDs as little-endian unsigned 32-bit integers.
    """
    dataset_dir = storage.qualify_path(spark, dataset_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            file_system, path = _resolve_path(dataset_dir)
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                shard = Shard(file.read_buffer())
            offsets = shard.boundaries.take(np.arange(len(shard) + 1)).astype(np.int64)
            documents = {
                "doc_id": shard.doc_ids(),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(shard.ids.astype("<u4"), offsets),
            }
            yield from chunks([pa.record_batch(documents)], "ids", CHUNK_BYTES)

    return (
        spark.read.parquet(storage.join_path(dataset_dir, _MANIFEST))
        .repartition(int(spark.conf.get(SHUFFLE_PARTITIONS)), "start")
        .mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _fill_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[list[tuple]]:
    """Yield a list of (doc IDs, token IDs, document lengths) chunks for each shard."""
    shard_chunks, buffered_tokens = [], 0
    for chunk in chunks(batches, "text", min(CHUNK_BYTES, shard_tokens)):
        token_ids, offsets = encoder.encode(chunk["text"])
        shard_chunks.append((chunk["doc_id"], token_ids, np.diff(offsets)))
        buffered_tokens += len(token_ids)
        if buffered_tokens >= shard_tokens:
            yield shard_chunks
            shard_chunks, buffered_tokens = [], 0
    if shard_chunks:
        yield shard_chunks


def _write_shard(
    dataset_dir: str, file_name: str, shard_chunks: list[tuple]
) -> dict[str, int]:
    doc_ids, tokens, lengths = zip(*shard_chunks)
    non_null_ids = pa.concat_arrays(doc_ids).drop_null().to_numpy()
    min_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    offsets = bounds(np.concatenate(lengths))
    file_system, path = _resolve_path(dataset_dir)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        file.write(
            struct.pack(_HEADER, _MAGIC, tokens[0].itemsize, offsets[-1], min_id)
        )
        for section in (
            *tokens,
            encode(offsets),
            encode((non_null_ids - min_id).view(np.uint64)),
        ):
            file.write(section)
    return {"n_documents": len(offsets) - 1, "n_tokens": int(offsets[-1])}


def _resolve_path(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Convert a qualified Hadoop path (not URI-escaped) to a PyArrow file system and path."""
    scheme, path = hadoop_path.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"
    )
