"""Store token ids as length-delimited binary records, with an index for random access.

A folder contains shards and a Parquet ``manifest`` that lists them. All numbers are little-endian.

- ``<shard>.records``: one frame per document, containing the payload length (8 bytes), the masked
  CRC-32 of that length (4), the payload, and its masked CRC-32 (4). The payload is ``doc_id`` (8),
  a flag set to 1 if ``doc_id`` is null (1), and the token ids (``id_bytes`` each).
- ``<shard>.index``: the byte offset and token offset within the shard (8 each) of every record,
  plus a final entry for the end of the shard.

Each task attempt writes uniquely named shards, and only those that Spark commits to the manifest
are read. Failed or retried tasks therefore cannot produce partial or duplicate records.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtide import files
from claimtide.llm import arrays
from claimtide.llm.corpus import KEY, checkpoint, select_with_key, text_or_empty
from claimtide.llm.encoder import Encoder, encoder_for, broadcast_tokenizer
from claimtide.llm.tasks import BATCH_BYTES, Columns, map_partitions

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_OWNER = struct.Struct("<q?")
# The standard CRC masking constant.
_MASK_DELTA = 0xA282EAD8
_SHARD_SCHEMA = "shard string, n_records bigint, n_tokens bigint, id_bytes int"


class CorruptRecord(ValueError):
    """Raised when a record's length or payload fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32, rotated and offset because a plain CRC over embedded CRCs is weak."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def encode_record(payload: bytes) -> bytes:
    """Frame ``payload`` as a record with a length prefix and checksums."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def decode_record(record: bytes) -> bytes:
    """Validate a record's length and both checksums, and return its payload."""
    payload = record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    if encode_record(payload) != record:
        raise CorruptRecord("a record does not agree with its length or checksums")
    return payload


def write_token_records(
    documents: DataFrame,
    folder: str,
    tokenizer: str | Path,
    end_id: int = 0,
    shard_bytes: int = 256 << 20,
) -> None:
    """Encode every row, append ``end_id``, and write the records in ascending ``doc_id`` order.

    ``folder`` must be accessible to all executors and must not already contain a manifest. A null
    or empty text produces a record with only ``end_id``, and duplicate rows are all written. A
    shard is closed once it reaches ``shard_bytes``.
    """
    spark = documents.sparkSession
    folder = files.qualified(spark, str(folder))
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token records")
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = encoder_for(tokenizer_broadcast.value)
        id_bytes = 2 if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        records = (
            item
            for batch in batches
            for item in _iter_records(batch, encoder, end_id, id_bytes)
        )
        for shard_index, first_record in enumerate(records):
            name = f"{TaskContext.get().partitionId():07d}-{shard_index:06d}-{uuid4().hex[:12]}"
            counts = _write_shard(
                f"{folder}/{name}", chain([first_record], records), shard_bytes
            )
            yield [name], *([count] for count in counts), [id_bytes]

    # Break ties on the source partition id so heavily duplicated rows are spread across tasks.
    keyed_df = select_with_key(
        documents, F.spark_partition_id().alias("origin"), "doc_id", text_or_empty()
    )
    sorted_df = keyed_df.repartitionByRange(*KEY, "origin").sortWithinPartitions(KEY)
    shards = map_partitions(
        sorted_df.select("doc_id", "text"), write_partition, _SHARD_SCHEMA
    )
    # The running sum covers only one row per shard. Shard names sort in document order.
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    checkpoint(shards, "shards").withColumn("start", token_offset).write.parquet(
        f"{folder}/manifest"
    )


def read_token_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each record's ``doc_id``, ``start`` (its global token offset) and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of unsigned 32-bit integers. If
    ``shuffle_seed`` is set, shards and their records are read in a reproducible random order.
    Raises ``CorruptRecord`` if a record fails validation.
    """
    folder = files.qualified(spark, str(folder))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            seed = None if shuffle_seed is None else [shuffle_seed, shard["start"]]
            for payloads, token_offsets in _read_shard(
                f"{folder}/{shard['shard']}", seed
            ):
                doc_ids, ids = _parse_payloads(payloads, shard["id_bytes"], packed)
                yield doc_ids, shard["start"] + token_offsets, ids

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64("start", F.lit(shuffle_seed))
    )
    shards = manifest.repartitionByRange(max(1, manifest.count()), sort_key)
    schema = f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
    return map_partitions(shards.sortWithinPartitions(sort_key), read_partition, schema)


def _iter_records(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int, id_bytes: int
) -> Iterator[tuple[bytes, int]]:
    """Yield the encoded record and token count for each document."""
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
    sequences = np.split(ids, offsets[1:-1] + np.arange(1, len(batch)))
    for doc_id, sequence in zip(batch["doc_id"].to_pylist(), sequences, strict=True):
        yield encode_record(
            _OWNER.pack(doc_id or 0, doc_id is None) + sequence.tobytes()
        ), len(sequence)


def _parse_payloads(
    payloads: list[bytes], id_bytes: int, packed: bool
) -> tuple[list, pa.Array]:
    """Parse the ``doc_id`` and token ids from each payload."""
    doc_ids = [
        None if is_null else doc_id
        for doc_id, is_null in map(_OWNER.unpack_from, payloads)
    ]
    sequences = [
        np.frombuffer(payload, f"<u{id_bytes}", offset=_OWNER.size)
        for payload in payloads
    ]
    ids = np.concatenate(sequences).astype("<i4")
    offsets = arrays.lengths_to_offsets([len(sequence) for sequence in sequences])
    if packed:
        return doc_ids, arrays.to_binary_array(ids, 4 * offsets)
    return doc_ids, arrays.to_list_array(ids, offsets)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, mapping s3a and s3n to Arrow's s3."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_shard(
    uri: str, records: Iterator[tuple[bytes, int]], shard_bytes: int
) -> tuple[int, int]:
    """Write records until the shard is full, and return its record and token counts."""
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path.rpartition("/")[0])
    sizes, token_counts = [], []
    with fs.open_output_stream(f"{path}.records", buffer_size=BATCH_BYTES) as stream:
        for record, token_count in records:
            sizes.append(stream.write(record))
            token_counts.append(token_count)
            if stream.tell() >= shard_bytes:
                break
    index = np.column_stack(
        [arrays.lengths_to_offsets(sizes), arrays.lengths_to_offsets(token_counts)]
    )
    with fs.open_output_stream(f"{path}.index") as stream:
        stream.write(index.astype("<i8").tobytes())
    return len(sizes), sum(token_counts)


def _read_shard(
    uri: str, seed: list[int] | None
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield batches of validated payloads with their token offsets within the shard."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(f"{path}.index") as stream:
        byte_offsets, token_offsets = (
            np.frombuffer(stream.read(), "<i8").reshape(-1, 2).T
        )
    sizes = np.diff(byte_offsets)
    order = (
        np.random.default_rng(seed).permutation(len(sizes))
        if seed
        else np.arange(len(sizes))
    )
    batch_starts, _ = arrays.find_run_bounds(sizes[order].cumsum() // BATCH_BYTES)
    with fs.open_input_file(f"{path}.records") as stream:
        for indices in np.split(order, batch_starts[1:]):
            payloads = []
            # Coalesce contiguous records into a single read.
            for run in np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1):
                block = pa.BufferReader(
                    stream.read_at(sizes[run].sum(), byte_offsets[run[0]])
                )
                payloads += [
                    decode_record(block.read(size)) for size in sizes[run].tolist()
                ]
            yield payloads, token_offsets[indices]
