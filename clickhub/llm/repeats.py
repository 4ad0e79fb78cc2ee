"""Duplicate detection over a large set of mostly unique fingerprints.

Every duplicate search emits about one fingerprint per few words of the corpus, and most are unique.
Shuffling them as ordinary rows would cost several times the corpus size. They are instead shuffled
in compressed packets, one per task and hash bucket, and only duplicates are expanded into rows.

When a task sees a fingerprint more than ``HOT_KEY_THRESHOLD`` times, it sends only one posting to
that fingerprint's bucket. The rest are known duplicates and can go to any bucket, avoiding skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickhub.llm.arrays import splitmix64, find_runs
from clickhub.sources.scratch import materialize

# A fingerprint with more postings than this is a hot key, flagged in the ``crowded`` column.
HOT_KEY_THRESHOLD = 16

_BUCKET_POSTINGS = 1 << 18
_BUFFER_POSTINGS = 1 << 19
_SETTLED_POSTINGS = 1 << 9
_PACKET_SCHEMA = "bucket long, postings int, data binary"
# Row indices of the postings matrix (one posting per column). Payload rows start at _PAYLOAD.
_FINGERPRINT, _CROWDED, _PAYLOAD = 0, 1, 2


@dataclass(frozen=True)
class Postings:
    """Uniformly distributed 64-bit fingerprints with integer payloads identifying their source.

    Postings flagged ``crowded`` are known duplicates, even if they are emitted only once.
    """

    fingerprints: np.ndarray
    payload: Sequence[np.ndarray]
    crowded: np.ndarray | bool = False


def find_repeated_postings(
    df: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Iterable[Postings]],
    columns: Sequence[str],
    estimated_postings: int,
    fan_out_bits: int = 10,
) -> DataFrame:
    """Return all postings with a duplicate fingerprint, plus a few due to hash collisions.

    ``build_postings`` generates the postings for a batch of rows, about ``estimated_postings``
    across all batches, and ``columns`` names their payload. The result also has the truncated
    ``fingerprint``, the hot-key flag ``crowded``, and the minimum payload of each non-hot
    fingerprint as ``first_...`` columns.

    A task writes to at most ``2 ** fan_out_bits`` buckets to keep packets large. If more buckets
    are needed, the shuffle runs in multiple rounds. Packets are materialized before each shuffle
    because a retried task might pack them differently.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = math.ceil(
        math.log2(max(2 * n_partitions, estimated_postings / _BUCKET_POSTINGS))
    )
    n_rounds = math.ceil(bucket_bits / fan_out_bits)
    shifts = [
        bucket_bits * remaining // n_rounds for remaining in reversed(range(n_rounds))
    ]
    output_columns = [
        "fingerprint",
        "crowded",
        *columns,
        *(f"first_{name}" for name in columns),
    ]
    schema = ", ".join(f"{name} long" for name in output_columns)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            _postings_to_matrix(chunk, bucket_bits)
            for batch in batches
            for chunk in build_postings(batch)
        )
        return _pack(chunks, bucket_bits, shifts[0])

    def make_repacker(shift: int) -> Callable:
        return lambda batches: _pack(
            chain.from_iterable(map(_unpack, batches)), bucket_bits, shift
        )

    def find_repeats(bucket: pa.Table) -> pa.Table:
        return pa.table(
            list(_find_bucket_repeats(np.hstack(list(_unpack(bucket))))), output_columns
        )

    packets = materialize(df.mapInArrow(pack_batches, _PACKET_SCHEMA))
    for shift in shifts[1:]:
        shuffled = packets.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        packets = materialize(shuffled.mapInArrow(make_repacker(shift), _PACKET_SCHEMA))
    duplicates = packets.groupBy("bucket").applyInArrow(find_repeats, schema)
    return duplicates.withColumn("crowded", col("crowded") == 1)


def _postings_to_matrix(postings: Postings, bucket_bits: int) -> np.ndarray:
    """Store one posting per column, truncating fingerprints to ``bucket_bits + 32`` bits."""
    matrix = np.empty(
        (_PAYLOAD + len(postings.payload), len(postings.fingerprints)), np.int64
    )
    matrix[_FINGERPRINT] = postings.fingerprints >> np.uint64(32 - bucket_bits)
    matrix[_CROWDED] = postings.crowded
    for row, values in enumerate(postings.payload, _PAYLOAD):
        matrix[row] = values
    return matrix


def _pack(
    chunks: Iterable[np.ndarray], bucket_bits: int, shift: int
) -> Iterator[pa.RecordBatch]:
    """Pack postings by their ``bucket_bits``-bit bucket id, dropping its lowest ``shift`` bits."""
    _release_memory()
    yield from (
        _build_packets(matrix, bucket_bits, shift)
        for matrix in _buffer_postings(chunks)
    )
    _release_memory()


def _release_memory() -> None:
    """Release unused memory to the OS.

    Spark reuses Python workers, whose allocators would otherwise retain memory from earlier tasks.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _buffer_postings(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield postings in bounded-size matrices that share a buffer, so each overwrites the last."""
    buffer, count = None, 0
    for chunk in chunks:
        if buffer is None:
            buffer = np.empty((len(chunk), _BUFFER_POSTINGS), np.int64)
        while chunk.shape[1]:
            head, chunk = np.hsplit(chunk, [_BUFFER_POSTINGS - count])
            buffer[:, count : count + head.shape[1]] = head
            count += head.shape[1]
            if count == _BUFFER_POSTINGS:
                yield buffer
                count = 0
    if count:
        yield buffer[:, :count]


def _build_packets(matrix: np.ndarray, bucket_bits: int, shift: int) -> pa.RecordBatch:
    """Sort the postings in place and encode them, copying only one packet at a time."""
    _sort_in_place(matrix)
    starts = _flag_hot_keys(matrix)[0]
    is_resolved = matrix[_CROWDED] == 1
    is_resolved[starts] = False
    resolved_idx = np.flatnonzero(is_resolved)
    pending_idx = np.flatnonzero(~is_resolved)
    buckets = matrix[_FINGERPRINT, pending_idx] >> 32 + shift
    packets = [
        _encode_packet(buckets[start], matrix[:, pending_idx[start : start + length]])
        for start, length in zip(*find_runs(buckets))
    ]
    for start in range(0, len(resolved_idx), _SETTLED_POSTINGS):
        chunk = matrix[:, resolved_idx[start : start + _SETTLED_POSTINGS]]
        packets.append(
            _encode_packet(
                int(splitmix64(chunk).sum()) >> 64 - bucket_bits + shift, chunk
            )
        )
    schema = pa.schema({"bucket": "int64", "postings": "int32", "data": "binary"})
    return pa.record_batch([list(column) for column in zip(*packets)], schema=schema)


def _sort_in_place(matrix: np.ndarray) -> None:
    order = np.argsort(matrix[_FINGERPRINT])
    for row in matrix:
        row[:] = row[order]


def _encode_packet(bucket: int, matrix: np.ndarray) -> tuple:
    """Byte-shuffle and compress postings, so constant byte planes take almost no space."""
    planes = (
        np.ascontiguousarray(matrix, "<i8").view(np.uint8).reshape(len(matrix), -1, 8)
    )
    data = pa.compress(planes.transpose(0, 2, 1).copy(), "zstd", asbytes=True)
    return int(bucket), matrix.shape[1], bytes([len(matrix)]) + data


def _unpack(packets: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    for count, data in zip(packets["postings"].to_pylist(), packets["data"]):
        data = data.as_buffer()
        planes = np.frombuffer(
            pa.decompress(data[1:], data[0] * 8 * count, "zstd"), np.uint8
        )
        yield planes.reshape(-1, 8, count).transpose(0, 2, 1).copy().view("<i8")[
            :, :, 0
        ]


def _flag_hot_keys(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flag all postings of each hot key in a matrix sorted by fingerprint.

    Returns the start and length of every run of equal fingerprints.
    """
    starts, lengths = find_runs(matrix[_FINGERPRINT])
    is_hot = np.maximum.reduceat(matrix[_CROWDED], starts) | (
        lengths > HOT_KEY_THRESHOLD
    )
    matrix[_CROWDED] = is_hot.repeat(lengths)
    return starts, lengths


def _find_bucket_repeats(matrix: np.ndarray) -> np.ndarray:
    """Return a bucket's duplicate postings, each with its fingerprint's minimum payload."""
    order = np.argsort(matrix[_FINGERPRINT])
    _, lengths = find_runs(matrix[_FINGERPRINT, order])
    matrix = matrix.take(
        order[(lengths > 1).repeat(lengths) | (matrix[_CROWDED, order] == 1)], 1
    )
    matrix = matrix.take(
        np.lexsort([*matrix[_PAYLOAD:][::-1], matrix[_FINGERPRINT]]), axis=1
    )
    starts, lengths = _flag_hot_keys(matrix)
    return np.vstack([matrix, matrix[_PAYLOAD:].take(starts.repeat(lengths), axis=1)])
