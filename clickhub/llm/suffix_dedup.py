"""Exact substring deduplication: remove repeated fixed-length byte windows using suffix arrays.

Identical windows are adjacent in a suffix array. A corpus-wide array doesn't fit on one machine, so
the corpus is sharded such that identical windows are co-located:

1. Each window is keyed by its *minimizer*, the minimum hash of its k-mers. A window whose minimizer
   occurs only once can't be a duplicate, which filters out most of the text.
2. The remaining windows are shuffled as text pieces, sharded by where their minimizer first occurs,
   so copies of a passage stay intact. Identical pieces are deduplicated before sharding.
3. A suffix array per shard finds runs of identical windows, and all but the earliest are removed.
4. A hot (very frequent) minimizer is split across several shards instead. Each shard keeps its own
   earliest copy of a window, and only those copies are compared across shards.

Hashes are only used to partition the text, except for the 128-bit digests in the last step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from clickhub.llm.arrays import (
    sliding_uint64,
    splitmix64,
    odd_constants,
    lengths_to_offsets,
    parent_indices,
    ranges,
    find_runs,
    sliding_minima,
)
from clickhub.llm.repeats import Postings, find_repeated_postings
from clickhub.llm.spans import remove_spans, collect_spans_by_key
from clickhub.llm.suffix_array import same_prefix_as_previous, build_suffix_arrays
from clickhub.llm.tables import Keyed, find_duplicates, stored, total
from clickhub.llm.words import byte_slices, chunk_slices, flatten_bytes, split_batches
from clickhub.operators.frames import union_by_name
from clickhub.sources.scratch import materialize

# Minimizers that first occur within the same block of this many bytes share a shard.
_STRETCH_BYTES = 1024
_PIECE_STRINGS = 2048
# Approximate sizes of the lanes that shards are packed into, and of each batch of lanes to sort.
_LANE_BYTES = 1 << 12
_HOT_LANE_BYTES = 1 << 15
_BATCH_BYTES = 1 << 20
_HASHING_BYTES = 1 << 16


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings are matched against the original input, may overlap, and never cross documents.

    Returns every row and adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal runs as
    ``start`` and ``end`` byte offsets) and ``kept``, replacing existing columns with these names.
    ``kept`` is binary, since a removal may split a multi-byte character. Null text is treated as
    empty. See :class:`~clickhub.llm.tables.Keyed` for how null or duplicate ids are ordered.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    keyed = Keyed.by(docs, id_column, text_column)
    rows = keyed.with_findings(
        _repeated_spans(keyed.rows.select("key", "value"), length)
    )
    rows = rows.withColumn("cut", remove_spans(col("value"), col("spans")))
    n_bytes = coalesce(octet_length("value"), lit(0)).cast("long")
    return keyed.restore(
        rows,
        n_bytes=n_bytes,
        n_removed=n_bytes - octet_length("cut.kept"),
        removed_spans=col("cut.spans"),
        kept=col("cut.kept"),
    )


@stored
def _repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    pieces_df = _pieces(rows, length)
    duplicates_df = materialize(
        find_duplicates(pieces_df.select("key", "start", "end", "digest"), "digest")
    )
    earliest = F.min(struct("key", "start", "crowded", "shard", "data")).alias(
        "earliest"
    )
    distinct_df = materialize(
        pieces_df.groupBy("digest").agg(earliest).select("earliest.*")
    )
    sort_keys = ["crowded", "shard", when(col("crowded"), xxhash64("key", "start"))]
    shards_df = distinct_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = "key long, start long, end long, undecided binary"
    spans_df = materialize(
        shards_df.mapInArrow(lambda batches: _sort_shards(batches, length), schema)
    )
    cross_shard_df = _repeated_across_shards(
        spans_df.where("undecided IS NOT NULL"), length
    )
    return collect_spans_by_key(
        union_by_name(
            duplicates_df, spans_df.where("undecided IS NULL"), cross_shard_df
        )
    )


@stored
def _pieces(rows: DataFrame, length: int) -> DataFrame:
    """Return the text pieces that may contain duplicate windows, each with its ``shard``."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_pieces(batch, length) for batch in split_batches(batches, "value")
        )

    candidates_df = rows.join(
        _repeated_minimizers(rows, length).hint("shuffle_hash"), "key"
    )
    schema = "key long, start long, end long, crowded boolean, shard long, data binary"
    return candidates_df.mapInArrow(extract_pieces, schema).withColumn(
        "digest", unhex(sha2("data", 256))
    )


@stored
def _repeated_minimizers(rows: DataFrame, length: int) -> DataFrame:
    """Return, per ``key``, the runs of windows (``stretches``) that share a repeated minimizer."""

    def generate_postings(batch: pa.RecordBatch) -> Iterator[Postings]:
        for chunk in chunk_slices(batch["value"]):
            yield from _minimizer_postings(
                batch["key"][chunk].to_numpy(), batch["value"][chunk], length
            )

    estimated_postings = (
        2 * total(rows, octet_length("value")) // (length - _kmer_length(length) + 2)
    )
    repeated_df = find_repeated_postings(
        rows, generate_postings, ["key", "start", "strings"], estimated_postings
    )
    first_block_hash = xxhash64("first_key", floor(col("first_start") / _STRETCH_BYTES))
    shard = (
        when(col("crowded"), col("fingerprint"))
        .otherwise(first_block_hash)
        .alias("shard")
    )
    run = struct("start", "strings", "crowded", shard)
    return (
        repeated_df.repartition("key")
        .groupBy("key")
        .agg(collect_list(run).alias("stretches"))
    )


def _kmer_length(length: int) -> int:
    """Return the k-mer length: a power of two that fits several k-mers in a window if possible."""
    return 1 << max(length * 3 // 4, 1).bit_length() - 1


def _minimizer_postings(
    keys: np.ndarray, texts: pa.Array, length: int
) -> Iterator[Postings]:
    """Yield one posting per run of consecutive windows with the same minimizer."""
    raw, offsets = flatten_bytes(texts)
    kmer_length = _kmer_length(length)
    for base in range(0, len(raw) - length + 1, _HASHING_BYTES):
        data = np.frombuffer(raw, np.uint8)[base : base + _HASHING_BYTES + length - 1]
        hashes = _substring_hashes(data, kmer_length)
        minimizers = sliding_minima(hashes, length - kmer_length + 1)
        is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
        # If the minimum is unchanged after its k-mer leaves the window, it occurs twice in the run.
        recurs = np.append(
            (hashes[: len(minimizers) - 1] == minimizers[1:]) & ~is_run_start[1:], False
        )
        is_run_start[
            offsets[(offsets > base) & (offsets < base + len(minimizers))] - base
        ] = True
        starts = np.flatnonzero(is_run_start)
        doc_idx = np.searchsorted(offsets, base + starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(minimizers)),
            offsets[doc_idx + 1] - length + 1 - base,
        )
        is_valid = ends > starts
        payload = [keys[doc_idx], base + starts - offsets[doc_idx], ends - starts]
        is_hot = np.logical_or.reduceat(recurs, starts)
        yield Postings(
            splitmix64(minimizers[starts[is_valid]]),
            [column[is_valid] for column in payload],
            is_hot[is_valid],
        )


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes at each position by repeatedly doubling the hashed width."""
    width = min(size, 8)
    multipliers = iter(odd_constants(size.bit_length()))
    hashes = sliding_uint64(data)[: len(data) - width + 1] << np.uint64(64 - 8 * width)
    hashes ^= hashes >> np.uint64(29)
    hashes *= next(multipliers)
    while width < size:
        combined = hashes[:-width] * next(multipliers)
        combined += hashes[width:]
        hashes, width = combined, 2 * width
    return hashes


def _build_pieces(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Merge adjacent runs that share a shard or are hot (``crowded``), and attach their text."""
    doc_idx = pc.list_parent_indices(batch["stretches"]).to_numpy()
    runs = pa.Table.from_struct_array(batch["stretches"].flatten())
    runs = runs.take(np.lexsort([runs["start"].to_numpy(), doc_idx]))
    starts, window_counts, is_hot, shards = (
        column.to_numpy() for column in runs.columns
    )
    cumulative_gaps = starts - lengths_to_offsets(window_counts)[:-1]
    first_runs, _ = find_runs(
        doc_idx, cumulative_gaps, is_hot, np.where(is_hot, 0, shards)
    )
    window_counts = np.add.reduceat(window_counts, first_runs)
    shards = np.minimum.reduceat(shards, first_runs)

    piece_counts = -(-window_counts // _PIECE_STRINGS)
    merged_idx = parent_indices(piece_counts)
    piece_offsets = ranges(0, piece_counts) * _PIECE_STRINGS
    doc_idx = doc_idx[first_runs][merged_idx]
    starts = starts[first_runs][merged_idx] + piece_offsets
    ends = (
        starts
        + np.minimum(window_counts[merged_idx] - piece_offsets, _PIECE_STRINGS)
        + length
        - 1
    )
    pieces = {
        "key": batch["key"].take(doc_idx),
        "start": starts,
        "end": ends,
        "crowded": is_hot[first_runs][merged_idx],
        "shard": shards[merged_idx],
        "data": byte_slices(batch["value"], doc_idx, starts, ends),
    }
    return pa.record_batch(pieces)


def _sort_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Pack sorted pieces into lanes and find duplicates in each. Only hot shards may span lanes."""
    lanes = [[]]
    lane_bytes = 0
    buffered_bytes = 0
    prev_shard = None
    for batch in batches:
        columns = (
            batch[name].to_pylist()
            for name in ("key", "start", "crowded", "data", "shard")
        )
        for key, start, is_hot, data, shard in zip(*columns):
            if shard == prev_shard:
                is_full = is_hot and lane_bytes >= _HOT_LANE_BYTES
            else:
                is_full = lane_bytes >= _LANE_BYTES
            if is_full:
                if buffered_bytes >= _BATCH_BYTES:
                    yield _find_lane_duplicates(lanes, length)
                    lanes, buffered_bytes = [], 0
                lanes.append([])
                lane_bytes = 0
            lanes[-1].append((key, start, is_hot, data))
            lane_bytes = lane_bytes + len(data)
            buffered_bytes = buffered_bytes + len(data)
            prev_shard = shard
    if buffered_bytes:
        yield _find_lane_duplicates(lanes, length)


def _find_lane_duplicates(lanes: list[list[tuple]], length: int) -> pa.RecordBatch:
    """Return the duplicate spans in each lane, plus the ``undecided`` remainder of hot pieces."""
    # Sort each lane's pieces in corpus order so the earliest occurrence has the smallest position.
    keys, starts, is_hot, texts = zip(
        *(piece for lane in lanes for piece in sorted(lane))
    )
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array(
        [len(text) for text in texts]
    )
    offsets = lengths_to_offsets(sizes)
    piece_idx = np.arange(len(sizes), dtype=np.int32).repeat(sizes)
    is_full_window = np.ones(len(data), bool)
    is_full_window[
        ranges(offsets[1:] - length + 1, np.full(len(sizes), length - 1))
    ] = False

    positions = build_suffix_arrays(
        data, np.diff(offsets[lengths_to_offsets([len(lane) for lane in lanes])])
    )
    positions = positions[is_full_window[positions]]
    group_starts = np.flatnonzero(~same_prefix_as_previous(data, positions, length))
    is_duplicate = is_full_window.copy()
    is_duplicate[np.minimum.reduceat(positions, group_starts)] = False

    run_starts, window_counts = find_runs(piece_idx, is_duplicate, is_full_window)
    should_emit = (
        is_duplicate[run_starts]
        | is_full_window[run_starts] & np.array(is_hot)[piece_idx[run_starts]]
    )
    run_starts, sizes = run_starts[should_emit], window_counts[should_emit] + length - 1
    span_starts = (np.array(starts) - offsets[:-1])[piece_idx[run_starts]] + run_starts
    undecided = [
        None if is_duplicate[i] else data[i : i + n].tobytes()
        for i, n in zip(run_starts, sizes)
    ]
    columns = [
        np.array(keys)[piece_idx[run_starts]],
        span_starts,
        span_starts + sizes,
        pa.array(undecided, pa.binary()),
    ]
    return pa.record_batch(columns, ["key", "start", "end", "undecided"])


@stored
def _repeated_across_shards(spans: DataFrame, length: int) -> DataFrame:
    """Return the windows that are the earliest occurrence in their shard but not in the corpus."""
    offset = explode(sequence(lit(0), octet_length("undecided") - length)).alias("skip")
    substring = F.substring("undecided", col("skip") + 1, lit(length))
    digests_df = (
        spans.hint("rebalance")
        .select("*", offset)
        .select(
            "key",
            (col("start") + col("skip")).alias("start"),
            unhex(F.substring(sha2(substring, 256), 1, 32)).alias("digest"),
        )
    )
    duplicates_df = find_duplicates(materialize(digests_df), "digest")
    return duplicates_df.select("key", "start", (col("start") + length).alias("end"))
