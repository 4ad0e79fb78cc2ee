"""Utilities for removing byte spans from texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, struct

from clickhub.llm.arrays import lengths_to_offsets, segment_sums
from clickhub.llm.words import flatten_bytes, map_texts, strings_from_bytes


def collect_spans_by_key(spans: DataFrame) -> DataFrame:
    """Aggregate (``key``, ``start``, ``end``) rows into one ``spans`` array per document."""
    spans = spans.select("key", struct("start", "end").alias("span")).repartition("key")
    return spans.groupBy("key").agg(collect_list("span").alias("spans"))


def remove_spans(text: Column, spans: Column) -> Column:
    """Return a struct of the remaining bytes (``kept``) and the removed ``spans``.

    Overlapping or adjacent spans are merged. A null text or span array is treated as empty.
    """
    return map_texts(
        _cut, "kept binary, spans array<struct<start:long,end:long>>", text, spans
    )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    raw, offsets = flatten_bytes(texts)
    doc_idx = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (
        field.to_numpy() + offsets[doc_idx] for field in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx, starts, ends = (
        doc_idx[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
    )

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(raw)
    )
    keep_mask = (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths)
    counts = np.bincount(doc_idx, minlength=len(texts))
    cleaned_texts = strings_from_bytes(
        np.frombuffer(raw, np.uint8)[keep_mask],
        np.diff(offsets) - segment_sums(ends - starts, counts),
    )
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    span_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), merged_spans
    )
    return pa.StructArray.from_arrays(
        [cleaned_texts.cast(pa.binary()), span_lists], ["kept", "spans"]
    )
