"""Exact and near-duplicate paragraph removal using MinHash LSH.

Each paragraph's MinHash signature is split into bands, tuned so that a pair at the similarity
threshold collides in at least one band with high probability. Candidates are verified by exact
Jaccard similarity and clustered into connected components. Only the earliest paragraph of each
component is kept.

A passage copied into the middle of a long paragraph barely affects that paragraph's similarity to
others, so excerpts (word n-grams) selected by winnowing are also indexed. Exact excerpt matches are
extended in both directions to the boundaries of the shared passage, which is removed in full.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    regexp_count,
    struct,
    when,
    zeroifnull,
)

from clickhub.llm import linking
from clickhub.llm.arrays import (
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
from clickhub.llm.tables import Keyed, find_duplicates, stored, total
from clickhub.llm.tile_join import CostFunction
from clickhub.llm.words import (
    Words,
    byte_slices,
    chunk_slices,
    flatten_bytes,
    split_batches,
)
from clickhub.sources.scratch import materialize

# Sentinel context hash for an excerpt that is too close to the start or end of its text.
_TEXT_BOUNDARY = -1


def remove_repeated_paragraphs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    min_words: int = 1,
    recall: float = 0.999,
    passage_words: int | None = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove paragraphs that are directly or transitively similar to an earlier paragraph.

    A paragraph is a line of at least ``min_words`` words; increase it to preserve headings.
    Tokenization and shingling follow :func:`~clickhub.llm.jaccard_join.jaccard_components`, so a
    paragraph shorter than a shingle only matches paragraphs with identical words.
    Similar pairs are found with probability at least ``recall``, with no false positives. Repeated
    passages of at least ``passage_words`` words are also detected within otherwise different
    paragraphs and removed from their first word to their last; pass ``None`` to disable this.

    Returns every row with its text cleaned, and adds ``n_removed_paragraphs``, ``n_removed``
    (bytes) and ``removed_spans`` (byte offsets), overwriting existing columns with these names.
    Null and empty texts are unchanged. See :class:`~clickhub.llm.tables.Keyed` for the ordering of
    rows with a null or duplicate id.
    """
    keyed = Keyed.by(docs, id_column, text_column)
    band_params = tune_bands(threshold, recall)
    scheme = MinHashScheme(
        linking.similarity_threshold(threshold), shingle_words, *band_params
    )
    texts = keyed.rows.select("key", "value")
    rows = keyed.with_findings(
        _removals(texts, scheme, max(min_words, 1), passage_words)
    )
    n_removed = zeroifnull(octet_length("value") - octet_length("cut.kept"))
    return keyed.restore(
        rows.withColumn("cut", remove_spans(col("value"), col("spans"))),
        when(col("value").isNotNull(), col("cut.kept").cast("string")),
        n_removed_paragraphs=zeroifnull("paragraphs"),
        n_removed=n_removed.cast("long"),
        removed_spans=col("cut.spans"),
    )


def tune_bands(
    threshold: float, recall: float, max_hashes: int = 96
) -> tuple[int, int]:
    """Return the count and width of the widest bands that achieve ``recall`` at the threshold."""
    if not 0 < recall < 1:
        raise ValueError("recall must be between 0 and 1")

    def count_bands(width: int) -> int:
        return math.ceil(
            math.log1p(-recall) / math.log1p(-min(threshold**width, recall))
        )

    width = max(
        (w for w in range(2, 17) if w * count_bands(w) <= max_hashes), default=1
    )
    return count_bands(width), width


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash signatures of ``bands`` bands with ``width`` values each."""

    threshold: Fraction
    shingle_words: int
    bands: int
    width: int

    def sign(self, words: Words) -> "Bands":
        """Compute the LSH band keys of each text. Every text must contain at least one word."""
        hashes, counts = words.shingle_hashes(self.shingle_words)
        shingles = hashes.astype(np.uint32) | 1
        offsets = lengths_to_offsets(counts)[:-1]
        factors = (
            odd_constants(self.bands * self.width)
            .astype(np.uint32)
            .reshape(self.width, -1)
        )
        keys = np.arange(self.bands, dtype=np.uint64)[:, None]
        for row in factors:
            min_hashes = [
                np.minimum.reduceat(shingles * factor, offsets) for factor in row
            ]
            keys = splitmix64(keys) + np.stack(min_hashes)
        return Bands(splitmix64(keys).T)


@dataclass(frozen=True)
class Bands:
    """LSH keys, one per text and band. Every key is both indexed and probed."""

    keys: np.ndarray

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        n_texts, n_bands = self.keys.shape
        return np.arange(n_texts).repeat(n_bands), self.keys.ravel().view(np.int64) & -2

    def probes(self, cost: CostFunction) -> tuple[np.ndarray, np.ndarray]:
        return self.postings()


@stored
def _removals(
    rows: DataFrame, scheme: MinHashScheme, min_words: int, passage_words: int | None
) -> DataFrame:
    """Return the ``spans`` to remove and the count of duplicate ``paragraphs`` per ``key``."""
    estimated_words = total(rows, octet_length("value")) // 5
    spans = paragraphs = _later_paragraphs(rows, scheme, min_words, estimated_words)
    if passage_words:
        spans = spans.union(_later_passages(rows, passage_words, estimated_words))
    counts = paragraphs.groupBy("key").agg(count("*").alias("paragraphs"))
    return collect_spans_by_key(spans).join(counts, "key", "left")


@stored
def _later_paragraphs(
    rows: DataFrame, scheme: MinHashScheme, min_words: int, words: int
) -> DataFrame:
    candidates = _colliding_paragraphs(rows, scheme, min_words, words)
    texts = linking.with_components(linking.deduplicate_texts(candidates), scheme)
    clustered = candidates.join(texts.select("digest", "component"), "digest")
    clustered = materialize(clustered.select("key", "start", "end", "component"))
    return find_duplicates(clustered, "component").select("key", "start", "end")


@stored
def _colliding_paragraphs(
    rows: DataFrame, scheme: MinHashScheme, min_words: int, words: int
) -> DataFrame:
    """Return the position and ``text`` of each paragraph that shares a band key with another."""

    def extract_paragraphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "value"):
            candidates = pa.RecordBatch.from_struct_array(batch["found"].flatten())
            doc_idx = pc.list_parent_indices(batch["found"]).to_numpy()
            bounds = (candidates[name].to_numpy() for name in ("start", "end"))
            texts = byte_slices(batch["value"], doc_idx, *bounds)
            yield candidates.append_column("text", texts.cast(pa.string()))

    candidate_docs = rows.join(
        _collisions(rows, scheme, min_words, words).hint("shuffle_hash"), "key"
    )
    candidate_ddl = candidate_docs.schema["found"].dataType.elementType.toDDL()
    paragraphs = candidate_docs.mapInArrow(
        extract_paragraphs, f"{candidate_ddl}, text string"
    )
    return paragraphs.withColumn("digest", linking.text_digest(col("text")))


@stored
def _collisions(
    rows: DataFrame, scheme: MinHashScheme, min_words: int, words: int
) -> DataFrame:
    def build_postings(batch: pa.RecordBatch) -> Iterator[Postings]:
        for chunk in chunk_slices(batch["value"]):
            paragraphs, doc_idx, starts, ends = _split_paragraphs(
                batch["value"][chunk], min_words
            )
            paragraph_idx, keys = scheme.sign(paragraphs).postings()
            payload = [batch["key"][chunk].to_numpy()[doc_idx], starts, ends - starts]
            yield Postings(
                keys.view(np.uint64), [column[paragraph_idx] for column in payload]
            )

    n_lines = total(rows, regexp_count("value", lit("\n")) + 1)
    collisions = find_repeated_postings(
        rows,
        build_postings,
        ["key", "start", "size"],
        min(n_lines, words // min_words) * scheme.bands,
    )
    paragraphs = (
        collisions.repartition("key")
        .groupBy("key", "start", (col("start") + col("size")).alias("end"))
        .agg(linking.seeds())
    )
    return paragraphs.groupBy("key").agg(
        collect_list(struct(*paragraphs.columns)).alias("found")
    )


def _split_paragraphs(
    texts: pa.Array, min_words: int
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into lines, keeping those with at least ``min_words`` words.

    Returns their words, document indices, and start and end offsets, including the line break.
    """
    words = Words.between_spaces(texts)
    raw, offsets = flatten_bytes(texts, b"\n")
    bounds = np.append(0, np.flatnonzero(np.frombuffer(raw, np.uint8) == ord("\n")) + 1)
    counts = np.diff(np.searchsorted(words.starts, bounds))
    line_mask = counts >= min_words
    word_mask = line_mask.repeat(counts)
    doc_idx = np.searchsorted(offsets, bounds[:-1][line_mask], "right") - 1
    ends = np.minimum(bounds[1:][line_mask], offsets[doc_idx + 1] - 1)
    paragraphs = replace(
        words,
        starts=words.starts[word_mask],
        lengths=words.lengths[word_mask],
        counts=counts[line_mask],
    )
    return (
        paragraphs,
        doc_idx,
        bounds[:-1][line_mask] - offsets[doc_idx],
        ends - offsets[doc_idx],
    )


@stored
def _later_passages(rows: DataFrame, passage_words: int, words: int) -> DataFrame:
    """Return overlapping spans that cover every passage with an earlier occurrence."""
    matches = _shared_excerpts(rows, passage_words, words)
    spans = matches.drop("before", "after").union(
        _extend_excerpts(rows, matches, passage_words)
    )
    return find_duplicates(materialize(spans), "hash").select("key", "start", "end")


@stored
def _shared_excerpts(rows: DataFrame, passage_words: int, words: int) -> DataFrame:
    def build_postings(batch: pa.RecordBatch) -> Iterator[Postings]:
        for chunk in chunk_slices(batch["value"]):
            excerpts = _ExcerptHashes(batch["value"][chunk], passage_words)
            yield excerpts.winnowed(batch["key"][chunk].to_numpy())

    columns = ["key", "start", "size", "hash", "before", "after"]
    matches = find_repeated_postings(
        rows, build_postings, columns, 6 * words // passage_words
    )
    return matches.selectExpr(
        "key", "start", "start + size AS end", "hash", "before", "after"
    )


def _extend_excerpts(
    rows: DataFrame, matches: DataFrame, passage_words: int
) -> DataFrame:
    """Extend matching excerpts word by word on each side where their contexts diverge.

    Where all contexts match, the next excerpt continues the passage. Each extension length has its
    own hash, so the longest match with any earlier occurrence is found without pairwise comparison.

    Among occurrences with the same context, only the earliest is extended, as the group's
    representative. In the later ones, the next excerpt again continues the passage.
    """

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "value"):
            doc_idx = pc.list_parent_indices(batch["edges"]).to_numpy()
            starts, sides = (
                field.to_numpy() for field in batch["edges"].flatten().flatten()
            )
            doc_idx, *extended = _ExcerptHashes(batch["value"], passage_words).grown(
                doc_idx, starts, sides
            )
            keys = batch["key"].take(doc_idx)
            yield pa.record_batch([keys, *extended], ["key", "start", "end", "hash"])

    def side_if_divergent(context: str, side: int) -> Column:
        return when(
            (F.min(context) != F.max(context)) | (F.min(context) == _TEXT_BOUNDARY),
            side,
        )

    sides = array_compact(
        array(side_if_divergent("before", -1), side_if_divergent("after", 1))
    )
    divergent = materialize(
        matches.groupBy("hash").agg(sides.alias("sides")).where("size(sides) > 0")
    )
    edges = matches.join(divergent, "hash").withColumn("side", explode("sides"))
    context = when(col("side") < 0, col("before")).otherwise(col("after"))
    position = struct("key", "start")
    # Grouping directly by hash would reuse the join's shuffle, preventing Spark from splitting
    # skewed partitions.
    group_key = struct("hash", context)
    # There is no next excerpt at a text boundary, so each occurrence gets its own group.
    by_context = edges.groupBy(
        group_key, "side", when(context == _TEXT_BOUNDARY, position)
    )
    edges = by_context.agg(F.min(position).alias("first")).select("first.*", "side")
    edges = edges.groupBy("key").agg(
        collect_list(struct("start", "side")).alias("edges")
    )
    docs_with_edges = rows.join(materialize(edges).hint("shuffle_hash"), "key")
    return docs_with_edges.mapInArrow(
        extend_batches, "key long, start long, end long, hash long"
    )


class _ExcerptHashes:
    """Hashes of the excerpts starting at each word. An excerpt is over half a passage long."""

    def __init__(self, texts: pa.Array, passage_words: int):
        self._words = Words.between_spaces(texts)
        self._passage_words = passage_words
        hashes, size = self._words.hashes(), 1
        while 2 * size <= passage_words:
            hashes = splitmix64(hashes[:-size]) + hashes[size:]
            size = 2 * size
        self._hashes = splitmix64(hashes)
        self._size = size
        self._window = passage_words - size + 1
        self._firsts = lengths_to_offsets(self._words.counts)
        self._bases = lengths_to_offsets(
            pc.binary_length(texts).fill_null(0).to_numpy() + 1
        )

    def winnowed(self, keys: np.ndarray) -> Postings:
        """Return postings for each passage's minimum-hash excerpt, with both context hashes."""
        indexed_hashes = self._hashes << np.uint64(32) | np.arange(
            len(self._hashes), dtype=np.uint64
        )
        minima = sliding_minima(indexed_hashes, self._window)
        passage_counts = np.maximum(self._words.counts - self._passage_words + 1, 0)
        word_idx = minima[ranges(self._firsts[:-1], passage_counts)].astype(np.uint32)
        run_starts, _ = find_runs(word_idx)
        word_idx, doc_idx = (
            word_idx[run_starts].astype(np.int64),
            parent_indices(passage_counts)[run_starts],
        )
        starts, ends = self._bounds(doc_idx, word_idx, word_idx)
        contexts = [self._context(doc_idx, word_idx, side) for side in (-1, 1)]
        hashes = self._hashes[word_idx]
        return Postings(
            hashes,
            [keys[doc_idx], starts, ends - starts, hashes.view(np.int64), *contexts],
        )

    def grown(
        self, doc_idx: np.ndarray, starts: np.ndarray, sides: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the document index, start, end and hash of each extension up to passage length."""
        word_idx = np.searchsorted(self._words.starts, self._bases[doc_idx] + starts)
        counts = np.minimum(self._room(doc_idx, word_idx, sides), self._window - 1)
        doc_idx = doc_idx.repeat(counts)
        word_idx = word_idx.repeat(counts)
        shifted_idx = word_idx + sides.repeat(counts) * ranges(1, counts)
        first = np.minimum(word_idx, shifted_idx)
        last = np.maximum(word_idx, shifted_idx)
        hashes = (
            splitmix64(self._hashes[first] + splitmix64(last - first))
            + self._hashes[last]
        )
        return doc_idx, *self._bounds(doc_idx, first, last), hashes.view(np.int64)

    def _context(
        self, doc_idx: np.ndarray, word_idx: np.ndarray, side: int
    ) -> np.ndarray:
        """Return a truncated hash of one side's context, to one word past the maximum extension."""
        hashes = self._hashes.take(
            word_idx + side * self._window, mode="clip"
        ) >> np.uint64(16)
        in_bounds = self._room(doc_idx, word_idx, side) >= self._window
        return np.where(in_bounds, hashes.view(np.int64), _TEXT_BOUNDARY)

    def _room(
        self, doc_idx: np.ndarray, word_idx: np.ndarray, sides: np.ndarray | int
    ) -> np.ndarray:
        """Count the words before (-1) or after (1) each excerpt in its document."""
        before = word_idx - self._firsts[doc_idx]
        after = self._firsts[doc_idx + 1] - word_idx - self._size
        return np.where(sides < 0, before, after)

    def _bounds(
        self, doc_idx: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document-relative byte span of excerpts ``first`` through ``last``."""
        words = self._words
        offsets = self._bases[doc_idx]
        last_word = last + self._size - 1
        return (
            words.starts[first] - offsets,
            words.starts[last_word] + words.lengths[last_word] - offsets,
        )
