"""Detect benchmark items that have leaked into training documents.

Items are indexed with BM25, with long items split into parts. Each document is split into
overlapping passages, so that any copied part is fully contained in one, and each passage is used as
a query. Items that score above a threshold are then verified by measuring their question and answer
overlap with the document. Documents are never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from clickhub.llm.arrays import lengths_to_offsets, parent_indices, ranges, find_runs
from clickhub.llm.bm25 import Bm25Index, CollectionStats
from clickhub.llm.tables import Renamed, total
from clickhub.llm.words import Words, map_texts
from clickhub.sources.scratch import materialize

# Maximum part length, also used as the passage stride. Passages are twice this long.
_PART_WORDS = 64
# A word counts as overlapping if it belongs to a shared n-gram of this length.
_NGRAM_SIZE = 3
_LEAKS_SCHEMA = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"
_LEAK_TYPE = pa.struct(
    {
        "item_id": "int64",
        "score": "double",
        "question_overlap": "double",
        "answer_overlap": "double",
    }
)
# Question boundaries, most reliable first: answer label, question mark, newline, sentence end.
_QUESTION_END_PATTERNS = [
    r"(?i)\s(?=(?:answer|solution|a)\s*:)",
    r"\?\s+(?=\S)",
    r"\n(?=\S)",
    r"[.!]\s+(?=\S)",
]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a benchmark item as leaked.

    A passage must reach ``min_score`` as a fraction of the item's own BM25 score. Then either the
    question and answer must both overlap by ``min_overlap``, or one must overlap by
    ``part_overlap`` with at least ``part_words`` matching words. Items with fewer than
    ``min_item_words`` words are skipped because they could match by chance.
    """

    min_score: float = 0.4
    min_overlap: float = 0.5
    part_overlap: float = 0.7
    part_words: int = 10
    min_item_words: int = 4


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text_column: str = "text",
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a ``leaks`` array and a ``contaminated`` flag to each document.

    ``benchmark`` has ``item_id`` and either ``question`` and ``answer``, or a ``text`` that is
    split into them. Case and punctuation are ignored. To bound the broadcast size, a benchmark
    larger than ``index_bytes`` is indexed in shards of that size, with one pass over the documents
    per shard. Term weights come from the full benchmark, so sharding does not affect the result.

    Returns every row, overwriting the two output columns if they exist. Null and empty texts have
    no leaks, and null, empty and duplicate items are ignored. No document id is required.
    """
    table = Renamed.of(docs, text_column)
    items = materialize(_normalize_benchmark(benchmark))
    total_bytes = total(
        items, octet_length("question") + octet_length(coalesce("answer", lit("")))
    )
    num_shards = math.ceil(total_bytes / index_bytes)
    statistics = _Statistics.of(items, rule) if num_shards > 1 else None
    rows = table.rows.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    for shard in range(num_shards):
        shard_items = items.where(
            pmod(xxhash64(*items.columns), lit(num_shards)) == shard
        )
        leaks = _search_leaks(shard_items, rule, col("value"), statistics)
        rows = (materialize(rows) if shard else rows).withColumn(
            "leaks", concat("leaks", leaks)
        )
    return table.restore(
        rows, leaks=sort_array("leaks"), contaminated=F.size("leaks") > 0
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks` and return the rest unchanged."""
    table = Renamed.of(docs, text_column)
    annotated = find_leaks(table.rows, benchmark, text_column="value", **options)
    return table.restore(annotated.where("NOT contaminated"))


def _normalize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Return distinct ``(item_id, question, answer)`` rows. Unsplit items have a null answer."""
    if "text" in benchmark.columns:
        question = col("text")
        answer = lit(None).cast("string")
    else:
        question = col("question")
        answer = coalesce("answer", lit(""))
    items = benchmark.select(
        col("item_id").cast("long"), coalesce(question, lit("")), answer
    )
    return items.toDF("item_id", "question", "answer").distinct()


@dataclass(frozen=True)
class _Statistics:
    """Benchmark-wide part and word counts, with a materialized document frequency table."""

    parts: int
    words: int
    terms: DataFrame

    @classmethod
    def of(cls, items: DataFrame, rule: LeakRule) -> "_Statistics":
        def tokenize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _TokenizedItems(
                    list(zip(*batch.to_pydict().values())), rule
                ).parts()

        parts = materialize(items.mapInArrow(tokenize_batches, "terms array<long>"))
        part_terms = parts.select(explode(array_distinct("terms")).alias("term"))
        terms = materialize(
            part_terms.groupBy("term").agg(F.count("*").alias("holders"))
        )
        return cls(parts.count(), total(parts, F.size("terms")), terms)

    def for_terms(self, hashes: np.ndarray) -> CollectionStats:
        """Collect statistics for the given terms only, since the full vocabulary is unbounded."""
        lookup = pa.table(
            {"term": hashes.view(np.int64), "place": np.arange(len(hashes))}
        )
        matched = self.terms.join(
            self.terms.sparkSession.createDataFrame(lookup), "term"
        ).toArrow()
        doc_freqs = matched.sort_by("place")["holders"].to_numpy()
        return CollectionStats(self.parts, self.words / self.parts, doc_freqs)


def _search_leaks(
    items: DataFrame, rule: LeakRule, text: Column, statistics: _Statistics | None
) -> Column:
    """Return a column listing the items that have leaked into ``text``.

    Spark broadcasts the index with the function, so executors don't need to import its class.
    """
    return map_texts(
        ItemIndex(items.collect(), rule, statistics).leaks, _LEAKS_SCHEMA, text
    )


def split_item(text: str) -> tuple[str, str]:
    """Split an item into question and answer. The answer is empty if no boundary is found."""
    for pattern in _QUESTION_END_PATTERNS:
        if ends := [match.end() for match in re.finditer(pattern, text)]:
            return text[: ends[-1]], text[ends[-1] :]
    return text, ""


class _TokenizedItems:
    """Benchmark ``(item_id, question, answer)`` tuples, tokenized and split into parts."""

    def __init__(self, items: list[tuple], rule: LeakRule):
        self._rule = rule
        self._ids = [item[0] for item in items]
        qa_pairs = [
            split_item(question) if answer is None else (question, answer)
            for _, question, answer in items
        ]
        words = Words.normalized(
            pa.array([text for qa in qa_pairs for text in qa], pa.string())
        )
        counts = words.counts.reshape(-1, 2)
        usable = counts.sum(axis=1) >= max(rule.min_item_words, 1)
        self._terms, hashes = pd.factorize(
            words.hashes()[usable.repeat(counts.sum(axis=1))]
        )
        self._vocabulary = pd.Index(hashes)
        self._halves = lengths_to_offsets((counts * usable[:, None]).ravel())

        lengths = counts.sum(axis=1) * usable
        parts = -(-lengths // _PART_WORDS)
        self._item_of_part = parent_indices(parts)
        self._part_lengths = (lengths.repeat(parts) + ranges(0, parts)) // parts.repeat(
            parts
        )

    def parts(self) -> pa.RecordBatch:
        """Return one row per part, with its term hashes in ``terms``."""
        hashes = self._vocabulary.to_numpy()[self._terms].view(np.int64)
        offsets = lengths_to_offsets(self._part_lengths).astype(np.int32)
        return pa.record_batch([pa.ListArray.from_arrays(offsets, hashes)], ["terms"])


class ItemIndex(_TokenizedItems):
    """A BM25 index of benchmark items. A shard requires the full benchmark's ``statistics``."""

    def __init__(
        self, items: list[tuple], rule: LeakRule, statistics: _Statistics | None = None
    ):
        super().__init__(items, rule)
        self._index = None
        if len(self._terms):
            global_stats = statistics and statistics.for_terms(
                self._vocabulary.to_numpy()
            )
            self._index = Bm25Index(self._terms, self._part_lengths, whole=global_stats)

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = Words.normalized(texts)
        terms = self._vocabulary.get_indexer(words.hashes())
        offsets = lengths_to_offsets(words.counts)
        doc_leaks = [[] for _ in range(len(texts))]
        for (doc, item), hits in self._retrieve(terms, words.counts).items():
            overlaps = self._verify(
                item, terms[offsets[doc] : offsets[doc + 1]], list(hits)
            )
            if overlaps:
                doc_leaks[doc].append(
                    (self._ids[item], round(max(hits.values()), 6), *overlaps)
                )
        return pa.array(doc_leaks, pa.list_(_LEAK_TYPE))

    def _retrieve(
        self, terms: np.ndarray, counts: np.ndarray
    ) -> dict[tuple, dict[int, float]]:
        """Return candidate matches as ``{(document, item): {passage start: score}}``."""
        hits = defaultdict(dict)
        if self._index is None:
            return hits
        passage_counts = np.maximum(-(-counts // _PART_WORDS) - 1, 1)
        docs = parent_indices(passage_counts)
        starts = ranges(0, passage_counts) * _PART_WORDS
        lengths = np.minimum(counts[docs] - starts, 2 * _PART_WORDS)
        query_terms = terms[ranges(lengths_to_offsets(counts)[docs] + starts, lengths)]
        pairs = np.sort((parent_indices(lengths) << 32 | query_terms)[query_terms >= 0])
        pairs = pairs[find_runs(pairs)[0]]
        queries = pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=len(docs))
        for passage, part, score in self._index.search(*queries, self._rule.min_score):
            scores = hits[int(docs[passage]), int(self._item_of_part[part])]
            scores[int(starts[passage])] = max(score, scores.get(starts[passage], 0))
        return hits

    def _verify(
        self, item: int, doc: np.ndarray, starts: list[int]
    ) -> tuple[float, float] | None:
        """Return question and answer overlap ratios near the passages, or None if not a leak."""
        first, middle, last = self._halves[2 * item : 2 * item + 3]
        in_window = np.zeros(len(doc), bool)
        for start in starts:
            in_window[
                max(start - (last - first), 0) : start + 2 * _PART_WORDS + last - first
            ] = True
        qa_terms = self._terms[first:middle].tolist(), self._terms[middle:last].tolist()
        counts = [
            _count_overlapping_words(terms, doc[in_window].tolist())
            for terms in qa_terms
        ]
        ratios = [
            count / len(terms) if terms else None
            for count, terms in zip(counts, qa_terms)
        ]
        rule = self._rule
        both_match = all(ratio is None or ratio >= rule.min_overlap for ratio in ratios)
        has_strong_match = any(
            n >= max(rule.part_words, 1) and ratio >= rule.part_overlap
            for n, ratio in zip(counts, ratios)
        )
        return tuple(ratios) if both_match or has_strong_match else None


def _count_overlapping_words(original: list[int], text: list[int]) -> int:
    size = min(_NGRAM_SIZE, len(original))
    text_ngrams = set(zip(*(text[i:] for i in range(size))))
    ngrams = enumerate(zip(*(original[i:] for i in range(size))))
    return len(
        {
            start + i
            for start, ngram in ngrams
            if ngram in text_ngrams
            for i in range(size)
        }
    )
