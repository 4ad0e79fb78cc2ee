"""An exact Jaccard self-join on word shingles using the pigeonhole principle (Deng et al., 2015).

Similar sets differ in at most ``d`` shingles. When shingles are hash-partitioned into segments,
each segment in which two sets differ accounts for at least one difference, or two if deleting one
shingle doesn't make them equal. A set therefore finds all its matches by probing some of its
segment subsets, either exactly (weight 1) or with their one-deletion neighbourhoods (weight 2),
until the total weight is ``d + 1``. Choosing the shortest posting lists avoids boilerplate.

The number of segments depends on the size band, and a pair is compared in the band of its larger
set. Most documents have ``d + 1`` subsets that no other document shares. A first pass prunes them
using only the subsets, so neighbourhoods are indexed only for the remaining candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    struct,
    when,
)

from clickhub.llm import linking
from clickhub.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    ranges,
    segment_sums,
)
from clickhub.llm.repeats import Postings, find_repeated_postings
from clickhub.llm.tables import Keyed, Renamed, stored, total
from clickhub.llm.tile_join import CostFunction
from clickhub.llm.words import Words, deduplicate_lists, chunk_slices, map_texts
from clickhub.operators.frames import union_by_name
from clickhub.sources.scratch import materialize

# Allocate extra segments so that probing can skip empty and frequent ones.
_SEGMENT_SLACK_FACTOR = 1.2


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_bytes: int = linking.TILE_BYTES,
) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words``
    forms a single shingle. A text that is null or has no words has an empty set and matches
    nothing. Set sizes are computed on 64-bit hashes; matches are verified on the actual words.

    Returns every row and adds ``n_shingles``, ``component_id`` (the component's minimum id),
    ``component_size`` and ``is_first`` (true for one row per component, the one with that id),
    overwriting existing columns with these names. Rows with null or duplicate ids are treated as
    separate documents; a component with only null ids has a null ``component_id``.
    """
    keyed = Keyed.by(docs, id_column, text_column)
    scheme = PigeonholeScheme(linking.similarity_threshold(threshold), shingle_words)
    return keyed.restore(
        keyed.with_findings(_components(keyed.rows, scheme, tile_bytes)),
        n_shingles=col("n_shingles"),
        component_id=coalesce("component_id", "id"),
        component_size=coalesce("component_size", lit(1)),
        is_first=coalesce("first_key", "key") == col("key"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Return the first row of each component from :func:`jaccard_components`, unchanged."""
    table = Renamed.of(docs, text_column)
    components = jaccard_components(
        table.rows, id_column=table.name_of(id_column), text_column="value", **options
    )
    return table.restore(components.where("is_first"))


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_bytes: int = linking.TILE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    Each text is identified by its minimum document id. Pairs have ``left_id``, ``right_id``,
    ``shared`` (intersection size), ``combined`` (union size) and ``similarity``; the mapping has
    ``doc_id`` and ``text_id``. Edge cases are handled as in :func:`jaccard_components`, but unlike
    that function, the runtime grows with the number of pairs.
    """
    scheme = PigeonholeScheme(linking.similarity_threshold(threshold), shingle_words)
    screened = _screen(Keyed.by(docs, id_column, text_column).rows, scheme)
    candidates = screened.where("digest IS NOT NULL")
    texts = linking.deduplicate_texts(candidates, F.min("id").alias("text_id"))
    text_ids = texts.select("node", "text_id")
    ids = array_sort(array("one_id", "other_id"))
    pairs = (
        linking.find_similar_pairs(texts, scheme, tile_bytes)
        .join(text_ids.toDF("one", "one_id"), "one")
        .join(text_ids.toDF("other", "other_id"), "other")
        .select(ids[0].alias("left_id"), ids[1].alias("right_id"), "shared", "combined")
        .withColumn("similarity", col("shared") / col("combined"))
    )
    members = _join_candidates(screened, texts.select("digest", "text_id"))
    return pairs, members.select("id", coalesce("text_id", "id")).toDF(
        "doc_id", "text_id"
    )


@dataclass(frozen=True)
class PigeonholeScheme:
    """A signature scheme defining the size bands and their segment counts for a threshold."""

    threshold: Fraction
    shingle_words: int

    def band_limits(self) -> np.ndarray:
        """Return each band's maximum set size. Similar sets fall in the same or adjacent bands."""
        limits = [4]
        while limits[-1] < 1 << 32:
            limits.append(
                math.ceil(limits[-1] * max(Fraction(7, 4), 1 / self.threshold))
            )
        return np.array(limits)

    def max_distance(self, combined_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return combined_sizes * (denominator - numerator) // (denominator + numerator)

    def sign(self, words: Words) -> "Subsets":
        return Subsets(
            self, *deduplicate_lists(*words.shingle_hashes(self.shingle_words))
        )


class Subsets:
    """A batch of shingle sets partitioned into segments.

    Each set is partitioned for its own band, and again for the next band if it could match there.
    Each partitioning has a row index and a quota, the total weight its probes must reach. Each
    segment has a partitioning index (``cuts``), a size and the fingerprint of its subset.
    """

    def __init__(
        self, scheme: PigeonholeScheme, shingles: np.ndarray, sizes: np.ndarray
    ):
        limits = scheme.band_limits()
        max_match_sizes = (
            sizes * scheme.threshold.denominator // scheme.threshold.numerator
        )
        base_bands = np.searchsorted(limits, sizes)
        num_bands = (sizes > 0) * (1 + (max_match_sizes > limits[base_bands]))
        self.set_sizes = sizes
        self.rows = parent_indices(num_bands)
        self.in_next_band = ranges(0, num_bands)
        bands = base_bands[self.rows] + self.in_next_band
        lengths = sizes[self.rows]
        capped_match_sizes = np.minimum(max_match_sizes[self.rows], limits[bands])
        self.quotas = scheme.max_distance(lengths + capped_match_sizes) + 1
        self.segments = (
            _SEGMENT_SLACK_FACTOR * scheme.max_distance(2 * limits[bands])
        ).astype(np.int64) + 4

        # Shingle hashes are sorted, so each segment's hashes are contiguous.
        self._shingles = shingles[ranges(lengths_to_offsets(sizes)[self.rows], lengths)]
        segment_ids = (self._shingles >> np.uint64(33)).view(
            np.int64
        ) * self.segments.repeat(lengths) >> 31
        segment_ids += lengths_to_offsets(self.segments)[:-1].repeat(lengths)
        self.cuts = parent_indices(self.segments)
        self.sizes = np.bincount(segment_ids, minlength=len(self.cuts))
        self._sums = segment_sums(self._shingles, self.sizes) + splitmix64(
            ranges((bands + 1) << 40, self.segments)
        )
        self.fingerprints = splitmix64(self._sums)

    def may_have_partners(self, shared: np.ndarray) -> np.ndarray:
        """Flag sets that may have a match, given per-band counts of shared non-empty subsets."""
        unique = (
            segment_sums(self.sizes > 0, self.segments)
            - shared[self.rows, self.in_next_band]
        )
        return (
            np.bincount(self.rows[unique < self.quotas], minlength=len(self.set_sizes))
            > 0
        )

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return postings with even keys for subsets and odd keys for one-deletion neighbours."""
        rows, subsets, neighbours = self._keys()
        return (
            np.concatenate([rows, rows.repeat(self.sizes)]),
            np.concatenate([subsets, neighbours | 1]),
        )

    def probes(self, cost: CostFunction) -> tuple[np.ndarray, np.ndarray]:
        """Greedily select the cheapest probes that meet each partitioning's quota."""
        rows, subsets, neighbours = self._keys()
        neighbour_rows = rows.repeat(self.sizes)
        exact_cost = cost(rows, subsets)
        deletion_cost = cost(rows, subsets | 1) + segment_sums(
            cost(neighbour_rows, neighbours), self.sizes
        )
        # A segment's one-deletion probe requires its exact probe, so it must never sort before it.
        costs = np.minimum(
            np.concatenate([exact_cost, np.maximum(deletion_cost, exact_cost)]),
            (1 << 31) - 1,
        )
        order = np.argsort(np.tile(self.cuts, 2) << 31 | costs, kind="stable")
        selected = np.zeros(len(costs), bool)
        selected[
            order[ranges(2 * lengths_to_offsets(self.segments)[:-1], self.quotas)]
        ] = True
        use_exact, use_deletion = selected.reshape(2, -1)
        use_neighbour = use_deletion.repeat(self.sizes)
        return (
            np.concatenate(
                [rows[use_exact], rows[use_deletion], neighbour_rows[use_neighbour]]
            ),
            np.concatenate(
                [
                    subsets[use_exact],
                    subsets[use_deletion] | 1,
                    neighbours[use_neighbour],
                ]
            ),
        )

    def _keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        neighbours = splitmix64(self._sums.repeat(self.sizes) - self._shingles)
        return (
            self.rows[self.cuts],
            self.fingerprints.view(np.int64) & -2,
            neighbours.view(np.int64) & -2,
        )


@stored
def _components(
    rows: DataFrame, scheme: PigeonholeScheme, tile_bytes: int
) -> DataFrame:
    screened = _screen(rows, scheme)
    first = F.min(struct(col("id").isNull().alias("nameless"), "id", "key")).alias(
        "first"
    )
    candidates = screened.where("digest IS NOT NULL")
    texts = linking.deduplicate_texts(candidates, first, count("*").alias("copies"))
    texts = linking.with_components(texts, scheme, tile_bytes)
    components = texts.groupBy("component").agg(
        F.min("first")["id"].alias("component_id"),
        F.min("first")["key"].alias("first_key"),
        F.sum("copies").alias("component_size"),
    )
    by_digest = texts.select("digest", "component").join(
        materialize(components), "component"
    )
    members = _join_candidates(screened, by_digest)
    return members.select(
        "key", "n_shingles", "component_id", "first_key", "component_size"
    )


def _join_candidates(screened: DataFrame, by_digest: DataFrame) -> DataFrame:
    """Left join on ``digest``, keeping the many rows with a null join key out of the shuffle."""
    rows = screened.drop("text", "seeds")
    return union_by_name(rows.join(by_digest, "digest"), rows.where("digest IS NULL"))


@stored
def _screen(rows: DataFrame, scheme: PigeonholeScheme) -> DataFrame:
    """Return ``key``, ``id`` and ``n_shingles`` for all rows, with ``text`` for candidates only."""

    def screen_batch(
        texts: pa.Array, own_counts: pa.Array, next_counts: pa.Array
    ) -> pa.Array:
        subsets = scheme.sign(Words.between_spaces(texts))
        shared = np.stack(
            [counts.fill_null(0).to_numpy() for counts in (own_counts, next_counts)],
            axis=1,
        )
        fields = [subsets.set_sizes, subsets.may_have_partners(shared)]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "suspect"])

    rows = rows.select("key", "id", "value")
    rows = rows.join(_shared_subsets(rows, scheme).hint("shuffle_hash"), "key", "left")
    columns = col("value"), col("in_own"), col("in_next")
    rows = rows.withColumn(
        "verdict", map_texts(screen_batch, "n_shingles long, suspect boolean", *columns)
    )
    text = when(col("verdict.suspect"), col("value"))
    digest = linking.text_digest(text).alias("digest")
    return rows.select(
        "key", "id", "verdict.n_shingles", "seeds", text.alias("text"), digest
    )


@stored
def _shared_subsets(rows: DataFrame, scheme: PigeonholeScheme) -> DataFrame:
    """Count the non-empty subsets each ``key`` shares with other sets, in each of its two bands."""

    def generate_postings(batch: pa.RecordBatch) -> Iterator[Postings]:
        for chunk in chunk_slices(batch["value"]):
            subsets = scheme.sign(Words.between_spaces(batch["value"][chunk]))
            non_empty = subsets.sizes > 0
            parents = subsets.cuts[non_empty]
            keys = batch["key"][chunk].to_numpy()[subsets.rows]
            yield Postings(
                subsets.fingerprints[non_empty],
                [keys[parents], subsets.in_next_band[parents]],
            )

    estimated_words = total(rows, octet_length("value")) // 5
    estimated_postings = min(
        2 * estimated_words, 5 * scheme.max_distance(estimated_words)
    )
    shared = find_repeated_postings(
        rows.select("key", "value"),
        generate_postings,
        ["key", "in_next_band"],
        estimated_postings,
    )
    return shared.groupBy("key").agg(
        count_if(col("in_next_band") == 0).alias("in_own"),
        F.sum("in_next_band").alias("in_next"),
        linking.seeds(),
    )
