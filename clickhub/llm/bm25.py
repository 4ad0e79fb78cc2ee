"""A BM25 inverted index that uses block-max WAND to retrieve all documents above a threshold.

Scores are normalized by each document's self-score, so one threshold applies to all documents.
Blocks are document ID ranges shared by all terms (Ding and Suel, 2011; Dimopoulos et al., 2013),
which allows vectorizing across queries. Cursors are opened and advanced between pivots only in
blocks that pass the block-max test.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from clickhub.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    parent_indices,
    ranges,
    find_runs,
    segment_sums,
)

_K1 = 1.2
_B = 0.75
# Floating-point tolerance, so rounding doesn't drop a document scoring exactly at the threshold.
_EPSILON = 1e-9
_CHUNK_SIZE = 1 << 18


@dataclass(frozen=True)
class CollectionStats:
    """Collection-wide BM25 statistics: document count, mean length and document frequencies."""

    entries: int
    mean_length: float
    holders: np.ndarray


class Bm25Index:
    """Postings sorted by term and document, with an index of each term's non-empty blocks."""

    def __init__(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        block_size: int = 4,
        whole: CollectionStats | None = None,
    ):
        """Build the index from flattened term IDs (contiguous from 0) and document lengths.

        When indexing a shard, pass the global statistics as ``whole`` to match unsharded scores.
        """
        posting_keys, term_freqs = np.unique(
            terms * len(lengths) + parent_indices(lengths), return_counts=True
        )
        terms, doc_ids = np.divmod(posting_keys, len(lengths))
        whole = whole or CollectionStats(
            len(lengths), lengths.mean(), np.bincount(terms)
        )
        doc_freqs = whole.holders[terms]
        idf = np.log1p((whole.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norms = 1 - _B * (1 - lengths[doc_ids] / whole.mean_length)
        weights = idf * term_freqs * (_K1 + 1) / (term_freqs + _K1 * length_norms)
        self.terms, self.entries = terms, doc_ids
        self.weights = weights / np.bincount(doc_ids, weights)[doc_ids]

        run_starts, run_lengths = find_runs(terms, doc_ids // block_size)
        self._block_entries = block_size
        self._block_count = -(-len(lengths) // block_size)
        self._blocks = doc_ids[run_starts] // block_size
        self._postings = lengths_to_offsets(run_lengths)
        self._maxima = np.maximum.reduceat(self.weights, run_starts)
        self._term_sizes = np.bincount(terms[run_starts])
        self._term_starts = lengths_to_offsets(self._term_sizes)

    def search(
        self, terms: np.ndarray, lengths: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Yield ``(query, document, score)`` given each query's distinct terms and their number."""
        threshold -= _EPSILON
        offsets = lengths_to_offsets(lengths)
        list_counts = segment_sums(self._term_sizes[terms], lengths)
        for batch in bounded_slices(list_counts + self._block_count, _CHUNK_SIZE):
            batch_terms = terms[offsets[batch.start] : offsets[batch.stop]]
            list_ids = ranges(
                self._term_starts[batch_terms], self._term_sizes[batch_terms]
            )
            pairs = (np.arange(batch.stop - batch.start) * self._block_count).repeat(
                list_counts[batch]
            )
            pairs += self._blocks[list_ids]
            is_candidate = (np.bincount(pairs, self._maxima[list_ids]) >= threshold)[
                pairs
            ]
            for pair_id, doc_id, score in self._wand(
                pairs[is_candidate], list_ids[is_candidate], threshold
            ):
                yield batch.start + pair_id // self._block_count, doc_id, score

    def _wand(
        self, pairs: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Traverse the posting lists of many (query, block) pairs, one pivot at a time.

        A pair's pivot is the first document at which the cursors' cumulative upper bound reaches
        the threshold. Earlier documents are skipped unscored; pairs without a pivot are pruned.
        """
        pair_ids, pairs = np.unique(pairs, return_inverse=True)
        cursors, block_size = self._postings[list_ids], self._block_entries
        while len(cursors):
            slots = pairs * block_size + self.entries[cursors] % block_size
            upper_bounds = np.bincount(
                slots, self._maxima[list_ids], len(pair_ids) * block_size
            ).reshape(-1, block_size)
            pivots = (upper_bounds.cumsum(axis=1) < threshold).sum(axis=1)
            has_pivot = pivots < block_size
            is_active = has_pivot[pairs]
            list_ids, cursors = list_ids[is_active], cursors[is_active]
            pivot_docs = self._blocks[list_ids] * block_size + pivots[pairs[is_active]]
            pair_ids, pairs = (
                pair_ids[has_pivot],
                (has_pivot.cumsum() - 1)[pairs[is_active]],
            )

            ends, lagging = self._postings[list_ids + 1], np.arange(len(cursors))
            while len(
                lagging := lagging[self.entries[cursors[lagging]] < pivot_docs[lagging]]
            ):
                cursors[lagging] += 1
                lagging = lagging[cursors[lagging] < ends[lagging]]
            at_pivot = (cursors < ends) & (
                self.entries.take(cursors, mode="clip") == pivot_docs
            )
            scores = np.bincount(
                pairs[at_pivot], self.weights[cursors[at_pivot]], len(pair_ids)
            )
            hits = np.flatnonzero(at_pivot & (scores >= threshold)[pairs])
            matched, first_hits = np.unique(pairs[hits], return_index=True)
            yield from zip(
                pair_ids[matched].tolist(),
                pivot_docs[hits[first_hits]].tolist(),
                scores[matched].tolist(),
            )
            cursors += at_pivot
            pairs, list_ids, cursors = (
                array[cursors < ends] for array in (pairs, list_ids, cursors)
            )
