"""Similarity join within one tile of texts: index, probe, and verify on exact shingles.

A text is only matched against texts with a higher ``rank``. Texts with the same rank are already
known to be connected.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa

from clickhub.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    ranges,
    find_runs,
    segment_sums,
)
from clickhub.llm.words import Words, deduplicate_lists

# Maps row indices and their candidate probe keys to the number of hits each probe would return.
CostFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

# The low bits of a rank hold the smallest node id with that rank.
NODE_BITS = 56
LINK_SCHEMA = "one long, other long, shared long, combined long"

# Candidates are processed in chunks of this many array elements.
_CHUNK_SIZE = 1 << 18


class Signatures(Protocol):
    """The signatures of a batch of texts, as row indices and 64-bit keys.

    If two texts are similar, each probes one of the other's posting keys. Keys come in sibling
    pairs that differ in the lowest bit. A text only probes the siblings of its posting keys and
    its own even posting keys.
    """

    def postings(self) -> tuple[np.ndarray, np.ndarray]: ...

    def probes(self, cost: CostFunction) -> tuple[np.ndarray, np.ndarray]: ...


class SimilarityScheme(Protocol):
    """A similarity criterion, and a signature scheme that makes similar texts candidate pairs."""

    threshold: Fraction
    shingle_words: int

    def sign(self, words: Words) -> Signatures: ...


class PostingLists:
    """The posting list length and maximum rank for each key of an inverted index."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray, top_ranks: np.ndarray):
        self.keys = pd.Index(keys)
        self.lengths = lengths
        self.top_ranks = top_ranks

    @classmethod
    def index(
        cls, rows: np.ndarray, keys: np.ndarray, ranks: np.ndarray
    ) -> tuple["PostingLists", np.ndarray]:
        """Group postings by key and return the posting lists and their concatenated row indices."""
        order = np.argsort(keys)
        rows, keys = rows[order], keys[order]
        starts, lengths = find_runs(keys)
        return (
            cls(keys[starts], lengths, np.maximum.reduceat(ranks[rows], starts)),
            rows,
        )

    def hits(
        self, signatures: Signatures, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and list indices for the cheapest sufficient probes that hit a higher rank."""

        def lookup(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            list_idx = self.keys.get_indexer(keys)
            matches = np.flatnonzero(list_idx >= 0)
            matches = matches[self.top_ranks[list_idx[matches]] > ranks[rows[matches]]]
            return matches, list_idx[matches]

        def compute_costs(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
            costs = np.zeros(len(keys), np.int64)
            matches, list_idx = lookup(rows, keys)
            costs[matches] = self.lengths[list_idx]
            return costs

        rows, keys = signatures.probes(compute_costs)
        matches, list_idx = lookup(rows, keys)
        order = np.argsort(rows[matches], kind="stable")
        return rows[matches[order]], list_idx[order]


class _ShingleSets:
    """The exact shingle sets of a tile's texts."""

    def __init__(self, words: Words, shingle_words: int):
        self._numbers, self.sizes = deduplicate_lists(
            *words.shingle_numbers(shingle_words)
        )
        self._offsets = lengths_to_offsets(self.sizes)
        self._marked = np.zeros(len(self._numbers), bool)

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's intersection size. Pairs with the same left row must be adjacent."""
        counts = np.zeros(len(left), np.int64)
        for chunk in bounded_slices(self.sizes[right], _CHUNK_SIZE):
            sizes = self.sizes[right[chunk]]
            right_shingles = self._numbers[ranges(self._offsets[right[chunk]], sizes)]
            starts, _ = find_runs(left[chunk])
            bounds = [*lengths_to_offsets(sizes)[starts].tolist(), len(right_shingles)]
            is_shared = np.empty(len(right_shingles), bool)
            for row, start, end in zip(
                left[chunk][starts].tolist(), bounds, bounds[1:]
            ):
                left_shingles = self._numbers[
                    self._offsets[row] : self._offsets[row + 1]
                ]
                self._marked[left_shingles] = True
                is_shared[start:end] = self._marked[right_shingles[start:end]]
                self._marked[left_shingles] = False
            counts[chunk] = segment_sums(is_shared, sizes)
        return counts


def _iter_candidate_pairs(
    tile: pa.Table, signatures: Signatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct pairs of a probe row and a higher-ranked indexed row, in bounded chunks."""
    ranks, is_indexed, is_probe = (
        tile[name].to_numpy() for name in ("rank", "hosted", "probing")
    )
    rows, keys = signatures.postings()
    index, posting_rows = PostingLists.index(
        rows[is_indexed[rows]], keys[is_indexed[rows]], ranks
    )
    rows, list_idx = index.hits(
        signatures, np.where(is_probe, ranks, np.iinfo(np.int64).max)
    )
    list_starts = lengths_to_offsets(index.lengths)[list_idx]
    lengths = index.lengths[list_idx]
    _, probe_counts = find_runs(rows)
    bounds = lengths_to_offsets(probe_counts)
    for text_slice in bounded_slices(segment_sums(lengths, probe_counts), _CHUNK_SIZE):
        chunk = slice(bounds[text_slice.start], bounds[text_slice.stop])
        left = rows[chunk].repeat(lengths[chunk])
        right = posting_rows[ranges(list_starts[chunk], lengths[chunk])]
        pairs = np.sort((left * len(tile) + right)[ranks[right] > ranks[left]])
        yield np.divmod(pairs[find_runs(pairs)[0]], len(tile))


def join_tile(tile: pa.Table, scheme: SimilarityScheme, spanning: bool) -> pa.Table:
    """Return a tile's similar pairs, or if ``spanning``, a forest with the same components.

    In spanning mode, each text verifies its candidates in batches of increasing size and skips
    those already in its connected component.
    """
    words = Words.between_spaces(tile["text"])
    nodes = tile["node"].to_numpy()
    shingle_sets = _ShingleSets(words, scheme.shingle_words)
    numerator, denominator = scheme.threshold.as_integer_ratio()
    labels = np.unique(tile["rank"].to_numpy(), return_inverse=True)[1]
    edges = [np.empty((4, 0), np.int64)]

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = shingle_sets.shared(left, right)
        union = shingle_sets.sizes[left] + shingle_sets.sizes[right] - overlap
        return np.stack([left, right, overlap, union])[
            :, denominator * overlap >= numerator * union
        ]

    for left, right in _iter_candidate_pairs(tile, scheme.sign(words)):
        sizes = np.stack([shingle_sets.sizes[left], shingle_sets.sizes[right]])
        pending = denominator * sizes.min(axis=0) >= numerator * sizes.max(axis=0)
        batch_size = 1
        if not spanning:
            matches = verify_pairs(left[pending], right[pending])
            edges.append(np.vstack([nodes[matches[:2]], matches[2:]]))
            continue
        while (pending := pending & (labels[left] != labels[right])).any():
            left, right = left[pending], right[pending]
            pending = ranges(0, find_runs(left)[1]) >= batch_size
            labels = _merge_labels(
                labels, *verify_pairs(left[~pending], right[~pending])[:2]
            )
            batch_size *= 4
    if spanning:
        edges.append(_star_edges(tile["rank"].to_numpy() % (1 << NODE_BITS), labels))
    return pa.table(list(np.hstack(edges)), ["one", "other", "shared", "combined"])


def _merge_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return component labels merged so that both rows of each pair share a label."""
    while (labels[left] != labels[right]).any():
        endpoints = np.sort([labels[left], labels[right]], axis=0)
        parents = np.arange(len(labels))
        np.minimum.at(parents, endpoints[1], endpoints[0])
        while (parents[parents] != parents).any():
            parents = parents[parents]
        labels = parents[labels]
    return labels


def _star_edges(nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return edges from each node to its component's smallest node, in ``LINK_SCHEMA`` layout."""
    min_nodes = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(min_nodes, labels, nodes)
    edges = np.unique(
        np.stack([nodes, min_nodes[labels]])[:, nodes != min_nodes[labels]], axis=1
    )
    return np.vstack([edges, np.zeros_like(edges)])
