"""Match lexicons against batches of texts, and mine new lexicons from labelled texts.

A term is a lowercase word, or a stem followed by a ``*`` wildcard matching one or more letters.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, length, lit

from clickhub.llm.arrays import parent_indices, find_runs
from clickhub.llm.tables import total
from clickhub.llm.words import Words, split_batches

Lexicon = Sequence[str]

# Prefix lengths used to generate candidate stems.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Maximum number of candidate terms collected to the driver for selection.
MAX_CANDIDATES = 2000
# Length normalization: a hit scores 1 in a text of up to this many words, and less in a longer one.
_WORDS_PER_HIT = 150
# A positive text is covered once its hit score reaches this value.
_TARGET_HITS = 2
_MIN_PRECISION = 0.6
# A term's gain must exceed the maximum score that a single text can contribute.
_MIN_GAIN = _TARGET_HITS + 0.5
# A burst is _BURST_HITS hits within a window of _BURST_WORDS words.
_BURST_HITS, _BURST_WORDS = 4, 100
# Upweight negatives to at least this many times the positives, however few are labelled.
_MIN_NEGATIVE_ODDS = 4
# Pre-aggregate term counts over this many bytes of text before the shuffle.
_COUNTING_BYTES = 1 << 22


class EncodedTerms:
    """The words of a batch of texts, dictionary-encoded against a shared ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        words = Words.normalized(texts)
        encoded = words.strings().dictionary_encode()
        self.counts = words.counts
        self.docs = parent_indices(words.counts)
        self.numbers = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary.cast(pa.string())

    def spelled(self, stem_length: int | None) -> pa.Array:
        """Return each vocabulary word's stem (null if too short), or the word for ``None``."""
        if stem_length is None:
            return self.vocabulary
        stems = pc.utf8_replace_slice(self.vocabulary, stem_length, 1 << 30, "*")
        return pc.if_else(
            pc.greater(pc.utf8_length(self.vocabulary), stem_length), stems, None
        )

    def hits(self, lexicons: Sequence[Lexicon]) -> tuple[np.ndarray, np.ndarray]:
        """Return hit counts and densities per text, for each lexicon and lastly for their union.

        A text containing a burst gets at least the burst density, so its length can't dilute it.
        """
        masks = self._memberships(lexicons)
        matched = np.flatnonzero((masks != 0)[self.numbers])
        hits, densities = np.zeros((2, len(self.counts), len(lexicons) + 1))
        for i in range(len(lexicons) + 1):
            positions = matched[masks[self.numbers[matched]] >> i & 1 == 1]
            hits[:, i] = np.bincount(self.docs[positions], minlength=len(self.counts))
            first = positions[: 1 - _BURST_HITS]
            last = positions[_BURST_HITS - 1 :]
            is_burst = (last - first < _BURST_WORDS) & (
                self.docs[first] == self.docs[last]
            )
            densities[self.docs[first[is_burst]], i] = _BURST_HITS / _BURST_WORDS
        return hits, np.maximum(densities, hits / np.maximum(self.counts, 1)[:, None])

    def _memberships(self, lexicons: Sequence[Lexicon]) -> np.ndarray:
        """Return a bitmask per vocabulary word: one bit per lexicon and one for their union."""
        masks_by_length: dict[int | None, dict[str, int]] = {}
        for i, lexicon in enumerate(lexicons):
            for term in lexicon:
                flags = masks_by_length.setdefault(
                    len(term) - 1 if term.endswith("*") else None, {}
                )
                flags[term] = flags.get(term, 0) | 1 << i | 1 << len(lexicons)
        masks = np.zeros(len(self.vocabulary), np.int64)
        for stem_length, flags in masks_by_length.items():
            idx = (
                pc.index_in(self.spelled(stem_length), pa.array(flags))
                .fill_null(-1)
                .to_numpy()
            )
            masks |= np.array([*flags.values(), 0])[idx]
        return masks

    def marks(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(terms, term_ids, docs, scores)`` for whole words and for each stem length."""
        for stem_length in (None, *STEM_LENGTHS):
            encoded = self.spelled(stem_length).dictionary_encode()
            term_ids = (
                encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[self.numbers]
            )
            pairs = np.sort((term_ids << 32 | self.docs)[term_ids >= 0])
            run_starts, counts = find_runs(pairs)
            term_ids = pairs[run_starts] >> 32
            docs = pairs[run_starts] & 0xFFFFFFFF
            scores = counts * np.minimum(_WORDS_PER_HIT / self.counts[docs], 1)
            yield encoded.dictionary, term_ids, docs, np.minimum(scores, _TARGET_HITS)


def mine_lexicons(examples: DataFrame) -> dict[str, Lexicon]:
    """Mine short lexicons that identify the positive rows of ``text_id``, ``text`` and ``label``.

    Labels may be probabilities. Spark counts every term across all examples. A greedy set cover
    then selects the top candidates that cover texts missed by better terms, which excludes words
    that are frequent only because one positive text has many near-duplicates. Selection runs on
    whole words, on stems, and on both.
    """
    candidates = _find_candidate_terms(examples)
    terms = candidates["term"].combine_chunks()

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _COUNTING_BYTES):
            for vocabulary, term_ids, docs, scores in EncodedTerms(
                batch["text"]
            ).marks():
                candidate_ids = (
                    pc.index_in(vocabulary, terms).fill_null(-1).to_numpy()[term_ids]
                )
                columns = [candidate_ids, batch["text_id"].to_numpy()[docs], scores]
                yield pa.record_batch(
                    [c[candidate_ids >= 0] for c in columns],
                    ["term", "text_id", "strength"],
                )

    positives = examples.where("label > 0.5").select("text", "text_id")
    hits = positives.mapInArrow(
        match_candidates, "term int, text_id long, strength double"
    ).toArrow()
    hits = hits.sort_by([("term", "ascending"), ("text_id", "ascending")])
    names = terms.to_pylist()
    noise = candidates["noise"].to_numpy()
    is_stem = np.array([name.endswith("*") for name in names], bool)
    return {
        "words": _greedy_cover(hits, names, np.where(is_stem, np.inf, noise)),
        "stems": _greedy_cover(hits, names, np.where(is_stem, noise, np.inf)),
        "terms": _greedy_cover(hits, names, noise),
    }


def _find_candidate_terms(examples: DataFrame) -> pa.Table:
    """Return high-precision terms in descending order of ``support`` minus ``noise``.

    ``support`` is the hit score on positive texts, and ``noise`` the weighted score on negatives.
    """
    n_pos = total(examples, "label")
    n_texts = examples.count()
    neg_weight = round(
        max(1.0, _MIN_NEGATIVE_ODDS * n_pos / max(n_texts - n_pos, 1)), 2
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _COUNTING_BYTES):
            labels = batch["label"].to_numpy()
            for terms, term_ids, docs, scores in EncodedTerms(batch["text"]).marks():
                # Use integer thousandths so that sums don't depend on aggregation order.
                weights = (
                    np.rint(1000 * scores * probs[docs])
                    for probs in (labels, 1 - labels)
                )
                class_totals = [
                    np.bincount(term_ids, weight, len(terms)).astype(np.int64)
                    for weight in weights
                ]
                yield pa.record_batch(
                    [terms, *class_totals], ["term", "support", "noise"]
                )

    counts = examples.select("text", "label").mapInArrow(
        count_terms, "term string, support long, noise long"
    )
    counts = counts.groupBy("term").agg(
        *((F.sum(name) / 1000).alias(name) for name in ("support", "noise"))
    )
    support, noise = col("support"), col("noise")
    candidates = counts.withColumn("noise", neg_weight * noise).where(
        (support >= _MIN_GAIN)
        & (support >= _MIN_PRECISION * (support + noise + neg_weight))
    )
    # Break ties in favour of the most specific term, which is the safest on unseen data.
    longest_first = length(btrim("term", lit("*"))).desc()
    return (
        candidates.orderBy(noise - support, longest_first, "term")
        .limit(MAX_CANDIDATES)
        .toArrow()
    )


def _greedy_cover(hits: pa.Table, terms: list[str], noise: np.ndarray) -> Lexicon:
    """Greedily select terms by their marginal coverage of positive texts, minus their noise."""
    term_ids = hits["term"].to_numpy()
    scores = hits["strength"].to_numpy()
    docs = np.unique(hits["text_id"].to_numpy(), return_inverse=True)[1]
    uncovered = np.full(len(docs), float(_TARGET_HITS))
    selected = []
    while len(term_ids):
        gains = (
            np.bincount(term_ids, np.minimum(scores, uncovered[docs]), len(terms))
            - noise
        )
        best = gains.argmax()
        if gains[best] < _MIN_GAIN:
            break
        selected.append(terms[best])
        is_best = term_ids == best
        uncovered[docs[is_best]] = np.maximum(
            uncovered[docs[is_best]] - scores[is_best], 0
        )
        is_redundant = np.array(
            [
                _subsumes(term, terms[best]) or _subsumes(terms[best], term)
                for term in terms
            ]
        )
        is_active = ~is_redundant[term_ids] & (uncovered[docs] > 0)
        term_ids = term_ids[is_active]
        docs = docs[is_active]
        scores = scores[is_active]
    return selected


def _subsumes(term: str, other: str) -> bool:
    return term == other or term.endswith("*") and other.startswith(term[:-1])
