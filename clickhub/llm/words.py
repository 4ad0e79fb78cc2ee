"""Vectorized word tokenization and shingling on Arrow buffers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from clickhub.llm.arrays import (
    bounded_slices,
    sliding_uint64,
    splitmix64,
    odd_constants,
    lengths_to_offsets,
    parent_indices,
    ranges,
    find_runs,
    segment_sums,
    find_true_runs,
)

# Texts are processed in chunks of this size to bound memory use and fit the CPU caches.
CHUNK_BYTES = 1 << 19

_SPACE = 0x20
# Byte translation tables that lowercase A-Z and map every separator to a space.
_WHITESPACE_TRANSLATION = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_PUNCTUATION_TRANSLATION = bytes(
    b if b > 0x7F or chr(b).isalnum() else _SPACE for b in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the :func:`chunk_slices` of its text column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch[column], chunk_bytes)
    )


def map_texts(
    function: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``function`` in chunks as an Arrow UDF. The first of ``columns`` must hold the text."""

    @arrow_udf(result_type)
    def apply_in_chunks(rows: pa.Array) -> pa.Array:
        fields = rows.flatten()
        results = (
            function(*(field[chunk] for field in fields))
            for chunk in chunk_slices(fields[0])
        )
        return pa.concat_arrays(list(results))

    return apply_in_chunks(
        struct(*(column.alias(f"c{n}") for n, column in enumerate(columns)))
    )


def flatten_bytes(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``terminator``, and return the bytes and offsets."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    dtype = pa.large_binary()
    terminated = pc.binary_join_element_wise(
        texts.cast(dtype),
        pa.scalar(b"", dtype),
        pa.scalar(terminator, dtype),
        null_handling="replace",
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return (
        terminated.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def byte_slices(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract the byte range ``[start, end)`` from the text at each row index."""
    raw, offsets = flatten_bytes(texts)
    bounds = zip((offsets[rows] + starts).tolist(), (offsets[rows] + ends).tolist())
    return pa.array([raw[start:end] for start, end in bounds], pa.binary())


def strings_from_bytes(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow string array from the concatenated UTF-8 bytes in ``data``."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(lengths), buffers)


@dataclass(frozen=True)
class Words:
    """Tokenized texts as byte spans of ``data``; ``counts`` holds the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace and lowercase A-Z. A null text has no words."""
        return cls._split(texts, _WHITESPACE_TRANSLATION)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric runs and single Chinese or Japanese characters."""
        texts = pc.utf8_lower(texts)
        data = np.frombuffer(flatten_bytes(texts)[0], np.uint8)
        # Skip the two slow regex replacements if the texts contain only ASCII and Latin letters.
        if (data == 0xC2).any() or (data > 0xC8).any():
            texts = pc.replace_substring_regex(
                texts, r"[^\pL\pN\pM\x00-\x7F\xC0-\xFF]", " "
            )
            texts = pc.replace_substring_regex(
                texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
            )
        return cls._split(texts, _PUNCTUATION_TRANSLATION)

    @classmethod
    def _split(cls, texts: pa.Array, translation: bytes) -> "Words":
        raw, offsets = flatten_bytes(texts, b" ")
        data = np.frombuffer(raw.translate(translation), np.uint8)
        starts, lengths = find_true_runs(data != _SPACE)
        return cls(data, starts, lengths, np.diff(np.searchsorted(starts, offsets)))

    def strings(self) -> pa.Array:
        return strings_from_bytes(self.data[self.data != _SPACE], self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across processes."""
        blocks = sliding_uint64(self.data)
        hashes = splitmix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_index = long_words.repeat(tail_counts)
        offset = 8 * ranges(1, tail_counts)
        tail_blocks = (
            blocks[self.starts[word_index] + offset]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_index] - offset, 8)]
        )
        hashes[long_words] += segment_sums(
            splitmix64(tail_blocks + splitmix64(offset)), tail_counts
        )
        return splitmix64(hashes + self.lengths.astype(np.uint64))

    def shingle_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash per shingle, including duplicates, and the shingle count per text.

        A text with fewer than ``size`` words yields one shingle, or none if it has no words.
        """
        padded, starts, counts = self._shingles(self.hashes(), size)
        span = len(padded) - size + 1
        total = sum(
            padded[n : n + span] * factor
            for n, factor in enumerate(odd_constants(size))
        )
        return splitmix64(total[starts]), counts

    def shingle_numbers(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`shingle_hashes`, but return collision-free, dictionary-encoded ids."""
        word_ids = self.strings().dictionary_encode().indices.to_numpy() + 1
        padded, starts, counts = self._shingles(word_ids, size)
        rows = padded[starts[:, None] + np.arange(size)]
        dtype = pa.binary(size * rows.itemsize)
        shingles = pa.Array.from_buffers(
            dtype, len(rows), [None, pa.py_buffer(rows.tobytes())]
        )
        return shingles.dictionary_encode().indices.to_numpy().astype(np.int64), counts

    def _shingles(self, values: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        """Return word values zero-padded after each text, shingle starts, and counts per text."""
        offsets = lengths_to_offsets(self.counts + size)
        padded = np.zeros(offsets[-1] + size, values.dtype)
        padded[ranges(offsets[:-1], self.counts)] = values
        counts = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        return padded, ranges(offsets[:-1], counts), counts


def deduplicate_lists(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list sorted and deduplicated, and the new lengths. Sorts ``values`` in place."""
    offsets = lengths_to_offsets(counts).tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    run_starts, _ = find_runs(values, parent_indices(counts))
    return values[run_starts], np.diff(np.searchsorted(run_starts, offsets))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace; 0 for null."""
    return map_texts(
        lambda texts: pa.array(Words.between_spaces(texts).counts), "long", text
    )
