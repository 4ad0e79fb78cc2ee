"""Tokenization and features for the secret tagger: token shape, neighbouring words and file type.

A token is a run of letters and digits, or any other single non-whitespace character.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from clickhub.llm.arrays import sliding_uint64, lengths_to_offsets, ranges, segment_sums
from clickhub.llm.words import Words, flatten_bytes

# Keywords that indicate whether the following value is a secret, grouped by category.
CUE_KEYWORDS = {
    "password": "password passwd passphrase pwd pass passwort",
    "secret": "secret token apikey credential credentials accesstoken authtoken clientsecret",
    "key": "key secretkey accesskey privatekey auth",
    "scheme": "bearer basic",
    "vendor": "ghp gho ghs glpat xoxb xoxp sk rk hf npm whsec",
    "stage": "live test proj",
    "harmless": (
        "commit sha sha1 sha256 md5 checksum hash digest etag uuid id version build revision"
    ),
    "link": "http https postgres postgresql mysql redis mongodb amqp ftp",
    "verb": "is",
    "stand_in": "your example none null true false os env environ getenv self config process",
}
# Prefixes of well-known credentials: cloud access keys, API keys and JSON web tokens.
KEY_PREFIXES = [b"AKIA", b"ASIA", b"AIza", b"eyJh", b"eyJ0"]

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_NOT_HEX = 8
_FOREIGN = 16
_MARK = 32
_LENGTH_BIN_EDGES = [2, 4, 6, 8, 12, 16, 20, 28, 40]
_LENGTH_CLASSES = np.searchsorted(_LENGTH_BIN_EDGES, np.arange(41), "right").astype(
    np.int32
)
# Token kinds: the ASCII code for punctuation, character classes from 128, cue categories from 160.
_NUM_KINDS = 160 + len(CUE_KEYWORDS)
_NUM_SHAPES = 32 * (len(_LENGTH_BIN_EDGES) + 1)


def _byte_class(byte: int) -> int:
    character = chr(byte)
    if byte > 0x7F:
        return _FOREIGN | _NOT_HEX
    if character.isdigit():
        return _DIGIT
    if character.isalpha():
        return (_UPPER if character.isupper() else _LOWER) | _NOT_HEX * (
            character.lower() > "f"
        )
    return _MARK if byte > 0x20 else 0


_BYTE_CLASSES = bytes(_byte_class(byte) for byte in range(256))
_CUE_WORDS = Words.between_spaces(pa.array(CUE_KEYWORDS.values()))
_CUE_HASHES = pd.Index(_CUE_WORDS.hashes())
_CUE_GROUPS = np.append(
    np.arange(1, len(CUE_KEYWORDS) + 1).repeat(_CUE_WORDS.counts), 0
).astype(np.int32)


class Tokens:
    """The tokens of a batch of texts, stored as byte ranges into ``raw``."""

    def __init__(self, texts: pa.Array):
        self.raw, self.offsets = flatten_bytes(texts, b" ")
        self._classes = np.frombuffer(self.raw.translate(_BYTE_CLASSES), np.uint8)
        in_word = self._classes & (_MARK - 1) != 0
        in_token = self._classes != 0
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        self.starts = np.flatnonzero(in_token & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_token & ~continues_word[1:]) + 1
        self.counts = np.diff(np.searchsorted(self.starts, self.offsets))

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array of feature ids per template. Templates use disjoint id ranges."""
        offset = 0
        for values, cardinality in self._templates():
            yield values + offset
            offset += cardinality

    def _templates(self) -> Iterator[tuple[np.ndarray, int]]:
        data = np.frombuffer(self.raw, np.uint8)
        lengths = self.ends - self.starts
        classes = np.bitwise_or.reduceat(self._classes, self.starts).astype(np.int32)
        is_punct = classes == _MARK
        char_flags = classes % _MARK
        lowercased = Words(
            np.frombuffer(self.raw.lower(), np.uint8), self.starts, lengths, self.counts
        )
        cue = _CUE_GROUPS[_CUE_HASHES.get_indexer(lowercased.hashes())]
        kind = np.where(
            is_punct, data[self.starts], np.where(cue > 0, cue + 159, char_flags + 128)
        )
        length_bin = _LENGTH_CLASSES[np.minimum(lengths, 40)]
        shape = length_bin * 32 + char_flags
        no_space_before = (self.starts == self._shifted(self.ends, 1, -1)).astype(
            np.int32
        )
        spacing = 2 * no_space_before + self._shifted(no_space_before, -1)
        kind_with_spacing = 4 * kind + spacing

        yield 4 * shape + spacing, 4 * _NUM_SHAPES
        yield kind_with_spacing, 4 * _NUM_KINDS
        yield self._texture(data, lengths) + 16 * length_bin, 16 * (
            len(_LENGTH_BIN_EDGES) + 1
        )
        for lag in (-2, -1, 1, 2, 3):
            yield self._shifted(kind_with_spacing, lag), 4 * _NUM_KINDS
        for lag in (-2, -1, 1, 2):
            yield 4 * self._shifted(shape, lag) + spacing, 4 * _NUM_SHAPES
        context = self._context(kind, cue, is_punct)
        yield context * _NUM_SHAPES + shape, 4 * (len(CUE_KEYWORDS) + 1) * _NUM_SHAPES
        yield 2 * context + is_punct, 8 * (len(CUE_KEYWORDS) + 1)
        yield self._file_kind(is_punct).repeat(self.counts) * 32 + char_flags, 8 * 32

    def _shifted(self, values: np.ndarray, lag: int, fill_value: int = 0) -> np.ndarray:
        """Return the value ``lag`` tokens earlier in the same text, or ``fill_value`` if none."""
        shifted = np.roll(values, lag)
        padding = np.minimum(self.counts, abs(lag))
        bounds = lengths_to_offsets(self.counts)
        shifted[ranges(bounds[:-1] if lag > 0 else bounds[1:] - padding, padding)] = (
            fill_value
        )
        return shifted

    def _texture(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Flag long tokens with a known key prefix, or else bin their case/digit transition rate."""
        long_tokens = np.flatnonzero(lengths >= 12)
        positions = ranges(self.starts[long_tokens], lengths[long_tokens] - 1)
        transitions = segment_sums(
            (self._classes[positions] ^ self._classes[positions + 1]) & 7 != 0,
            lengths[long_tokens] - 1,
        )
        prefixes = sliding_uint64(data)[self.starts[long_tokens]].astype("<u4")
        has_key_prefix = np.isin(prefixes, np.frombuffer(b"".join(KEY_PREFIXES), "<u4"))
        feature = np.zeros(len(lengths), np.int32)
        feature[long_tokens] = np.where(
            has_key_prefix, 15, 1 + np.ceil(6 * transitions / lengths[long_tokens])
        )
        return feature

    def _context(
        self, kind: np.ndarray, cue: np.ndarray, is_punct: np.ndarray
    ) -> np.ndarray:
        """Encode the previous word's cue category and any assignment or quote in between."""
        punct_flags = np.zeros(_NUM_KINDS, np.int32)
        punct_flags[list(b"=:")], punct_flags[list(b"\"'")] = 1, 2
        token_codes = 4 * cue | punct_flags[kind]
        context = self._shifted(token_codes, 1)
        in_punct_run = self._shifted(is_punct, 1)
        for lag in (2, 3, 4, 5):
            context |= self._shifted(token_codes, lag) * in_punct_run
            in_punct_run &= self._shifted(is_punct, lag)
        return context

    def _file_kind(self, is_punct: np.ndarray) -> np.ndarray:
        """Classify texts as prose, markup, code or config by punctuation ratio; flag short ones."""
        file_type = np.searchsorted(
            [0.15, 0.25, 0.4],
            segment_sums(is_punct, self.counts) / np.maximum(self.counts, 1),
        )
        return (2 * file_type + (self.counts < 16)).astype(np.int32)
