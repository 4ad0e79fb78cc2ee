"""Credential detection in text, using regex patterns and a conditional random field (CRF) tagger.

The patterns provide a guaranteed baseline. The tagger adds secrets that they can't describe, such
as passwords in connection strings, bearer tokens and vendor-specific key formats.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from clickhub.llm.arrays import ranges
from clickhub.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf
from clickhub.llm.secret_examples import Example, generate_secret_examples
from clickhub.llm.secret_features import Tokens
from clickhub.llm.tables import Renamed, hash_sample
from clickhub.llm.words import map_texts

# Maps each kind to a regex whose last group captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
TAGGED = "tagged"
KINDS = [*PATTERNS, TAGGED]

_SNIPPET_CHARS = 300
_SPANS_TYPE = pa.list_(pa.struct({"kind": "string", "start": "int64", "end": "int64"}))


def train_secret_tagger(
    docs: DataFrame, num_examples: int = 5000, text_column: str = "text"
) -> ChainCrf:
    """Train the tagger on a bounded sample of snippets injected with synthetic credentials.

    Snippets containing a digit are excluded, as they might contain an unlabelled secret.
    """
    text = col(text_column)
    start = pmod(F.hash(text), greatest(length(text) - _SNIPPET_CHARS, lit(1))) + 1
    snippets_df = docs.select(
        substring(text, start, lit(_SNIPPET_CHARS)).alias("snippet")
    )
    hashed_df = snippets_df.withColumn("hash", xxhash64("snippet"))
    sample = hash_sample(hashed_df, "hash", num_examples).toArrow()["snippet"]
    clean_snippets = [
        text for text in sample.to_pylist() if text and not re.search(r"\d", text)
    ]
    return fit_secret_tagger(generate_secret_examples(clean_snippets, num_examples))


def fit_secret_tagger(examples: list[Example]) -> ChainCrf:
    """Fit the tagger on short texts labelled with secret spans as (start, end) in code points."""
    tokens = Tokens(pa.array([text for text, _ in examples]))
    byte_spans = [
        [offset + len(text[:boundary].encode()) for boundary in span]
        for (text, char_spans), offset in zip(examples, tokens.offsets)
        for span in char_spans
    ]
    starts, ends = np.searchsorted(tokens.starts, np.array(byte_spans).reshape(-1, 2).T)
    tags = np.full(len(tokens.starts), OUTSIDE)
    tags[ranges(starts, ends - starts)] = INSIDE
    tags[starts] = BEGIN
    return ChainCrf.fit(
        np.stack(list(tokens.features())), tags, tokens.counts[tokens.counts > 0]
    )


def scan_secrets(
    docs: DataFrame,
    tagger: ChainCrf,
    text_column: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column of spans: ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by start, then by kind in ``KINDS`` order. An assignment's span covers only its
    value, or with ``whole_matches``, everything from its keyword to the end of its value.
    Tagger spans already covered by a regex span are dropped.

    Returns every row and replaces any existing ``secrets`` column. Null and empty texts have no
    spans.
    """
    table = Renamed.of(docs, text_column)
    schema = "array<struct<kind:string,start:long,end:long>>"
    scan_batch = partial(find_secrets, tagger=tagger, whole_matches=whole_matches)
    spans = map_texts(scan_batch, schema, col("value"))
    return table.restore(table.rows, secrets=spans)


def find_secrets(
    texts: pa.Array, tagger: ChainCrf, whole_matches: bool = False
) -> pa.Array:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        # Prefilter with Arrow's regex engine so Python's slower search only runs on matching texts.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            spans_by_row[row] += [
                (kind, *match.span(0 if whole_matches else match.lastindex))
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII)
                if len(match[match.lastindex]) >= min_length
            ]
    for row, start, end in zip(*_predict_spans(Tokens(texts), tagger)):
        spans_by_row[row].append((TAGGED, start, end))
    return pa.array([_drop_covered_spans(spans) for spans in spans_by_row], _SPANS_TYPE)


def _predict_spans(tokens: Tokens, tagger: ChainCrf) -> list[list[int]]:
    """Return the row indices of the predicted spans, and their starts and ends in code points."""
    tags = tagger.decode(tagger.emissions(tokens.features()), tokens.counts)
    starts = tokens.starts[tags == BEGIN]
    ends = tokens.ends[(tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)]
    rows = np.searchsorted(tokens.offsets, starts, "right") - 1
    utf8_continuations = np.flatnonzero(np.frombuffer(tokens.raw, np.uint8) >> 6 == 2)
    text_offsets, starts, ends = (
        pos - np.searchsorted(utf8_continuations, pos)
        for pos in (tokens.offsets[rows], starts, ends)
    )
    return [
        rows.tolist(),
        (starts - text_offsets).tolist(),
        (ends - text_offsets).tolist(),
    ]


def _drop_covered_spans(spans: list[tuple]) -> list[tuple]:
    filtered_spans, max_end = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if kind != TAGGED or end > max_end:
            filtered_spans.append((kind, start, end))
        max_end = max(max_end, end)
    return filtered_spans
