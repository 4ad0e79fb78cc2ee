import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickhub.llm.queries import repeated_substring_removal
from clickhub.llm.suffix_array import build_suffix_arrays
from clickhub.llm.suffix_dedup import remove_repeated_substrings
from tests.llm import corpora
from tests.llm.corpora import (
    values_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import values

BYTE_STRINGS = st.lists(
    st.sampled_from([b"\x00", b"a", b"b", b"ab", b"aab", b"\xff"]), max_size=40
).map(b"".join)


def brute_force_dedup_substrings(
    texts: list[str | None], length: int
) -> list[tuple[bytes, list[dict]]]:
    """Return the remaining bytes and removed spans for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
                spans,
            )
        )
    return results


@given(st.lists(BYTE_STRINGS | st.binary(max_size=30), min_size=1, max_size=6))
@settings(max_examples=300, deadline=None, database=None)
def test_builds_suffix_array_per_segment(segments):
    expected, offset = [], 0
    for segment in segments:
        expected += [
            offset + start
            for start in sorted(range(len(segment)), key=lambda n: segment[n:])
        ]
        offset += len(segment)
    data = np.frombuffer(b"".join(segments), np.uint8)
    assert (
        build_suffix_arrays(
            data, np.array([len(segment) for segment in segments])
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("length", [100, 7])
def test_substring_dedup_matches_brute_force(spark, length):
    rng = random.Random(length)
    passage = generate_text(rng, 30)
    page = generate_text(rng, 300)
    long_text = generate_text(rng, 15_000)
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "y" * 99,
        "y" * 100,
        "z" * 101,
        "ab" * 50 + "a",
        "cd" * 51,
        "😀" * 60,
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(9))} {passage} {generate_text(rng, rng.randrange(9))}"
        for _ in range(400)
    ]
    texts += [apply_random_edits(rng, page, rng.randrange(8)) for _ in range(40)] + [
        page
    ] * 20
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        long_text[5000:5200] * 3,
        "w" * 200_000,
    ]
    for size in range(95, 106):
        shared = "".join(rng.choices("0123456789", k=size))
        texts += [
            f"{generate_text(rng, 20)}<{shared}>",
            f"({shared}){generate_text(rng, 20)}",
            shared[:50],
            shared[50:],
        ]
    rng.shuffle(texts)
    deduped_df = remove_repeated_substrings(documents(spark, texts), length)
    assert values_sorted_by_id(
        deduped_df, "kept", "removed_spans"
    ) == brute_force_dedup_substrings(texts, length)


def test_sample_corpus_matches_brute_force(sample):
    texts = [row["text"] for row in corpora.read_table_rows(sample.path, "documents")]
    digests_df = repeated_substring_removal(sample.spark, sample.path)
    assert values_sorted_by_id(
        digests_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == [
        (
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for text, (remaining_bytes, spans) in zip(
            texts, brute_force_dedup_substrings(texts, 100)
        )
    ]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    docs_df = documents(spark, ["abcdef", "abcdef", "xbcdey", None], [5, 5, None, 1])
    deduped_df = remove_repeated_substrings(
        corpora.with_conflicting_columns(docs_df, "cut", "kept"), 4
    )
    assert values(deduped_df, "doc_id", "kept", "n_removed", "cut") == [
        (None, b"xy", 4, "mine"),
        (1, b"", 0, "mine"),
        (5, b"", 6, "mine"),
        (5, b"abcdef", 0, "mine"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
