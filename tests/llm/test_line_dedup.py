import random
from collections import Counter

import pytest

from clickhub.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from clickhub.llm.queries import repeated_line_removal
from tests.llm import corpora
from tests.llm.corpora import values_sorted_by_id, documents, generate_text
from tests.support import values


def brute_force_dedup_lines(
    texts: list[str | None],
    min_lines: int,
    long_words: int | None = None,
    frequent_copies: int | None = None,
) -> list[str | None]:
    def extract_line_ngrams(lines: list[str]) -> list[tuple]:
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        windows = [
            nonblank_indices[start : start + length]
            for length in range(1, min_lines + 1)
            for start in range(len(nonblank_indices) - length + 1)
        ]
        return [
            (indices, tuple(lines[n].strip() for n in indices)) for indices in windows
        ]

    ngram_counts = Counter(
        ngram
        for text in texts
        for _, ngram in extract_line_ngrams((text or "").split("\n"))
    )
    seen, deduped_texts = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        removed_indices = set()
        for indices, ngram in extract_line_ngrams(lines):
            is_long = long_words and len(" ".join(ngram).split()) >= long_words
            is_frequent = frequent_copies and ngram_counts[ngram] >= frequent_copies
            if ngram in seen and (len(ngram) == min_lines or is_long or is_frequent):
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(ngram)
        deduped_texts.append(
            text
            and "\n".join(x for n, x in enumerate(lines) if n not in removed_indices)
        )
    return deduped_texts


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_winnowing_finds_all_duplicate_line_sequences(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", " b\r", "c", "d", "é", "", "  "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)]
    texts += [
        *corpora.EDGE_CASE_TEXTS,
        "\n".join(str(rng.randrange(30)) for _ in range(30_000)),
    ]
    docs = documents(spark, texts)
    sequences_only_df = remove_repeated_lines(
        docs, min_lines, long_words=None, frequent_copies=None
    )
    assert values_sorted_by_id(sequences_only_df, "text") == brute_force_dedup_lines(
        texts, min_lines
    )
    deduped_df = remove_repeated_lines(docs, min_lines)
    assert values_sorted_by_id(deduped_df, "text") == brute_force_dedup_lines(
        texts, min_lines, 5, 3
    )


def test_removes_one_or_two_line_duplicates_if_long_or_frequent(spark):
    long_line = generate_text(random.Random(0), 150)
    chinese_line = "世界上最高的山是哪一座"
    cases = [
        (long_line, long_line),
        (f"before\n {long_line}\nafter", "before\nafter"),
        (long_line, ""),
        ("a b c\nd e", "a b c\nd e"),
        ("a b c\n\nd e\nown", "own"),
        ("Share\nfirst", "Share\nfirst"),
        ("Share\nsecond\nShare", "second"),
        ("Short and rare\nthird", "Short and rare\nthird"),
        ("Short and rare\nfourth", "Short and rare\nfourth"),
        (f"{chinese_line}\n{chinese_line}", chinese_line),
    ]
    docs = documents(spark, [text for text, _ in cases])
    expected = [remaining for _, remaining in cases]
    assert values_sorted_by_id(remove_repeated_lines(docs), "text") == expected
    assert values_sorted_by_id(drop_repeated_lines(docs), "text") == [
        remaining for remaining in expected if remaining
    ]


def test_sample_corpus_matches_brute_force(sample):
    texts = [row["text"] for row in corpora.read_table_rows(sample.path, "documents")]
    deduped_df = repeated_line_removal(sample.spark, sample.path)
    assert values_sorted_by_id(deduped_df, "text") == brute_force_dedup_lines(
        texts, 3, 5, 3
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    text = "a\nb\n\nc"
    docs = documents(spark, [text, text, f"x\n{text}\ny", None, ""], [5, 5, None, 1, 2])
    deduped_df = remove_repeated_lines(
        corpora.with_conflicting_columns(docs, "removed", "N_LINES")
    )
    assert values(
        deduped_df, "doc_id", "text", "n_lines", "removed_lines", "removed"
    ) == [
        (None, "x\ny", 6, [1, 2, 3, 4], "mine"),
        (1, None, 0, [], "mine"),
        (2, "", 0, [], "mine"),
        (5, "", 4, [0, 1, 2, 3], "mine"),
        (5, text, 4, [], "mine"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
