import random

import numpy as np
import pyarrow as pa
import pytest

from clickhub.llm import paragraph_dedup
from clickhub.llm.paragraph_dedup import (
    MinHashScheme,
    remove_repeated_paragraphs,
    tune_bands,
)
from clickhub.llm.spans import remove_spans, collect_spans_by_key
from clickhub.llm.words import Words
from tests.llm import corpora
from tests.llm.corpora import (
    values_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import spark_work, values


def brute_force_dedup_paragraphs(
    texts: list[str | None], min_words: int = 1
) -> list[str | None]:
    lines = [
        (doc_id, line)
        for doc_id, text in enumerate(texts)
        for line in (text or "").splitlines(True)
    ]
    shingle_sets = [
        corpora.build_shingle_set(line if len(line.split()) >= min_words else "")
        for _, line in lines
    ]
    representatives = set(
        corpora.label_connected_components(
            len(shingle_sets), corpora.find_similar_pairs(shingle_sets, 80)
        )
    )
    deduped_texts = [text and "" for text in texts]
    for doc_id, line in (lines[index] for index in sorted(representatives)):
        deduped_texts[doc_id] += line
    return deduped_texts


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.999), (0.5, 0.99), (0.9, 0.9999), (1.0, 0.9)]
)
def test_tuned_bands_meet_target_recall(threshold, recall):
    num_bands, rows_per_band = tune_bands(threshold, recall)
    assert 1 - (1 - threshold**rows_per_band) ** num_bands >= recall


def test_pairs_at_threshold_collide_at_expected_rate():
    rng = random.Random(0)
    word_lists = [generate_text(rng, 54).split() for _ in range(4000)]
    texts = [
        " ".join(words[start : start + 49]) for words in word_lists for start in (0, 5)
    ]
    keys = (
        MinHashScheme(0.8, 5, *tune_bands(0.8, 0.999))
        .sign(Words.between_spaces(pa.array(texts)))
        .keys
    )
    assert np.mean((keys[::2] == keys[1::2]).any(axis=1)) >= 0.997


@pytest.mark.parametrize("options", [{}, {"min_words": 25}], ids=["all", "long only"])
def test_dedup_matches_brute_force(spark, options):
    rng = random.Random(1)
    pool = [generate_text(rng, rng.randrange(10, 150)) for _ in range(40)] + [
        generate_text(rng, 90)
    ] * 20
    lines = [
        apply_random_edits(rng, rng.choice(pool), rng.randrange(4)) for _ in range(600)
    ]
    texts = [
        "\n".join(lines[start : start + 4]) for start in range(0, 600, 4)
    ] + corpora.EDGE_CASE_TEXTS
    long_text = generate_text(rng, 80_000)
    texts += [f"{long_text}\n{apply_random_edits(rng, long_text, 100)}\nend"]
    deduped_df = remove_repeated_paragraphs(
        documents(spark, texts), passage_words=None, **options
    )
    assert values_sorted_by_id(deduped_df, "text") == brute_force_dedup_paragraphs(
        texts, **options
    )


def test_removes_exact_and_near_duplicate_short_paragraphs(spark):
    rng = random.Random(5)
    text = "\n".join(generate_text(rng, num_words) for num_words in (21, 16, 2))
    line = generate_text(rng, 20)
    deduped_df = remove_repeated_paragraphs(
        documents(spark, [text, text, line, f"{line} more\nown"])
    )
    assert values_sorted_by_id(deduped_df, "text") == [text, "", line, "own"]


def test_detects_duplicate_passage_within_different_paragraphs(spark):
    rng = random.Random(2)
    passages = [generate_text(rng, 50) for _ in range(30)] + [generate_text(rng, 31)]
    text_parts = [
        (generate_text(rng, 200), passage, generate_text(rng, 200))
        for passage in passages * 2
    ]
    texts = [" ".join(parts) for parts in text_parts]
    deduped_texts = values_sorted_by_id(
        remove_repeated_paragraphs(documents(spark, texts)), "text"
    )
    assert deduped_texts[:31] == texts[:31] and deduped_texts[-1] == texts[-1]
    for (prefix, _, suffix), text in zip(text_parts[31:-1], deduped_texts[31:-1]):
        assert (
            text.startswith(prefix)
            and text.endswith(suffix)
            and len(text.split()) <= 418
        )


@pytest.mark.parametrize("passage_words", [50, 16])
def test_removes_full_span_matching_any_earlier_passage(spark, passage_words):
    rng = random.Random(4)
    texts, expected = [], []
    for extra_words in range(0, 80, 2):
        words = generate_text(rng, passage_words + extra_words + 9).split()
        full = " ".join(words)
        middle = " ".join(words[4:-5])
        cases = [
            (middle, middle),
            (full, full.replace(middle, "")),
            (full, ""),
            (middle, ""),
        ]
        for passage, remaining in cases:
            prefix = rng.choice(
                ["", f"{generate_text(rng, 5)} ", f"{generate_text(rng, 150)} "]
            )
            suffix = "" if len(prefix.split()) == 150 else f" {generate_text(rng, 150)}"
            texts.append(prefix + passage + suffix)
            expected.append(prefix + remaining + suffix)
    deduped_df = remove_repeated_paragraphs(
        documents(spark, texts), passage_words=passage_words
    )
    assert values_sorted_by_id(deduped_df, "text") == expected


def test_one_variant_among_exact_duplicates_adds_little_overhead(spark):
    words = generate_text(random.Random(6), 1200).split()
    text = " ".join(words)
    variant = " ".join(
        "edit" if pos % 60 == 59 else word for pos, word in enumerate(words)
    )

    def dedup_and_count_reads(texts: list[str]) -> tuple[list[list[str]], int]:
        df = documents(spark, texts).toDF("key", "value")
        with spark_work(spark) as metrics:
            spans = paragraph_dedup._later_passages(df, 50, len(texts) * len(words))
        df = df.join(collect_spans_by_key(spans), "key", "left")
        df = df.withColumn(
            "kept", remove_spans(df.value, df.spans)["kept"].cast("string")
        )
        return [
            remaining.split()
            for remaining in values_sorted_by_id(df, "kept", id_column="key")
        ], metrics.rows_read

    _, baseline_rows_read = dedup_and_count_reads([text] * 101)
    remaining_words, variant_rows_read = dedup_and_count_reads(
        [text] * 50 + [variant] + [text] * 50
    )
    assert remaining_words == [words] + [[]] * 49 + [["edit"] * 20] + [[]] * 50
    assert variant_rows_read < 1.5 * baseline_rows_read


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    line = generate_text(random.Random(3), 30)
    docs = documents(spark, [line, line, f"x\n{line}\ny", None, ""], [5, 5, None, 1, 2])
    deduped_df = remove_repeated_paragraphs(
        corpora.with_conflicting_columns(docs, "paragraphs", "n_removed")
    )
    assert values(
        deduped_df, "doc_id", "text", "n_removed_paragraphs", "paragraphs"
    ) == [
        (None, "x\ny", 1, "mine"),
        (1, None, 0, "mine"),
        (2, "", 0, "mine"),
        (5, "", 1, "mine"),
        (5, line, 0, "mine"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_paragraphs(documents(spark, [])).collect() == []
