import math
import random
from collections import Counter

import numpy as np
import pytest

from clickhub.llm.bm25 import Bm25Index
from clickhub.llm.decontamination import drop_contaminated, find_leaks, split_item
from clickhub.llm.queries import benchmark_leaks
from tests.llm import corpora
from tests.llm.corpora import (
    values_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import values

ITEMS_SCHEMA = "item_id long, text string"


def bm25_score(
    query: set[int], entry: list[int], entries: list[list[int]], doc_freqs: Counter
) -> float:
    norm = 1.2 * (0.25 + 0.75 * len(entry) * len(entries) / sum(map(len, entries)))
    return sum(
        math.log(1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        * (2.2 * term_freq / (term_freq + norm))
        for term, term_freq in Counter(entry).items()
        if term in query
    )


@pytest.mark.parametrize(
    "block_entries, threshold", [(1, 0.5), (4, 0.3), (7, 0.6), (64, 1.0)]
)
def test_wand_matches_exhaustive_scoring(block_entries, threshold):
    rng = random.Random(block_entries)
    weights = [1 / (term + 1) for term in range(60)]
    entries = [list(range(60))] + [
        rng.choices(range(60), weights, k=n % 9 + 1) for n in range(90)
    ]
    queries = [set(rng.choices(range(60), weights, k=count)) for count in range(80)]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    scores = {
        (q, e): bm25_score(query, entry, entries, doc_freqs)
        / bm25_score(set(entry), entry, entries, doc_freqs)
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    }

    def flatten(term_lists: list) -> tuple[np.ndarray, np.ndarray]:
        return np.array([x for terms in term_lists for x in terms]), np.array(
            [len(terms) for terms in term_lists]
        )

    hits = list(
        Bm25Index(*flatten(entries), block_entries).search(*flatten(queries), threshold)
    )
    expected = {
        pair: score for pair, score in scores.items() if score >= threshold - 1e-9
    }
    assert len(hits) == len(expected) > 100
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 6000], ids=["one index", "shards"])
def test_detects_exact_and_modified_items_without_false_positives(spark, index_bytes):
    rng = random.Random(0)
    items = [
        f"{generate_text(rng, 12 + n)}? {generate_text(rng, 1 + n % 15)}."
        for n in range(30)
    ]
    items += [
        f"{generate_text(rng, 400)}?\nAnswer: {generate_text(rng, 200)}",
        "世界上最高的山是哪一座？珠穆朗玛峰",
    ]
    cases = [(item, [item_id]) for item_id, item in enumerate(items)]
    cases += [
        (items[20].upper().replace(" ", "!! “"), [20]),
        (apply_random_edits(rng, items[29], 4), [29]),
        (items[25].partition("?")[0], [25]),
        (f"{items[3]} {generate_text(rng, 50_000)} {items[4]}", [3, 4]),
        (" ".join(sorted(items[28].split())), []),
        (" ".join(items[28].split()[:8]), []),
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(200))} {text} {generate_text(rng, rng.randrange(99))}"
        for text, _ in cases
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    leaks_df = find_leaks(documents(spark, texts), benchmark, index_bytes=index_bytes)
    assert values_sorted_by_id(
        leaks_df.selectExpr("doc_id", "leaks.item_id"), "item_id"
    ) == [ids for _, ids in cases]


def test_sharding_preserves_scores_and_leaks(spark):
    rng = random.Random(1)
    items = [
        f"{generate_text(rng, 12 + 2 * n, 300)}? {generate_text(rng, 25, 300)}"
        for n in range(40)
    ]
    docs = documents(spark, [item.partition("?")[0] for item in items])
    benchmark = spark.createDataFrame(
        list(enumerate([*items, "too short", None])), ITEMS_SCHEMA
    )
    unsharded, sharded = (
        values_sorted_by_id(find_leaks(docs, benchmark, index_bytes=size), "leaks")
        for size in (1 << 20, 8000)
    )
    assert any(unsharded) and not all(unsharded) and sharded == unsharded


def test_question_and_answer_are_verified_separately(spark):
    question = "Which of the seven old harbours on the northern coast stays free of ice all year"
    benchmark = spark.createDataFrame(
        [(1, question, "Port Wend")], ["item_id", "question", "answer"]
    )
    leaks_df = find_leaks(
        documents(spark, [f"{question}? Port Wend!", f"{question}? No idea."]),
        benchmark,
    )
    overlaps_df = leaks_df.selectExpr("doc_id", "inline(leaks)")
    assert values_sorted_by_id(overlaps_df, "question_overlap", "answer_overlap") == [
        (1.0, 1.0),
        (1.0, 0.0),
    ]
    assert split_item("Sure? Why? Because.") == ("Sure? Why? ", "Because.")


def test_flags_sample_documents_containing_benchmark_items(sample):
    items = [row["text"] for row in corpora.read_table_rows(sample.path, "benchmark")]
    texts = [row["text"] for row in corpora.read_table_rows(sample.path, "documents")]
    flagged = values_sorted_by_id(
        benchmark_leaks(sample.spark, sample.path), "contaminated"
    )
    assert any(flagged) and flagged == [
        any(item in text for item in items) for text in texts
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = "what is two plus two? four"
    benchmark = spark.createDataFrame(
        [(1, item), (1, item), (None, item), (2, None), (3, "one")], ITEMS_SCHEMA
    )
    docs = documents(
        spark,
        [*corpora.EDGE_CASE_TEXTS, item, item],
        [None] * (len(corpora.EDGE_CASE_TEXTS) + 2),
    )
    docs = corpora.with_conflicting_columns(docs, "leaks", "contaminated")
    contaminated_df = find_leaks(docs, benchmark).where("contaminated")
    assert (
        values(contaminated_df.select("leaks.item_id", "key"))
        == [([None, 1], "mine")] * 2
    )
    assert values(drop_contaminated(docs, benchmark)) == values(
        docs.where(f"NOT text <=> '{item}'")
    )


def test_handles_empty_input(spark):
    empty_benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    short_benchmark = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    for benchmark in (empty_benchmark, short_benchmark):
        assert values_sorted_by_id(
            find_leaks(documents(spark, ["a"]), benchmark), "contaminated"
        ) == [False]
    assert find_leaks(documents(spark, []), short_benchmark).collect() == []
