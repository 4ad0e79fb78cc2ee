import random
from collections import Counter

import numpy as np
import pytest

from clickhub.llm.mixing import (
    cyclic_weights,
    expand_copies,
    mix_sources,
    named_weights,
    round_rates,
)
from clickhub.llm.queries import source_mix
from tests.llm import corpora
from tests.support import to_rows, values

SCHEMA = "doc_id long, text string, source string"


def sum_by_source(rows: list[dict], column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row[column]
    return totals


def expected_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3 * sizes[s] for s in uncapped if scale * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def assert_meets_targets(rows: list[dict], tolerance: float) -> None:
    sizes = sum_by_source(rows, "size")
    targets = expected_targets(sizes)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        assert not row["size"] or abs(row["copies"] - row["rate"]) < 1
    assert sum_by_source(rows, "taken") == pytest.approx(targets, rel=tolerance)


def test_sample_corpus_meets_source_targets(sample):
    rows = to_rows(source_mix(sample.spark, sample.path))
    texts = {
        row["doc_id"]: row["text"]
        for row in corpora.read_table_rows(sample.path, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert_meets_targets(rows, 0.1)


def test_mix_respects_caps_and_is_deterministic_with_edge_case_sources(spark):
    rng = random.Random(0)
    sources = ["hot"] * 3000 + ["b", "B", None, "😀", "￿", ""] * 150 + ["tiny"] * 3
    rows = [(n, "w " * rng.randrange(200), source) for n, source in enumerate(sources)]
    rows += [(-1, None, "void"), (-2, "", "void"), (None, "a b", "hot"), rows[0]]
    rows += [(-3, "w " * 40_000, "hot")]
    docs = corpora.with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "size", "band", "lot"
    )
    first_run, second_run = (
        to_rows(mix_sources(docs.repartition(n), cyclic_weights([1, 2, 3])))
        for n in (2, 5)
    )
    assert len(first_run) == len(rows) and {row["band"] for row in first_run} == {
        "mine"
    }
    assert_meets_targets(first_run, 0.005)
    assert values(first_run, "doc_id", "copies") == values(
        second_run, "doc_id", "copies"
    )


def test_rate_tilting_preserves_long_document_share(spark):
    def make_source_rows(source: str, num_short: int, num_long: int) -> list[tuple]:
        return [("w " * 10, source)] * num_short + [("w " * 100, source)] * num_long

    rows = (
        make_source_rows("chat", 1800, 20)
        + make_source_rows("books", 200, 180)
        + make_source_rows("spam", 10, 1)
    )
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], SCHEMA)
    mixed_rows = to_rows(
        expand_copies(mix_sources(docs, named_weights({"chat": 1, "books": 2}), 0.5))
    )
    assert sum_by_source(mixed_rows, "size") == pytest.approx(
        {"chat": 6700, "books": 13400}, rel=0.005
    )
    # A single sampling rate per source would give long documents 63% of the words.
    assert sum(
        row["size"] for row in mixed_rows if row["size"] == 100
    ) / 20100 == pytest.approx(0.5, abs=0.03)


def test_rounding_carries_errors_to_shorter_documents():
    word_counts = np.array([1000, 300, 200, 40, 30, 20, 10])
    assert round_rates(np.full(7, 1.35), word_counts) @ word_counts == 2160


def test_handles_empty_input(spark):
    assert (
        mix_sources(spark.createDataFrame([], SCHEMA), cyclic_weights([1])).collect()
        == []
    )
