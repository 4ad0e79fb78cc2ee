import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from clickhub.llm import linking
from clickhub.llm.jaccard_join import PigeonholeScheme, jaccard_components, jaccard_join
from clickhub.llm.queries import near_duplicate_components
from clickhub.llm.words import Words
from tests.llm import corpora
from tests.llm.corpora import (
    values_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
    build_shingle_set,
    find_similar_pairs,
)
from tests.support import values


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate near-duplicate texts of varying lengths.

    Includes a dense cluster, a transitive chain, shared boilerplate and pairs at the threshold.
    """
    rng = random.Random(seed)
    texts = list(corpora.EDGE_CASE_TEXTS)
    for length in [*range(3, 30), *range(30, 400, 23)]:
        base = generate_text(rng, length)
        texts += [
            base,
            f"{base} {generate_text(rng, rng.randrange(1, 2 + length // 4))}",
        ]
        texts += [
            apply_random_edits(rng, base, rng.randrange(1 + length // 30))
            for _ in range(2)
        ]
    cluster_base = generate_text(rng, 120)
    boilerplate = generate_text(rng, 40)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(5)) for _ in range(200)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(12))}" for _ in range(60)
    ]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [generate_text(rng, rng.randrange(5, 40), vocabulary=2) for _ in range(40)]
    long_text = generate_text(rng, 60_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 900),
        apply_random_edits(rng, long_text, 3000),
    ]
    rng.shuffle(texts)
    return texts


def expected_components(texts: list[str | None]) -> list[tuple[int, int]]:
    shingle_sets = [build_shingle_set(text) for text in texts]
    return list(
        zip(
            map(len, shingle_sets),
            corpora.label_connected_components(
                len(shingle_sets), find_similar_pairs(shingle_sets, 80)
            ),
        )
    )


@pytest.mark.parametrize(
    "percent, size", [(80, 5), (50, 2), (30, 1), (95, 3), (100, 5)]
)
def test_probes_find_all_similar_pairs_regardless_of_cost(percent, size):
    texts = [
        text for text in generate_near_duplicates(percent) if len(text or "") < 10_000
    ]
    signatures = PigeonholeScheme(Fraction(percent, 100), size).sign(
        Words.between_spaces(pa.array(texts))
    )
    rng = np.random.default_rng(0)
    posting_keys, probe_keys = (
        [set(keys[rows == row].tolist()) for row in range(len(texts))]
        for rows, keys in (
            signatures.postings(),
            signatures.probes(lambda rows, _: rng.integers(9, size=len(rows)) // 7),
        )
    )
    for left, right in find_similar_pairs(
        [build_shingle_set(text, size) for text in texts], percent
    ):
        assert (
            probe_keys[left] & posting_keys[right]
            and probe_keys[right] & posting_keys[left]
        )


def test_components_match_brute_force_when_clusters_span_tiles(spark):
    texts = generate_near_duplicates(1)
    components_df = jaccard_components(documents(spark, texts), tile_bytes=20_000)
    assert values_sorted_by_id(
        components_df, "n_shingles", "component_id"
    ) == expected_components(texts)


def test_join_emits_each_edge_between_distinct_texts_once(spark):
    texts = generate_near_duplicates(2)
    edges_df, members_df = jaccard_join(documents(spark, texts), tile_bytes=20_000)
    shingle_sets = [build_shingle_set(text) for text in texts]
    text_ids = [
        texts.index(text) if shingle_sets[n] else n for n, text in enumerate(texts)
    ]
    assert values_sorted_by_id(members_df, "text_id") == text_ids
    assert values(edges_df, "left_id", "right_id", "shared", "combined") == sorted(
        (
            left,
            right,
            len(shingle_sets[left] & shingle_sets[right]),
            len(shingle_sets[left] | shingle_sets[right]),
        )
        for left, right in find_similar_pairs(shingle_sets, 80)
        if (text_ids[left], text_ids[right]) == (left, right)
    )


def test_dense_cluster_avoids_all_pairs_comparison(spark):
    rng = random.Random(3)
    base = generate_text(rng, 150)
    docs = documents(spark, [apply_random_edits(rng, base, 1) for _ in range(3000)])
    visit_counts = []
    original_visits = linking._visits

    def visits_spy(*args):
        visits_df = original_visits(*args)
        visit_counts.append(visits_df.count())
        return visits_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(linking, "_visits", visits_spy)
        components_df = jaccard_components(docs, tile_bytes=50_000)
    assert (
        set(values_sorted_by_id(components_df, "component_id")) == {0}
        and visit_counts[0] < 300
    )


def test_sample_corpus_matches_brute_force(sample):
    texts = [row["text"] for row in corpora.read_table_rows(sample.path, "documents")]
    components_df = near_duplicate_components(sample.spark, sample.path)
    assert values_sorted_by_id(
        components_df, "n_shingles", "component_id"
    ) == expected_components(texts)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    docs = documents(
        spark, ["a b", "a b", "c", "A  B", "d", "c"], [7, 7, 7, None, None, 9]
    )
    components_df = jaccard_components(
        corpora.with_conflicting_columns(docs, "component_id")
    )
    assert values(
        components_df, "doc_id", "text", "component_id", "is_first", "key"
    ) == [
        (None, "A  B", 7, False, "mine"),
        (None, "d", None, True, "mine"),
        (7, "a b", 7, False, "mine"),
        (7, "a b", 7, True, "mine"),
        (7, "c", 7, True, "mine"),
        (9, "c", 7, False, "mine"),
    ]


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
