import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from clickhub.llm.queries import nearest_embeddings
from clickhub.llm.vector_search import quantize, top_inner_products
from tests.llm import corpora
from tests.support import values

SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(
    rows: list[tuple[int, list[int]]], query_modulus: int, k: int
) -> list[tuple]:
    neighbors = []
    for index, (query_id, query) in enumerate(rows):
        if query_id % query_modulus == 0:
            candidates = rows[:index] + rows[index + 1 :]
            scores = sorted(
                (-sum(map(math.prod, zip(query, vector))), vec_id)
                for vec_id, vector in candidates
            )
            neighbors += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(scores[:k], 1)
            ]
    return sorted(neighbors)


@pytest.mark.parametrize("dimensions, spread", [(4, 0.1), (24, 1.5)])
def test_coordinate_and_norm_pruning_matches_brute_force(spark, dimensions, spread):
    rng = np.random.default_rng(dimensions)
    points = (
        rng.normal(size=(2000, dimensions))
        * 20
        * rng.lognormal(0, spread, size=(2000, 1))
    )
    points[rng.permutation(2000)[:600]] = points[0]
    points[50] = 0
    rows = list(enumerate(points.astype(int).tolist(), -100))
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    neighbors_df = top_inner_products(
        vectors_df, col("vec_id") % 25 == 0, 7, shard_vectors=300
    )
    assert values(neighbors_df) == brute_force_knn(rows, 25, 7)


def test_sample_embeddings_match_brute_force(sample):
    embeddings = corpora.read_table_rows(sample.path, "embeddings")
    rows = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    assert values(nearest_embeddings(sample.spark, sample.path)) == brute_force_knn(
        rows, 20, 20
    )


def test_handles_edge_case_vectors_duplicate_ids_and_conflicting_columns(spark):
    valid_rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, []),
        (2, [-3]),
        (3, [2**30 + 1, 1, 5]),
        (4, [2**30 + 3, 1]),
    ]
    rows = [*valid_rows, (None, [9, 9]), (6, None), (8, [1, None]), (10, [2**40])]
    vectors_df = corpora.with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "score", "rank"
    )
    assert values(
        top_inner_products(vectors_df, col("vec_id") % 2 == 0, 20)
    ) == brute_force_knn(valid_rows, 2, 20)


def test_quantize_maps_non_finite_components_to_null(spark):
    vector = lit([0.5, -0.001, math.nan, math.inf, -math.inf])
    assert spark.range(1).select(quantize(vector)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
    ]


def test_handles_empty_input(spark):
    assert (
        top_inner_products(spark.createDataFrame([], SCHEMA), lit(True), 3).collect()
        == []
    )
