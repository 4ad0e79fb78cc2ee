"""Test graph algorithms on topologies that do not occur in a small site's data."""

import random

import pytest

from clickhub.operators.graph import breadth_first_search, connected_components
from tests.support import spark_work, values


@pytest.mark.parametrize("length", [12, 500])
def test_bfs_traverses_ladder_graph_to_full_depth(spark, length):
    edges = [
        (f"{src}{depth}", f"{dst}{depth + step}")
        for depth in range(length)
        for src, dst, step in [
            ("a", "a", 1),
            ("a", "b", 1),
            ("b", "a", 1),
            ("b", "a", -depth),
        ]
    ]
    edges = spark.createDataFrame(
        [*edges, ("island", "a3")], "source string, target string"
    )
    roots = spark.createDataFrame([("a0",)], "node string")
    depths = range(1, length + 1)
    expected = [
        (f"{side}{depth}", depth, f"a{depth - 1}") for side in "ab" for depth in depths
    ]
    assert values(breadth_first_search(roots, edges)) == sorted(
        [("a0", 0, None), *expected]
    )


def test_bfs_limits_rows_read_on_long_chain_with_unreachable_edges(spark):
    chain_df = spark.range(2000).selectExpr("id AS source", "id + 1 AS target")
    dense_df = spark.range(60_000).selectExpr(
        "-1 - id % 601 AS source", "-1 - id % 100 AS target"
    )
    cycle_df = spark.range(7).selectExpr(
        "5000 + id AS source", "5000 + (id + 1) % 7 AS target"
    )
    with spark_work(spark) as metrics:
        actual = values(
            breadth_first_search(
                spark.range(1).toDF("node"), chain_df.union(dense_df).union(cycle_df)
            )
        )
    assert actual == [
        (0, 0, None),
        *((node, node, node - 1) for node in range(1, 2001)),
    ]
    assert metrics.rows_read < 1_000_000


def test_bfs_matches_reference_on_sparse_random_graph(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(900)]
    expected, frontier = {0: (0, 0, None), 1: (1, 0, None)}, {0, 1}
    while frontier:
        frontier_edges = [
            (a, b)
            for a, b in sorted(edges, reverse=True)
            if a in frontier and b not in expected
        ]
        frontier = {b: (b, expected[a][1] + 1, a) for a, b in frontier_edges}
        expected |= frontier
    actual_df = breadth_first_search(
        spark.range(2).toDF("node"), spark.createDataFrame(edges, ["source", "target"])
    )
    assert len(expected) > 100 and values(actual_df) == sorted(expected.values())


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1500, leaf) for leaf in range(1000, 1200))]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2002, 2000), (3000, 3000)]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in range(1001, 1200)
    ]
    expected += [(1500, 1000), (2001, 2000), (2002, 2000)]
    assert (
        values(connected_components(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )
