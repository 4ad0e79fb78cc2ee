"""Graph algorithms implemented as iterative joins and aggregations.

Edges have ``source``, ``target`` and, where needed, ``weight`` columns. Adjacency lists are never
collected into a single row, and lineage is truncated between iterations using scratch tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from clickhub.operators.frames import evaluate_once, join_aggregate, union_by_name
from clickhub.sources.scratch import materialize

# Maximum in-degree of a low-degree node. Paths through such nodes have little branching.
_LOW_DEGREE_THRESHOLD = 3
# Breadth-first search compacts its tables of visited nodes once it has this many.
_MAX_LEVEL_TABLES = 8


def propagate_values(values: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Iteratively set each target's value to the weighted sum of its sources' values.

    ``values`` has ``node`` and ``value`` columns; missing nodes are treated as 0.
    """
    edges = materialize(edges)
    for _ in range(iterations):
        values = (
            join_aggregate(
                edges, values.withColumnRenamed("node", "source"), ["source"]
            )
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("weight") * col("value")).alias("value"))
        )
    return values


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``score``, ``in_links`` and ``out_links``.

    Edges must be distinct. The teleport mass (``1 - damping`` of every score, or the whole score
    of a dangling node) is redistributed uniformly. A virtual hub node holds this mass, so each
    iteration is one join and one aggregation, with no global total to collect in between.
    """
    endpoints = union_by_name(
        edges.select(col("source").alias("node"), "weight"),
        edges.select(col("target").alias("node")),
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            count_if(col("weight").isNull()).alias("in_links"),
            count("weight").alias("out_links"),
            F.sum("weight").alias("out_weight"),
        )
    )
    uniform_prob = lit(1 / max(nodes.count(), 1))
    teleport_prob = when(col("out_links") == 0, 1.0).otherwise(1 - damping)

    # Prefix node IDs to reserve the empty string for the hub.
    def prefix_node_id(column: str) -> Column:
        return concat(lit("n"), column)

    hub = lit("")
    weighted_edges = edges.join(
        nodes.select(col("node").alias("source"), "out_weight"), "source"
    )
    edges_to_nodes = union_by_name(
        weighted_edges.select(
            prefix_node_id("source").alias("source"),
            col("target").alias("node"),
            (damping * col("weight") / col("out_weight")).alias("weight"),
        ),
        nodes.select(hub.alias("source"), "node", uniform_prob.alias("weight")),
    )
    edges_to_hub = (
        edges_to_nodes.join(nodes, "node")
        .groupBy("source")
        .agg(hub.alias("target"), F.sum(col("weight") * teleport_prob).alias("weight"))
    )
    transitions = union_by_name(
        edges_to_nodes.select(
            "source", prefix_node_id("node").alias("target"), "weight"
        ),
        edges_to_hub,
    )
    initial_scores = union_by_name(
        nodes.select(prefix_node_id("node").alias("node"), uniform_prob.alias("value")),
        nodes.agg(
            hub.alias("node"), F.sum(uniform_prob * teleport_prob).alias("value")
        ),
    )
    scores = propagate_values(initial_scores, transitions, iterations).toDF(
        "name", "score"
    )
    ranked = nodes.withColumn("name", prefix_node_id("node")).join(scores, "name")
    return ranked.select("node", "score", "in_links", "out_links")


def breadth_first_search(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from a root and its ``depth``, with no depth limit.

    ``via`` is the node's smallest predecessor in the previous level. Low-degree chains, such as a
    thousand consecutive archive pages, are first shortened by pointer jumping. Each iteration
    then joins only the frontier: the nodes whose depth has just decreased.
    """
    frontier = materialize(
        roots.select("node", lit(0).cast("long").alias("depth")).distinct()
    )
    edges_to_non_roots = edges.join(frontier, col("target") == col("node"), "left_anti")
    paths = _shortcut_paths(
        _keep_shortest_paths(
            edges_to_non_roots.withColumn("length", lit(1).cast("long"))
        )
    )
    paths = materialize(paths.sortWithinPartitions("source"))
    visited = []
    while (bounds := frontier.agg(F.min("node"), F.max("node")).first())[0] is not None:
        visited.append(frontier)
        if len(visited) == _MAX_LEVEL_TABLES:
            visited = [materialize(union_by_name(*visited))]
        candidates = (
            paths.where(col("source").between(*bounds))
            .join(frontier.withColumnRenamed("node", "source"), "source")
            .groupBy("target")
            .agg(F.min(col("depth") + col("length")).alias("offer"))
        )
        not_improved = (col("node") == col("target")) & (col("depth") <= col("offer"))
        improved = candidates.join(union_by_name(*visited), not_improved, "left_anti")
        frontier = materialize(improved.toDF("node", "depth"))

    min_depth = F.min("depth").cast("int").alias("depth")
    depths = materialize(
        union_by_name(frontier, *visited).groupBy("node").agg(min_depth)
    )
    predecessors = edges.join(depths, col("source") == col("node"))
    predecessors = predecessors.select("target", col("depth") + 1, "source").toDF(
        "node", "depth", "via"
    )
    parents = predecessors.groupBy("node", "depth").agg(F.min("via").alias("via"))
    return depths.join(parents, ["node", "depth"], "left")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    by_endpoints = paths.where(col("source") != col("target")).groupBy(
        "source", "target"
    )
    return materialize(by_endpoints.agg(F.min("length").alias("length")))


def _shortcut_paths(paths: DataFrame) -> DataFrame:
    """Extend each path between two low-degree nodes back to its source's predecessors.

    This pointer jumping preserves all distances from the roots and doubles the span of a chain's
    paths in each pass. A node that gains incoming paths stops being low-degree, so the number of
    paths stays linear.
    """
    finalized, remaining_passes = [], None
    while remaining_passes != 0:
        in_degrees = paths.groupBy("target").count()
        low_degree_nodes = materialize(
            in_degrees.where(col("count") <= _LOW_DEGREE_THRESHOLD).select("target")
        )
        active_paths = paths.join(low_degree_nodes, "target", "left_semi")
        num_chain_paths = active_paths.join(
            low_degree_nodes.toDF("source"), "source", "left_semi"
        ).count()
        if not num_chain_paths:
            break
        # The initial count bounds the chain length. Without this limit, a cycle would loop forever.
        remaining_passes = (remaining_passes or num_chain_paths.bit_length()) - 1
        finalized.append(paths.join(low_degree_nodes, "target", "left_anti"))
        incoming_paths = active_paths.select("target", "source", "length").toDF(
            "source", "origin", "lead"
        )
        shortcut_cols = {
            "source": coalesce("origin", "source"),
            "length": col("length") + zeroifnull("lead"),
        }
        paths = _keep_shortest_paths(
            active_paths.join(incoming_paths, "source", "left").withColumns(
                shortcut_cols
            )
        )
    return union_by_name(paths, *finalized)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node of its ``component``.

    The smallest node itself is omitted. Uses the alternating small-star/large-star algorithm
    (Kiveris et al., 2014), whose iteration count is logarithmic in the length of a chain.
    """
    endpoints = edges.toDF("one", "other").where(col("one") != col("other"))
    edges = endpoints.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    while True:
        edges = materialize(_large_star(_small_star(edges)))
        if _is_forest_of_stars(edges):
            return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the smallest neighbour of each ``high`` node, keyed by ``join_key``.

    The key is recomputed to give the join its own shuffle, which AQE can split if it is skewed.
    """
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return evaluate_once(min_neighbours, join_key, col("node")).drop("node")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    not_converged = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        not by_node.agg(not_converged.alias("unsettled"))
        .agg(bool_or("unsettled"))
        .first()[0]
    )
