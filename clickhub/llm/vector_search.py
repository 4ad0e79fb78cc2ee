"""Exact top-k maximum inner product search with norm bucketing (Teflioudi et al., 2015).

An inner product is bounded by the product of the norms. Once a query has k results, its k-th score
gives a cosine threshold for each bucket, which rises as the bucket's norms fall. Above 1, the
bucket is skipped. For high thresholds, candidates are also pruned on the query's largest
coordinates. For low ones, that prunes too little to justify the cost, so only norms are compared.

Vectors are range-partitioned by norm into shards of buckets. Queries run in blocks. They search the
shard with the largest norms first, and then only the shards that their k-th score doesn't prune.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    transform,
    when,
)

from clickhub.llm.arrays import parent_indices, ranges, find_runs
from clickhub.llm.tables import Keyed
from clickhub.operators.frames import evaluate_once, top_n_per_group
from clickhub.sources.scratch import materialize

_BUCKET_VECTORS = 512
# A bucket ends when norms drop below this fraction of its first norm, subject to a minimum size.
_BUCKET_SPREAD, _MIN_BUCKET_VECTORS = 0.9, 32
_FOCUS_COORDINATES = 8
_MIN_COSINE_FOR_COORDINATES = 0.75
_QUERY_BATCH_SIZE = 512
# Tolerance added to the bounds so that floating-point error never prunes a tie.
_MARGIN = 1e-6
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int = 64) -> Column:
    """Map each component to ``floor(scale * x)`` as a long; null if ``x`` is null or not finite."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_vectors: int = 1 << 16,
    block_queries: int = 1 << 13,
) -> DataFrame:
    """For each row matching ``is_query``, find the ``k`` other rows with the highest inner product.

    Vectors are integer arrays, and scores are exact. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Ties go to the smaller id, and a query with fewer than ``k``
    candidates gets fewer rows. Vectors with fewer dimensions are zero-padded. Rows with duplicate
    ids are treated as separate rows. A row is excluded if its id, its vector or a component is
    null, or if its squared norm exceeds 2**62, where scores could overflow.
    """
    renamed = vectors.select(id_column, vector_column, is_query).toDF(
        "vec_id", "vector", "asks"
    )
    queries, items = _assign_blocks_and_shards(
        _with_norms(renamed), block_queries, shard_vectors
    )

    initial_probes = queries.withColumns({"shard": lit(0), "floor": lit(_NO_SCORE)})
    first_pass = materialize(
        _top_k_per_query(_search_shards(initial_probes, items, k), k)
    )
    thresholds = first_pass.where(col("place") == k).select(
        "key", col("score").alias("floor")
    )
    second_pass = _search_shards(
        _find_candidate_shards(queries.join(thresholds, "key", "left"), items), items, k
    )

    top_k = _top_k_per_query(first_pass.drop("place").unionByName(second_pass), k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _assign_blocks_and_shards(
    rows: DataFrame, block_queries: int, shard_vectors: int
) -> tuple[DataFrame, DataFrame]:
    """Return the queries with their ``block`` and all rows with their ``shard`` (norm descending)."""
    num_rows, num_queries = rows.agg(count("*"), count_if("asks")).first()
    # Split both sides enough that the block-shard pairs keep all tasks busy.
    min_splits = math.isqrt(
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    num_blocks = max(min_splits, math.ceil(num_queries / block_queries))
    num_shards = max(min_splits, math.ceil(num_rows / shard_vectors))
    by_norm = rows.drop("asks").repartitionByRange(num_shards, desc("length"), "key")
    return (
        rows.where("asks").withColumn("block", pmod(F.hash("key"), lit(num_blocks))),
        materialize(by_norm.withColumn("shard", spark_partition_id())),
    )


def _find_candidate_shards(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Pair each query with every later ``shard`` whose norm bound meets its ``floor`` threshold."""
    shard_norms = materialize(
        items.groupBy("shard").agg(F.max("length").alias("longest"))
    )
    last_shard = shard_norms.agg(F.max("shard")).first()[0]
    return (
        queries.withColumn("floor", coalesce("floor", lit(_NO_SCORE)))
        .withColumn("shard", explode(sequence(lit(1), lit(last_shard or 1))))
        .join(shard_norms, "shard")
        .where(col("length") * col("longest") * (1 + _MARGIN) >= col("floor"))
    )


def _search_shards(probes: DataFrame, items: DataFrame, k: int) -> DataFrame:
    probed_items = items.join(
        materialize(probes.select("shard", "block").distinct()), "shard"
    )
    cogrouped = probes.groupBy("shard", "block").cogroup(
        probed_items.groupBy("shard", "block")
    )
    schema = "key long, query_id long, vec_id long, score long"
    return cogrouped.applyInArrow(
        lambda queries, shard: _search_shard(queries, shard, k), schema
    )


def _top_k_per_query(results: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(results, ["key"], [desc("score"), "vec_id"], k)


def _with_norms(vectors: DataFrame) -> DataFrame:
    """Return the valid rows as ``key``, ``id``, ``vector``, ``asks`` and ``length`` (L2 norm)."""
    keyed = Keyed.by(vectors.where("vec_id IS NOT NULL"), "vec_id", "vector")
    rows = evaluate_once(keyed.rows, "vector", col("value").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    rows = evaluate_once(rows, "length", sqrt(squared_norm)).where(
        col("length") <= 2.0**31
    )
    return materialize(
        rows.select(
            "key", "id", "vector", col(keyed.name_of("asks")).alias("asks"), "length"
        )
    )


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` results in a shard that score at least its ``floor``."""
    shard = shard.sort_by([("length", "descending"), ("id", "ascending")])
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (queries, shard)
    )
    items = _Vectors(shard, dim)
    results = [np.empty((4, 0), np.int64)]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_vectors = _Vectors(batch, dim)
        rows, ids, scores = _search_buckets(
            query_vectors, batch["floor"].to_numpy().copy(), items, k
        )
        results.append(
            np.stack([query_vectors.keys[rows], query_vectors.ids[rows], ids, scores])
        )
    return pa.table(list(np.hstack(results)), ["key", "query_id", "vec_id", "score"])


class _Vectors:
    def __init__(self, table: pa.Table, dim: int):
        self.keys, self.ids, self.lengths = (
            table[name].to_numpy() for name in ("key", "id", "length")
        )
        sizes = pc.list_value_length(table["vector"]).to_numpy()
        self.values = np.zeros((len(table), dim))
        self.values[parent_indices(sizes), ranges(0, sizes)] = pc.list_flatten(
            table["vector"]
        ).to_numpy()

    def directions(self, rows: np.ndarray | slice) -> np.ndarray:
        return self.values[rows] / np.maximum(self.lengths[rows], 1)[:, None]

    def buckets(self) -> Iterator[slice]:
        """Yield slices of vectors with similar norms. Vectors must be sorted by descending norm."""
        start, negated = 0, -self.lengths
        while start < len(negated):
            size = (
                np.searchsorted(negated, negated[start] * _BUCKET_SPREAD, "right")
                - start
            )
            end = min(
                start + np.clip(size, _MIN_BUCKET_VECTORS, _BUCKET_VECTORS),
                len(negated),
            )
            yield slice(start, end)
            start = end


def _search_buckets(
    queries: _Vectors, thresholds: np.ndarray, items: _Vectors, k: int
) -> np.ndarray:
    """Return query indices, item ids and scores, updating thresholds in place to the k-th score."""
    top_k = np.empty((3, 0), np.int64)
    for bucket in items.buckets():
        max_scores = np.maximum(queries.lengths * items.lengths[bucket.start], _MARGIN)
        cosines = thresholds / max_scores - _MARGIN
        by_norm = np.flatnonzero(cosines < _MIN_COSINE_FOR_COORDINATES)
        by_coordinates = np.flatnonzero(
            (cosines >= _MIN_COSINE_FOR_COORDINATES) & (cosines <= 1)
        )
        if not len(by_norm) + len(by_coordinates):
            break
        results = [top_k]
        for rows, bound in (
            (by_norm, _norm_bound),
            (by_coordinates, _coordinate_bound),
        ):
            candidates = bound(queries, rows, items, bucket) >= thresholds[rows, None]
            candidates &= queries.keys[rows, None] != items.keys[bucket]
            results.append(
                _verify(queries, rows, items, bucket, candidates, thresholds, k)
            )
        top_k = np.hstack(results)
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        ranks = ranges(1, find_runs(top_k[0])[1])
        thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
    return top_k


def _norm_bound(
    queries: _Vectors, rows: np.ndarray, items: _Vectors, bucket: slice
) -> np.ndarray:
    return np.outer(queries.lengths[rows] * (1 + _MARGIN), items.lengths[bucket])


def _coordinate_bound(
    queries: _Vectors, rows: np.ndarray, items: _Vectors, bucket: slice
) -> np.ndarray:
    """Bound scores by the product over each query's largest coordinates plus a residual bound."""
    unit_queries = queries.directions(rows)
    unit_items = items.directions(bucket).T.copy()
    product, squares = np.zeros((2, len(rows), unit_items.shape[1]))
    residual = np.ones(len(rows))
    for coordinates in np.argsort(-np.abs(unit_queries), axis=1).T[:_FOCUS_COORDINATES]:
        weights = unit_queries[np.arange(len(rows)), coordinates]
        product += weights[:, None] * unit_items[coordinates]
        squares += unit_items[coordinates] ** 2
        residual -= weights**2
    cosines = product + np.sqrt(np.abs(residual[:, None] * (1 - squares))) + _MARGIN
    return cosines * _norm_bound(queries, rows, items, bucket)


def _verify(
    queries: _Vectors,
    rows: np.ndarray,
    items: _Vectors,
    bucket: slice,
    candidates: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute exact scores for the candidates and keep those that could be in the top ``k``."""
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    rows = rows[row_mask]
    columns = np.flatnonzero(column_mask) + bucket.start
    left = queries.values[rows]
    right = items.values[columns].T
    # Doubles multiply much faster, and represent integers exactly up to 2**53.
    if queries.lengths[rows].max(initial=0) * items.lengths[bucket.start] >= 2.0**52:
        left = left.astype(np.int64)
        right = right.astype(np.int64)
    candidates = candidates[row_mask][:, column_mask]
    scores = np.where(candidates, (left @ right).astype(np.int64), _NO_SCORE)
    kth_scores = (
        np.partition(scores, -k, axis=1)[:, -k] if len(columns) > k else _NO_SCORE
    )
    row, column = np.nonzero(
        candidates & (scores >= np.maximum(thresholds[rows], kth_scores)[:, None])
    )
    return np.stack([rows[row], items.ids[columns[column]], scores[row, column]])
