"""Split the ordered rows of hot keys into contiguous slices of similar size.

Split points are sampled, as in a distributed sort. They only determine how rows are assigned to
tasks: results computed from the slices are the same for any choice of split points.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    min_by,
    ntile,
    row_number,
    struct,
    when,
    xxhash64,
)

from clickhub.session import MIN_SLICE_ROWS

SLICE_COLUMN = "_slice"
IS_HOT_COLUMN = "_is_hot"

# Bounds the size of the sample, the collected split points and every broadcast slice table.
MAX_SPLIT_POINTS = 32_000

_SAMPLES_PER_SLICE = 24
_SAMPLES_PER_RANGE = 100
_SLICES_PER_TASK = 8
_FAN_OUT = 32


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_is_hot`` and ``_slice``, which increases in a hot key's sort order and is otherwise 0.

    A key is hot if it has more rows than an average task and enough for at least two slices. If
    there are no hot keys, ``df`` is returned without these columns. The input is scanned several
    times, so it should be materialized.
    """
    points = df.withColumns({"_key": xxhash64(*keys), "_point": struct(*order_by)})
    hot_key_splits, point_type = _find_hot_key_split_points(
        points.select("_key", "_point")
    )
    if not hot_key_splits:
        return df
    return _assign_slices(points, hot_key_splits, point_type).select(
        *df.columns, IS_HOT_COLUMN, SLICE_COLUMN
    )


def slice_into_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], num_ranges: int
) -> DataFrame:
    """Add ``_slice``, assigning rows to similarly sized ranges of ``keys`` and ``order_by``.

    ``_is_hot`` flags keys that contain a split point; every other key lies within a single range.
    The input should be materialized.
    """
    if num_ranges > MAX_SPLIT_POINTS:
        raise ValueError(f"rows can be cut into at most {MAX_SPLIT_POINTS} ranges")
    points = df.withColumns(
        {"_key": lit(0).cast("long"), "_point": struct(*keys, *order_by)}
    )
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(df.count(), 1))
    splits = (
        points.sample(fraction=fraction, seed=1)
        .withColumn("range", ntile(num_ranges).over(Window.orderBy("_point")))
        .where(col("range") > 1)
        .groupBy("range")
        .agg(
            F.min("_point").alias("_point"),
            min_by(xxhash64(*keys), "_point").alias("_cut"),
        )
        .toArrow()
        .sort_by("range")
    )
    split_keys = df.sparkSession.createDataFrame(
        pa.table({"_cut": splits["_cut"].unique()})
    )
    points = points.join(broadcast(split_keys), xxhash64(*keys) == col("_cut"), "left")
    points = _assign_slices(
        points, {0: splits["_point"].to_pylist()}, splits["_point"].type
    )
    return points.select(
        *df.columns, col("_cut").isNotNull().alias(IS_HOT_COLUMN), SLICE_COLUMN
    )


def _assign_slices(
    points: DataFrame, splits_by_key: dict[int, list], point_type: pa.DataType
) -> DataFrame:
    """Assign slices using a search tree per key, so no joined row holds thousands of split points."""
    strides = [1]
    while strides[0] * _FAN_OUT <= max(map(len, splits_by_key.values())):
        strides.insert(0, strides[0] * _FAN_OUT)
    points = points.withColumn(SLICE_COLUMN, lit(0))
    for stride in strides:
        nodes = _build_tree_level(splits_by_key, stride, point_type)
        points = _descend_tree_level(
            points, points.sparkSession.createDataFrame(nodes), stride
        )
    return points


def _find_hot_key_split_points(
    points: DataFrame,
) -> tuple[dict[int, list], pa.DataType]:
    """Return each hot key's split points, spaced about one slice apart, and their Arrow type."""
    spark = points.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total_rows = points.count()
    rows_per_task = total_rows / max(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )
    # The 10% margin keeps sampling variance from pushing the split point count over the limit.
    rows_per_slice = max(
        rows_per_task / _SLICES_PER_TASK,
        1.1 * total_rows / MAX_SPLIT_POINTS,
        MIN_SLICE_ROWS.read(spark),
    )
    samples_per_slice = int(min(_SAMPLES_PER_SLICE, rows_per_slice))
    sampled = (
        points.sample(fraction=samples_per_slice / rows_per_slice, seed=1)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("_key").orderBy("_point"))
        )
        .where(col("rank") % samples_per_slice == 0)
        .limit(MAX_SPLIT_POINTS)
        .toArrow()
    )
    splits_by_key = defaultdict(list)
    for split in sampled.sort_by("rank").to_pylist():
        splits_by_key[split["_key"]].append(split["_point"])
    min_splits = max(2, rows_per_task / rows_per_slice)
    hot_key_splits = {
        key: splits
        for key, splits in splits_by_key.items()
        if len(splits) >= min_splits
    }
    return hot_key_splits, sampled.schema.field("_point").type


def _build_tree_level(
    splits_by_key: dict[int, list], stride: int, point_type: pa.DataType
) -> pa.Table:
    """Build the nodes whose children span ``stride`` slices, each identified by its first slice."""
    node_span = stride * _FAN_OUT
    nodes = [
        {
            "_key": key,
            SLICE_COLUMN: start,
            "_cuts": splits[start + stride - 1 : start + node_span - 1 : stride],
        }
        for key, splits in splits_by_key.items()
        for start in range(0, len(splits) + 1, node_span)
    ]
    schema = pa.schema(
        {"_key": pa.int64(), SLICE_COLUMN: pa.int32(), "_cuts": pa.list_(point_type)}
    )
    return pa.Table.from_pylist(nodes, schema)


def _descend_tree_level(points: DataFrame, nodes: DataFrame, stride: int) -> DataFrame:
    """Move each hot-key row from its current node to the matching child using binary search."""
    child_index = col("_passed")
    points = points.join(broadcast(nodes), ["_key", SLICE_COLUMN], "left")
    points = points.withColumns(
        {IS_HOT_COLUMN: col("_cuts").isNotNull(), "_passed": lit(0)}
    )
    step = _FAN_OUT // 2
    while step:
        at_or_after_split = get("_cuts", child_index + (step - 1)) <= col("_point")
        points = points.withColumn(
            "_passed", child_index + when(at_or_after_split, step).otherwise(0)
        )
        step //= 2
    return points.withColumn(
        SLICE_COLUMN, col(SLICE_COLUMN) + child_index * stride
    ).drop("_cuts", "_passed")
