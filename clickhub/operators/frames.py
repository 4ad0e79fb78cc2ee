"""Generic DataFrame transformations shared across jobs."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, row_number, sequence

from clickhub.functions.times import period
from clickhub.session import TASK_ROWS
from clickhub.sources.scratch import materialize


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Predicate pushdown inlines an expression into every filter pushed below a projection, so a log
    line would be reparsed for each condition on its fields. A generator blocks that pushdown.
    """
    return df.select("*", explode(array(expr)).alias(name))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Hash-partition by ``keys``, using ``estimated_rows`` to target a fixed row count per task.

    Spark sizes tasks by input bytes and never adds shuffle partitions. After a step that
    multiplies rows, the memory used by an aggregation or sort would otherwise grow with the input.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(estimated_rows / TASK_ROWS.read(spark))
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit map-side, so even a very large group shuffles few rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= n)


def top_n_overall(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, with their 1-based rank in a leading ``place`` column."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def share_of_total(df: DataFrame, column: str) -> Column:
    """Return ``column`` divided by its sum over all rows of ``df``."""
    return col(column) / df.select(F.sum(column)).scalar()


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, tolerating skewed join keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, which an aggregate on the join keys doesn't. Materializing the aggregate restores
    that shuffle and gives Spark its actual size.
    """
    return df.join(materialize(agg_df), list(keys), how)


def join_time_range(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: Column,
    duration: int,
) -> DataFrame:
    """Range-join rows to events with the same key and ``time_col`` in ``[start, start + duration]``.

    The join key includes a time bucket of width ``duration``, so each row is compared with the
    events in two buckets rather than with its key's entire history.
    """
    first_bucket = period(start, duration)
    bucketed_df = df.withColumn(
        "_block", explode(array(first_bucket, first_bucket + 1))
    )
    bucketed_events = events.withColumn("_block", period(col(time_col), duration))
    candidates = bucketed_df.join(bucketed_events, [*keys, "_block"])
    return candidates.where(col(time_col).between(start, start + duration)).drop(
        "_block"
    )


def filter_near_events(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: int,
    lookahead: int,
) -> DataFrame:
    """Keep rows from ``lookback`` before to ``lookahead`` after any event with the same key.

    The range is widened to whole time buckets, whose width is the larger of the two offsets.
    Matching on buckets avoids a pairwise row comparison, and the lower bound enables data
    skipping on tables sorted by ``time_col``.
    """
    bucket_width = max(lookback, lookahead)
    bucket = period(col(time_col), bucket_width)
    bucket_range = sequence(
        bucket - (1 if lookback else 0), bucket + (1 if lookahead else 0)
    )
    event_buckets = events.select(
        *keys, explode(bucket_range).alias("_block")
    ).distinct()
    recent = df.where(
        col(time_col) >= events.select(F.min(time_col) - 2 * bucket_width).scalar()
    )
    matched = join_aggregate(
        recent.withColumn("_block", bucket),
        event_buckets,
        [*keys, "_block"],
        "left_semi",
    )
    return matched.select(*df.columns)
