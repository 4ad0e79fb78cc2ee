import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    when,
)

from clickhub.operators.sessions import build_visitor_timeline, sessionize
from clickhub.operators.slicing import IS_HOT_COLUMN, SLICE_COLUMN, slice_hot_keys
from clickhub.operators.timeline import (
    Timeline,
    earlier,
    lead_value,
    last_non_null,
    lag_value,
    running_total,
    so_far,
    trailing_values,
)
from clickhub.session import MIN_SLICE_ROWS
from tests.support import assert_same_rows, spark_work, values


def create_session(spark, min_slice_rows, partitions):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS.key, str(min_slice_rows))
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return session


def make_skewed_df(spark, num_rows=600):
    rng = random.Random(1)
    keys = ["hot"] * 40 + [None] * 20 + [str(number) for number in range(40)]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, "a", "é", "😀", "～"]),
            n,
            rng.choice([None] * 6 + [n]),
        )
        for n in range(num_rows)
    ]
    return spark.createDataFrame(rows, "key string, coarse string, n long, value long")


@pytest.mark.parametrize(
    "kept", ["true", "n % 23 = 0"], ids=["all rows", "mostly empty slices"]
)
def test_sliced_scans_match_native_window_functions(slicing_spark, kept):
    df = make_skewed_df(slicing_spark)
    value = col("value")
    n = col("n")
    timeline = Timeline.of(df, ["key"], ["coarse", "n"]).where(expr(kept))
    sliced = timeline.scan(
        before=lag_value(value),
        after=lead_value(value),
        total=running_total(n),
        known=last_non_null(value),
        known_before=last_non_null(value, earlier),
        recent=trailing_values(n, 5),
    ).scan(chained=lag_value(col("total")))

    window = Window.partitionBy("key").orderBy("coarse", "n")
    expected_df = df.where(kept).withColumns(
        {
            "before": lag(value).over(window),
            "after": lead(value).over(window),
            "total": F.sum(n).over(so_far(window)),
            "known": last(value, True).over(so_far(window)),
            "known_before": last(value, True).over(earlier(window)),
            "recent": array(*[lag(n, offset).over(window) for offset in range(5)]),
        }
    )
    assert_same_rows(
        sliced.rows, expected_df.withColumn("chained", lag("total").over(window))
    )


def test_slices_preserve_order_in_three_level_tree(spark):
    df = (
        create_session(spark, 1, partitions=400)
        .range(3000)
        .withColumn("key", lit("hot"))
    )
    slice_ids = [
        slice_id
        for _, slice_id in values(
            slice_hot_keys(df, ["key"], ["id"]), "id", SLICE_COLUMN
        )
    ]
    assert slice_ids == list(range(1, 3001))


def test_only_hot_keys_are_sliced(spark):
    df = create_session(spark, 1000, partitions=8).range(30_000)
    df = df.withColumn("key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 500))
    hot_df = slice_hot_keys(df, ["key"], ["id"]).where(col(IS_HOT_COLUMN))
    assert values(hot_df.select("key").distinct()) == [(-1,)]
    assert (
        SLICE_COLUMN
        not in slice_hot_keys(df.where("key >= 0"), ["key"], ["id"]).columns
    )


def test_hot_key_with_identical_timestamps_is_distributed_across_tasks(spark):
    session = create_session(spark, 500, partitions=16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    seq = col("id")
    is_hot_key = seq % 3 == 0
    requests = session.range(90_000).select(
        when(is_hot_key, "robot").otherwise((seq % 5000).cast("string")).alias("guid"),
        when(is_hot_key, 0).otherwise(seq).alias("ts"),
        seq.alias("seq"),
    )
    with spark_work(session) as metrics:
        views = sessionize(build_visitor_timeline(requests)).rows.withColumn(
            "task", spark_partition_id()
        )
        views = views.toPandas()
    assert metrics.jobs <= 16 and metrics.rows_shuffled < 1.1 * len(views)
    assert views.task.value_counts().max() < len(views) / 7
    hot_key_views = views[views.guid == "robot"].sort_values("seq")
    assert list(hot_key_views.visit_step) == list(range(1, 30_001))


def test_range_partitions_are_sorted_and_balanced_after_one_shuffle(spark):
    guid_expr = "IF(id % 3 = 0, 'robot', string(id % 700)) AS guid"
    requests = spark.range(60_000).selectExpr(
        guid_expr, "id * id % 900001 AS ts", "id AS seq"
    )
    with spark_work(spark) as metrics:
        views = sessionize(
            Timeline.in_ranges(requests, ["guid"], ["ts", "seq"], 40)
        ).rows
        views = views.withColumn("task", spark_partition_id()).toPandas()
    assert metrics.rows_shuffled < 1.4 * len(views)
    assert (
        views.task.nunique() == 40
        and views.task.value_counts().max() < 1.5 * len(views) / 40
    )
    expected = (
        sessionize(build_visitor_timeline(requests))
        .rows.orderBy("guid", "ts", "seq")
        .toPandas()
    )
    assert views[expected.columns].equals(expected)
