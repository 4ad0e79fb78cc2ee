from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, explode, lit, map_from_arrays, raise_error

from clickhub.sources.keyed_table import KeyedTable
from clickhub.sources.ordered import add_global_row_number
from clickhub.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from tests.support import values


def make_key_value_df(spark, **rows):
    return spark.range(1).select(
        explode(map_from_arrays(lit(list(rows)), lit(list(rows.values()))))
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["key"], max_deltas=2)


def test_upserts_deletes_and_compaction(spark, table, tmp_path):
    table.merge(0, make_key_value_df(spark, a=1, b=1, c=1))
    table.merge(
        1,
        make_key_value_df(spark, a=2, d=2),
        deletes=make_key_value_df(spark, a=0, b=0),
    )
    table.merge(2, make_key_value_df(spark, b=3), deletes=make_key_value_df(spark, d=0))
    assert values(table.read()) == [("a", 2), ("b", 3), ("c", 1)]
    assert table.superseded_folders() == []

    table.merge(
        3,
        make_key_value_df(spark, e=4),
        deletes=make_key_value_df(spark, c=0),
        note={"place": 9},
    )
    assert values(spark.read.parquet(str(max(tmp_path.glob("snapshot-*"))))) == values(
        table.read()
    )
    assert values(table.read()) == [("a", 2), ("b", 3), ("e", 4)]
    assert values(table.upserted(3)) == [("e", 4)]
    assert values(table.read(before=2)) == [("a", 2), ("c", 1), ("d", 2)]
    assert table.note() == {"place": 9}
    assert len(table.superseded_folders(keep_versions=1)) == 3


def test_merge_is_idempotent_and_rejects_out_of_order_versions(spark, table):
    for version, value in ((1, 5), (3, 10), (3, 15)):
        table.merge(version, make_key_value_df(spark, a=value))
    assert values(table.upserted(3)) == values(table.read()) == [("a", 10)]
    with pytest.raises(ValueError, match="comes too late"):
        table.merge(2, make_key_value_df(spark, a=0))


def test_failed_merge_leaves_table_unchanged(spark, table):
    table.merge(0, make_key_value_df(spark, a=1))
    with pytest.raises(Exception, match="task lost"):
        error_expr = raise_error("task lost").cast("int")
        table.merge(1, make_key_value_df(spark, a=2).withColumn("value", error_expr))
    assert values(table.read()) == [("a", 1)]
    table.merge(1, make_key_value_df(spark, a=3))
    assert values(table.read()) == [("a", 3)]


def test_rows_are_numbered_across_files(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = add_global_row_number(session.range(1000), [desc("id")], "rank")
    assert values(numbered_df) == [(row_id, 1000 - row_id) for row_id in range(1000)]


def test_scratch_scope_deletes_only_its_own_folders(spark):
    def to_local_path(path):
        return Path(path.removeprefix("file:"))

    unscoped_dir = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark, "test")
        assert (
            scoped_dir.startswith(get_scratch_root(spark))
            and to_local_path(scoped_dir).exists()
        )
    assert (
        to_local_path(unscoped_dir).exists() and not to_local_path(scoped_dir).exists()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_session = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_session)
    mock_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_scratch_root(mock_session) == "hdfs:///shared"
