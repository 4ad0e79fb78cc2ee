"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickhub.sources.filesystem import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickhub-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory, deleted when its :func:`scratch_scope` or the application exits."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), f"clickhub-{label}")
    _scoped_folders.get([]).append(folder)
    return folder.path


def resolve_tables_dir(spark: SparkSession, tables_dir: str | None) -> str:
    """Return the directory for a report's tables: ``tables_dir``, or a new scratch directory."""
    return tables_dir or create_scratch_folder(spark, "tables")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit, so they don't accumulate."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def write_and_reload(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back.

    A partitioned table is rebalanced first: small partitions get one file and large ones many.
    """
    output_df = df.hint("rebalance", partition_by) if partition_by else df
    output_df.write.parquet(path, mode=mode, partitionBy=partition_by)
    reloaded_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return reloaded_df.select(*df.columns) if partition_by else reloaded_df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to scratch storage.

    Unlike ``checkpoint()``, a Parquet table supports column pruning and gives the optimizer accurate
    size statistics, which determine whether it can be broadcast in a join.
    """
    return write_and_reload(
        df, f"{create_scratch_folder(df.sparkSession, 'stage')}/rows"
    )
