"""Globally sorted files and the row numbers derived from their order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, row_number

from clickhub.sources.scratch import materialize


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], num_files: int | None = None
) -> DataFrame:
    """Sort into range partitions of similar size, one per file. By default Spark picks how many.

    Only rows that are equal on all ``order_by`` columns must share a partition. With a unique last
    column, a skewed value in the first column can span as many files as needed.
    """
    if num_files is None:
        return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return df.repartitionByRange(num_files, *order_by).sortWithinPartitions(*order_by)


def with_file_positions(df: DataFrame) -> DataFrame:
    """Number the rows of a Parquet table by file name, then by position within each file.

    Adds a 1-based ``row_position`` and a 0-based ``file_no``. Only the per-file counts are sorted.
    """
    with_metadata = df.select("*", "_metadata.file_name", "_metadata.row_index")
    file_window = Window.orderBy(length("file_name"), "file_name")
    file_offsets = (
        with_metadata.groupBy("file_name")
        .count()
        .select(
            "file_name",
            (F.sum("count").over(file_window) - col("count")).alias("rows_before"),
            (row_number().over(file_window) - 1).alias("file_no"),
        )
    )
    position = col("rows_before") + col("row_index") + 1
    return with_metadata.join(materialize(file_offsets), "file_name").select(
        *df.columns, position.alias("row_position"), "file_no"
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number, avoiding the single partition of a global ``row_number``."""
    numbered = with_file_positions(materialize(range_partition_and_sort(df, order_by)))
    return numbered.drop("file_no").withColumnRenamed("row_position", output_col)
