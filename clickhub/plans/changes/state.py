"""Compact the change feed into current table snapshots or daily net changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, when

from clickhub.functions.text import safe_partition_value
from clickhub.operators.changes import (
    POSITION_COLUMNS,
    SOURCE_ROW_KEY,
    SOURCE_TABLE_KEY,
    change_day,
    log_order_struct,
    extract_distinct_keyed_changes,
    live_rows,
)
from clickhub.sources.inputs import read_table
from clickhub.sources.scratch import resolve_tables_dir, write_and_reload


def source_table_folder() -> Column:
    return safe_partition_value(concat_ws(".", *SOURCE_TABLE_KEY))


def write_table_state(changes: DataFrame, path: str) -> DataFrame:
    """Write and return the latest state of each non-deleted row, partitioned by source table."""
    snapshot = live_rows(changes, "execute_time", "cols")
    snapshot = snapshot.select(
        *SOURCE_ROW_KEY, "cols", *POSITION_COLUMNS, "execute_time", "changes"
    )
    reloaded = write_and_reload(
        snapshot.withColumn("source_table", source_table_folder()), path, "source_table"
    )
    return reloaded.drop("source_table")


def current_table_state(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Rebuild the current snapshot of every source table from its changes."""
    changes = extract_distinct_keyed_changes(
        read_table(spark, data_dir, "change_entries")
    )
    return write_table_state(changes, f"{resolve_tables_dir(spark, tables_dir)}/rows")


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Return one net insert, update or delete per source row and day.

    Rows whose changes for the day start with an insert and end with a delete are omitted.
    """
    daily_changes = changes.groupBy(
        "row_id", *SOURCE_TABLE_KEY, change_day().alias("change_day")
    ).agg(
        F.min(log_order_struct("event_type")).alias("first"),
        F.max(log_order_struct("event_type", "cols")).alias("last"),
        count("*").alias("changes"),
    )
    existed_before = col("first.event_type") != "insert"
    exists_after = col("last.event_type") != "delete"
    net_event = (
        when(existed_before & exists_after, "update")
        .when(exists_after, "insert")
        .otherwise("delete")
    )
    return daily_changes.where(existed_before | exists_after).select(
        "change_day",
        *SOURCE_ROW_KEY,
        net_event.alias("net_event"),
        "last.cols",
        "changes",
    )


def daily_net_changes(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Write and return net changes, partitioned by day for daily downstream loads."""
    changes = extract_distinct_keyed_changes(
        read_table(spark, data_dir, "change_entries")
    )
    return write_and_reload(
        compute_net_changes(changes),
        f"{resolve_tables_dir(spark, tables_dir)}/changes",
        "change_day",
    )
