"""Replicate source tables from topics with duplicate and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from clickhub.functions.cells import cell
from clickhub.operators.changes import (
    POSITION_COLUMNS,
    ROW_EVENTS,
    SOURCE_ROW_KEY,
    has_event_type,
)
from clickhub.operators.encoding import MESSAGE_ID_COLUMNS, decode_topic_messages
from clickhub.sources.inputs import stream_source_path
from clickhub.sources.keyed_table import KeyedTable
from clickhub.sources.streams import AVAILABLE_NOW, Pace, await_all, create_job_folders
from clickhub.sources.topics import read_topic_stream


def replica_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/replica", SOURCE_ROW_KEY)


def quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/quarantine", MESSAGE_ID_COLUMNS)


def replicate_topics(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Merge each row's latest change into ``replica``, and corrupt messages into ``quarantine``.

    The state store holds the latest change per row, including deletes, so stale changes have no
    effect and a micro-batch never has to read the replica. Corrupt messages pass through the same
    aggregation, keyed by message ID, so each payload is decoded only once.
    """
    messages = read_topic_stream(spark, source, pace)
    is_corrupt = col("corrupt")
    change = struct(
        *POSITION_COLUMNS,
        *MESSAGE_ID_COLUMNS,
        "execute_time",
        "cols",
        has_event_type("delete").alias("deleted"),
    )
    latest_changes = (
        decode_topic_messages(messages)
        .withColumn("row_id", cell("id"))
        .where(is_corrupt | has_event_type(*ROW_EVENTS) & col("row_id").isNotNull())
        .groupBy(
            *reversed(SOURCE_ROW_KEY),
            when(is_corrupt, struct(*MESSAGE_ID_COLUMNS)).alias("corrupt_id"),
        )
        .agg(
            F.max(change).alias("change"),
            F.max(when(is_corrupt, struct(*messages.columns))).alias("message"),
        )
    )

    def merge_batch(updates: DataFrame, batch: int) -> None:
        valid_changes = updates.where(col("message").isNull()).select(
            *SOURCE_ROW_KEY, "change.*"
        )
        replica_table(spark, output).apply(
            batch, valid_changes.drop(*MESSAGE_ID_COLUMNS), "deleted"
        )
        corrupt_messages = updates.where(col("message").isNotNull()).select("message.*")
        quarantine_table(spark, output).merge(batch, corrupt_messages)

    return [pace.for_each_update(latest_changes, merge_batch, output, checkpoint)]


def stream_topic_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Protobuf change topics and return the source tables' current rows."""
    output, checkpoint = create_job_folders(spark)
    source = stream_source_path(data_dir, "topic_messages")
    await_all(replicate_topics(spark, source, output, checkpoint))
    return replica_table(spark, output).read()
