"""Relay binlog entries to a topic.

The checkpoint acts as the acknowledgement: a batch is committed only after its output is written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickhub.operators.changes import (
    SHOP_SUBSCRIPTION,
    flatten_entries,
    filter_subscribed_tables,
)
from clickhub.operators.encoding import (
    CHANGE_COLUMNS,
    JSON_TOPIC,
    STANDARD_TOPIC,
    decode_changes,
    decode_json_changes,
    encode_changes,
)
from clickhub.operators.polls import last_change_per_batch
from clickhub.sources.change_feed import read_change_feed
from clickhub.sources.inputs import stream_source_path
from clickhub.sources.streams import (
    SINGLE_BATCH,
    AVAILABLE_NOW,
    Pace,
    await_all,
    create_job_folders,
)
from clickhub.sources.topics import Topic, read_published_messages

POLL_HEADER_COLUMNS = ("batch_id", "records")


def publish_changes(
    changes: DataFrame,
    topic: Topic,
    encoding: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish one message per row change in a stream, keyed by the ``key`` column if present."""
    return topic.publish_stream(encode_changes(changes, encoding), checkpoint, pace)


def relay_change_stream(
    spark: SparkSession,
    source: str,
    topic: Topic,
    checkpoint: str,
    subscription: Sequence[str] = SHOP_SUBSCRIPTION,
    encoding: str = "standard",
    source_format: str = "parquet",
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Publish every row change from the subscribed tables, encoded as JSON or Protobuf."""
    entries = filter_subscribed_tables(
        read_change_feed(spark, source, pace, source_format), subscription
    )
    return [
        publish_changes(flatten_entries(entries), topic, encoding, checkpoint, pace)
    ]


def relay_poll_stream(
    spark: SparkSession,
    source: str,
    topic: Topic,
    checkpoint: str,
    subscription: Sequence[str] = SHOP_SUBSCRIPTION,
    encoding: str = "standard",
    source_format: str = "parquet",
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Publish only the last subscribed change of each poll batch. Batches must not span files.

    The message headers ``batch_id`` and ``records`` give the poll batch and its record count.
    """
    entries = filter_subscribed_tables(
        read_change_feed(spark, source, pace, source_format), subscription
    )

    def publish(batch_entries: DataFrame, batch: int) -> None:
        messages = encode_changes(last_change_per_batch(batch_entries), encoding)
        topic.publish_batch(messages, batch, POLL_HEADER_COLUMNS)

    output = None if topic.is_kafka else topic.sink
    return [pace.for_each_batch(entries, publish, output, checkpoint)]


def relay_changes_protobuf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the subscribed changes as Protobuf and return each message with its decoded fields."""
    sink, checkpoint = create_job_folders(spark)
    source = stream_source_path(data_dir, "change_entries")
    await_all(
        relay_change_stream(spark, source, Topic(sink, STANDARD_TOPIC), checkpoint)
    )
    return decode_changes(read_published_messages(spark, sink), "standard").select(
        "topic",
        col("key").alias("msg_key"),
        F.hex("value").alias("payload_hex"),
        *CHANGE_COLUMNS
    )


def relay_changes_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the subscribed changes as JSON and return each message with its parsed fields."""
    sink, checkpoint = create_job_folders(spark)
    source = stream_source_path(data_dir, "change_entries")
    topic = Topic(sink, JSON_TOPIC)
    await_all(relay_change_stream(spark, source, topic, checkpoint, encoding="json"))
    messages = read_published_messages(spark, sink).withColumn(
        "json_text", col("value").cast("string")
    )
    return decode_json_changes(messages, "json_text").select(
        "topic", "json_text", *CHANGE_COLUMNS
    )


def relay_last_change_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay one message per poll batch and return the decoded messages."""
    sink, checkpoint = create_job_folders(spark)
    source = stream_source_path(data_dir, "change_entries")
    topic = Topic(sink, STANDARD_TOPIC)
    await_all(relay_poll_stream(spark, source, topic, checkpoint, pace=SINGLE_BATCH))
    messages = decode_changes(
        read_published_messages(spark, sink, POLL_HEADER_COLUMNS), "standard"
    )
    return messages.select("batch_id", *CHANGE_COLUMNS, "records")
