"""Process row changes published by other producers as Protobuf or loosely typed JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    struct,
    when,
    zeroifnull,
)

from clickhub.operators.encoding import (
    CHANGE_COLUMNS,
    LEGACY_TOPIC,
    MESSAGE_ID_COLUMNS,
    STANDARD_TOPIC,
    decode_changes,
    decode_topic_messages,
    encode_changes,
    parse_change_records,
)
from clickhub.operators.frames import union_by_name
from clickhub.operators.timeline import Timeline, lag_value
from clickhub.sources.inputs import read_table
from clickhub.sources.scratch import materialize, resolve_tables_dir, write_and_reload
from clickhub.sources.topics import Topic, read_published_messages

# Lineage headers that trace a republished change back to its legacy messages.
ORIGIN_HEADERS = ("topic_partition", "topic_offset", "copies")


def validate_and_route_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Write parsed records to ``accepted`` and invalid ones to ``quarantine``; return the union."""
    is_accepted = col("reject_reason").isNull()
    validated = parse_change_records(records).withColumn(
        "body", when(~is_accepted, col("body"))
    )
    validated = materialize(validated)
    accepted = validated.where(is_accepted).select("record_id", *CHANGE_COLUMNS)
    rejected = validated.where(~is_accepted).select(
        "record_id", "reject_reason", "body"
    )
    return union_by_name(
        write_and_reload(accepted, f"{output_dir}/accepted"),
        write_and_reload(rejected, f"{output_dir}/quarantine"),
    )


def validate_change_records(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Parse loosely typed change records into typed rows, with a reject reason for invalid ones."""
    records = read_table(spark, data_dir, "change_records")
    validated = validate_and_route_records(
        records, resolve_tables_dir(spark, tables_dir)
    )
    return validated.select("record_id", "reject_reason", *CHANGE_COLUMNS)


def decode_distinct_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate and decode the consumed messages."""
    return decode_topic_messages(
        messages.select(*MESSAGE_ID_COLUMNS, "msg_value").distinct()
    )


def decode_topic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode legacy and standard Protobuf messages into row changes, flagging corrupt payloads."""
    decoded = decode_distinct_messages(read_table(spark, data_dir, "topic_messages"))
    return decoded.select(*MESSAGE_ID_COLUMNS, "corrupt", *CHANGE_COLUMNS)


def republish_legacy_changes(
    messages: DataFrame, topic: Topic, quarantine_path: str
) -> None:
    """Deduplicate changes found only in the legacy topic and publish them in the standard layout.

    Corrupt legacy payloads are written to ``quarantine_path`` unchanged.
    """
    is_legacy = col("topic") == LEGACY_TOPIC
    is_corrupt = col("corrupt")
    change_messages = messages.where(col("topic").isin(LEGACY_TOPIC, STANDARD_TOPIC))
    decoded = decode_distinct_messages(change_messages)
    decoded = materialize(
        decoded.withColumn("msg_value", when(is_corrupt, col("msg_value")))
    )
    write_and_reload(
        decoded.where(is_corrupt & is_legacy).select(*MESSAGE_ID_COLUMNS, "msg_value"),
        quarantine_path,
    )

    legacy_only_changes = (
        decoded.where(~is_corrupt)
        .groupBy(*CHANGE_COLUMNS)
        .agg(
            F.min(struct("topic_partition", "topic_offset")).alias("origin"),
            count("*").alias("copies"),
            bool_and(is_legacy).alias("only_legacy"),
        )
        .where(col("only_legacy"))
        .select(*CHANGE_COLUMNS, "origin.*", "copies")
    )
    topic.publish_batch(
        encode_changes(legacy_only_changes, "standard"), headers=ORIGIN_HEADERS
    )


def migrate_legacy_topic(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Backfill the standard topic from the legacy topic and return the published messages."""
    output_dir = resolve_tables_dir(spark, tables_dir)
    topic = Topic(f"{output_dir}/topic", STANDARD_TOPIC)
    messages = read_table(spark, data_dir, "topic_messages")
    republish_legacy_changes(messages, topic, f"{output_dir}/quarantine")

    published = decode_changes(
        read_published_messages(spark, topic.sink, ORIGIN_HEADERS), "standard"
    )
    return published.select(
        *ORIGIN_HEADERS, F.hex("value").alias("payload_hex"), *CHANGE_COLUMNS
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Summarize duplicate reads and offset gaps for each topic partition."""
    partition_keys = ["topic", "topic_partition"]
    offset = col("topic_offset")
    timeline = Timeline.of(
        messages.groupBy(*MESSAGE_ID_COLUMNS).count(), partition_keys, ["topic_offset"]
    )
    gap_size = zeroifnull(offset - col("offset_before") - 1)
    return (
        timeline.scan(offset_before=lag_value(offset))
        .rows.groupBy(*partition_keys)
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            count("*").alias("messages"),
            F.sum(col("count") - 1).alias("rereads"),
            F.sum(gap_size).alias("missing"),
            count_if(gap_size > 0).alias("gaps"),
            F.max(gap_size).alias("longest_gap"),
        )
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether every offset in each topic partition was consumed exactly once."""
    return audit_offsets(read_table(spark, data_dir, "topic_messages"))
