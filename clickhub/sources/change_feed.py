"""Binlog entries decoded by a change data capture (CDC) tool and landed in files or a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from clickhub.sources.schemas import CHANGE_ENTRIES_SCHEMA
from clickhub.sources.streams import Pace
from clickhub.sources.topics import KAFKA_SCHEME, read_topic_stream


def read_change_feed(
    spark: SparkSession, source: str, stream_options: Pace, file_format: str = "parquet"
) -> DataFrame:
    """Stream change entries from Kafka or a directory of ``parquet`` or ``json`` files.

    A ``kafka://BROKERS/TOPIC`` source must contain one JSON entry per message.
    """
    if not source.startswith(KAFKA_SCHEME):
        return stream_options.read(spark, source, CHANGE_ENTRIES_SCHEMA, file_format)
    entry = from_json(
        col("msg_value").cast("string"), CHANGE_ENTRIES_SCHEMA, {"mode": "FAILFAST"}
    )
    return (
        read_topic_stream(spark, source, stream_options)
        .select(entry.alias("entry"))
        .select("entry.*")
    )


def write_entry_json(entries: DataFrame, path: str) -> None:
    """Append the entries as JSON Lines, preserving the microsecond precision of ``polled_at``."""
    writer = entries.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    writer.json(path, mode="append")
