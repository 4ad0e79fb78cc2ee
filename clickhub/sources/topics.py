"""Kafka sources and sinks, with directories as a file-based substitute for the broker."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, map_from_entries, struct
from pyspark.sql.streaming import StreamingQuery

from clickhub.functions.times import as_utc
from clickhub.sources.schemas import TOPIC_MESSAGES_SCHEMA
from clickhub.sources.streams import Pace

KAFKA_SCHEME = "kafka://"
HEADERS_TYPE = "array<struct<key:string,value:binary>>"
MESSAGE_SCHEMA = f"topic string, key binary, value binary, headers {HEADERS_TYPE}"


@dataclass(frozen=True)
class Topic:
    """A message sink for rows with a ``value`` column and an optional ``key`` column.

    Delivery is exactly-once to a directory and at-least-once to Kafka, which requires Spark's Kafka
    connector on the classpath.
    """

    sink: str
    """``kafka://host:port,host:port`` or a directory path."""

    name: str

    producer: Mapping[str, str] = field(default_factory=dict)
    """Kafka producer settings, such as ``acks``, ``retries``, ``batch.size`` or ``client.id``."""

    @property
    def is_kafka(self) -> bool:
        return self.sink.startswith(KAFKA_SCHEME)

    def kafka_options(self) -> dict[str, str]:
        producer_config = {
            **self.producer,
            "bootstrap.servers": self.sink.removeprefix(KAFKA_SCHEME),
        }
        return {f"kafka.{name}": value for name, value in producer_config.items()}

    def publish_stream(
        self, df: DataFrame, checkpoint_dir: str, stream_options: Pace
    ) -> StreamingQuery:
        messages = self._messages(df)
        if not self.is_kafka:
            return stream_options.append(messages, self.sink, checkpoint_dir)
        writer = messages.writeStream.format("kafka").options(**self.kafka_options())
        return stream_options.start(writer, checkpoint_dir)

    def publish_batch(
        self, df: DataFrame, batch_id: int = 0, headers: Sequence[str] = ()
    ) -> None:
        """Publish ``df``, sending the numeric columns named in ``headers`` as message headers.

        For a directory sink, republishing the same ``batch_id`` overwrites that batch's messages.
        """
        writer = self._messages(df, headers).write
        if self.is_kafka:
            writer.format("kafka").options(**self.kafka_options()).save()
        else:
            writer.mode("overwrite").parquet(f"{self.sink}/batch={batch_id}")

    def _messages(self, df: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
        key = col("key") if "key" in df.columns else lit(None)
        header_entries = [
            struct(lit(name), col(name).cast("string")) for name in headers
        ]
        return df.select(
            lit(self.name).alias("topic"),
            key.cast("binary").alias("key"),
            col("value").cast("binary"),
            array(*header_entries).cast(HEADERS_TYPE).alias("headers"),
        )


def read_published_messages(
    spark: SparkSession, path: str, headers: Sequence[str] = ()
) -> DataFrame:
    """Read the messages published to a directory, with the named headers as bigint columns."""
    header_map = map_from_entries("headers")
    header_cols = [
        header_map[name].cast("string").cast("bigint").alias(name) for name in headers
    ]
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return messages.select("topic", "key", "value", *header_cols)


def read_topic_stream(
    spark: SparkSession, source: str, stream_options: Pace
) -> DataFrame:
    """Stream messages from ``kafka://BROKERS/TOPIC,TOPIC`` or a directory of Parquet files."""
    if not source.startswith(KAFKA_SCHEME):
        return stream_options.read(spark, source, TOPIC_MESSAGES_SCHEMA)
    reader = spark.readStream.format("kafka").options(
        **consumer_options(source, stream_options)
    )
    return as_topic_messages(reader.load())


def consumer_options(source: str, stream_options: Pace) -> dict[str, str]:
    brokers, _, topics = source.removeprefix(KAFKA_SCHEME).partition("/")
    options = {"kafka.bootstrap.servers": brokers, "subscribe": topics}
    if stream_options.messages_per_batch:
        options["maxOffsetsPerTrigger"] = str(stream_options.messages_per_batch)
    return {**options, "startingOffsets": "earliest"}


def as_topic_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``topic_messages`` schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        as_utc(col("timestamp")).alias("published_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
