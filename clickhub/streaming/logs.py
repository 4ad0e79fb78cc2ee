"""Route, clean, deduplicate and count log lines as they arrive."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    sha2,
    timestamp_seconds,
    unhex,
    unix_millis,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from clickhub.functions.text import safe_partition_value, is_hashed_partition_value
from clickhub.functions.times import HOUR, iso_text, period
from clickhub.operators.frames import union_by_name
from clickhub.operators.timekeys import add_day_partition
from clickhub.operators.weblog import (
    add_timestamp,
    bytes_sent,
    clean_lines,
    delay_seconds,
    drop_malformed_lines,
    classify_lines,
    parse_lines,
    split_fields,
    tag_event_date,
)
from clickhub.sources.batch_log import BatchLog
from clickhub.sources.filesystem import Folder
from clickhub.sources.inputs import (
    empty_dataframe,
    read_parquet,
    read_table,
    stream_source_path,
)
from clickhub.sources.keyed_table import KeyedTable
from clickhub.sources.schemas import (
    ACCESS_LOG_SCHEMA,
    WEBLOG_COLUMNS,
    build_warehouse_schema,
)
from clickhub.sources.scratch import materialize
from clickhub.sources.streams import (
    SINGLE_BATCH,
    TEXT_SCHEMA,
    AVAILABLE_NOW,
    Pace,
    await_all,
    create_job_folders,
)

# A line is on time if the collector received it at most this long before or after its event time.
MAX_DELAY_SECONDS = 2 * HOUR

# Rows are in arrival order. A maximally late row can follow a maximally early one, so the watermark
# must allow twice the delay.
_WATERMARK_SECONDS = 2 * MAX_DELAY_SECONDS + 1
_NUM_SALT_BUCKETS = 256


def is_on_time() -> Column:
    """Check that ``received_at`` is within the allowed delay of ``ts``; false for invalid times."""
    return coalesce(F.abs(delay_seconds()) <= MAX_DELAY_SECONDS, lit(False))


def route_log_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Write the raw lines of incoming text files to one ``event_time`` partition per date.

    The date comes from the line itself, so late lines still reach the correct partition.
    """
    tagged = tag_event_date(pace.read(spark, source, TEXT_SCHEMA, "text").toDF("line"))
    routed = tagged.withColumn("event_time", safe_partition_value(col("event_time")))
    return [pace.append(routed, output, checkpoint, "event_time", "text")]


def read_routed_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return each routed ``line`` with its ``event_time``."""
    is_empty = not any(
        name.startswith("event_time=") for name in Folder(spark, output).names()
    )
    if is_empty:
        return empty_dataframe(spark, "event_time string, line string")
    routed = spark.read.schema(f"{TEXT_SCHEMA}, event_time string").text(output)
    partition_value = col("folder")
    event_date = when(
        is_hashed_partition_value(partition_value), col("event_time")
    ).otherwise(partition_value)
    return tag_event_date(routed.toDF("line", "folder")).select(
        event_date.alias("event_time"), "line"
    )


def clean_log_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    excluded: DataFrame,
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append clean rows to ``clean`` by day, and all other lines unchanged to ``quarantine``."""
    lines = pace.read(spark, source, ACCESS_LOG_SCHEMA)
    clean = add_day_partition(add_timestamp(clean_lines(lines, excluded)))
    clean = clean.select("seq", *WEBLOG_COLUMNS, "dt")
    rejected = classify_lines(lines, excluded).where(col("outcome") != "clean")
    rejected = rejected.select(*lines.columns, "outcome")
    return [
        pace.append(clean, f"{output}/clean", f"{checkpoint}/clean", "dt"),
        pace.append(rejected, f"{output}/quarantine", f"{checkpoint}/quarantine"),
    ]


def stream_clean_weblog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming cleaning job and return each log line with its outcome."""
    output, checkpoint = create_job_folders(spark)
    source = stream_source_path(data_dir, "access_log")
    excluded = read_table(spark, data_dir, "excluded_pages")
    await_all(clean_log_stream(spark, source, output, checkpoint, excluded))

    clean = spark.read.schema(
        build_warehouse_schema("seq", *WEBLOG_COLUMNS, "dt")
    ).parquet(f"{output}/clean")
    rejected = spark.read.schema(f"{ACCESS_LOG_SCHEMA}, outcome string").parquet(
        f"{output}/quarantine"
    )
    combined = union_by_name(
        clean.withColumn("outcome", lit("clean")), split_fields(rejected)
    )
    return combined.select(
        "seq", "outcome", "dt", "guid", "time_local", "request", "status"
    )


class DeduplicationTables:
    """Output tables of the deduplication job.

    Each row is written to ``lines``, dropped as a duplicate, or quarantined. ``not_on_time`` holds
    rows received too long before or after their event time. ``behind`` holds on-time rows whose
    file arrived behind the watermark, when their deduplication state may have been evicted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def add(self, rows: DataFrame, batch: int) -> None:
        """Route a micro-batch to the output tables.

        ``rows`` is the union of all input rows and the deduplicated rows, flagged ``is_first``.
        """
        # Alternate between two directories so a retried batch can still read the previous state.
        current_path, previous_path = (
            f"{self._path}/clock/{batch_id % 2}" for batch_id in (batch, batch - 1)
        )
        previous_max_ts = lit(
            read_parquet(self._spark, previous_path, "ts bigint").first().ts
            if batch
            else None
        )
        is_behind_watermark = coalesce(
            col("ts") <= previous_max_ts - _WATERMARK_SECONDS, lit(False)
        )
        destination = (
            when(col("is_first"), when(~is_behind_watermark, "lines"))
            .when(~is_on_time(), "not_on_time")
            .when(is_behind_watermark, "behind")
        )
        rows = materialize(
            rows.withColumn("destination", destination).dropna(subset="destination")
        )
        deduplicated = rows.where("destination = 'lines'")
        raw_columns = ["seq", "received_at", "line"]
        tables = {
            "lines": split_fields(deduplicated).select("line", "guid", "time_local"),
            "behind": rows.where("destination = 'behind'").select(*raw_columns),
            "not_on_time": rows.where("destination = 'not_on_time'").select(
                *raw_columns
            ),
        }
        for name, table in tables.items():
            table.write.parquet(f"{self._path}/{name}/batch={batch}", mode="overwrite")
        max_ts = deduplicated.agg(greatest(F.max("ts"), previous_max_ts).alias("ts"))
        max_ts.write.parquet(current_path, mode="overwrite")

    def read(self, table: str = "lines") -> DataFrame:
        schema = (
            build_warehouse_schema("line", "guid", "time_local")
            if table == "lines"
            else ACCESS_LOG_SCHEMA
        )
        return read_parquet(self._spark, f"{self._path}/{table}", schema).drop("batch")


def dedup_log_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Write each on-time line once to ``lines``, and quarantine rows that can't be deduplicated.

    A line's state is evicted once no duplicate of it can still arrive on time.
    """
    lines = pace.read(spark, source, ACCESS_LOG_SCHEMA)
    timestamped = add_timestamp(split_fields(lines))
    # The state store holds digests instead of full lines.
    deduplicated = (
        _deduplicate_within_batches(
            timestamped.where(is_on_time()).select("line", "ts")
        )
        .select("line", timestamp_seconds("ts").alias("event_at"))
        .withWatermark("event_at", f"{_WATERMARK_SECONDS} seconds")
        .withColumn("digest", unhex(sha2("line", 256)))
        .dropDuplicates(["digest", "event_at"])
        .select(
            "line", unix_seconds("event_at").alias("ts"), lit(True).alias("is_first")
        )
    )
    # Spark silently drops rows behind the watermark, so union in all input rows to capture them.
    combined = union_by_name(
        deduplicated,
        timestamped.select(*lines.columns, "ts", lit(False).alias("is_first")),
    )
    return [
        pace.for_each_batch(
            combined, DeduplicationTables(spark, output).add, output, checkpoint
        )
    ]


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch to limit shuffle skew from heavily duplicated rows."""

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(drop_duplicates, df.schema)


def stream_dedup_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return its on-time lines, without duplicates resent by the collector."""
    output, checkpoint = create_job_folders(spark)
    source = stream_source_path(data_dir, "access_log")
    await_all(dedup_log_stream(spark, source, output, checkpoint, SINGLE_BATCH))
    return DeduplicationTables(spark, output).read()


def traffic_window_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/windows", ["window_start"])


def count_traffic_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain on-time traffic counts in ten-minute windows that slide every five minutes.

    Structured Streaming has no exact distinct count, and a watermark would drop late files. So each
    micro-batch appends its counts per window and visitor to ``visitors``, and the affected windows
    are re-aggregated and upserted into ``windows``.
    """
    parsed = add_timestamp(
        drop_malformed_lines(parse_lines(pace.read(spark, source, ACCESS_LOG_SCHEMA)))
    )
    on_time = parsed.where(is_on_time()).select(
        "ts", "guid", "valid", bytes_sent().alias("bytes")
    )
    visitors = BatchLog(spark, f"{output}/visitors")
    windows = traffic_window_table(spark, output)

    def update_windows(requests: DataFrame, batch: int) -> None:
        counts = materialize(
            requests.groupBy(
                window(timestamp_seconds("ts"), "10 minutes", "5 minutes"), "guid"
            )
            .agg(
                count("*").alias("requests"),
                count_if(~col("valid")).alias("errors"),
                F.sum("bytes").alias("bytes_sent"),
            )
            .withColumn("at", unix_millis("window.start"))
            .drop("window")
        )
        visitors.append(counts, batch)
        totals = (
            visitors.around(counts, 0, like=counts)
            .groupBy("at")
            .agg(
                F.sum("requests").alias("requests"),
                F.sum("errors").alias("errors"),
                count_distinct("guid").alias("visitors"),
                F.sum("bytes_sent").alias("bytes_sent"),
            )
        )
        window_start = iso_text(period(col("at"), 1000)).alias("window_start")
        windows.merge(batch, totals.select(window_start, *totals.columns[1:]))

    return [pace.for_each_batch(on_time, update_windows, output, checkpoint)]


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request, error, visitor and byte counts per sliding ten-minute event-time window."""
    output, checkpoint = create_job_folders(spark)
    source = stream_source_path(data_dir, "access_log")
    await_all(count_traffic_stream(spark, source, output, checkpoint))
    return traffic_window_table(spark, output).read()
