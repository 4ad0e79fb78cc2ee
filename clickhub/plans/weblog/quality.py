"""Data quality reports that account for every raw line, to help diagnose drops in page views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    sha2,
    unhex,
    when,
)

from clickhub.functions.aggregates import sum_where
from clickhub.functions.times import DAY, HOUR, MINUTE, to_utc_date
from clickhub.operators.weblog import (
    add_timestamp,
    delay_seconds,
    classify_lines,
    filter_valid_timestamps,
    split_fields,
)
from clickhub.sources.inputs import read_table
from clickhub.sources.scratch import materialize, resolve_tables_dir

LATE_AFTER_SECONDS = 2 * HOUR
DELAY_THRESHOLDS_SECONDS = (MINUTE, 10 * MINUTE, HOUR, 2 * HOUR, 6 * HOUR, DAY, 3 * DAY)
QUARANTINE_REASONS = ("short", "bad_status", "bad_time")

# Maps each report column to the line outcome it counts.
OUTCOME_BY_COLUMN = {
    "short_lines": "short",
    "bad_status": "bad_status",
    "http_error": "http_error",
    "excluded": "excluded",
    "bad_time": "bad_time",
    "pageviews": "clean",
}


def audit_lines(
    lines: DataFrame, excluded_pages: DataFrame, quarantine_path: str
) -> DataFrame:
    """Count lines by event date and outcome, and write malformed lines to ``quarantine_path``."""
    has_invalid_time = (col("outcome") == "clean") & col("ts").isNull()
    reason = when(has_invalid_time, "bad_time").otherwise(col("outcome"))
    classified = add_timestamp(classify_lines(lines, excluded_pages)).withColumn(
        "reason", reason
    )
    is_malformed = col("reason").isin(*QUARANTINE_REASONS)
    # Duplicates are detected by hash, so the raw text is only needed for malformed lines.
    classified = materialize(
        classified.select(
            "seq",
            when(is_malformed, col("line")).alias("line"),
            "reason",
            "event_time",
            unhex(sha2("line", 256)).alias("digest"),
            (delay_seconds() > LATE_AFTER_SECONDS).alias("is_late"),
        )
    )
    classified.where(is_malformed).select("seq", "line", "reason").write.parquet(
        quarantine_path
    )

    distinct_lines = classified.groupBy("digest", "event_time", "reason").agg(
        count("*").alias("copies"), count_if("is_late").alias("late")
    )
    copies = col("copies")
    return distinct_lines.groupBy("event_time").agg(
        F.sum(copies).alias("raw_lines"),
        *[
            sum_where(col("reason") == outcome, copies).alias(name)
            for name, outcome in OUTCOME_BY_COLUMN.items()
        ],
        sum_where(col("digest").isNotNull(), copies - 1).alias("repeated_lines"),
        F.sum("late").alias("late_lines"),
    )


def log_quality_report(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Count rejected, excluded, invalid-timestamp, duplicate and late lines per event date."""
    return audit_lines(
        read_table(spark, data_dir, "access_log"),
        read_table(spark, data_dir, "excluded_pages"),
        f"{resolve_tables_dir(spark, tables_dir)}/quarantine",
    )


def profile_delays(
    lines: DataFrame, thresholds: Sequence[int] = DELAY_THRESHOLDS_SECONDS
) -> DataFrame:
    """Compute each event date's share of lines received within each delay threshold in seconds."""
    with_delay = filter_valid_timestamps(split_fields(lines)).withColumn(
        "delay", delay_seconds()
    )
    arrival_counts = array(
        *[count_if(col("delay") <= threshold) for threshold in thresholds]
    )
    return (
        with_delay.groupBy(to_utc_date(col("ts")).alias("log_day"))
        .agg(
            count("*").alias("lines"),
            map_from_arrays(lit(list(thresholds)), arrival_counts).alias("by_wait"),
        )
        .select("log_day", explode("by_wait").alias("wait_seconds", "arrived"), "lines")
        .withColumn("completeness", col("arrived") / col("lines"))
    )


def log_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily log completeness by arrival delay, to help set watermarks and load schedules."""
    return profile_delays(read_table(spark, data_dir, "access_log"))
