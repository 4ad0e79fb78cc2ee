"""Parse, clean and timestamp raw log lines. Every clickstream report builds on these requests."""

from pyspark.sql import DataFrame, SparkSession

from clickhub.operators.timekeys import add_epoch_columns, add_time_keys
from clickhub.operators.weblog import (
    add_timestamp,
    clean_lines,
    drop_malformed_lines,
    filter_valid_timestamps,
    parse_lines,
)
from clickhub.sources.inputs import read_table
from clickhub.sources.schemas import WEBLOG_COLUMNS


def read_well_formed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all well-formed requests, including failed and excluded ones."""
    return drop_malformed_lines(parse_lines(read_table(spark, data_dir, "access_log")))


def read_clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the access log, keeping all parsed columns."""
    lines = read_table(spark, data_dir, "access_log")
    return clean_lines(lines, read_table(spark, data_dir, "excluded_pages"))


def read_timed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean requests with a valid timestamp in ``ts``, one row per page view."""
    return filter_valid_timestamps(read_clean_requests(spark, data_dir))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log line into the warehouse columns, with its rejection reason, if any."""
    parsed = parse_lines(read_table(spark, data_dir, "access_log"))
    return parsed.select("seq", *WEBLOG_COLUMNS, "reject_reason")


def clean_weblog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed, non-excluded requests with a status below 400."""
    return read_clean_requests(spark, data_dir).select("seq", *WEBLOG_COLUMNS)


def weblog_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar keys and epoch columns per clean request, null for invalid timestamps."""
    requests = add_timestamp(read_clean_requests(spark, data_dir)).select(
        "seq", "time_local", "ts"
    )
    return add_epoch_columns(add_time_keys(requests)).drop("ts")
