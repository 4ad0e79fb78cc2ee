"""Export the clean log and page views in the file layouts that downstream consumers require."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, monotonically_increasing_id

from clickhub.operators.sessions import (
    REQUEST_FIELDS,
    VisitRule,
    add_page_view_columns,
    sessionize,
)
from clickhub.operators.timekeys import add_day_partition, select_days
from clickhub.operators.timeline import Timeline
from clickhub.operators.weblog import (
    add_timestamp,
    clean_lines,
    filter_valid_timestamps,
)
from clickhub.plans.warehouse.tables import Warehouse
from clickhub.plans.weblog.requests import clean_weblog
from clickhub.sources.ordered import range_partition_and_sort, with_file_positions
from clickhub.sources.schemas import WEBLOG_COLUMNS
from clickhub.sources.scratch import materialize, resolve_tables_dir, write_and_reload
from clickhub.sources.text import (
    read_log_lines,
    write_delimited_log,
    write_pageview_text,
)

EXPORT_FILES = 100

# Consumers of the text export expect a gap of exactly the timeout to start a new visit.
EXPORT_RULE = VisitRule(inclusive=False)


def run_skew_safe_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    excluded_pages: DataFrame,
    files: int = EXPORT_FILES,
    rule: VisitRule = EXPORT_RULE,
) -> None:
    """Convert raw logs to evenly sized page view text files, sorted by visitor and time.

    Each file is sessionized by its own task, so the rows are shuffled and sorted once, and a
    high-volume visitor is split across several tasks.
    """
    # Duplicate lines can go in any order, but need a tiebreaker so that a hot key can be split.
    lines = read_log_lines(spark, input_dir).withColumn(
        "copy", monotonically_increasing_id()
    )
    requests = filter_valid_timestamps(clean_lines(lines, excluded_pages)).select(
        *WEBLOG_COLUMNS, "ts", "copy"
    )
    timeline = Timeline.in_ranges(
        requests, ["guid"], ["ts", *REQUEST_FIELDS, "copy"], files
    )
    sessionized = sessionize(timeline, rule).rows
    write_pageview_text(add_page_view_columns(sessionized), output_dir)


def export_weblog_delimited(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Export the clean log as U+0001-delimited text and count the occurrences of each record."""
    path = f"{resolve_tables_dir(spark, tables_dir)}/weblog"
    write_delimited_log(clean_weblog(spark, data_dir), path)
    records = spark.read.text(path).groupBy(col("value").alias("record"))
    return records.agg(count("*").alias("copies"))


def cluster_by_visitor_time(weblog: DataFrame, files: int = EXPORT_FILES) -> DataFrame:
    """Range-partition and sort the clean log so that a visitor lookup reads few files."""
    # Range partitioning samples its input, so materialize first to avoid parsing the rows twice.
    return range_partition_and_sort(
        materialize(weblog), ["guid", "time_local", "seq"], files
    )


def cluster_weblog_by_visitor(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Write the clean log to evenly sized files sorted by visitor and time.

    Return each row's position and file number.
    """
    clustered = cluster_by_visitor_time(clean_weblog(spark, data_dir))
    stored = write_and_reload(
        clustered, f"{resolve_tables_dir(spark, tables_dir)}/weblog"
    )
    with_positions = with_file_positions(stored)
    return with_positions.select("seq", "guid", "time_local", "row_position", "file_no")


def select_relative_day(
    spark: SparkSession,
    data_dir: str,
    offsets: Sequence[int] = (0, -1, -7),
    run_date: date | None = date(2024, 3, 1),
    tables_dir: str | None = None,
) -> DataFrame:
    """Write the clean log by day, then read only the partitions at ``offsets`` from ``run_date``.

    The defaults select the run date, the previous day and the same day a week earlier.
    """
    table = Warehouse(spark, resolve_tables_dir(spark, tables_dir)).weblog
    table.replace_days(
        add_day_partition(add_timestamp(clean_weblog(spark, data_dir))).drop("ts")
    )
    selected_rows = select_days(table, offsets, run_date)
    return selected_rows.select(
        "seq", "day_offset", "dt", "guid", "time_local", "request"
    )
