"""Parse legacy server logs, which have a bracketed local timestamp and no visitor cookie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    when,
)

from clickhub.functions import times
from clickhub.operators.frames import evaluate_once
from clickhub.operators.visits import (
    entry_exit_measures,
    aggregate_visits,
    format_visits,
)
from clickhub.operators.weblog import clean_lines, filter_valid_timestamps
from clickhub.sources.inputs import read_table


def parse_bracketed_times(lines: DataFrame) -> DataFrame:
    """Parse each line's first bracketed field into ``time_text``, ``layout`` and ``ts``.

    The layout is ``gmt`` with a time zone offset, ``log`` without one, or ``invalid``.
    """
    bracketed = get(regexp_extract_all("line", lit(r"\A[^\[]*+\[([^\]]*+)\]"), 1), 0)
    time_text = col("time_text")
    extracted = evaluate_once(lines, "time_text", bracketed)
    parsed = evaluate_once(extracted, "ts", times.parse_server_time(time_text))
    layout = when(col("ts").isNull(), "invalid").when(time_text.contains(" "), "gmt")
    return parsed.withColumn("layout", layout.otherwise("log"))


def convert_legacy_log_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the legacy log's bracketed timestamps to UTC strings and epoch milliseconds."""
    ts = col("ts")
    return parse_bracketed_times(read_table(spark, data_dir, "legacy_log")).select(
        "seq",
        "time_text",
        "layout",
        times.iso_text(ts).alias("time_local"),
        times.log_text(ts).alias("log_time"),
        (ts * 1000).alias("epoch_ms"),
    )


def clean_legacy_lines(lines: DataFrame, excluded_pages: DataFrame) -> DataFrame:
    """Convert legacy lines with a valid timestamp to clean requests.

    The ``guid`` is an MD5 hash of the IP address and user agent.
    """
    line = col("line")
    prefix = substring_index(line, "[", 1)
    suffix = regexp_extract(line, r"(?s)\[.*?\](.*)", 1)
    normalized_line = concat(lit("- "), prefix, times.iso_text(col("ts")), suffix)
    rewritten = parse_bracketed_times(lines).select(
        "seq", normalized_line.alias("line")
    )
    guid = md5(concat_ws(" ", "remote_addr", "user_agent"))
    return clean_lines(rewritten, excluded_pages).withColumn("guid", guid)


def legacy_log_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build visits from the legacy log, identifying visitors by IP address and user agent."""
    lines = read_table(spark, data_dir, "legacy_log")
    requests = clean_legacy_lines(lines, read_table(spark, data_dir, "excluded_pages"))
    return format_visits(
        aggregate_visits(filter_valid_timestamps(requests), entry_exit_measures())
    )
