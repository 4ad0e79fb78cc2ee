"""HTTP error and abuse reports, based on all well-formed requests rather than the clean log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    when,
)

from clickhub.functions.aggregates import most_frequent, sum_where
from clickhub.functions.pages import extract_page
from clickhub.functions.times import HOUR, MINUTE, format_hour, iso_text, period
from clickhub.operators.frames import top_n_overall
from clickhub.operators.weblog import filter_valid_timestamps
from clickhub.plans.weblog.requests import read_well_formed_requests
from clickhub.sources.scratch import materialize

FIRST_SERVER_ERROR_STATUS = 500


def count_hourly_errors(requests: DataFrame) -> DataFrame:
    """Return error counts, affected visitors and the page with the most errors for each hour."""
    is_error = ~col("valid")
    # Pre-aggregate successful requests to one row per hour; only errors keep page and visitor.
    outcome_counts = requests.groupBy(
        period(col("ts"), HOUR).alias("hour"),
        when(is_error, extract_page("request")).alias("page"),
        when(is_error, col("guid")).alias("guid"),
        when(is_error, col("status_code") >= FIRST_SERVER_ERROR_STATUS).alias(
            "on_server"
        ),
    ).count()

    count = col("count")
    is_server_error = col("on_server")
    hourly_metrics = outcome_counts.groupBy("hour").agg(
        F.sum(count).alias("requests"),
        sum_where(~is_server_error, count).alias("client_errors"),
        sum_where(is_server_error, count).alias("server_errors"),
        (sum_where(is_server_error.isNotNull(), count) / F.sum(count)).alias(
            "error_rate"
        ),
        count_distinct("guid").alias("affected_visitors"),
    )
    top_error_pages = (
        outcome_counts.groupBy("hour", "page")
        .agg(F.sum("count").alias("errors"))
        .groupBy("hour")
        .agg(most_frequent(col("page"), col("errors")).alias("top_error_page"))
    )
    log_hour = format_hour(col("hour") * HOUR).alias("log_hour")
    return (
        hourly_metrics.join(top_error_pages, "hour").select(log_hour, "*").drop("hour")
    )


def hourly_http_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly client and server errors, which are filtered out of the clean log."""
    return count_hourly_errors(
        filter_valid_timestamps(read_well_formed_requests(spark, data_dir))
    )


def compute_peak_request_rates(requests: DataFrame, key: str) -> DataFrame:
    """Return ``peak_ts`` and ``peak_requests`` for each key's busiest one-minute sliding window.

    Requests are pre-aggregated per second and partitioned by key and hour. Each partition also
    gets a copy of the next hour's first minute, so it holds at most 3,660 rows.
    """
    ts = col("ts")
    hour_buckets = array_distinct(array(period(ts, HOUR), period(ts - MINUTE, HOUR)))
    minute_window = (
        Window.partitionBy(key, "hour").orderBy(ts).rangeBetween(0, MINUTE - 1)
    )
    return (
        requests.groupBy(key, ts)
        .count()
        .withColumn("hour", explode(hour_buckets))
        .withColumn("rate", F.sum("count").over(minute_window))
        .where(col("hour") == period(ts, HOUR))
        .groupBy(key)
        .agg(
            most_frequent(ts, col("rate")).alias("peak_ts"),
            F.max("rate").alias("peak_requests"),
        )
    )


def rank_bursts(requests: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top IP addresses by peak request rate, with their totals over the whole log."""
    requests = materialize(requests.select("remote_addr", "ts", "guid", "valid"))
    peak_rates = compute_peak_request_rates(requests, "remote_addr")
    top_addresses = top_n_overall(
        peak_rates, [desc("peak_requests"), "remote_addr"], top_n
    )
    return (
        requests.join(
            top_addresses.withColumn("peak_start", iso_text(col("peak_ts"))),
            "remote_addr",
        )
        .groupBy("place", "remote_addr", "peak_start", "peak_requests")
        .agg(
            F.count("*").alias("requests"),
            count_if(~col("valid")).alias("errors"),
            count_distinct("guid").alias("visitors"),
        )
    )


def request_bursts_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 IP addresses by peak requests per minute (likely scrapers or scanners)."""
    return rank_bursts(
        filter_valid_timestamps(read_well_formed_requests(spark, data_dir))
    )
