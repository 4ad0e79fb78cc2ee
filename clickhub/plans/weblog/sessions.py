"""Page views, visits and diagnostic reports for tuning sessionization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, inline, lit, struct

from clickhub.functions.aggregates import most_frequent
from clickhub.functions.times import HOUR, MINUTE, format_hour, iso_text, period
from clickhub.operators.fragments import (
    sessionize_chunks,
    repair_boundary_sessions,
    aggregate_session_fragments,
    stitch_fragments,
)
from clickhub.operators.frames import share_of_total, top_n_overall
from clickhub.operators.sessions import (
    REQUEST_FIELDS,
    VisitRule,
    add_gaps,
    build_visitor_timeline,
    add_page_view_columns,
    sessionize,
)
from clickhub.operators.visits import (
    entry_exit_measures,
    aggregate_visits,
    format_visits,
    assign_visit_starts,
    merge_partial_visits,
    aggregate_partial_visits,
)
from clickhub.plans.weblog.requests import read_timed_requests
from clickhub.sources.schemas import PAGE_VIEW_COLUMNS
from clickhub.sources.scratch import materialize, resolve_tables_dir, write_and_reload

COMPARED_TIMEOUT_MINUTES = (5, 15, 30, 60)


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clean request with its session, visit step and dwell time."""
    requests = read_timed_requests(spark, data_dir).select(
        "guid", "ts", "seq", *REQUEST_FIELDS
    )
    views = sessionize(build_visitor_timeline(requests)).rows.withColumn(
        "time_local", iso_text(col("ts"))
    )
    return add_page_view_columns(views).select("seq", *PAGE_VIEW_COLUMNS, "intime")


def visit_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's entry and exit times, entry and exit pages, and page view count."""
    return format_visits(
        aggregate_visits(read_timed_requests(spark, data_dir), entry_exit_measures())
    )


def request_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap in milliseconds between each request and the visitor's previous one."""
    requests = read_timed_requests(spark, data_dir).select("guid", "ts", "seq")
    return add_gaps(build_visitor_timeline(requests)).rows.select(
        "seq", "guid", iso_text(col("ts")).alias("time_local"), "previous_seq", "gap_ms"
    )


def stitch_chunks(
    requests: DataFrame, output_dir: str, chunk_seconds: int = HOUR
) -> DataFrame:
    """Sessionize each time chunk, then stitch the sessions that cross chunk boundaries.

    Writes the ``provisional``, ``corrections`` and ``repaired`` tables under ``output_dir``.
    Returns the corrections, one row per session fragment.
    """
    provisional = write_and_reload(
        sessionize_chunks(requests, chunk_seconds), f"{output_dir}/provisional"
    )
    corrections = write_and_reload(
        stitch_fragments(aggregate_session_fragments(provisional)),
        f"{output_dir}/corrections",
    )
    write_and_reload(
        repair_boundary_sessions(provisional, corrections), f"{output_dir}/repaired"
    )
    return corrections


def stitch_hourly_fragments(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return the corrections that merge hourly session fragments into complete visits."""
    requests = read_timed_requests(spark, data_dir).select(
        "guid", "ts", "seq", *REQUEST_FIELDS
    )
    return stitch_chunks(requests, resolve_tables_dir(spark, tables_dir)).select(
        "guid",
        "chunk",
        iso_text(col("first_ts")).alias("first_time"),
        iso_text(col("last_ts")).alias("last_time"),
        "views",
        "continues",
        iso_text(col("visit_start")).alias("intime"),
        "step_offset",
        "last_staylong",
    )


def rank_visitors_by_volume(requests: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top visitors by page views, with their longest visit and busiest hour."""
    partial_visits = assign_visit_starts(aggregate_partial_visits(requests)).withColumn(
        "hour", period(col("first_ts"), HOUR)
    )
    with_view_counts = partial_visits.withColumns(
        {
            "visit_views": F.sum("views").over(
                Window.partitionBy("guid", "visit_start")
            ),
            "hour_views": F.sum("views").over(Window.partitionBy("guid", "hour")),
        }
    )
    visitor_stats = materialize(
        with_view_counts.groupBy("guid").agg(
            F.sum("views").alias("pageviews"),
            count_if(~col("continues")).alias("visits"),
            F.max("visit_views").alias("longest_visit"),
            most_frequent(col("hour"), col("hour_views")).alias("hour"),
            F.max("hour_views").alias("busiest_hour_views"),
        )
    )
    report = visitor_stats.select(
        "guid",
        "pageviews",
        share_of_total(visitor_stats, "pageviews").alias("share"),
        "visits",
        "longest_visit",
        format_hour(col("hour") * HOUR).alias("busiest_hour"),
        "busiest_hour_views",
    )
    return top_n_overall(report, [desc("pageviews"), "guid"], top_n)


def hot_visitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 visitors that cause the most skew, and how concentrated their traffic is."""
    return rank_visitors_by_volume(read_timed_requests(spark, data_dir))


def compare_timeouts(
    requests: DataFrame, timeout_minutes: Sequence[int] = COMPARED_TIMEOUT_MINUTES
) -> DataFrame:
    """Compute visit metrics for each session timeout, with inclusive and exclusive boundaries.

    Requests are pre-aggregated and shuffled once, into partial visits that are granular enough for
    the shortest timeout.
    """
    config_cols = ["timeout_minutes", "inclusive"]
    timeout_configs = inline(
        array(
            *[
                struct(
                    lit(timeout).alias("timeout_minutes"),
                    lit(inclusive).alias("inclusive"),
                    lit(VisitRule(timeout * MINUTE, inclusive).max_gap).alias(
                        "max_gap"
                    ),
                )
                for timeout in timeout_minutes
                for inclusive in (True, False)
            ]
        )
    )
    partial_visits = aggregate_partial_visits(
        requests, seconds=min(timeout_minutes) * MINUTE
    ).repartition("guid")
    visits = merge_partial_visits(
        partial_visits.select("*", timeout_configs),
        (),
        col("max_gap"),
        ["guid", *config_cols],
    )
    metrics = visits.groupBy(*config_cols).agg(
        count("*").alias("visits"),
        count_if(col("views") == 1).alias("single_view_visits"),
        F.max("views").alias("longest_visit"),
        F.sum(col("last_ts") - col("first_ts")).alias("total_seconds"),
    )
    all_configs = (
        requests.sparkSession.range(1).select(timeout_configs).select(*config_cols)
    )
    return all_configs.join(metrics, config_cols, "left").fillna(0)


def session_timeout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visit counts and lengths for session timeouts of 5, 15, 30 and 60 minutes."""
    return compare_timeouts(read_timed_requests(spark, data_dir))
