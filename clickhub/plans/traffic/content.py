"""Page popularity, page engagement and traffic source reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from clickhub.functions.pages import is_asset, extract_page, traffic_source
from clickhub.functions.times import to_utc_date
from clickhub.operators.frames import top_n_per_group
from clickhub.operators.sessions import add_dwell, build_visitor_timeline
from clickhub.operators.visits import converted, aggregate_visits, first_view
from clickhub.plans.weblog.requests import read_timed_requests


def rank_pages_by_day(requests: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's most viewed non-asset pages with their previous-day view counts."""
    previous_day_window = (
        Window.partitionBy("page").orderBy(unix_date("log_day")).rangeBetween(-1, -1)
    )
    daily_counts = (
        requests.withColumn("page", extract_page("request"))
        .where(~is_asset(col("page")))
        .groupBy(to_utc_date(col("ts")).alias("log_day"), "page")
        .agg(count("*").alias("pageviews"), count_distinct("guid").alias("visitors"))
        .withColumn(
            "previous_pageviews",
            zeroifnull(F.sum("pageviews").over(previous_day_window)),
        )
    )
    top_pages = top_n_per_group(
        daily_counts, ["log_day"], [desc("pageviews"), "page"], top_n
    )
    return top_pages.select(
        "log_day", "place", "page", "pageviews", "visitors", "previous_pageviews"
    )


def top_pages_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 most viewed pages per day with their previous-day view counts."""
    return rank_pages_by_day(read_timed_requests(spark, data_dir))


def compute_page_engagement(requests: DataFrame) -> DataFrame:
    """Compute engagement metrics per page.

    Exits are excluded from the mean dwell time because their dwell time is imputed.
    """
    views = requests.select("guid", "ts", "seq", extract_page("request").alias("page"))
    is_entry = col("is_entry")
    is_exit = col("is_exit")
    entries = count_if(is_entry)
    exits = count_if(is_exit)
    bounces = count_if(is_entry & is_exit)
    return (
        add_dwell(build_visitor_timeline(views))
        .rows.groupBy("page")
        .agg(
            count("*").alias("pageviews"),
            count_distinct("guid").alias("visitors"),
            entries.alias("entries"),
            exits.alias("exits"),
            bounces.alias("bounces"),
            (exits / count("*")).alias("exit_rate"),
            try_divide(bounces, entries).alias("bounce_rate"),
            avg(when(~is_exit, col("page_staylong"))).alias("mean_staylong"),
        )
    )


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries, exits, bounces and mean dwell time per page."""
    return compute_page_engagement(read_timed_requests(spark, data_dir))


def build_visits_with_source(requests: DataFrame) -> DataFrame:
    """Build visits with a ``converted`` flag and the traffic ``source`` of the first page view."""
    visits = aggregate_visits(requests, [first_view("http_referer"), converted()])
    return visits.withColumn("source", traffic_source(col("first_view.http_referer")))


def summarize_visits_by_group(visits: DataFrame, *group_cols: str) -> DataFrame:
    """Count visits, visitors, page views, bounces and conversions by ``group_cols``."""
    return visits.groupBy(*group_cols).agg(
        count("*").alias("visits"),
        count_distinct("guid").alias("visitors"),
        F.sum("views").alias("pageviews"),
        count_if(col("views") == 1).alias("bounces"),
        count_if("converted").alias("conversions"),
    )


def referrer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visits, bounces and conversions per traffic source."""
    return summarize_visits_by_group(
        build_visits_with_source(read_timed_requests(spark, data_dir)), "source"
    )
