"""Traffic volume and audience reports.

Window functions here run over data already aggregated by day or half hour, so window size scales
with the date range rather than with traffic volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    sequence,
)

from clickhub.functions.aggregates import sum_where
from clickhub.functions.times import (
    MINUTE,
    to_utc_date,
    format_hour,
    format_minute,
    period,
)
from clickhub.operators.visits import (
    Measure,
    aggregate_visits,
    assign_visit_starts,
    aggregate_partial_visits,
    merge_split_partial_visits,
)
from clickhub.operators.weblog import bytes_sent
from clickhub.plans.weblog.requests import read_timed_requests
from clickhub.sources.scratch import materialize


def summarize_daily_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate views, visitors and IP addresses by request date, and whole visits by start date."""
    partial_visits = materialize(
        aggregate_partial_visits(requests, split_by=["remote_addr"])
    )
    daily_views = partial_visits.groupBy(
        to_utc_date(col("first_ts")).alias("log_day")
    ).agg(
        F.sum("views").alias("pageviews"),
        count_distinct("guid").alias("visitors"),
        count_distinct("remote_addr").alias("addresses"),
    )
    is_bounce = col("views") == 1
    daily_visits = (
        merge_split_partial_visits(partial_visits)
        .groupBy(to_utc_date(col("first_ts")).alias("log_day"))
        .agg(
            F.count("*").alias("visits"),
            count_if(is_bounce).alias("bounces"),
            avg(is_bounce.cast("int")).alias("bounce_rate"),
            avg("views").alias("mean_views"),
            avg(col("last_ts") - col("first_ts")).alias("mean_seconds"),
        )
    )
    return daily_views.join(daily_visits, "log_day", "left").fillna(
        0, ["visits", "bounces"]
    )


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily views, visitors, IP addresses, visits, bounce rate, visit depth and duration."""
    return summarize_daily_traffic(read_timed_requests(spark, data_dir))


def roll_up_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate traffic totals by ``grain`` and ``period``.

    Half-hour partial visits, rather than individual views, are exploded across the four grains.
    They are already partitioned by visitor, so the distinct counts need no extra shuffle.
    """
    hour = format_hour(col("first_ts"))
    periods = {
        "hour": hour,
        "day": hour.substr(1, 10),
        "month": hour.substr(1, 7),
        "all": "all",
    }
    grains = create_map(*[lit(part) for pair in periods.items() for part in pair])
    return (
        assign_visit_starts(
            aggregate_partial_visits(
                requests, [Measure("bytes_sent", F.sum, bytes_sent())]
            )
        )
        .select("*", explode(grains).alias("grain", "period"))
        .groupBy("guid", "grain", "period")
        .agg(
            F.sum("views").alias("views"),
            count_distinct("visit_start").alias("visits"),
            F.sum("bytes_sent").alias("bytes_sent"),
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("views").alias("pageviews"),
            F.count("*").alias("visitors"),
            F.sum("visits").alias("visits"),
            F.sum("bytes_sent").alias("bytes_sent"),
        )
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, bytes and exact visitor and visit counts by hour, day, month and overall."""
    return roll_up_traffic(read_timed_requests(spark, data_dir))


def _get_active_days(requests: DataFrame) -> DataFrame:
    return requests.select("guid", to_utc_date(col("ts")).alias("day")).distinct()


def count_active_visitors(requests: DataFrame, window_days: int = 7) -> DataFrame:
    """Count daily, new, returning, rolling and cumulative visitors.

    Each active day expands to a date range that ends before the visitor's next active day or when
    the window expires. This counts a visitor once per report day without a distinct count over a
    sliding window.
    """
    day = col("day")
    visitor_window = Window.partitionBy("guid").orderBy(day)
    intervals = _get_active_days(requests).select(
        day,
        lag(day).over(visitor_window).isNull().alias("is_first"),
        least(day + (window_days - 1), lead(day).over(visitor_window) - 1).alias(
            "until"
        ),
    )
    day_offset = explode(sequence(lit(0), datediff("until", day))).alias("days_later")
    is_active = col("days_later") == 0
    counts = (
        intervals.select("*", day_offset)
        .groupBy(date_add(day, col("days_later")).alias("log_day"))
        .agg(
            count_if(is_active).alias("daily_visitors"),
            count_if(is_active & col("is_first")).alias("new_visitors"),
            count_if(is_active & ~col("is_first")).alias("returning_visitors"),
            F.count("*").alias("weekly_visitors"),
        )
    )
    return counts.where(col("daily_visitors") > 0).withColumns(
        {
            "stickiness": col("daily_visitors") / col("weekly_visitors"),
            "total_visitors": F.sum("new_visitors").over(Window.orderBy("log_day")),
        }
    )


def active_visitors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily new and returning visitors, with rolling seven-day and cumulative counts."""
    return count_active_visitors(read_timed_requests(spark, data_dir))


def compute_cohort_retention(requests: DataFrame) -> DataFrame:
    """Compute visitor retention by cohort (date of first view) and days since that date."""
    cohort_day = F.min("day").over(Window.partitionBy("guid"))
    cohorts = (
        _get_active_days(requests)
        .withColumn("cohort_day", cohort_day)
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_no"))
        .agg(F.count("*").alias("visitors"))
    )
    cohort_size = first("visitors").over(
        Window.partitionBy("cohort_day").orderBy("day_no")
    )
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": col("visitors") / cohort_size}
    )


def visitor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-N retention for each daily cohort of new visitors."""
    return compute_cohort_retention(read_timed_requests(spark, data_dir))


def count_concurrent_visits(visits: DataFrame) -> DataFrame:
    """Count the visits that are open, start and end in each minute.

    Visits with the same start and end minute are pre-aggregated before exploding into minutes.
    """
    intervals = visits.groupBy(
        period(col("first_ts"), MINUTE).alias("first"),
        period(col("last_ts"), MINUTE).alias("last"),
    ).count()
    minute, count = col("minute"), col("count")
    return (
        intervals.withColumn("minute", explode(sequence("first", "last")))
        .groupBy("minute")
        .agg(
            F.sum(count).alias("open_visits"),
            sum_where(minute == col("first"), count).alias("started"),
            sum_where(minute == col("last"), count).alias("ended"),
        )
        .select(format_minute(minute * MINUTE).alias("log_minute"), "*")
        .drop("minute")
    )


def concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of concurrent visits per minute."""
    return count_concurrent_visits(
        aggregate_visits(read_timed_requests(spark, data_dir))
    )
