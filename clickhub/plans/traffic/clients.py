"""Traffic breakdowns by user agent, device and browser."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from clickhub.functions.agents import browser_family, device_class, operating_system
from clickhub.functions.pages import is_asset
from clickhub.operators.frames import share_of_total
from clickhub.operators.visits import converted, aggregate_visits, first_view
from clickhub.plans.traffic.content import summarize_visits_by_group
from clickhub.plans.weblog.requests import read_clean_requests, read_timed_requests
from clickhub.sources.scratch import materialize


def count_by_agent(requests: DataFrame) -> DataFrame:
    """Count requests, visitors, IP addresses and asset requests per raw ``user_agent``."""
    agent_counts = materialize(
        requests.groupBy("user_agent").agg(
            count("*").alias("requests"),
            count_distinct("guid").alias("visitors"),
            count_distinct("remote_addr").alias("addresses"),
            count_if(is_asset(col("request"))).alias("asset_requests"),
        )
    )
    return agent_counts.withColumn("share", share_of_total(agent_counts, "requests"))


def user_agent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic per raw user agent string."""
    return count_by_agent(read_clean_requests(spark, data_dir))


def compare_devices(requests: DataFrame) -> DataFrame:
    """Aggregate visit metrics by the device, OS and browser of each visit's first page view.

    The user agent is parsed once per visit rather than once per request.
    """
    user_agent = col("first_view.user_agent")
    dimensions = {
        "device_class": device_class(user_agent),
        "operating_system": operating_system(user_agent),
        "browser_family": browser_family(user_agent),
    }
    visits = aggregate_visits(requests, [first_view("user_agent"), converted()])
    return summarize_visits_by_group(visits.withColumns(dimensions), *dimensions)


def visits_by_device_and_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visits, bounces and conversions by device class, OS and browser family."""
    return compare_devices(read_timed_requests(spark, data_dir))
