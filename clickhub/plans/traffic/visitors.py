"""Visitor profiles and identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    flatten,
    lit,
    sequence,
    size,
    struct,
    substr,
    when,
)

from clickhub.functions.aggregates import most_frequent
from clickhub.functions.pages import is_asset, extract_page
from clickhub.functions.text import has_value
from clickhub.functions.times import DAY, iso_text, period
from clickhub.operators.frames import join_aggregate
from clickhub.operators.graph import connected_components
from clickhub.operators.visits import (
    Measure,
    converted,
    aggregate_visits,
    aggregate_partial_visits,
    merge_split_partial_visits,
)
from clickhub.plans.weblog.requests import read_clean_requests, read_timed_requests
from clickhub.sources.scratch import materialize


def compute_visitor_totals(requests: DataFrame) -> DataFrame:
    """Aggregate visit metrics per visitor."""
    return _aggregate_by_visitor(aggregate_visits(requests, _visit_measures()))


def _visit_measures() -> list[Measure]:
    sign_in = when(has_value(col("remote_user")), struct("ts", "seq", "remote_user"))
    return [converted(), Measure("sign_in", F.max, sign_in)]


def _aggregate_by_visitor(visits: DataFrame) -> DataFrame:
    # Gaps within a visit are shorter than a day, so every day it spans has a page view.
    visit_days = sequence(period(col("first_ts"), DAY), period(col("last_ts"), DAY))
    distinct_days = array_distinct(flatten(collect_set(visit_days)))
    return visits.groupBy("guid").agg(
        iso_text(F.min("first_ts")).alias("first_time"),
        iso_text(F.max("last_ts")).alias("last_time"),
        count("*").alias("visits"),
        F.sum("views").alias("pageviews"),
        size(distinct_days).cast("bigint").alias("active_days"),
        F.sum(col("last_ts") - col("first_ts")).alias("total_seconds"),
        count_if("converted").alias("conversions"),
        F.max("sign_in")["remote_user"].alias("last_user"),
    )


def profile_visitors(requests: DataFrame) -> DataFrame:
    """Extend :func:`compute_visitor_totals` with distinct IP and page counts and the top page."""
    page, measures = col("page"), _visit_measures()
    split_cols = ["remote_addr", extract_page("request").alias("page")]
    partial_visits = materialize(
        aggregate_partial_visits(requests, measures, split_by=split_cols)
    )
    address_counts = partial_visits.groupBy("guid").agg(
        count_distinct("remote_addr").alias("addresses")
    )
    page_metrics = (
        partial_visits.groupBy("guid", "page")
        .agg(F.sum("views").alias("count"))
        .groupBy("guid")
        .agg(
            count("*").alias("distinct_pages"),
            most_frequent(when(~is_asset(page), page), col("count")).alias("top_page"),
        )
    )
    totals = _aggregate_by_visitor(merge_split_partial_visits(partial_visits, measures))
    profiles = totals.join(address_counts, "guid").join(page_metrics, "guid")
    return profiles.select(
        "guid",
        "first_time",
        "last_time",
        "visits",
        "pageviews",
        "active_days",
        "addresses",
        "distinct_pages",
        "total_seconds",
        "conversions",
        "top_page",
        "last_user",
    )


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recency, frequency, depth, conversions and the most viewed page per visitor."""
    return profile_visitors(read_timed_requests(spark, data_dir))


def cluster_identities(requests: DataFrame) -> DataFrame:
    """Cluster cookies transitively linked by shared sign-ins. The lowest guid is the cluster ID."""
    user = when(has_value(col("remote_user")), col("remote_user")).alias("user")
    guid_user_counts = materialize(
        requests.where(has_value(col("guid"))).groupBy("guid", user).count()
    )

    # The prefixes prevent collisions between guids and usernames, and make guids sort first.
    guid_node = concat(lit("g"), "guid")
    user_node = concat(lit("u"), "user")
    edges = guid_user_counts.where(col("user").isNotNull()).select(guid_node, user_node)
    members = (
        guid_user_counts.withColumn("node", guid_node)
        .join(connected_components(edges), "node", "left")
        .withColumn("cluster_id", coalesce(substr("component", lit(2)), "guid"))
    )
    clusters = members.groupBy("cluster_id").agg(
        count_distinct("guid").alias("cluster_guids"),
        count_distinct("user").alias("cluster_users"),
        F.sum("count").alias("cluster_requests"),
    )
    assignments = members.select("guid", "cluster_id").distinct()
    return join_aggregate(assignments, clusters, ["cluster_id"]).select(
        "guid", *clusters.columns
    )


def visitor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve cookies to people or households using the accounts they signed in with."""
    return cluster_identities(read_clean_requests(spark, data_dir))
