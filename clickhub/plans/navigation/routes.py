"""Reports on page transitions, navigation paths, co-viewed items and site search."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    inline,
    lit,
    struct,
    trim,
    when,
)

from clickhub.functions.pages import SEARCH_PAGE, is_item, extract_page, query_parameter
from clickhub.functions.text import ascii_lower
from clickhub.operators.frames import join_aggregate, union_by_name, top_n_per_group
from clickhub.operators.navigation import (
    sessionize_page_views,
    count_co_views,
    build_page_transitions,
    with_recent_pages,
    drop_consecutive_duplicates,
)
from clickhub.operators.sessions import VISIT_KEYS
from clickhub.plans.weblog.requests import read_timed_requests
from clickhub.sources.scratch import materialize


def count_transitions(requests: DataFrame) -> DataFrame:
    """Compute page transition counts and probabilities within visits, including reloads."""
    edges = materialize(
        build_page_transitions(requests)
        .where(col("to_page").isNotNull())
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("transitions"), count_distinct("guid").alias("visitors"))
    )
    outgoing_totals = edges.groupBy("from_page").agg(
        F.sum("transitions").alias("leaving")
    )
    probability = (col("transitions") / col("leaving")).alias("probability")
    return join_aggregate(edges, outgoing_totals, ["from_page"]).select(
        *edges.columns, probability
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the navigation graph as an edge list with transition counts and probabilities."""
    return count_transitions(read_timed_requests(spark, data_dir))


def rank_paths(
    requests: DataFrame, lengths: Sequence[int] = (3, 4), top_n: int = 100
) -> DataFrame:
    """Return the top paths of consecutive pages for each length by visit count, ignoring reloads."""
    page_cols = [f"page_{number}" for number in range(1, max(lengths) + 1)]

    def build_trailing_path(length: int) -> Column:
        steps = [
            get("recent", length - step).alias(name)
            for step, name in enumerate(page_cols, 1)
        ]
        return struct(lit(length).alias("path_length"), *steps)

    paths = (
        with_recent_pages(
            drop_consecutive_duplicates(sessionize_page_views(requests), "page"),
            max(lengths),
        )
        .select(*VISIT_KEYS, inline(array(*map(build_trailing_path, lengths))))
        .where(col("page_1").isNotNull())
        .groupBy("path_length", *page_cols)
        .agg(
            count_distinct(*VISIT_KEYS).alias("visits"), count("*").alias("occurrences")
        )
    )
    order_by = [desc("visits"), desc("occurrences"), *page_cols]
    top_paths = top_n_per_group(paths, ["path_length"], order_by, top_n)
    return top_paths.select("path_length", "place", *page_cols, "visits", "occurrences")


def top_navigation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 three-page paths and the top 100 four-page paths."""
    return rank_paths(read_timed_requests(spark, data_dir))


def rank_co_viewed_items(
    requests: DataFrame, top_n: int = 10, max_distance: int = 5
) -> DataFrame:
    """Return each item's top co-viewed items by visit count, within ``max_distance`` item views."""
    pairs = materialize(count_co_views(requests, max_distance))
    is_self_pair = col("low") == col("high")
    totals = (
        pairs.where(is_self_pair).select("low", "visits").toDF("item", "item_visits")
    )
    symmetric_pairs = union_by_name(
        pairs.where(~is_self_pair).toDF("item", "other_item", "visits"),
        pairs.where(~is_self_pair).toDF("other_item", "item", "visits"),
    )
    top_pairs = top_n_per_group(
        symmetric_pairs, ["item"], [desc("visits"), "other_item"], top_n
    )
    return top_pairs.join(totals, "item").select(
        "item", "place", "other_item", "visits", "item_visits"
    )


def co_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each item, the ten items most often viewed close to it in the same visit."""
    return rank_co_viewed_items(read_timed_requests(spark, data_dir))


def summarize_search_outcomes(requests: DataFrame) -> DataFrame:
    """Count searches per term and their outcomes: item clicks, refinements and exits."""
    is_search = extract_page("request") == SEARCH_PAGE
    term = when(is_search, trim(ascii_lower(query_parameter("request", "q"))))
    searches = build_page_transitions(requests.withColumn("term", term), "term").where(
        "term IS NOT NULL"
    )
    to_page = col("to_page")
    return searches.groupBy("term").agg(
        count("*").alias("searches"),
        count_distinct("guid").alias("visitors"),
        count_if(is_item(to_page)).alias("item_clicks"),
        count_if(to_page == SEARCH_PAGE).alias("refinements"),
        count_if(to_page.isNull()).alias("exits"),
    )


def site_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search volume and outcomes for each site search term."""
    return summarize_search_outcomes(read_timed_requests(spark, data_dir))
