"""Page sequences, transitions and co-views within visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    struct,
    when,
)

from clickhub.functions.pages import is_asset, is_item, extract_page
from clickhub.operators.frames import repartition_by_row_count
from clickhub.operators.sessions import VISIT_KEYS, build_visitor_timeline, sessionize
from clickhub.operators.timeline import Timeline, lead_value, lag_value, trailing_values
from clickhub.sources.scratch import materialize


def sessionize_page_views(requests: DataFrame, *extra_cols: str) -> Timeline:
    """Return sessionized views with their ``page``. Assets extend a visit but are then dropped."""
    views = requests.select(
        "guid", "ts", "seq", extract_page("request").alias("page"), *extra_cols
    )
    return sessionize(build_visitor_timeline(views)).where(~is_asset(col("page")))


def _with_visit(column: str) -> Column:
    return struct("visit_start", col(column).alias("value"))


def _if_same_visit(other_view: Column) -> Column:
    return when(other_view["visit_start"] == col("visit_start"), other_view["value"])


def build_page_transitions(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each view's ``from_page`` and the visit's next page as ``to_page`` (null on exit)."""
    views = (
        sessionize_page_views(requests, *extra_cols)
        .scan(_next=lead_value(_with_visit("page")))
        .rows
    )
    to_page = _if_same_visit(col("_next")).alias("to_page")
    return views.select(
        *VISIT_KEYS, "seq", col("page").alias("from_page"), to_page, *extra_cols
    )


def drop_consecutive_duplicates(views: Timeline, column: str) -> Timeline:
    """Deduplicate consecutive views within a visit on ``column``, keeping the first."""
    current = _with_visit(column)
    return views.scan(_before=lag_value(current)).where(
        ~current.eqNullSafe(col("_before"))
    )


def with_recent_pages(views: Timeline, n: int) -> DataFrame:
    """Add ``recent``: the visit's last ``n`` pages, current page first, padded with nulls."""
    df = views.scan(_recent=trailing_values(_with_visit("page"), n)).rows
    recent_pages = [_if_same_visit(col("_recent")[offset]) for offset in range(n)]
    return df.withColumn("recent", array(*recent_pages)).drop("_recent")


def count_co_views(requests: DataFrame, max_distance: int) -> DataFrame:
    """Count the ``visits`` in which two items were viewed at most ``max_distance`` item views apart.

    Returns one row per pair, with ``low <= high``. A self-pair counts all visits to that item.
    Each view is paired with a bounded number of predecessors, so the cost stays linear even for
    very long crawler visits.
    """
    item_views = sessionize_page_views(requests).where(is_item(col("page")))
    views = materialize(
        with_recent_pages(item_views, max_distance + 1).select(
            *VISIT_KEYS, "page", "recent"
        )
    )
    pairs = (
        views.withColumn("other", explode("recent"))
        .where(col("other").isNotNull())
        .withColumns({"low": least("page", "other"), "high": greatest("page", "other")})
    )
    pairs = repartition_by_row_count(
        pairs, ["low", "high", *VISIT_KEYS], views.count() * (max_distance + 1)
    )
    return pairs.groupBy("low", "high").agg(count_distinct(*VISIT_KEYS).alias("visits"))
