"""Enrichment of new orders with user details and traffic source attribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from clickhub.functions.aggregates import sum_where
from clickhub.functions.cells import cell, cents
from clickhub.functions.text import has_value, parse_unsigned_integer
from clickhub.functions.times import DAY
from clickhub.operators.changes import (
    LOG_ORDER,
    ORDERS,
    deduplicate_entries,
    get_first_inserts,
    extract_keyed_changes,
    extract_distinct_keyed_changes,
)
from clickhub.operators.frames import join_time_range, union_by_name
from clickhub.operators.timeline import Timeline, last_non_null
from clickhub.plans.traffic.content import build_visits_with_source
from clickhub.plans.users.history import ID_DIGITS, build_user_events
from clickhub.plans.weblog.requests import read_timed_requests
from clickhub.sources.inputs import read_table
from clickhub.sources.scratch import materialize


def add_user_version(snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each new order to the version of its user as of the order's log position.

    The as-of join unions orders with user changes, sorts them and forward-fills the latest change.
    This avoids a row explosion for users with many orders and many versions.
    """
    entries = deduplicate_entries(entries)
    orders = get_first_inserts(
        extract_keyed_changes(entries, ORDERS),
        col("execute_time").alias("ordered_at"),
        parse_unsigned_integer(cell("user_id"), ID_DIGITS).alias("id"),
    )
    event = struct("account").alias("event")
    user_events = build_user_events(snapshot, entries).select("id", *LOG_ORDER, event)
    merged = Timeline.of(union_by_name(orders, user_events), ["id"], LOG_ORDER).scan(
        known=last_non_null(col("event"))
    )
    user_state = (
        when(col("id").isNull(), "guest")
        .when(col("known.account").isNotNull(), "present")
        .when(col("known").isNotNull(), "deleted")
        .otherwise("unknown")
    )
    return merged.rows.where(col("row_id").isNotNull()).select(
        col("row_id").alias("order_id"),
        "ordered_at",
        col("id").alias("user_id"),
        user_state.alias("user_state"),
        "known.account.username",
        "known.account.nickname",
    )


def orders_with_user_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new order with its user's details as of the time it was placed."""
    snapshot = read_table(spark, data_dir, "user_accounts")
    return add_user_version(snapshot, read_table(spark, data_dir, "change_entries"))


def attribute_revenue(
    entries: DataFrame, requests: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Attribute order revenue to traffic sources using first-touch, last-touch and linear models.

    Touchpoints are the buyer's visits in the lookback window. Visits start more than 30 minutes
    apart, so an order has at most 48 touchpoints per day, even for a bot.
    """
    orders = get_first_inserts(
        extract_distinct_keyed_changes(entries, ORDERS),
        "execute_time",
        cell("guid").alias("guid"),
        zeroifnull(cents("amount_cents")).alias("revenue"),
    )
    orders = materialize(orders.select("row_id", "execute_time", "guid", "revenue"))
    visits = build_visits_with_source(requests.where(has_value(col("guid")))).select(
        "guid", "source", (col("first_ts") * 1000).alias("started")
    )
    lookback_ms = lookback_days * DAY * 1000
    lookback_start = col("execute_time") - lookback_ms
    touchpoints = join_time_range(
        orders, visits, ["guid"], "started", lookback_start, lookback_ms
    )

    order_window = Window.partitionBy("row_id")
    visit_start = col("started")
    revenue = col("revenue")
    attribution_rows = union_by_name(touchpoints, orders).withColumns(
        {
            "touches": count(visit_start).over(order_window),
            "is_first": visit_start.eqNullSafe(F.min(visit_start).over(order_window)),
            "is_last": visit_start.eqNullSafe(F.max(visit_start).over(order_window)),
        }
    )
    return (
        attribution_rows.where(visit_start.isNotNull() | (col("touches") == 0))
        .groupBy(coalesce("source", lit("unattributed")).alias("source"))
        .agg(
            count_if("is_first").alias("first_orders"),
            sum_where(col("is_first"), revenue).alias("first_cents"),
            count_if("is_last").alias("last_orders"),
            sum_where(col("is_last"), revenue).alias("last_cents"),
            F.sum(revenue / greatest("touches", lit(1))).alias("linear_cents"),
        )
    )


def order_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute order revenue to the traffic sources of the buyer's visits in the preceding week."""
    entries = read_table(spark, data_dir, "change_entries")
    return attribute_revenue(entries, read_timed_requests(spark, data_dir))
