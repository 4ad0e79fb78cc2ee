"""Order lifecycle reports: point-in-time snapshots, status transitions and reconciliation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, explode, lit, when

from clickhub.functions.aggregates import sum_where
from clickhub.functions.cells import cell, cents
from clickhub.functions.text import parse_unsigned_integer
from clickhub.operators.changes import (
    LOG_ORDER,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    change_day,
    has_event_type,
    is_from_tables,
    extract_distinct_keyed_changes,
    get_latest_changes,
    live_rows,
)
from clickhub.operators.frames import join_aggregate
from clickhub.operators.timeline import Timeline, lag_value, running_total
from clickhub.sources.inputs import read_table
from clickhub.sources.scratch import materialize, resolve_tables_dir, write_and_reload

WEEK_STARTS = (date(2024, 2, 26), date(2024, 3, 4), date(2024, 3, 11))
QUANTITY_DIGITS = 4


def get_orders_as_of(entries: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the non-deleted orders as of the start of each day (00:00 UTC)."""
    fields = ["user_id", "status", "amount_cents", "coupon", "changed_at"]
    changes = extract_distinct_keyed_changes(entries, ORDERS).withColumns(
        {
            "order_id": col("row_id"),
            "user_id": cell("user_id"),
            "status": cell("status"),
            "amount_cents": cents("amount_cents"),
            "coupon": cell("coupon"),
            "changed_at": col("execute_time"),
        }
    )
    as_of_dates = lit(sorted({day.isoformat() for day in days})).cast("array<date>")
    prior_changes = changes.withColumn("as_of", explode(as_of_dates)).where(
        change_day() < col("as_of")
    )
    latest_changes = get_latest_changes(prior_changes, ["order_id", "as_of"], *fields)
    return latest_changes.where(~has_event_type("delete")).select(
        "as_of", "order_id", *fields
    )


def orders_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = WEEK_STARTS
) -> DataFrame:
    """Return a snapshot of the orders table at the start of each given day."""
    return get_orders_as_of(read_table(spark, data_dir, "change_entries"), days)


def extract_status_transitions(entries: DataFrame) -> DataFrame:
    """Return each order status transition, with the time spent in the previous status as ``ms``."""
    status = coalesce(
        when(has_event_type("delete"), "deleted"), cell("status"), lit("unknown")
    )
    states = extract_distinct_keyed_changes(entries, ORDERS).select(
        "row_id", *LOG_ORDER, "execute_time", status.alias("to_status")
    )
    transitions = (
        Timeline.of(states, ["row_id"], LOG_ORDER)
        .scan(from_status=lag_value(col("to_status")))
        .where(~col("to_status").eqNullSafe(col("from_status")))
        .scan(since=lag_value(col("execute_time")))
    )
    return transitions.rows.where(col("from_status").isNotNull()).select(
        "from_status", "to_status", (col("execute_time") - col("since")).alias("ms")
    )


def summarize_durations(transitions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, minimum, maximum, mean and exact lower median of ``ms`` per key.

    Spark's ``median`` holds a whole group in memory, and the data is skewed towards a few
    transition types. A cumulative count over a histogram finds the median without that cost.
    """
    ms, count = col("ms"), col("count")
    histogram = materialize(transitions.groupBy(*keys, ms).count())
    totals = histogram.groupBy(*keys).agg(F.sum(count).alias("moves"))
    ranked = (
        Timeline.of(histogram, keys, ["ms"], stored=True)
        .scan(rank=running_total(count))
        .rows
    )
    return (
        join_aggregate(ranked, totals, keys)
        .groupBy(*keys, "moves")
        .agg(
            F.min(ms).alias("min_ms"),
            F.min(when(2 * col("rank") >= col("moves"), ms)).alias("median_ms"),
            F.max(ms).alias("max_ms"),
            (F.sum(ms.cast("double") * count) / F.sum(count)).alias("mean_ms"),
        )
    )


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and duration statistics for each type of order status transition."""
    transitions = extract_status_transitions(
        read_table(spark, data_dir, "change_entries")
    )
    return summarize_durations(transitions, ["from_status", "to_status"])


def reconcile_orders(entries: DataFrame) -> DataFrame:
    """Return each non-deleted order with its item and payment totals and a reconciliation ``finding``.

    All three tables share one change feed, so a single aggregation by order replaces two joins.
    """
    is_order = is_from_tables(ORDERS)
    is_item = is_from_tables(ORDER_ITEMS)
    is_payment = is_from_tables(PAYMENTS)
    line_total = parse_unsigned_integer(cell("quantity"), QUANTITY_DIGITS) * cents(
        "price_cents"
    )
    current_rows = live_rows(
        extract_distinct_keyed_changes(entries, ORDERS, ORDER_ITEMS, PAYMENTS),
        when(is_order, col("row_id")).otherwise(cell("order_id")).alias("order_id"),
        cell("status").alias("status"),
        when(is_item, line_total).otherwise(cents("amount_cents")).alias("cents"),
    )
    orders = current_rows.groupBy("order_id").agg(
        bool_or(is_order).alias("exists"),
        F.max(when(is_order, col("status"))).alias("status"),
        F.max(when(is_order, col("cents"))).alias("amount_cents"),
        count_if(is_item).alias("item_rows"),
        sum_where(is_item, col("cents")).alias("items_cents"),
        count_if(is_payment).alias("payments"),
        sum_where(is_payment, col("cents")).alias("paid_cents"),
    )
    amount = col("amount_cents")
    finding = (
        when(amount.isNull(), "no_amount")
        .when(col("item_rows") == 0, "no_items")
        .when(col("items_cents") != amount, "items_differ")
        .when(col("payments") == 0, "unpaid")
        .when(col("paid_cents") != amount, "payment_differs")
        .otherwise("ok")
    )
    return orders.where(col("exists")).drop("exists").withColumn("finding", finding)


def order_totals_reconciliation(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Write and return a wide order table flagging mismatched order, item and payment totals."""
    orders = reconcile_orders(read_table(spark, data_dir, "change_entries"))
    return write_and_reload(orders, f"{resolve_tables_dir(spark, tables_dir)}/wide")
