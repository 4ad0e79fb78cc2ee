"""Match each web order with the view of its confirmation page.

A watermarked stream-stream join would drop late log lines and delay unmatched orders. Instead, both
sides are appended to tables partitioned by day, and each micro-batch recomputes the matches for
orders within the time tolerance of its rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from clickhub.functions.cells import cell
from clickhub.functions.pages import is_confirmation
from clickhub.functions.text import has_value
from clickhub.functions.times import MINUTE, iso_text, period
from clickhub.operators.changes import (
    ORDERS,
    extract_keyed_changes,
    log_order_struct,
    has_event_type,
)
from clickhub.operators.frames import join_time_range, filter_near_events, union_by_name
from clickhub.operators.weblog import clean_lines, filter_valid_timestamps
from clickhub.sources.batch_log import BatchLog
from clickhub.sources.change_feed import read_change_feed
from clickhub.sources.inputs import read_table, stream_source_path
from clickhub.sources.keyed_table import KeyedTable
from clickhub.sources.schemas import ACCESS_LOG_SCHEMA
from clickhub.sources.scratch import materialize
from clickhub.sources.streams import AVAILABLE_NOW, Pace, await_all, create_job_folders
from clickhub.streaming.orders import deduplicate_entry_stream

TOLERANCE_MS = 5 * MINUTE * 1000


class OrderMatches:
    """Tables of order inserts, confirmation views and their matches, under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._orders = BatchLog(spark, f"{path}/orders")
        self._views = BatchLog(spark, f"{path}/views")
        self._matches = KeyedTable(spark, f"{path}/matches", ["order_id", "position"])

    def add(self, events: DataFrame, batch: int) -> None:
        """Append a micro-batch of order inserts and views, and upsert the affected matches.

        ``events`` must be materialized and have ``guid`` and ``at``. Only views have a ``seq``.
        """
        new_orders = events.where(col("seq").isNull()).select(
            "order_id", "position", "guid", "at"
        )
        new_views = events.where(col("seq").isNotNull()).select(
            "guid", "at", "seq", "remote_addr"
        )
        self._orders.append(new_orders, batch)
        self._views.append(new_views, batch)

        candidate_orders = self._orders.around(new_views, TOLERANCE_MS, like=new_orders)
        affected_orders = filter_near_events(
            candidate_orders, new_views, ["guid"], "at", TOLERANCE_MS, TOLERANCE_MS
        )
        orders = materialize(union_by_name(new_orders, affected_orders).distinct())
        views = self._views.around(orders, TOLERANCE_MS, like=new_views)
        self._matches.merge(batch, _match_orders_to_views(orders, views))

    def read(self) -> DataFrame:
        """Return the web orders, using the first insert if an ID was deleted and reinserted."""
        first_insert = min_by(struct("*"), "position").alias("first")
        first_inserts = self._matches.read().groupBy("order_id").agg(first_insert)
        return (
            first_inserts.select("first.*")
            .where(has_value(col("guid")))
            .drop("position")
        )


def _match_orders_to_views(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Return each order with its count of views within the tolerance and the nearest such view."""
    orders = orders.withColumnRenamed("at", "ordered_at")
    # Pre-aggregate per visitor and second to cap the join fan-out at 601 rows per order.
    first_view = F.min(struct("seq", "remote_addr")).alias("first")
    views_per_second = views.groupBy("guid", "at").agg(
        count("*").alias("views"), first_view
    )
    range_start = col("ordered_at") - TOLERANCE_MS
    pairs = join_time_range(
        orders, views_per_second, ["guid"], "at", range_start, 2 * TOLERANCE_MS
    )
    distance = F.abs(col("at") - col("ordered_at"))
    view_sort_key = struct(
        distance.alias("distance"), "first.seq", "at", "first.remote_addr"
    )
    return (
        union_by_name(orders, pairs.withColumn("view", view_sort_key))
        .groupBy(*orders.columns)
        .agg(
            zeroifnull(F.sum("views")).alias("matches"), F.min("view").alias("nearest")
        )
        .select(
            *orders.columns,
            "matches",
            "nearest.seq",
            iso_text(period(col("nearest.at"), 1000)).alias("time_local"),
            "nearest.remote_addr",
        )
    )


def match_order_confirmations(
    spark: SparkSession,
    log_source: str,
    change_source: str,
    output: str,
    checkpoint: str,
    excluded: DataFrame,
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Update :class:`OrderMatches` from the log and change streams, whichever is ahead."""
    changes = extract_keyed_changes(
        deduplicate_entry_stream(read_change_feed(spark, change_source, pace), ORDERS)
    )
    inserts = changes.where(has_event_type("insert")).select(
        col("row_id").alias("order_id"),
        log_order_struct().alias("position"),
        cell("guid").alias("guid"),
        col("execute_time").alias("at"),
    )
    requests = clean_lines(pace.read(spark, log_source, ACCESS_LOG_SCHEMA), excluded)
    confirmations = filter_valid_timestamps(
        requests.where(is_confirmation("request") & has_value(col("guid")))
    )
    views = confirmations.select(
        "guid", (col("ts") * 1000).alias("at"), "seq", "remote_addr"
    )
    matches = OrderMatches(spark, output)
    return [
        pace.for_each_update(
            union_by_name(inserts, views), matches.add, output, checkpoint
        )
    ]


def stream_order_click_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the matching job and return each web order with its confirmation page view, if any."""
    output, checkpoint = create_job_folders(spark)
    sources = [
        stream_source_path(data_dir, name) for name in ("access_log", "change_entries")
    ]
    excluded = read_table(spark, data_dir, "excluded_pages")
    await_all(match_order_confirmations(spark, *sources, output, checkpoint, excluded))
    return OrderMatches(spark, output).read()
