"""Item sales and stock movement reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from clickhub.functions.aggregates import sum_where
from clickhub.functions.cells import cell, cents, normalize_cells
from clickhub.functions.pages import ITEM_PREFIX, is_item, extract_page
from clickhub.functions.text import parse_signed_integer, parse_unsigned_integer
from clickhub.operators.changes import (
    LOG_ORDER,
    ORDER_ITEMS,
    STOCK,
    change_day,
    log_order_struct,
    has_event_type,
    extract_distinct_keyed_changes,
    live_rows,
)
from clickhub.operators.timeline import Timeline, lag_value
from clickhub.plans.orders.lifecycle import QUANTITY_DIGITS
from clickhub.plans.weblog.requests import read_timed_requests
from clickhub.sources.inputs import read_table


def compare_views_with_sales(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Join view metrics with sales from non-deleted order lines for each item viewed or sold."""
    views = (
        requests.withColumn("item", extract_page("request"))
        .where(is_item(col("item")))
        .groupBy("item")
        .agg(count("*").alias("pageviews"), count_distinct("guid").alias("viewers"))
    )
    order_lines = live_rows(
        extract_distinct_keyed_changes(entries, ORDER_ITEMS),
        concat(lit(ITEM_PREFIX), cell("item_id")).alias("item"),
        cell("order_id").alias("order_id"),
        parse_unsigned_integer(cell("quantity"), QUANTITY_DIGITS).alias("units"),
        cents("price_cents").alias("price"),
    )
    sales = (
        order_lines.where(col("item").isNotNull())
        .groupBy("item")
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("units").alias("units"),
            F.sum(col("units") * col("price")).alias("revenue_cents"),
        )
    )
    item_metrics = views.join(sales, "item", "full").fillna(0)
    return item_metrics.withColumn("orders_per_viewer", try_divide("orders", "viewers"))


def item_views_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each item's views from the web log and sales from the change feed."""
    entries = read_table(spark, data_dir, "change_entries")
    return compare_views_with_sales(read_timed_requests(spark, data_dir), entries)


def summarize_stock_movements(entries: DataFrame) -> DataFrame:
    """Summarize stock levels and inbound and outbound units per stock row and day with a change.

    Movements are deltas between consecutive known levels, so they reconcile even if a change is
    missing. A deleted row has level 0. The opening level is the level before the day's first change
    and is included in the daily minimum and maximum. For a row's first change it is read from the
    before image, or is null if that change is an insert.
    """

    def parse_quantity(image_col: str) -> Column:
        return parse_signed_integer(cell("quantity", image_col), "int").cast("bigint")

    changes = extract_distinct_keyed_changes(entries, STOCK).withColumn(
        "before", normalize_cells(col("before_cols"))
    )
    levels = changes.select(
        col("row_id").alias("stock_id"),
        change_day().alias("change_day"),
        *LOG_ORDER,
        when(has_event_type("delete"), 0)
        .otherwise(parse_quantity("cols"))
        .alias("level"),
        when(~has_event_type("insert"), parse_quantity("before")).alias(
            "imaged_before"
        ),
    )
    level = col("level")
    previous_level = coalesce("level_before", "imaged_before")
    timeline = Timeline.of(levels.where(level.isNotNull()), ["stock_id"], LOG_ORDER)
    delta = level - previous_level
    return (
        timeline.scan(level_before=lag_value(level))
        .rows.groupBy("stock_id", "change_day")
        .agg(
            count("*").alias("changes"),
            min_by(previous_level, log_order_struct()).alias("opening"),
            F.min(least(level, previous_level)).alias("lowest"),
            F.max(greatest(level, previous_level)).alias("highest"),
            max_by(level, log_order_struct()).alias("closing"),
            sum_where(delta > 0, delta).alias("units_in"),
            sum_where(delta < 0, -delta).alias("units_out"),
        )
    )


def daily_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stock row's daily opening, minimum, maximum and closing levels and movements."""
    return summarize_stock_movements(read_table(spark, data_dir, "change_entries"))
