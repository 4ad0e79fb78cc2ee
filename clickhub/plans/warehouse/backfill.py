"""Backfill multiple days of collected log lines, partitioned by event date.

Each partition is built only from its own lines, so visits end at midnight and a partition can be
rebuilt without reading or writing any other.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from clickhub.functions.times import day_key, parse_date, timestamp_literal
from clickhub.operators.frames import evaluate_once, union_by_name
from clickhub.operators.sessions import (
    REQUEST_FIELDS,
    add_page_view_columns,
    sessionize,
)
from clickhub.operators.timeline import Timeline
from clickhub.operators.visits import build_visits_from_page_views
from clickhub.operators.weblog import (
    clean_lines,
    filter_valid_timestamps,
    tag_event_date,
)
from clickhub.plans.warehouse.tables import Warehouse
from clickhub.sources.inputs import read_table
from clickhub.sources.schemas import PAGE_VIEW_COLUMNS, WEBLOG_COLUMNS
from clickhub.sources.scratch import materialize, resolve_tables_dir

LATE_LOAD_FROM = datetime(2024, 3, 4, 2)


def backfill_days(
    lines: DataFrame,
    excluded_pages: DataFrame,
    warehouse: Warehouse,
    load_id: str = "backfill",
) -> DataFrame:
    """Rebuild each day in the input from these lines only; return the line count per ``dt``.

    Lines without a valid date are quarantined in ``undated_lines``, in the ``load_id`` partition.
    """
    lines_per_day = _quarantine_undated_and_count_by_day(lines, warehouse, load_id)
    _rebuild_days(
        warehouse,
        _build_dated_weblog(lines, excluded_pages),
        _collect_days(lines_per_day),
    )
    return lines_per_day


def merge_late_lines(
    lines: DataFrame, excluded_pages: DataFrame, warehouse: Warehouse, load_id: str
) -> DataFrame:
    """Rebuild only the partitions affected by late lines; return the line count per ``dt``.

    Existing rows are read from the stored clean log. Lines whose ``seq`` is already stored are
    skipped, so the load is idempotent.
    """
    lines_per_day = _quarantine_undated_and_count_by_day(lines, warehouse, load_id)
    days = _collect_days(lines_per_day)
    existing_rows = warehouse.weblog.read(days)
    new_rows = _build_dated_weblog(lines, excluded_pages).join(
        existing_rows, "seq", "left_anti"
    )
    _rebuild_days(warehouse, materialize(union_by_name(existing_rows, new_rows)), days)
    return lines_per_day


def _with_day_partition(tagged_lines: DataFrame) -> DataFrame:
    return evaluate_once(tagged_lines, "dt", day_key(parse_date(col("event_time"))))


def _quarantine_undated_and_count_by_day(
    lines: DataFrame, warehouse: Warehouse, load_id: str
) -> DataFrame:
    """Quarantine lines without a valid date and count the rest per day, in a single pass."""
    undated = when(col("dt").isNull(), struct(*lines.columns)).alias("undated")
    counts = _with_day_partition(tag_event_date(lines)).groupBy("dt", undated)
    counts = materialize(counts.agg(count("*").alias("lines")))
    quarantined = counts.where(col("dt").isNull()).select(
        "undated.*", lit(load_id).alias("load")
    )
    writer = quarantined.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        f"{warehouse.path}/undated_lines", mode="overwrite", partitionBy="load"
    )
    return counts.where(col("dt").isNotNull()).drop("undated")


def _collect_days(lines_per_day: DataFrame) -> list[str]:
    return [row.dt for row in lines_per_day.collect()]


def _build_dated_weblog(lines: DataFrame, excluded_pages: DataFrame) -> DataFrame:
    weblog = _with_day_partition(clean_lines(lines, excluded_pages)).where(
        col("dt").isNotNull()
    )
    return weblog.select("seq", *WEBLOG_COLUMNS, "dt")


def _rebuild_days(
    warehouse: Warehouse, weblog: DataFrame, days: Collection[str]
) -> None:
    """Overwrite the given day partitions in all three tables.

    The input is roughly time-ordered, so the clean log is written without repartitioning. After
    the shuffle by visitor every task holds every day, so the other two are rebalanced by ``dt``.
    """
    warehouse.weblog.replace_days(weblog, days)
    requests = filter_valid_timestamps(warehouse.weblog.read(days))
    # The request fields break timestamp ties in partitions loaded from text files (no seq).
    timeline = Timeline.of(
        requests, ["guid", "dt"], ["ts", "seq", *REQUEST_FIELDS], stored=True
    )
    views = add_page_view_columns(sessionize(timeline).rows).select(
        *PAGE_VIEW_COLUMNS, "dt"
    )
    warehouse.page_views.replace_days(views.hint("rebalance", "dt"), days)
    visits = build_visits_from_page_views(warehouse.page_views.read(days), "dt")
    warehouse.visits.replace_days(visits.hint("rebalance", "dt"), days)


def summarize_days(warehouse: Warehouse) -> DataFrame:
    """Return table row counts, total dwell time and the maximum views per visit for each ``dt``."""
    weblog = warehouse.weblog.read().select("dt", lit(1).alias("request"))
    views = warehouse.page_views.read().select("dt", "page_staylong")
    visits = warehouse.visits.read().select("dt", "pagevisits")
    return (
        union_by_name(weblog, views, visits)
        .groupBy("dt")
        .agg(
            count("request").alias("origin_rows"),
            count("page_staylong").alias("pageview_rows"),
            count("pagevisits").alias("visit_rows"),
            F.sum("page_staylong").alias("staylong_sum"),
            F.max("pagevisits").cast("bigint").alias("longest_visit"),
        )
    )


def backfill_warehouse_by_day(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Backfill the warehouse for every date in the log and summarize each partition."""
    warehouse = Warehouse(spark, resolve_tables_dir(spark, tables_dir))
    lines = read_table(spark, data_dir, "access_log")
    lines_per_day = backfill_days(
        lines, read_table(spark, data_dir, "excluded_pages"), warehouse
    )
    raw_counts = lines_per_day.withColumnRenamed("lines", "raw_lines")
    return raw_counts.join(summarize_days(warehouse), "dt", "left").fillna(0)


def reload_days_with_late_lines(
    spark: SparkSession,
    data_dir: str,
    late_from: datetime = LATE_LOAD_FROM,
    tables_dir: str | None = None,
) -> DataFrame:
    """Load lines received before ``late_from``, merge the rest and compare the daily counts."""
    warehouse = Warehouse(spark, resolve_tables_dir(spark, tables_dir))
    lines = read_table(spark, data_dir, "access_log")
    excluded_pages = read_table(spark, data_dir, "excluded_pages")
    is_late = col("received_at") >= timestamp_literal(late_from)

    def count_stored_rows(stage: str) -> DataFrame:
        return summarize_days(warehouse).select(
            "dt",
            col("pageview_rows").alias(f"{stage}_pageviews"),
            col("visit_rows").alias(f"{stage}_visits"),
        )

    on_time_counts = backfill_days(lines.where(~is_late), excluded_pages, warehouse)
    initial_summary = materialize(count_stored_rows("first"))
    late_counts = merge_late_lines(
        lines.where(is_late), excluded_pages, warehouse, f"{late_from:%Y%m%d%H%M}"
    )

    rebuilt_days = late_counts.select(
        "dt", col("lines").alias("new_lines"), lit(True).alias("rewritten")
    )
    return (
        on_time_counts.select("dt")
        .join(rebuilt_days, "dt", "full")
        .join(initial_summary, "dt", "left")
        .join(count_stored_rows("final"), "dt", "left")
        .fillna(0)
        .fillna(False)
    )
