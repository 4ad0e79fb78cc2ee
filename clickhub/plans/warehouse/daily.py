"""Daily ETL job that loads a directory of raw log files into one warehouse partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from clickhub.operators.sessions import (
    REQUEST_FIELDS,
    STANDARD_RULE,
    VisitRule,
    build_visitor_timeline,
    add_page_view_columns,
    sessionize,
)
from clickhub.operators.visits import build_visits_from_page_views
from clickhub.operators.weblog import clean_lines, filter_valid_timestamps
from clickhub.plans.warehouse.tables import Warehouse
from clickhub.sources.schemas import PAGE_VIEW_COLUMNS, VISIT_COLUMNS, WEBLOG_COLUMNS
from clickhub.sources.text import read_log_lines


def run_daily_etl(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    dt: str,
    excluded_pages: DataFrame,
    rule: VisitRule = STANDARD_RULE,
) -> None:
    """Overwrite partition ``dt`` of all three tables from the input, regardless of event dates.

    Each table is built from the persisted upstream table, so the raw text is read and parsed once
    and session IDs are consistent between page views and visits.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    clean_requests = clean_lines(read_log_lines(spark, input_dir), excluded_pages)
    weblog = warehouse.weblog.replace_day(clean_requests.select(*WEBLOG_COLUMNS), dt)

    # Duplicate lines can go in any order, but need a tiebreaker so that a hot key can be split.
    with_tiebreaker = weblog.withColumn(
        "copy", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    timeline = build_visitor_timeline(
        filter_valid_timestamps(with_tiebreaker), [*REQUEST_FIELDS, "copy"], stored=True
    )
    views = add_page_view_columns(sessionize(timeline, rule).rows).select(
        *PAGE_VIEW_COLUMNS
    )
    views = warehouse.page_views.replace_day(views, dt)

    warehouse.visits.replace_day(build_visits_from_page_views(views), dt)


def reconcile_day(warehouse: Warehouse, dt: str) -> DataFrame:
    """Join a day's stored visits to the count and total dwell time of their stored page views."""
    views_by_session = warehouse.page_views.read([dt]).groupBy("session")
    totals = views_by_session.agg(
        count("*").alias("stored_views"),
        F.sum("page_staylong").alias("stored_staylong"),
    )
    return (
        warehouse.visits.read([dt])
        .join(totals, "session", "left")
        .select("dt", *VISIT_COLUMNS, "stored_views", "stored_staylong")
        .fillna(0)
    )
