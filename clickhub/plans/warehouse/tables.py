"""Table definitions for the clickstream warehouse."""

from pyspark.sql import SparkSession

from clickhub.sources.day_table import DayPartitionedTable
from clickhub.sources.schemas import (
    PAGE_VIEW_COLUMNS,
    VISIT_COLUMNS,
    WEBLOG_COLUMNS,
    build_warehouse_schema,
)


class Warehouse:
    """The clean log, page view and visit tables under one directory, each partitioned by ``dt``.

    The clean log's ``seq`` is null in partitions loaded from text files, which have no sequence
    numbers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.weblog = DayPartitionedTable(
            spark,
            f"{path}/weblog_origin",
            build_warehouse_schema("seq", *WEBLOG_COLUMNS),
        )
        self.page_views = DayPartitionedTable(
            spark, f"{path}/click_pageviews", build_warehouse_schema(*PAGE_VIEW_COLUMNS)
        )
        self.visits = DayPartitionedTable(
            spark, f"{path}/click_stream_visit", build_warehouse_schema(*VISIT_COLUMNS)
        )
