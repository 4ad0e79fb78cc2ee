"""Sessionize the log stream into visits and page views.

Both jobs keep their state in tables and treat each micro-batch as a batch job. Keyed state would
send all of a bot's rows to one task, and ``session_window`` drops lines behind its watermark.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from clickhub.functions.times import epoch_millis, iso_text, period
from clickhub.operators.frames import union_by_name
from clickhub.operators.sessions import (
    STANDARD_RULE,
    build_visitor_timeline,
    sessionize,
)
from clickhub.operators.weblog import (
    add_timestamp,
    clean_lines,
    filter_valid_timestamps,
)
from clickhub.plans.warehouse.visit_table import VisitTable
from clickhub.sources.filesystem import Folder
from clickhub.sources.inputs import (
    empty_dataframe,
    read_parquet,
    read_table,
    stream_source_path,
)
from clickhub.sources.schemas import ACCESS_LOG_SCHEMA
from clickhub.sources.scratch import write_and_reload
from clickhub.sources.streams import (
    SINGLE_BATCH,
    AVAILABLE_NOW,
    Pace,
    await_all,
    create_job_folders,
)
from clickhub.streaming.logs import MAX_DELAY_SECONDS, is_on_time


def maintain_visits(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    excluded: DataFrame,
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain a :class:`VisitTable`. Arbitrarily late lines can still extend or merge visits."""
    requests = filter_valid_timestamps(
        clean_lines(pace.read(spark, source, ACCESS_LOG_SCHEMA), excluded)
    )
    projected = requests.select(
        "guid", "ts", "seq", "remote_addr", "request", "http_referer"
    )
    return [
        pace.for_each_batch(
            projected, VisitTable(spark, output).add, output, checkpoint
        )
    ]


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the resulting visit model."""
    output, checkpoint = create_job_folders(spark)
    source = stream_source_path(data_dir, "access_log")
    excluded = read_table(spark, data_dir, "excluded_pages")
    await_all(maintain_visits(spark, source, output, checkpoint, excluded))
    return VisitTable(spark, output).read().drop("last_load")


class PageViewLog:
    """An append-only table of finalized page views.

    Requests must be in arrival order. The watermark is the earliest event time that an on-time
    request can still have; a view is final once the watermark is more than a session timeout past
    it. Pending views stay in state with their provisional step number, so a long visit only needs
    state for its last few hours.
    """

    _STATE = (
        "guid string, ts bigint, seq bigint, request string, received bigint, "
        "visit_start bigint, visit_step int, page_staylong bigint"
    )
    _VIEWS = (
        "seq bigint, guid string, time_local string, request string, intime string, "
        "visit_step int, page_staylong bigint"
    )
    _CLOSED = "_closed"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def add(self, requests: DataFrame, batch: int) -> None:
        """Sessionize a micro-batch of clean requests with ``ts`` and append the finalized views.

        Requests that aren't on time or are behind the watermark go to ``not_on_time``.
        """
        if self._CLOSED in Folder(self._spark, self._path).names():
            raise RuntimeError(
                f"{self._path} has been closed and takes no more requests"
            )
        pending, watermark = self._waiting_after(batch - 1)
        is_accepted = (
            is_on_time()
            if watermark is None
            else is_on_time() & (col("ts") >= watermark)
        )
        rejected = requests.where(~is_accepted).select("seq", "received_at", "line")
        write_and_reload(
            rejected, f"{self._path}/not_on_time/batch={batch}", mode="overwrite"
        )

        received = period(epoch_millis(col("received_at")), 1000).alias("received")
        accepted = requests.where(is_accepted).select(
            "guid", "ts", "seq", "request", received
        )
        views = sessionize(
            build_visitor_timeline(union_by_name(pending, accepted)), resume=True
        ).rows
        views = write_and_reload(
            views.select(*pending.columns), self._state_folder(batch), mode="overwrite"
        )
        self._append(views.where(_is_final(_compute_watermark(views))), batch)

    def close(self) -> None:
        """Mark the end of input and flush all pending views as final."""
        folder = Folder(self._spark, self._path)
        if self._CLOSED not in folder.names():
            batches = Folder(self._spark, f"{self._path}/views").names()
            folder.publish_text(self._CLOSED, str(len(batches)))
        final_batch = int(folder.read_text(self._CLOSED))
        self._append(self._waiting_after(final_batch - 1)[0], final_batch)

    def read(self) -> DataFrame:
        return read_parquet(self._spark, f"{self._path}/views", self._VIEWS).drop(
            "batch"
        )

    def _state_folder(self, batch: int) -> str:
        """Alternate between two directories so a retried batch can read the previous state."""
        return f"{self._path}/state/{batch % 2}"

    def _waiting_after(self, batch: int) -> tuple[DataFrame, int | None]:
        if batch < 0:
            return empty_dataframe(self._spark, self._STATE), None
        views = read_parquet(self._spark, self._state_folder(batch), self._STATE)
        watermark = _compute_watermark(views)
        return views.where(~_is_final(watermark)), watermark

    def _append(self, views: DataFrame, batch: int) -> None:
        rows = views.select(
            "seq",
            "guid",
            iso_text(col("ts")).alias("time_local"),
            "request",
            iso_text(col("visit_start")).alias("intime"),
            "visit_step",
            "page_staylong",
        )
        write_and_reload(rows, f"{self._path}/views/batch={batch}", mode="overwrite")


def _compute_watermark(views: DataFrame) -> int | None:
    return views.agg(F.max("received") - MAX_DELAY_SECONDS).first()[0]


def _is_final(watermark: int | None) -> Column:
    return col("ts") + STANDARD_RULE.max_gap < lit(watermark)


def append_page_views(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    excluded: DataFrame,
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Stream log rows into a :class:`PageViewLog`. Rows must be in arrival order."""
    requests = add_timestamp(
        clean_lines(pace.read(spark, source, ACCESS_LOG_SCHEMA), excluded)
    )
    projected = requests.select("guid", "ts", "seq", "request", "received_at", "line")
    return [
        pace.for_each_batch(
            projected, PageViewLog(spark, output).add, output, checkpoint
        )
    ]


def stream_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the page views built from its on-time lines."""
    output, checkpoint = create_job_folders(spark)
    source = stream_source_path(data_dir, "access_log")
    excluded = read_table(spark, data_dir, "excluded_pages")
    await_all(
        append_page_views(spark, source, output, checkpoint, excluded, SINGLE_BATCH)
    )
    views = PageViewLog(spark, output)
    views.close()
    return views.read()
