"""Sessionization for the page-view model: assign each request a visit, step and dwell time.

Requests must have ``guid`` and ``ts`` (epoch seconds). A visit is identified by its ``guid`` and
``visit_start``, the ``ts`` of its first view.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    md5,
    min_by,
    struct,
    when,
    zeroifnull,
)

from clickhub.functions.times import MINUTE, iso_text, period
from clickhub.operators.slicing import SLICE_COLUMN
from clickhub.operators.timeline import (
    Timeline,
    earlier,
    lead_value,
    last_non_null,
    lag_value,
    running_total,
)

VISIT_KEYS = ("guid", "visit_start")

# Request fields retained in a page view. They also break timestamp ties for lines without a seq.
REQUEST_FIELDS = (
    "remote_addr",
    "remote_user",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
)


@dataclass(frozen=True)
class VisitRule:
    """Inactivity timeout settings for visits. Midnight and IP address changes never end a visit."""

    timeout_seconds: int = 30 * MINUTE
    inclusive: bool = True
    """Whether a gap exactly equal to the timeout continues the visit."""
    last_dwell_ms: int = 60_000
    """The dwell time assumed for a visit's last view."""

    @property
    def max_gap(self) -> int:
        """The maximum gap within a visit, in whole seconds (the log's resolution)."""
        return self.timeout_seconds if self.inclusive else self.timeout_seconds - 1

    def joins(self, ts: Column, next_ts: Column) -> Column:
        """Check whether consecutive timestamps are in the same visit; false if either is null."""
        return coalesce(next_ts - ts <= self.max_gap, lit(False))

    def dwell_ms(self, ts: Column, next_ts: Column) -> Column:
        gap_ms = (next_ts - ts) * 1000
        return when(self.joins(ts, next_ts), gap_ms).otherwise(self.last_dwell_ms)


STANDARD_RULE = VisitRule()


def session_id(guid: Column, intime: Column) -> Column:
    """Return a deterministic visit ID that is stable across tables and runs."""
    return md5(concat(guid, lit(" "), intime))


def build_visitor_timeline(
    requests: DataFrame, tiebreak_cols: Sequence[str] = ("seq",), stored: bool = False
) -> Timeline:
    """Order each visitor's requests by timestamp, then by ``tiebreak_cols``."""
    return Timeline.of(requests, ["guid"], ["ts", *tiebreak_cols], stored)


def add_gaps(requests: Timeline) -> Timeline:
    """Add ``gap_ms`` since the previous request and its ``previous_seq``; null for the first."""
    lagged = requests.scan(
        previous_ts=lag_value(col("ts")), previous_seq=lag_value(col("seq"))
    )
    return lagged.with_columns(gap_ms=(col("ts") - col("previous_ts")) * 1000)


def add_dwell(requests: Timeline, rule: VisitRule = STANDARD_RULE) -> Timeline:
    """Add ``is_entry``, ``is_exit`` and ``page_staylong``, based on the adjacent requests.

    ``view_no`` numbers the visitor's requests from 1.
    """
    ts = col("ts")
    return requests.scan(
        previous_ts=lag_value(ts), next_ts=lead_value(ts), view_no=running_total(lit(1))
    ).with_columns(
        is_entry=~rule.joins(col("previous_ts"), ts),
        is_exit=~rule.joins(ts, col("next_ts")),
        page_staylong=rule.dwell_ms(ts, col("next_ts")),
    )


def sessionize(
    requests: Timeline, rule: VisitRule = STANDARD_RULE, resume: bool = False
) -> Timeline:
    """Add ``visit_start`` and ``visit_step``, along with the columns from :func:`add_dwell`.

    With ``resume``, rows may already have both values from a previous run over views that are no
    longer in the input. A visit resumes from these values if its first remaining row has them.
    """
    start, step = col("ts"), lit(1)
    if resume:
        start = coalesce("visit_start", start)
        step = coalesce("visit_step", step)
    is_entry = col("is_entry")
    resume_state = struct(start.alias("start"), step.alias("step")) if resume else None
    return (
        add_dwell(
            requests.with_carries(partial(_compute_visit_carries, rule, resume_state)),
            rule,
        )
        .scan(
            visit_start=last_non_null(when(is_entry, start)),
            views_before_visit=last_non_null(when(is_entry, col("view_no") - step)),
        )
        .with_columns(
            visit_step=(col("view_no") - col("views_before_visit")).cast("int")
        )
    )


def _compute_visit_carries(
    rule: VisitRule, opening: Column | None, hot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute all slice carries for :func:`sessionize` without sorting or shuffling raw requests.

    Requests in the same timeout-sized time bucket belong to one visit, so each bucket is reduced
    map-side to a partial visit. ``opening`` holds the start and step from which a visit resumes.
    """
    time_bucket = period(col("ts"), rule.timeout_seconds)
    aggregates = [
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        count("*").alias("views"),
    ]
    start, step = col("first"), lit(1)
    if opening is not None:
        aggregates.append(min_by(opening, struct("ts", "seq")).alias("opening"))
        start = col("opening.start")
        step = col("opening.step")
    window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN, "first")
    is_entry = ~rule.joins(col("previous_ts"), col("first"))

    def get_last_entry_value(value: Column) -> Column:
        return last(when(is_entry, value), True).over(earlier(window))

    preceding_cols = {
        "previous_ts": lag("last").over(window),
        "view_no": zeroifnull(F.sum("views").over(earlier(window))),
    }
    visit_cols = {
        "visit_start": get_last_entry_value(start),
        "views_before_visit": get_last_entry_value(col("view_no") + 1 - step),
    }
    partial_visits = hot.groupBy(*keys, SLICE_COLUMN, time_bucket).agg(*aggregates)
    partial_visits = partial_visits.withColumns(
        {**preceding_cols, "next_ts": lead("first").over(window)}
    )
    incoming_carries = [
        min_by(name, "first").alias(name) for name in preceding_cols | visit_cols
    ]
    by_slice = partial_visits.withColumns(visit_cols).groupBy(*keys, SLICE_COLUMN)
    return by_slice.agg(*incoming_carries, max_by("next_ts", "first").alias("next_ts"))


def add_page_view_columns(sessionized: DataFrame) -> DataFrame:
    """Add ``intime`` and the page-view table's other columns to sessionized requests."""
    intime = iso_text(col("visit_start"))
    return sessionized.withColumns(
        {
            "intime": intime,
            "session": session_id(col("guid"), intime),
            "htp_referer": col("http_referer"),
            "body_bytes_send": col("body_bytes_sent"),
        }
    )
