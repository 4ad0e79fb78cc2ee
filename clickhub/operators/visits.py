"""The visit model, built by aggregation to avoid sorting all requests.

A visitor's requests within one timeout-sized time bucket always belong to the same visit, so each
bucket is first reduced to one *partial visit* using map-side aggregation. Even a high-volume bot
has at most 48 partial visits a day, and only those are sorted and merged per visitor.

Partial and complete visits share a schema: the keys, ``first_ts``, ``last_ts``, ``views`` and any
measures. Stored visits can therefore be merged with new partial visits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from clickhub.functions.pages import is_confirmation
from clickhub.functions.times import iso_text, period
from clickhub.operators.sessions import STANDARD_RULE, VisitRule, session_id
from clickhub.operators.timeline import earlier
from clickhub.sources.schemas import VISIT_COLUMNS


@dataclass(frozen=True)
class Measure:
    """A per-request value, aggregated over a visit with ``F.min``, ``F.max`` or ``F.sum``."""

    name: str
    fold: Callable[[Column], Column]
    value: Column


def first_view(*fields: str) -> Measure:
    """Define a ``first_view`` struct measure with the given fields of the visit's first request."""
    return Measure("first_view", F.min, struct("ts", "seq", *fields))


def last_view(*fields: str) -> Measure:
    """Define a ``last_view`` struct measure with the given fields of the visit's last request."""
    return Measure("last_view", F.max, struct("ts", "seq", *fields))


def converted() -> Measure:
    """Define a ``converted`` measure that flags visits with a completed order."""
    return Measure("converted", F.max, is_confirmation("request"))


def entry_exit_measures() -> list[Measure]:
    """Return the measures required by :func:`format_visits`."""
    return [first_view("remote_addr", "request", "http_referer"), last_view("request")]


def aggregate_partial_visits(
    requests: DataFrame,
    measures: Sequence[Measure] = (),
    seconds: int = STANDARD_RULE.timeout_seconds,
    split_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Aggregate requests by visitor and time bucket of ``seconds``, which must not exceed the timeout.

    ``split_by`` adds grouping columns, so other metrics can be derived from the finer grain.
    """
    return (
        requests.groupBy("guid", period(col("ts"), seconds).alias("stretch"), *split_by)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("views"),
            *[measure.fold(measure.value).alias(measure.name) for measure in measures],
        )
        .drop("stretch")
    )


def merge_split_partial_visits(
    partial_visits: DataFrame, measures: Sequence[Measure] = ()
) -> DataFrame:
    """Merge partial visits that were grouped by additional columns into one row per visit."""
    by_bucket = partial_visits.groupBy(
        "guid", period(col("first_ts"), STANDARD_RULE.timeout_seconds)
    )
    bucket_aggregates = by_bucket.agg(
        F.min("first_ts").alias("first_ts"), *_merge_aggregates(measures)
    )
    return merge_partial_visits(bucket_aggregates, measures)


def _merge_aggregates(measures: Sequence[Measure]) -> list[Column]:
    measure_aggregates = [
        measure.fold(col(measure.name)).alias(measure.name) for measure in measures
    ]
    return [
        F.max("last_ts").alias("last_ts"),
        F.sum("views").alias("views"),
        *measure_aggregates,
    ]


def assign_visit_starts(
    partial_visits: DataFrame,
    max_gap: Column | int = STANDARD_RULE.max_gap,
    keys: Sequence[str] = ("guid",),
) -> DataFrame:
    """Add ``visit_start`` and ``continues`` to partial visits, which may overlap.

    ``continues`` is true if the row belongs to the same visit as an earlier row.
    """
    window = Window.partitionBy(*keys).orderBy("first_ts")
    gap = col("first_ts") - F.max("last_ts").over(earlier(window))
    visit_start = F.max(when(~col("continues"), col("first_ts"))).over(window)
    flagged = partial_visits.withColumn(
        "continues", coalesce(gap <= max_gap, lit(False))
    )
    return flagged.withColumn("visit_start", visit_start)


def merge_partial_visits(
    partial_visits: DataFrame,
    measures: Sequence[Measure] = (),
    max_gap: Column | int = STANDARD_RULE.max_gap,
    keys: Sequence[str] = ("guid",),
) -> DataFrame:
    """Merge partial visits at most ``max_gap`` seconds apart into one row per visit."""
    return (
        assign_visit_starts(partial_visits, max_gap, keys)
        .groupBy(*keys, col("visit_start").alias("first_ts"))
        .agg(*_merge_aggregates(measures))
    )


def aggregate_visits(
    requests: DataFrame,
    measures: Sequence[Measure] = (),
    rule: VisitRule = STANDARD_RULE,
) -> DataFrame:
    """Aggregate timestamped requests into one row per visit."""
    partial_visits = aggregate_partial_visits(requests, measures, rule.timeout_seconds)
    return merge_partial_visits(partial_visits, measures, rule.max_gap)


def format_visits(visits: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert visits aggregated with :func:`entry_exit_measures` to the visit table schema."""
    intime = iso_text(col("first_ts"))
    output_cols = {
        "session": session_id(col("guid"), intime),
        "remote_addr": col("first_view.remote_addr"),
        "intime": intime,
        "outtime": iso_text(col("last_ts")),
        "inpage": col("first_view.request"),
        "outpage": col("last_view.request"),
        "referal": col("first_view.http_referer"),
        "pagevisits": col("views").cast("int"),
    }
    return visits.withColumns(output_cols).select(*VISIT_COLUMNS, *extra_cols)


def build_visits_from_page_views(page_views: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate page-view table rows into visit table rows, preserving their session IDs."""

    def get_entry_value(column: str) -> Column:
        return F.max(when(col("visit_step") == 1, col(column)))

    return (
        page_views.groupBy("session", "guid", *extra_keys)
        .agg(
            get_entry_value("remote_addr").alias("remote_addr"),
            get_entry_value("time_local").alias("intime"),
            F.max("time_local").alias("outtime"),
            get_entry_value("request").alias("inpage"),
            max_by("request", "visit_step").alias("outpage"),
            get_entry_value("htp_referer").alias("referal"),
            count("*").cast("int").alias("pagevisits"),
        )
        .select(*VISIT_COLUMNS, *extra_keys)
    )
