"""Sessionize time chunks independently, then stitch the fragments into complete visits.

This suits logs that are processed hourly: provisional page views are available immediately, and
are finalized later using a small table of corrections.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, when, zeroifnull

from clickhub.functions.times import HOUR, period
from clickhub.operators.sessions import STANDARD_RULE, VisitRule, sessionize
from clickhub.operators.timeline import Timeline, earlier
from clickhub.operators.visits import assign_visit_starts

FRAGMENT_KEYS = ("guid", "chunk", "first_ts")


def sessionize_chunks(
    requests: DataFrame, chunk_seconds: int = HOUR, rule: VisitRule = STANDARD_RULE
) -> DataFrame:
    """Sessionize each tumbling time window (``chunk``) independently of the others."""
    chunked = requests.withColumn("chunk", period(col("ts"), chunk_seconds))
    views = sessionize(
        Timeline.of(chunked, ["guid", "chunk"], ["ts", "seq"]), rule
    ).rows
    return views.select(*chunked.columns, "visit_start", "visit_step", "page_staylong")


def aggregate_session_fragments(provisional: DataFrame) -> DataFrame:
    """Return one row per provisional visit, with its ``first_ts``, ``last_ts`` and ``views``."""
    return (
        provisional.withColumnRenamed("visit_start", "first_ts")
        .groupBy(*FRAGMENT_KEYS)
        .agg(F.max("ts").alias("last_ts"), count("*").alias("views"))
    )


def stitch_fragments(
    fragments: DataFrame, rule: VisitRule = STANDARD_RULE
) -> DataFrame:
    """Add the correction columns to each fragment.

    ``continues`` indicates whether it extends the previous fragment, ``visit_start`` is the start
    of the complete visit, ``step_offset`` counts that visit's earlier views, and ``last_staylong``
    is the corrected dwell time of the fragment's last view.
    """
    visit_window = Window.partitionBy("guid", "visit_start").orderBy("first_ts")
    return assign_visit_starts(fragments, rule.max_gap).withColumns(
        {
            "step_offset": zeroifnull(F.sum("views").over(earlier(visit_window))),
            "last_staylong": rule.dwell_ms(
                col("last_ts"), lead("first_ts").over(visit_window)
            ),
        }
    )


def repair_boundary_sessions(
    provisional: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Apply the corrections so that the result matches sessionizing the full log in one pass."""
    is_last = col("visit_step") == col("views")
    dwell = when(is_last, col("last_staylong")).otherwise(col("page_staylong"))
    step = (col("visit_step") + col("step_offset")).cast("int")
    return (
        provisional.withColumnRenamed("visit_start", "first_ts")
        .join(corrections, list(FRAGMENT_KEYS))
        .withColumns({"page_staylong": dwell, "visit_step": step})
        .select(*provisional.columns)
    )
