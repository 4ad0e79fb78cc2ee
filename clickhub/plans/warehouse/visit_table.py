"""An incrementally updated visit table that handles cross-midnight visits and any late data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickhub.functions.times import timestamp_literal
from clickhub.operators.frames import union_by_name
from clickhub.operators.sessions import STANDARD_RULE, VisitRule
from clickhub.operators.visits import (
    Measure,
    entry_exit_measures,
    format_visits,
    merge_partial_visits,
    aggregate_partial_visits,
)
from clickhub.plans.weblog.requests import read_timed_requests
from clickhub.sources.keyed_table import KeyedTable
from clickhub.sources.scratch import materialize, resolve_tables_dir

LOAD_BOUNDARIES = (datetime(2024, 3, 1), datetime(2024, 3, 4))


class VisitTable:
    """Visits stored with their first and last page view, so earlier log lines are never reread."""

    def __init__(self, spark: SparkSession, path: str, rule: VisitRule = STANDARD_RULE):
        self._table = KeyedTable(
            spark, path, ["guid", "first_ts"], cluster_by=["last_ts"]
        )
        self._rule = rule

    def add(self, requests: DataFrame, load: int) -> None:
        """Merge timestamped requests into the stored visits.

        Load numbers must increase. A load that has already been applied is skipped.
        """
        applied_loads = self._table.versions()
        if load in applied_loads:
            return
        measures = [
            *entry_exit_measures(),
            Measure("last_load", F.max, lit(load).cast("int")),
        ]
        partial_visits = aggregate_partial_visits(
            requests, measures, self._rule.timeout_seconds
        )
        affected_visits = None
        if applied_loads:
            partial_visits = materialize(partial_visits)
            affected_visits = self._within_reach(partial_visits)
            partial_visits = union_by_name(affected_visits, partial_visits)
        self._table.merge(
            load,
            merge_partial_visits(partial_visits, measures, self._rule.max_gap),
            affected_visits,
        )

    def read(self) -> DataFrame:
        """Return the visits, each with the ``last_load`` that contributed a page view to it."""
        return format_visits(self._table.read(), "last_load")

    def _within_reach(self, partial_visits: DataFrame) -> DataFrame:
        """Return the stored visits that the new partial visits might extend or merge with."""
        lower_bound = (F.min("first_ts") - self._rule.max_gap).alias("since")
        upper_bound = (F.max("last_ts") + self._rule.max_gap).alias("until")
        recent_visits = self._table.read().where(
            col("last_ts") >= partial_visits.select(lower_bound).scalar()
        )
        return (
            recent_visits.join(
                partial_visits.groupBy("guid").agg(lower_bound, upper_bound), "guid"
            )
            .where((col("last_ts") >= col("since")) & (col("first_ts") <= col("until")))
            .drop("since", "until")
        )


def incremental_visits_across_days(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
    tables_dir: str | None = None,
) -> DataFrame:
    """Split the log into loads by ``received_at``, merge them in order and return the visits."""
    table = VisitTable(spark, resolve_tables_dir(spark, tables_dir))
    pending_requests = read_timed_requests(spark, data_dir)
    for load, boundary in enumerate(boundaries, start=1):
        has_arrived = col("received_at") < timestamp_literal(boundary)
        table.add(pending_requests.where(has_arrived), load)
        pending_requests = pending_requests.where(~has_arrived)
    table.add(pending_requests, len(boundaries) + 1)
    return table.read()
