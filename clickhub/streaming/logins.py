"""Alert on brute-force login attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from clickhub.functions.times import MINUTE, epoch_micros, period
from clickhub.operators.frames import join_aggregate, filter_near_events, union_by_name
from clickhub.operators.timeline import Timeline, trailing_values
from clickhub.plans.users.accounts import CREDENTIALS, of_kind
from clickhub.sources.inputs import read_table, stream_source_path
from clickhub.sources.keyed_table import KeyedTable
from clickhub.sources.schemas import USER_LOOKUPS_SCHEMA
from clickhub.sources.scratch import materialize
from clickhub.sources.streams import AVAILABLE_NOW, Pace, await_all, create_job_folders

FAILURE_THRESHOLD = 3
FAILURE_WINDOW_MICROS = MINUTE * 1_000_000


def classify_login_attempts(lookups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return distinct credential lookups with event time ``at``, ``failed`` and ``known_user``."""
    attempts = of_kind(lookups, "credentials").where(col("username").isNotNull())
    attempts = attempts.select("lookup_id", *CREDENTIALS, "requested_at").distinct()
    attempts = materialize(attempts)
    matched_accounts = accounts.join(
        attempts.select("username").distinct(), "username", "left_semi"
    )
    valid_credentials = matched_accounts.select(
        *CREDENTIALS, lit(True).alias("is_right")
    ).distinct()
    valid_credentials = materialize(valid_credentials)
    known_users = valid_credentials.select(
        "username", lit(True).alias("is_known")
    ).distinct()
    checked_attempts = attempts.join(valid_credentials, list(CREDENTIALS), "left")
    return join_aggregate(checked_attempts, known_users, ["username"], "left").select(
        "lookup_id",
        "username",
        epoch_micros(col("requested_at")).alias("at"),
        col("is_right").isNull().alias("failed"),
        col("is_known").isNotNull().alias("known_user"),
    )


def flag_consecutive_failures(attempts: DataFrame) -> DataFrame:
    """Return one candidate alert per attempt.

    ``is_calm`` is false only if the attempt is the last of ``FAILURE_THRESHOLD`` consecutive
    failures for its username within the failure window.
    """
    attempt = struct("lookup_id", "at", "failed")
    timeline = Timeline.of(attempts, ["username"], ["at", "lookup_id"])
    first_attempt = col("run")[FAILURE_THRESHOLD - 1]
    is_alert = (col("at") - first_attempt["at"] <= FAILURE_WINDOW_MICROS) & array_min(
        "run.failed"
    )
    return timeline.scan(run=trailing_values(attempt, FAILURE_THRESHOLD)).rows.select(
        "lookup_id",
        "username",
        first_attempt["lookup_id"].alias("first_lookup_id"),
        period(col("at"), 1000).alias("alerted_at"),
        "known_user",
        "at",
        coalesce(~is_alert, lit(True)).alias("is_calm"),
    )


def login_alerts_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/alerts", ["lookup_id"])


def alert_on_failed_logins(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    accounts: DataFrame,
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Write to ``alerts`` whenever a username has three consecutive failures within a minute.

    However late an attempt arrives, it can only raise or retract alerts in the minute after its
    event time. Those alerts are recomputed from the surrounding stored attempts.
    """
    attempts = KeyedTable(spark, f"{output}/attempts", ["lookup_id"], cluster_by=["at"])
    alerts = login_alerts_table(spark, output)

    def update_alerts(lookups: DataFrame, batch: int) -> None:
        attempts.merge(batch, classify_login_attempts(lookups, accounts))
        incoming = attempts.upserted(batch)
        stored = attempts.read(before=batch, like=incoming)
        context = filter_near_events(
            stored,
            incoming,
            ["username"],
            "at",
            FAILURE_WINDOW_MICROS,
            FAILURE_WINDOW_MICROS,
        )
        candidates = flag_consecutive_failures(
            union_by_name(incoming, context.join(incoming, "lookup_id", "left_anti"))
        )
        affected = filter_near_events(
            candidates, incoming, ["username"], "at", 0, FAILURE_WINDOW_MICROS
        )
        alerts.apply(batch, affected.drop("at"), deleted="is_calm")

    return [
        pace.for_each_batch(
            pace.read(spark, source, USER_LOOKUPS_SCHEMA),
            update_alerts,
            output,
            checkpoint,
        )
    ]


def stream_failed_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream credential lookups and return alerts on three consecutive failures within a minute."""
    output, checkpoint = create_job_folders(spark)
    source = stream_source_path(data_dir, "user_lookups")
    accounts = read_table(spark, data_dir, "user_accounts")
    await_all(alert_on_failed_logins(spark, source, output, checkpoint, accounts))
    return login_alerts_table(spark, output).read()
