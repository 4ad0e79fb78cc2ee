"""Build the current user table and its history from a snapshot and the CDC feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from clickhub.functions.cells import cell
from clickhub.functions.text import parse_unsigned_integer
from clickhub.operators.changes import (
    LOG_ORDER,
    USER_TABLE,
    deduplicate_entries,
    extract_keyed_changes,
    log_order_struct,
    has_event_type,
    get_latest_changes,
    get_max_log_position,
    filter_unapplied_changes,
)
from clickhub.operators.frames import union_by_name
from clickhub.operators.timeline import Timeline, lead_value, lag_value, running_total
from clickhub.plans.users.accounts import USER_FIELDS
from clickhub.sources.inputs import read_table
from clickhub.sources.keyed_table import KeyedTable
from clickhub.sources.scratch import materialize, resolve_tables_dir, write_and_reload

ID_DIGITS = 18
_POSITION_TYPE = "struct<logfile_name:string,logfile_offset:bigint,row_index:int>"


def extract_user_changes(entries: DataFrame) -> DataFrame:
    """Extract changes for users with a numeric ``id`` from already deduplicated entries.

    ``account`` is the row's after-image, or null for a delete.
    """
    account = struct(*[cell(name).alias(name) for name in USER_FIELDS])
    changes = extract_keyed_changes(entries, USER_TABLE).select(
        parse_unsigned_integer(col("row_id"), ID_DIGITS).alias("id"),
        *LOG_ORDER,
        "execute_time",
        "event_type",
        when(~has_event_type("delete"), account).alias("account"),
    )
    return changes.where(col("id").isNotNull())


def build_user_events(snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """Union :func:`extract_user_changes` with snapshot rows, whose null position sorts first."""
    snapshot_events = snapshot.select("id", struct(*USER_FIELDS).alias("account"))
    return union_by_name(extract_user_changes(entries), snapshot_events)


class UserReplica:
    """A persisted replica of the user table that accepts CDC batches in any order.

    Each row stores the log position of its latest change, and deleted rows remain as tombstones.
    A late-arriving change is therefore applied unless its row already has a newer one.
    """

    def __init__(self, snapshot: DataFrame, path: str):
        """Open the replica at ``path``, initializing it from ``snapshot`` if it does not exist."""
        self.table = KeyedTable(snapshot.sparkSession, path, ["id"])
        initial_metadata = {
            "outcome": lit("kept"),
            "changed_at": lit(None).cast("bigint"),
            "_position": lit(None).cast(_POSITION_TYPE),
        }
        self.table.replace(0, snapshot.withColumns(initial_metadata))

    def apply(self, entries: DataFrame) -> None:
        """Merge a CDC batch idempotently and record the highest log position seen so far."""
        snapshot_ids = self.table.read(before=1).select(
            "id", lit("updated").alias("outcome")
        )
        outcome = coalesce(
            when(has_event_type("delete"), "deleted"), "outcome", lit("inserted")
        )
        latest_changes = (
            get_latest_changes(
                extract_user_changes(deduplicate_entries(entries)),
                ["id"],
                "execute_time",
                "account",
            )
            .join(snapshot_ids, "id", "left")
            .select(
                "id",
                "account.*",
                outcome.alias("outcome"),
                col("execute_time").alias("changed_at"),
                log_order_struct().alias("_position"),
            )
        )
        unapplied_changes = materialize(
            filter_unapplied_changes(latest_changes, self.table.read(), "id")
        )
        stored_position = self.table.note().get("position", [])
        position = max(stored_position, get_max_log_position(entries) or [])
        if position != stored_position or not unapplied_changes.isEmpty():
            self.table.merge(
                self.table.next_version(),
                unapplied_changes,
                note={"position": position},
            )

    def read(self) -> DataFrame:
        return self.table.read().where(col("outcome") != "deleted").drop("_position")


def merge_user_changes(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Apply CDC inserts, updates and deletes to the user snapshot and return the current rows."""
    snapshot = read_table(spark, data_dir, "user_accounts")
    replica = UserReplica(snapshot, resolve_tables_dir(spark, tables_dir))
    replica.apply(read_table(spark, data_dir, "change_entries"))
    return replica.read()


def build_user_history(snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2). No-op changes do not create a version."""
    account = col("account")
    versions = (
        Timeline.of(
            build_user_events(snapshot, deduplicate_entries(entries)), ["id"], LOG_ORDER
        )
        .scan(account_before=lag_value(account))
        .where(~account.eqNullSafe(col("account_before")))
        .scan(
            version_no=running_total(account.isNotNull().cast("int")),
            valid_to=lead_value(col("execute_time")),
        )
    )
    return versions.rows.where(account.isNotNull()).select(
        "id",
        col("version_no").cast("int"),
        "account.*",
        col("execute_time").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def user_version_history(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each user with its validity interval."""
    snapshot = read_table(spark, data_dir, "user_accounts")
    history = build_user_history(
        snapshot, read_table(spark, data_dir, "change_entries")
    )
    return write_and_reload(history, f"{resolve_tables_dir(spark, tables_dir)}/history")
