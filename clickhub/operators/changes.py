"""Convert binlog entries into row changes.

An entry is one binlog event, with a before and an after image for each changed row. Its *position*
(log file and offset) defines the authoritative order, because execution times can tie or be out of
order, and a poll may redeliver an entry.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    greatest,
    inline,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from clickhub.functions.cells import CELLS_TYPE, cell, empty_cells, normalize_cells
from clickhub.functions.text import null_to_empty
from clickhub.functions.times import to_utc_date, period
from clickhub.operators.frames import evaluate_once, join_aggregate

TRANSACTION_BEGIN = "TRANSACTIONBEGIN"
TRANSACTION_END = "TRANSACTIONEND"
ROW_EVENTS = ("insert", "update", "delete")

DELIVERY_COLUMNS = ("batch_id", "entry_index")
POSITION_COLUMNS = ("logfile_name", "logfile_offset")
LOG_ORDER = (*POSITION_COLUMNS, "row_index")
SOURCE_TABLE_KEY = ("schema_name", "table_name")
SOURCE_ROW_KEY = (*SOURCE_TABLE_KEY, "row_id")
HEADER_COLUMNS = (*POSITION_COLUMNS, "execute_time", *SOURCE_TABLE_KEY, "event_type")

# The tables that the warehouse subscribes to: the whole shop schema and the user table.
SHOP_SUBSCRIPTION = (r"shop\..*", r"test\.user")

ORDERS = ("shop", "orders")
ORDER_ITEMS = ("shop", "order_items")
PAYMENTS = ("shop", "payments")
STOCK = ("shop", "stock")
USER_TABLE = ("test", "user")


def is_transaction_marker() -> Column:
    return col("entry_type").isin(TRANSACTION_BEGIN, TRANSACTION_END)


def has_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def is_from_tables(*tables: tuple[str, str]) -> Column:
    """Check whether the row's source exactly matches one of the ``(schema, table)`` pairs."""
    condition = lit(False)
    for schema, table in tables:
        condition |= (col("schema_name") == schema) & (col("table_name") == table)
    return condition


def change_day() -> Column:
    """Return the UTC date on which the change was executed."""
    return to_utc_date(period(col("execute_time"), 1000))


def record_count() -> Column:
    """Return the number of records that :func:`flatten_entries` produces for an entry."""
    return greatest(array_size("row_images"), lit(1))


def drop_transaction_markers(entries: DataFrame) -> DataFrame:
    return entries.where(~is_transaction_marker())


def filter_subscribed_tables(entries: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Keep entries whose ``schema.table`` fully matches a pattern, ignoring ASCII case."""
    qualified_name = concat(
        null_to_empty("schema_name"), lit("."), null_to_empty("table_name")
    )
    return entries.where(qualified_name.rlike(rf"(?id)\A(?:{'|'.join(patterns)})\z"))


def extract_change_headers(entries: DataFrame) -> DataFrame:
    """Drop transaction markers, fill null names with empty strings and lowercase the event type."""
    names = {name: null_to_empty(name) for name in SOURCE_TABLE_KEY}
    event_type = lower(null_to_empty("event_type"))
    return drop_transaction_markers(entries).withColumns(
        {**names, "event_type": event_type}
    )


def effective_row_image(row: Column) -> Column:
    """Return the after image for inserts and updates, the before image for deletes, else null."""
    after = when(has_event_type("insert", "update"), row["after_cols"])
    return after.when(has_event_type("delete"), row["before_cols"])


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Explode entries into one record per changed row.

    Each record has ``row_index``, normalized ``cols`` and raw ``before_cols``. An entry without
    rows, such as an ``ALTER``, produces one record without cells.
    """
    rows = extract_change_headers(entries).select(
        "*", posexplode_outer("row_images").alias("row_index", "_row")
    )
    cols = normalize_cells(coalesce(effective_row_image(col("_row")), empty_cells()))
    return (
        evaluate_once(rows, "cols", cols)
        .withColumns(
            {
                "row_index": zeroifnull("row_index"),
                "before_cols": col("_row.before_cols"),
            }
        )
        .drop("row_images", "_row")
    )


def flag_redeliveries(entries: DataFrame) -> DataFrame:
    """Add ``redelivered``: whether an entry with the same position was delivered earlier.

    Only duplicate positions are joined back, so that side of the join is usually small.
    """
    delivery = struct(*DELIVERY_COLUMNS)
    duplicates = (
        entries.groupBy("logfile_offset", "logfile_name")
        .agg(F.min(delivery).alias("_first"), count("*").alias("_deliveries"))
        .where(col("_deliveries") > 1)
        .drop("_deliveries")
    )
    redelivered = coalesce(delivery != col("_first"), lit(False))
    joined = join_aggregate(
        entries, duplicates, ["logfile_offset", "logfile_name"], "left"
    )
    return joined.select(*entries.columns, redelivered.alias("redelivered"))


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by log position, keeping the first delivery."""
    return flag_redeliveries(entries).where(~col("redelivered")).drop("redelivered")


def extract_keyed_changes(entries: DataFrame, *tables: tuple[str, str]) -> DataFrame:
    """Return the inserts, updates and deletes of rows with an ``id``, which becomes ``row_id``.

    Only the given tables are kept, or all if none is given.
    """
    records = flatten_entries(
        entries.where(is_from_tables(*tables)) if tables else entries
    )
    keyed = records.where(has_event_type(*ROW_EVENTS)).withColumn("row_id", cell("id"))
    return keyed.where(col("row_id").isNotNull()).select(
        *HEADER_COLUMNS, "row_index", "row_id", "cols", "before_cols"
    )


def extract_distinct_keyed_changes(
    entries: DataFrame, *tables: tuple[str, str]
) -> DataFrame:
    """Run :func:`extract_keyed_changes` on deduplicated entries to get the changes to replicate."""
    return extract_keyed_changes(deduplicate_entries(entries), *tables)


def log_order_struct(*fields: Column | str) -> Column:
    """Build a struct that sorts in log order, so ``min``/``max`` pick the first/last change."""
    return struct(*LOG_ORDER, *fields)


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str], *fields: Column | str
) -> DataFrame:
    """Return each key's latest position, event type and ``fields``, and its ``changes`` count."""
    latest = F.max(log_order_struct("event_type", *fields))
    aggregated = changes.groupBy(*keys).agg(
        latest.alias("_last"), count("*").alias("changes")
    )
    return aggregated.select(*keys, "_last.*", "changes")


def live_rows(changes: DataFrame, *fields: Column | str) -> DataFrame:
    """Return :func:`get_latest_changes` for the source rows that haven't been deleted."""
    keys = ["row_id", *SOURCE_TABLE_KEY]
    return get_latest_changes(changes, keys, *fields).where(~has_event_type("delete"))


def get_first_inserts(changes: DataFrame, *fields: Column | str) -> DataFrame:
    """Return the position and ``fields`` of the first insert for each ``row_id`` of one table."""
    inserts = changes.where(has_event_type("insert")).groupBy("row_id")
    return inserts.agg(F.min(log_order_struct(*fields)).alias("_first")).select(
        "row_id", "_first.*"
    )


def filter_unapplied_changes(
    changes: DataFrame, applied: DataFrame, key: str
) -> DataFrame:
    """Drop changes at or before their key's applied ``_position``. Expects one change per key."""
    applied_positions = applied.select(
        col(key).alias("_known"), col("_position").alias("_applied")
    )
    is_stale = (col(key) == col("_known")) & (col("_position") <= col("_applied"))
    return changes.join(applied_positions, is_stale, "left_anti")


def get_max_log_position(changes: DataFrame) -> list | None:
    """Return the highest ``[logfile_name, logfile_offset]``, or None if there are no changes."""
    position = changes.agg(F.max(struct(*POSITION_COLUMNS))).first()[0]
    return list(position) if position else None


def build_change_audit(entries: DataFrame) -> DataFrame:
    """Return one audit row per cell of each changed row.

    Inserts use the after image, deletes the before image, and updates both. ``changed`` is false
    where an update's other image has a cell with the same name and value.
    """

    def build_image(image: str, other_image: str, event_type: str) -> Column:
        other = col(f"_row.{other_image}_cols")
        # arrays_zip turns a null cell into a struct of nulls, which compares like any other cell.
        comparable = arrays_zip(other["col_name"], other["col_value"]).cast(CELLS_TYPE)
        return struct(
            lit(image).alias("image"),
            when(has_event_type("update", event_type), col(f"_row.{image}_cols")).alias(
                "_cells"
            ),
            when(has_event_type("update"), comparable).alias("_other"),
        )

    images = array(
        build_image("before", "after", "delete"),
        build_image("after", "before", "insert"),
    )
    is_unchanged = array_contains("_other", struct("_cell.col_name", "_cell.col_value"))
    return (
        extract_change_headers(entries)
        .select("*", posexplode("row_images").alias("row_index", "_row"))
        .select("*", inline(images))
        .select("*", posexplode("_cells").alias("col_index", "_cell"))
        .select(
            *DELIVERY_COLUMNS,
            "row_index",
            "image",
            "col_index",
            *HEADER_COLUMNS,
            "_cell.*",
            coalesce(~is_unchanged, lit(True)).alias("changed"),
        )
    )
